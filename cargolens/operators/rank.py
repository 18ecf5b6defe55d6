"""Global order statistics without a single-partition window.

``ordered_positions`` gives every non-missing value its 1-based position in ascending order
(equal values take successive positions).  An unpartitioned window would sort all rows in one
task; instead:

1. values collapse to ``(value, count)`` with a map-side-combined aggregate, so a value held
   by a third of the rows is a single row;
2. the distinct values are cut into ranges at approximate quantiles and each range computes
   running counts in its own window task, shifted by the counts of the ranges before it
   (one row per range, broadcast);
3. each value expands back into its positions in chunks of bounded size, after a round-robin
   repartition, so a hot value's rows are produced by many tasks.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.missing import known, present

CHUNK = 1_000_000


def ordered_positions(df: DataFrame, value: str, ranges: int | None = None) -> DataFrame:
    """``(i, value)`` for every non-missing value, i = 1..n in ascending value order."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    ranges = ranges or max(1, parts)
    distinct = (df.select(present(df, value).alias("v")).where(F.col("v").isNotNull())
                .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    cuts = distinct.approxQuantile("v", [k / ranges for k in range(1, ranges)], 0.001)
    splits = [-math.inf] + sorted(set(c for c in cuts if c is not None)) + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="_r").transform(distinct)
    totals = bucketed.groupBy("_r").agg(F.sum("c").alias("_t")).collect()
    offsets, run = {}, 0
    for r in sorted(totals, key=lambda r: r["_r"]):
        offsets[r["_r"]] = run
        run += r["_t"]
    off = spark.createDataFrame([(float(k), int(v)) for k, v in offsets.items()],
                                "_r double, _off long")
    w = Window.partitionBy("_r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ends = (bucketed.join(F.broadcast(off), on="_r")
            .withColumn("_end", F.sum("c").over(w) + F.col("_off")))
    chunks = ends.select(
        "v", (F.col("_end") - F.col("c") + 1).alias("_start"), "_end",
        F.explode(F.sequence(F.lit(0), ((F.col("c") - 1) / F.lit(CHUNK)).cast("long")))
        .alias("_k")).repartition(parts)
    lo = F.col("_start") + F.col("_k") * F.lit(CHUNK)
    hi = F.least(F.col("_end"), lo + F.lit(CHUNK - 1))
    return chunks.select(F.explode(F.sequence(lo, hi)).alias("i"), F.col("v").alias("value"))


def ecdf(df: DataFrame, value: str) -> DataFrame:
    """Sorted values against step heights i / n."""
    pos = ordered_positions(df, value)
    n = df.where(known(df, value)).count()
    return pos.select("i", "value", (F.col("i") / F.lit(float(n))).alias("step"))


# Coefficients of Wichura's algorithm AS241 (PPND16) for the standard normal quantile,
# in the published order: numerator then denominator, central region first.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1) as a column expression (Wichura 1988)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    tail_p = F.when(q < 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)


def qq_normal(df: DataFrame, value_expr: Column) -> DataFrame:
    """Sorted values against normal quantiles of Filliben-style plotting positions, with the
    least-squares line of value on theoretical quantile repeated on every row."""
    base = df.select(value_expr.alias("y")).where(F.col("y").isNotNull())
    pos = ordered_positions(base, "y")
    n = float(base.count())
    mn = 0.5 ** (1.0 / n)
    i = F.col("i")
    m = (F.when(i == F.lit(n), F.lit(mn)).when(i == 1, F.lit(1.0 - mn))
         .otherwise((i - F.lit(0.3175)) / F.lit(n + 0.365)))
    pts = pos.select("i", normal_quantile(m).alias("theoretical"), "value")
    line = pts.agg(F.regr_slope("value", "theoretical").alias("s"),
                   F.regr_intercept("value", "theoretical").alias("b")).first()
    return pts.select("i", "theoretical", "value", F.lit(line["s"]).cast("double").alias("slope"),
                      F.lit(line["b"]).cast("double").alias("intercept"))
