"""Interpolated quantiles that stay exact without holding a column in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in one buffer,
and the final merge of a global aggregate runs in a single task.  ``exact_quantiles``
instead finds each needed order statistic by selection:

1. one aggregate per group gives ``n``, the range and an approximate sketch
   (``percentile_approx``) that brackets every target rank;
2. each following pass counts the rows below the bracket and histograms the rows inside it
   into equal-width bins, keeping each bin's count, min and max; a rank whose bin holds a
   single distinct value (or sits on a bin edge) is resolved, the others narrow their
   bracket to that bin and repeat.

Every pass is a map-side-combined aggregate whose output is bounded by targets x bins, so the
work is distributed however large or skewed the column is.  The interpolation rule is the
linear one: position ``(n - 1) * p`` between the two neighbouring order statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cargolens.functions.missing import present


def _ranks_for(n: int, p: float) -> tuple[int, int, float]:
    pos = (n - 1) * p
    k = int(math.floor(pos))
    frac = pos - k
    k = min(max(k, 0), n - 1)
    k2 = min(k + 1, n - 1)
    return k, k2, frac


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    bins: int = 1024,
    accuracy: int = 10_000,
) -> list[tuple[tuple, float, float | None, int]]:
    """Exact interpolated quantiles of ``value`` (NaN and null ignored), per group of ``by``.

    Returns ``[(group_key_tuple, p, quantile, n), ...]``.  Groups and targets reach the
    driver (they are model-sized); rows never do.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    spark = df.sparkSession
    base = df.select(*[F.col(b) for b in by], present(df, value).alias("_v")).where(
        F.col("_v").isNotNull())
    delta = 4.0 / accuracy
    sketch_probs = sorted({min(1.0, max(0.0, p + s * delta)) for p in probs for s in (-1, 1)})
    stats = base.groupBy(*by).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", sketch_probs, accuracy).alias("_sk"),
    ).collect()

    # One target per (group, rank); a quantile needs one or two ranks.
    targets: dict[int, dict] = {}
    wanted: list[tuple[tuple, float, int, int, float, int]] = []
    index: dict[tuple, int] = {}
    for row in stats:
        key = tuple(row[b] for b in by)
        n = row["_n"]
        sk = dict(zip(sketch_probs, row["_sk"]))
        for p in probs:
            k, k2, frac = _ranks_for(n, p)
            for r in {k, k2}:
                if (key, r) in index:
                    continue
                lo = sk[min(1.0, max(0.0, p - delta))] if p > 0 else row["_min"]
                hi = sk[min(1.0, max(0.0, p + delta))] if p < 1 else row["_max"]
                lo, hi = min(lo, hi), max(lo, hi)
                tid = len(index)
                index[(key, r)] = tid
                targets[tid] = {"key": key, "rank": r, "lo": lo, "hi": hi, "value": None}
            wanted.append((key, p, k, k2, frac, n))

    while open_ids := [t for t, d in targets.items() if d["value"] is None]:
        _refine(spark, base, by, targets, open_ids, bins)  # each pass narrows every open bracket

    out = []
    for key, p, k, k2, frac, n in wanted:
        v1 = targets[index[(key, k)]]["value"]
        v2 = targets[index[(key, k2)]]["value"]
        q = v1 if frac == 0 or k2 == k else v1 + (v2 - v1) * frac
        out.append((key, p, float(q), n))
    return out


def _refine(spark: SparkSession, base: DataFrame, by: list[str], targets: dict,
            open_ids: list[int], bins: int) -> None:
    fields = [StructField(b, base.schema[b].dataType, True) for b in by]
    fields += [StructField("_tid", LongType(), False), StructField("_lo", DoubleType(), False),
               StructField("_hi", DoubleType(), False)]
    rows = [tuple(targets[t]["key"]) + (t, float(targets[t]["lo"]), float(targets[t]["hi"]))
            for t in open_ids]
    tdf = spark.createDataFrame(rows, StructType(fields))
    per: dict[int, list] = {}
    for h in _bin_counts(base, tdf, by, bins).collect():
        per.setdefault(h["_tid"], []).append((h["_b"], h["_c"], h["_mn"], h["_mx"]))
    for t in open_ids:
        cells = sorted(per.get(t, []))
        r = targets[t]["rank"]
        start = 0
        for _b, c, mn, mx in cells:
            if start <= r < start + c:
                if mn == mx or r == start:
                    targets[t]["value"] = mn
                elif r == start + c - 1:
                    targets[t]["value"] = mx
                else:
                    targets[t]["lo"], targets[t]["hi"] = mn, mx
                break
            start += c


def _bin_counts(base: DataFrame, brackets: DataFrame, by: list[str], bins: int) -> DataFrame:
    """Rows per target and bin.  The brackets, a row per target, go to the values: a shuffle by group would
    bring all values of a group to one task."""
    small = F.broadcast(brackets)
    joined = base.join(small, on=by, how="inner") if by else base.crossJoin(small)
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    width = hi - lo
    inner = F.when(width > 0, F.floor((v - lo) / width * bins)).otherwise(F.lit(0))
    inner = F.least(F.greatest(inner, F.lit(0)), F.lit(bins - 1)).cast("long")
    b = F.when(v < lo, F.lit(-1)).when(v > hi, F.lit(bins)).otherwise(inner)
    return (joined.groupBy("_tid", b.alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"), F.min(v).alias("_mn"), F.max(v).alias("_mx")))


def quantile_frame(spark: SparkSession, results, by: Sequence[str], by_types=None) -> DataFrame:
    """Turn ``exact_quantiles`` output into a DataFrame ``(by..., p, value, n)``."""
    by = list(by)
    by_types = by_types or {b: StringType() for b in by}
    schema = StructType([StructField(b, by_types[b], True) for b in by] + [
        StructField("p", DoubleType(), False), StructField("value", DoubleType(), True),
        StructField("n", LongType(), False)])
    return spark.createDataFrame([tuple(k) + (p, q, n) for k, p, q, n in results], schema)


def scalar_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     method: str = "exact", accuracy: int = 10_000) -> dict[float, float | None]:
    """Quantiles of one column as ``{p: value}``; ``method='approx'`` uses a sketch only."""
    if method == "approx":
        row = df.select(F.percentile_approx(present(df, value), list(probs), accuracy)).first()
        vals = row[0] or [None] * len(probs)
        return dict(zip(probs, vals))
    res = exact_quantiles(df, value, probs, accuracy=accuracy)
    out = {p: None for p in probs}
    for _k, p, q, _n in res:
        out[p] = q
    return out
