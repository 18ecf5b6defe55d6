"""Profiling reports as DataFrames: one aggregate per report wherever the statistic allows.

Charts in exploratory work are re-aimed as the tables behind them (histogram counts, density
curves, box statistics, 2-D bin counts).  Quantiles go through ``exact_quantiles`` on a long
``(column_name, value)`` form, so all columns share the same passes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.missing import is_missing, present
from cargolens.operators.impute import stack_values
from cargolens.operators.quantiles import exact_quantiles
from cargolens.operators.task_state import fold_rows


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value)`` with NaN as null."""
    return stack_values(df, cols, key="column_name", value="value")


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict:
    """``{(column, p): quantile}`` for several columns in shared passes."""
    out = {}
    for key, p, q, _n in exact_quantiles(long_values(df, cols), "value", probs,
                                         by=["column_name"]):
        out[(key[0], p)] = q
    return out


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max of non-missing values."""
    spark = df.sparkSession
    q = column_quantiles(df, cols, [0.25, 0.5, 0.75])
    stats = df.agg(*[e for c in cols for e in (
        F.count(present(df, c)).alias(f"{c}__n"), F.avg(present(df, c)).alias(f"{c}__m"),
        F.stddev_samp(present(df, c)).alias(f"{c}__s"), F.min(present(df, c)).alias(f"{c}__lo"),
        F.max(present(df, c)).alias(f"{c}__hi"))]).first()
    rows = [(c, stats[f"{c}__n"], stats[f"{c}__m"], stats[f"{c}__s"], stats[f"{c}__lo"],
             q.get((c, 0.25)), q.get((c, 0.5)), q.get((c, 0.75)), stats[f"{c}__hi"])
            for c in cols]
    return spark.createDataFrame(rows, "column_name string, count bigint, mean double, "
                                       "std double, min double, p25 double, p50 double, "
                                       "p75 double, max double")


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, distinct, most frequent value (ties to the smallest) and its frequency."""
    counts = (stack_values(df, cols, cast="string", key="column_name", value="value")
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("distinct"),
        F.min_by("value", F.struct((-F.col("n")).alias("a"), F.col("value").alias("b")))
        .alias("top"), F.max("n").cast("long").alias("freq"))


def null_counts(df: DataFrame) -> dict[str, int]:
    row = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns]).first()
    return {c: row[c] for c in df.columns}


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column (last bin closed), empty bins kept.

    A constant column's range is widened by 0.5 each way.  Edges are ``min + k * width`` and a
    value goes to the bin whose edges bracket it, as in NumPy's histogram.
    """
    spark = df.sparkSession
    rng = df.agg(*[e for c in cols for e in (
        F.min(present(df, c)).alias(f"{c}__lo"), F.max(present(df, c)).alias(f"{c}__hi"),
        F.count(present(df, c)).alias(f"{c}__n"))]).first()
    spans = {}
    for c in cols:
        lo, hi = rng[f"{c}__lo"], rng[f"{c}__hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        spans[c] = (lo, hi, rng[f"{c}__n"])
    long = long_values(df, list(spans)).where(F.col("value").isNotNull())
    lo_e = F.lit(None).cast("double")
    width_e = F.lit(None).cast("double")
    for c, (lo, hi, _n) in spans.items():
        lo_e = F.when(F.col("column_name") == c, F.lit(lo)).otherwise(lo_e)
        width_e = F.when(F.col("column_name") == c, F.lit((hi - lo) / bins)).otherwise(width_e)
    binned = long.withColumn("bin", bin_index(F.col("value"), lo_e, width_e, bins))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = []
    for c, (lo, hi, n) in spans.items():
        w = (hi - lo) / bins
        for b in range(1, bins + 1):
            grid.append((c, b, lo + (b - 1) * w, hi if b == bins else lo + b * w, n, w))
    gdf = spark.createDataFrame(grid, "column_name string, bin int, lower double, "
                                      "upper double, _n long, _w double")
    out = F.broadcast(gdf).join(counts, on=["column_name", "bin"], how="left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select("column_name", "bin", "lower", "upper", cnt.alias("count"),
                      (cnt / (F.col("_n") * F.col("_w"))).alias("density"))


def bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based equal-width bin of x; values on an inner edge go up, the maximum stays in the
    last bin."""
    raw = F.floor((x - lo) / width).cast("int")
    edge = lo + raw * width
    nxt = lo + (raw + 1) * width
    fixed = (F.when(x < edge, raw - 1).when((x >= nxt) & (raw < bins - 1), raw + 1)
             .otherwise(raw))
    return (F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1).cast("int")


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r and pairwise-complete row count for every ordered pair (diagonal included).

    Rows where either side is missing don't count for a pair.  A side that is constant over a pair's rows gives
    null.  Each task adds up products of whole batches, so the work per row is a few matrix products.
    """
    spark, p = df.sparkSession, len(cols)
    means = df.agg(*[F.avg(present(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    center = np.array([[m or 0.0] for m in means])
    values = df.select(*[present(df, c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])

    def fold(state, batch):
        """Rows, sums, squares, products, least and largest values of column i over the rows that have column j."""
        x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
        there = ~np.isnan(x)
        x, known = np.where(there, x - center, 0.0), there.astype(float)
        low, high = np.where(there, x, np.inf), np.where(there, x, -np.inf)
        new = np.stack([known @ known.T, x @ known.T, (x * x) @ known.T, x @ x.T,
                        *[np.stack([pick(side[:, own], axis=1, initial=start) for own in there], axis=1)
                          for pick, side, start in ((np.min, low, np.inf), (np.max, high, -np.inf))]])
        return new if state is None else merge([state, new])

    def merge(states):
        both = np.stack([s.reshape(6, p, p) for s in states])
        return np.concatenate([both[:, :4].sum(0), both[:, 4:5].min(0), both[:, 5:].max(0)])

    found = fold_rows(values, fold, merge)
    n, sums, squares, products, low, high = np.zeros((6, p, p)) if found is None else found.reshape(6, p, p)
    rows = []
    for i in range(p):
        for j in range(i, p):
            count, r = n[i, j], None
            if count >= 2 and low[i, j] < high[i, j] and low[j, i] < high[j, i]:
                sxx, syy = (squares[a, b] - sums[a, b] ** 2 / count for a, b in ((i, j), (j, i)))
                if sxx > 0 and syy > 0:
                    sxy = products[i, j] - sums[i, j] * sums[j, i] / count
                    r = 1.0 if i == j else float(max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy))))
            rows.append((cols[i], cols[j], r, int(count)))
            if i != j:
                rows.append((cols[j], cols[i], r, int(count)))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double, n bigint")


def moments_row(df: DataFrame, col: str) -> dict:
    v = present(df, col)
    return df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                  F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
                  F.skewness(v).alias("g1"), F.kurtosis(v).alias("g2")).first().asDict()


def corrected_shape(n: int, g1: float | None, g2: float | None) -> tuple:
    """Bias-corrected skewness G1 and excess kurtosis G2 from population g1, g2."""
    skew = g1 * math.sqrt(n * (n - 1)) / (n - 2) if g1 is not None and n > 2 else None
    kurt = (((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
            if g2 is not None and n > 3 else None)
    return skew, kurt


def kde_curve(df: DataFrame, x: Column, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``s * n^(-1/5)`` on an even grid.

    Each partition adds up its rows' kernels with NumPy and emits ``points`` sums, so the shuffle
    does not grow with the rows.
    """
    spark = df.sparkSession
    base = df.select(x.alias("x")).where(F.col("x").isNotNull())
    st = base.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
                  F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if not n:
        return spark.createDataFrame([], "idx int, t double, density double")
    h = (s or 0.0) * n ** (-0.2)
    if h == 0:  # all values are equal: a density has no finite height
        return spark.createDataFrame([], "idx int, t double, density double")
    grid = np.linspace(lo, hi, points)

    def run(batches):
        total = np.zeros(points)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                x = batch.column(0)[at:at + 1000].to_numpy()
                total += np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(points)), pa.array(grid), pa.array(total)],
                                         ["idx", "t", "kernels"])

    sums = base.mapInArrow(run, "idx long, t double, kernels double").groupBy("idx", "t").agg(
        F.sum("kernels").alias("kernels"))
    return sums.select(F.col("idx").cast("int"), "t",
                       (F.col("kernels") / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: interpolated quartiles, Tukey whiskers (last value inside 1.5 IQR) and the
    number of values beyond the fences.  Quartiles are a small table joined back."""
    spark = df.sparkSession
    base = df.select(F.col(by), present(df, value).alias("v")).where(
        F.col(by).isNotNull() & F.col("v").isNotNull())
    res = exact_quantiles(base, "v", [0.25, 0.5, 0.75], by=[by])
    qs: dict = {}
    for key, p, q, _n in res:
        qs.setdefault(key[0], {})[p] = q
    rows = [(k, d[0.25], d[0.5], d[0.75]) for k, d in qs.items()]
    qdf = spark.createDataFrame(rows, f"{by} {df.schema[by].dataType.simpleString()}, "
                                      "q1 double, median double, q3 double")
    j = base.join(F.broadcast(qdf), on=by)
    lo = F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    return j.groupBy(by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).cast("long").alias("outliers"))


def grid_counts(df: DataFrame, x_cols: list[str], y: Column, bins: int = 20) -> DataFrame:
    """2-D equal-width bin counts of each column against ``y`` (non-empty cells only).

    Ranges are per column over the rows where that column is present; one aggregate gives all
    ranges, one grouped count gives all cells.
    """
    spark = df.sparkSession
    base = df.select(*[present(df, c).alias(c) for c in x_cols], y.alias("_y")).where(
        F.col("_y").isNotNull())
    rng = base.agg(*[e for c in x_cols for e in (
        F.min(c).alias(f"{c}__xl"), F.max(c).alias(f"{c}__xh"),
        F.min(F.when(F.col(c).isNotNull(), F.col("_y"))).alias(f"{c}__yl"),
        F.max(F.when(F.col(c).isNotNull(), F.col("_y"))).alias(f"{c}__yh"))]).first()
    long = base.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in x_cols
    ])).alias("s"), "_y").select("s.column_name", "s.x", "_y").where(F.col("x").isNotNull())
    xl = xw = yl = yw = F.lit(None).cast("double")
    for c in x_cols:
        a, b = rng[f"{c}__xl"], rng[f"{c}__xh"]
        c0, c1 = rng[f"{c}__yl"], rng[f"{c}__yh"]
        if a is None:
            continue
        if a == b:
            a, b = a - 0.5, b + 0.5
        if c0 == c1:
            c0, c1 = c0 - 0.5, c1 + 0.5
        is_c = F.col("column_name") == c
        xl = F.when(is_c, F.lit(a)).otherwise(xl)
        xw = F.when(is_c, F.lit((b - a) / bins)).otherwise(xw)
        yl = F.when(is_c, F.lit(c0)).otherwise(yl)
        yw = F.when(is_c, F.lit((c1 - c0) / bins)).otherwise(yw)
    cells = long.select("column_name", bin_index(F.col("x"), xl, xw, bins).alias("x_bin"),
                        bin_index(F.col("_y"), yl, yw, bins).alias("y_bin"))
    del spark
    return cells.groupBy("column_name", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).cast("long").alias("count"))


def value_counts(df: DataFrame, cols: list[str], max_distinct: int = 20) -> DataFrame:
    """Frequencies of every value of columns with at most ``max_distinct`` distinct values."""
    counts = (stack_values(df, cols, cast="string", key="column_name", value="value")
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    small = (counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_d"))
             .where(F.col("_d") <= max_distinct).select("column_name"))
    return counts.join(small, on="column_name", how="left_semi")


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)
