"""Imputation: learn fill values on training rows, apply them to any table.

Fill values are model-sized (one number or text per column) and reach the driver; grouped
fill values stay a DataFrame and are joined, so their size never matters to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.missing import is_missing, present
from cargolens.operators.quantiles import exact_quantiles

MISSING_TEXT = "Missing"


def stack_values(df: DataFrame, cols: list[str], cast: str = "double",
                 key: str = "k", value: str = "v") -> DataFrame:
    """Long form ``(key, value)`` of several columns, NaN turned into null, in one scan."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(key), present(df, c).cast(cast).alias(value)) for c in cols
    ])).alias("_kv")).select(f"_kv.{key}", f"_kv.{value}")


def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact interpolated medians of non-missing values, all columns in the same passes."""
    out = {c: None for c in cols}
    for key, _p, q, _n in exact_quantiles(stack_values(df, cols), "v", [0.5], by=["k"]):
        out[key[0]] = q
    return out


def fit_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(present(df, c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fit_modes(df: DataFrame, cols: list[str], missing: str = MISSING_TEXT) -> dict[str, str]:
    """Most frequent non-null text per column, ties to the smallest; ``missing`` if none.

    Counted as ``groupBy(column, value)`` with map-side combining, so a column of any
    cardinality is fine; only one row per column reaches the driver.
    """
    counts = (stack_values(df, cols, cast="string").where(F.col("v").isNotNull())
              .groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("k").agg(
        F.min_by("v", F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("mode"))
    found = {r["k"]: r["mode"] for r in best.collect()}
    return {c: found.get(c, missing) for c in cols}


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replace null (and NaN in floating columns) by the given value per column."""
    return df.withColumns({
        c: F.when(is_missing(df, c), F.lit(v)).otherwise(F.col(c))
        for c, v in values.items() if c in df.columns and v is not None})


def impute_group_mean(tagged: DataFrame, col: str, by: str) -> DataFrame:
    """Missing ``col`` becomes the mean of its ``by`` group, or the overall mean.

    Means are taken over all rows of ``tagged`` (typically both tables stacked), before any
    fill; the group table is joined back (AQE broadcasts it when it turns out small).
    """
    v = present(tagged, col)
    overall = tagged.select(F.avg(v)).first()[0]
    means = (tagged.where(F.col(by).isNotNull()).groupBy(by)
             .agg(F.avg(v).alias("_group_mean")))
    joined = tagged.join(means, on=by, how="left")
    filled = F.when(is_missing(tagged, col),
                    F.coalesce(F.col("_group_mean"), F.lit(overall))).otherwise(F.col(col))
    return joined.withColumn(col, filled).drop("_group_mean")


def imputation_counts(df: DataFrame, fills: dict, source: str) -> list[tuple]:
    """(source, column, fill text, missing before, missing after) with one aggregate."""
    filled = fill_missing(df, fills)
    before = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in fills]).first()
    after_exprs = [F.count_if(is_missing(filled, c)).alias(c) for c in fills]
    after = filled.agg(*after_exprs).first()
    return [(source, c, fill_text(v), before[c], after[c]) for c, v in fills.items()]


def fill_text(v) -> str | None:
    """Fill value as text; doubles in shortest round-trip form."""
    if v is None:
        return None
    if isinstance(v, float):
        return repr(v)
    return str(v)
