"""Fitted encodings and scalings: lookups joined by key, literals projected per row."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.missing import present


def group_mean_encode(train: DataFrame, df: DataFrame, by: str, col: str,
                      out: str) -> DataFrame:
    """Attach the training mean of ``col`` per ``by`` group; unseen, null or empty groups get
    the overall training mean.  The group table is joined, never collected."""
    v = present(train, col)
    overall = train.select(F.avg(v)).first()[0]
    means = train.where(F.col(by).isNotNull()).groupBy(by).agg(F.avg(v).alias("_m"))
    return (df.join(means, on=by, how="left")
            .withColumn(out, F.coalesce(F.col("_m"), F.lit(overall)).cast("double"))
            .drop("_m"))


def frequency_encode(train: DataFrame, df: DataFrame, by: str, out: str,
                     unseen: int = 1) -> DataFrame:
    """Attach the training row count of the key; unseen or null keys get ``unseen``."""
    counts = train.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    return (df.join(counts, on=by, how="left")
            .withColumn(out, F.coalesce(F.col("_n"), F.lit(unseen)).cast("long")).drop("_n"))


def fit_levels(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null levels.  Each becomes a column, so they are the model's own size."""
    rows = (df.select(F.col(col).cast("string").alias("v")).where(F.col("v").isNotNull())
            .distinct().collect())
    return sorted(r["v"] for r in rows)


def one_hot(df: DataFrame, col: str, levels: list[str], drop_first: bool = False,
            null_level: bool = False, prefix: str | None = None) -> list:
    """Indicator columns ``<col>_<level>`` (1 on exact equality, else 0)."""
    prefix = prefix or col
    src = F.col(col).cast("string")
    use = levels[1:] if drop_first else levels
    cols = [F.coalesce((src == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{prefix}_{lv}")
            for lv in use]
    if null_level:
        cols.append(F.col(col).isNull().cast("int").alias(f"{prefix}_nan"))
    return cols


def fit_standard(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std per column (std 0 becomes 1, so constants only centre)."""
    row = train.agg(*[F.avg(present(train, c)).alias(f"{c}__m") for c in cols],
                    *[F.stddev_pop(present(train, c)).alias(f"{c}__s") for c in cols]).first()
    out = {}
    for c in cols:
        s = row[f"{c}__s"]
        out[c] = (row[f"{c}__m"], s if s not in (None, 0.0) else 1.0)
    return out


def standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (present(df, c) - F.lit(m)) / F.lit(s)
                           for c, (m, s) in stats.items()})


def fit_minmax(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = train.agg(*[F.min(present(train, c)).alias(f"{c}__lo") for c in cols],
                    *[F.max(present(train, c)).alias(f"{c}__hi") for c in cols]).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def minmax_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Map the training range to [0, 1] without clipping; a constant column gives 0."""
    out = {}
    for c, (lo, hi) in stats.items():
        x = present(df, c)
        if lo is None or hi is None or hi == lo:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def monomials(names: list[str], degree: int) -> list[tuple[str, ...]]:
    """All monomials of degree 1..degree, each a tuple of factor names, in graded order."""
    out = []
    for d in range(1, degree + 1):
        out += list(itertools.combinations_with_replacement(names, d))
    return out


def monomial_name(term: tuple[str, ...], short: dict[str, str] | None = None) -> str:
    short = short or {}
    parts = []
    for name, group in itertools.groupby(term):
        power = len(list(group))
        label = short.get(name, name)
        parts.append(label if power == 1 else f"{label}_{power}")
    return "_".join(parts)


def polynomial_columns(names: list[str], degree: int, short: dict[str, str] | None = None):
    """Named product columns for every monomial up to ``degree`` (no constant term)."""
    cols = []
    for term in monomials(names, degree):
        expr = F.col(term[0])
        for f in term[1:]:
            expr = expr * F.col(f)
        cols.append(expr.cast("double").alias(monomial_name(term, short)))
    return cols
