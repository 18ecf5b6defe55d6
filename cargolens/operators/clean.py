"""Row filters, value repairs, set operations and schema operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, NumericType, StringType,
                               StructField, StructType)

from cargolens.functions.dates import parse_date, repaired_pair
from cargolens.functions.missing import is_missing, known, present, strip
from cargolens.operators.quantiles import scalar_quantiles


PARTS = 16  # tasks that remove copies, for each part of a table


def union_tagged(train: DataFrame, other: DataFrame, flag: str = "is_train") -> DataFrame:
    """Stack two tables by column name; ``flag`` is 1 for ``train`` rows and 0 for the others."""
    a = train.select(F.lit(1).alias(flag), *train.columns)
    b = other.select(F.lit(0).alias(flag), *other.columns)
    return a.unionByName(b, allowMissingColumns=True)


def split_tagged(tagged: DataFrame, flag: str = "is_train") -> tuple[DataFrame, DataFrame]:
    return (tagged.where(F.col(flag) == 1).drop(flag), tagged.where(F.col(flag) == 0).drop(flag))


def filter_by_sign(df: DataFrame, col: str, strict: bool = True) -> DataFrame:
    """Keep ``col > 0`` (or ``>= 0``); null and NaN fall out."""
    c = F.col(col)
    return df.where(known(df, col) & (c > 0 if strict else c >= 0))


def abs_repair(df: DataFrame, col: str) -> DataFrame:
    """Treat negative values as sign errors; null and NaN stay as they are."""
    return df.withColumn(col, F.abs(F.col(col)))


def negative_to_mean(df: DataFrame, col: str) -> DataFrame:
    """Negative or missing values become the mean of the non-negative ones."""
    v = present(df, col)
    mean = df.select(F.avg(F.when(v >= 0, v))).first()[0]
    return df.withColumn(col, F.when(is_missing(df, col) | (F.col(col) < 0), F.lit(mean))
                         .otherwise(F.col(col)))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any floating-point column."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def percentile_bounds(df: DataFrame, col: str, lo: float, hi: float,
                      method: str = "exact") -> tuple[float, float]:
    q = scalar_quantiles(df, col, [lo / 100.0, hi / 100.0], method=method)
    return q[lo / 100.0], q[hi / 100.0]


def trim_percentile(df: DataFrame, col: str, lo: float = 2.5, hi: float = 97.5,
                    method: str = "exact") -> tuple[DataFrame, float, float]:
    """Keep rows with ``q_lo <= x <= q_hi``; missing values are dropped."""
    qlo, qhi = percentile_bounds(df, col, lo, hi, method)
    c = F.col(col)
    return df.where(known(df, col) & c.between(F.lit(qlo), F.lit(qhi))), qlo, qhi


def trim_percentile_strict(df: DataFrame, col: str, lo: float = 2.5, hi: float = 97.5,
                           method: str = "exact") -> tuple[DataFrame, DataFrame]:
    """Drop rows at or beyond either bound; returns the kept rows and a one-row tail count."""
    qlo, qhi = percentile_bounds(df, col, lo, hi, method)
    v = present(df, col)
    c = F.col(col)
    kept = df.where(known(df, col) & (c > F.lit(qlo)) & (c < F.lit(qhi)))
    summary = df.agg(
        F.lit(qlo).cast("double").alias("lo"), F.lit(qhi).cast("double").alias("hi"),
        F.count_if(v <= F.lit(qlo)).alias("below"), F.count_if(v >= F.lit(qhi)).alias("above"),
        F.count_if((v > F.lit(qlo)) & (v < F.lit(qhi))).alias("kept"),
        F.count_if(v.isNull()).alias("missing"))
    return kept, summary


def iqr_fences(df: DataFrame, col: str, k: float, method: str = "exact"):
    q = scalar_quantiles(df, col, [0.25, 0.75], method=method)
    q1, q3 = q[0.25], q[0.75]
    iqr = q3 - q1
    return q1, q3, q1 - k * iqr, q3 + k * iqr


def trim_iqr(df: DataFrame, col: str, k: float = 3.0, method: str = "exact") -> DataFrame:
    """Keep ``Q1 - k*IQR <= x <= Q3 + k*IQR``."""
    _q1, _q3, lo, hi = iqr_fences(df, col, k, method)
    return df.where(known(df, col) & F.col(col).between(F.lit(lo), F.lit(hi)))


def deduplicate(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls and NaN equals NaN (Spark's grouping rules).

    A task keeps the distinct rows that it has seen.  Rows are dealt out to many more tasks than the table has
    parts, so that this stays small however long the table is.
    """
    return df.repartition(PARTS * df.rdd.getNumPartitions(), *[F.col(f"`{c}`") for c in df.columns]).dropDuplicates()


def repair_date_order(df: DataFrame, start: str, end: str, fmt: str = "M/d/yy",
                      out_start: str = "order_date", out_end: str = "delivery_date") -> DataFrame:
    """Parse both dates, swap pairs with end before start, flag the swaps."""
    s, e, swapped = repaired_pair(parse_date(start, fmt), parse_date(end, fmt))
    return df.withColumns({out_start: s, out_end: e, "swapped": swapped})


def replace_zero(df: DataFrame, cols: list[str], value: float = 1.0) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) == 0, F.lit(value)).otherwise(F.col(c))
                           for c in cols})


def replace_infinite(df: DataFrame, value: float = 0.0) -> DataFrame:
    inf = F.lit(float("inf"))
    return df.withColumns({
        f.name: F.when(F.abs(F.col(f.name)) == inf, F.lit(value)).otherwise(F.col(f.name))
        for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))})


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop columns, ignoring names that are absent."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_by_type(df: DataFrame, kind: str, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of numeric or categorical (string) columns, minus ``exclude``."""
    want = NumericType if kind == "numeric" else StringType
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, want) and f.name not in exclude]


def features_and_label(df: DataFrame, label: str, id_col: str) -> DataFrame:
    """One projection ordered id, features, label (the label may be absent)."""
    feats = [c for c in df.columns if c not in (label, id_col)]
    tail = [label] if label in df.columns else []
    return df.select(id_col, *feats, *tail)


def align_columns(df: DataFrame, like: StructType, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Give ``df`` exactly the fields of ``like`` in order; missing numeric ones are 0, text '0'."""
    out = []
    for f in like.fields:
        if f.name in exclude:
            continue
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            out.append(F.lit("0").alias(f.name))
        else:
            out.append(F.lit(0).cast(f.dataType).alias(f.name))
    return df.select(*out)


def schema_diff(a: DataFrame, b: DataFrame) -> list[tuple[str, str, bool]]:
    """(column, side, same_type) for every column name in either schema."""
    ta = {f.name: f.dataType for f in a.schema.fields}
    tb = {f.name: f.dataType for f in b.schema.fields}
    out = []
    for name in list(ta) + [n for n in tb if n not in ta]:
        if name in ta and name in tb:
            out.append((name, "both", ta[name] == tb[name]))
        elif name in ta:
            out.append((name, "train_only", False))
        else:
            out.append((name, "score_only", False))
    return out


# A plain decimal number: sign, digits, optional point and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c) -> "F.Column":
    """Trimmed text to double when it is a plain decimal number, else null."""
    t = strip(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def infer_numeric_types(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: parsing and non-null counts and the inferred type, in one aggregate.

    A parsed value is whole when it equals its floor as a bigint, so infinities and values
    beyond the bigint range count as fractional and make the column a double.
    """
    aggs = []
    for c in cols:
        v = parse_decimal(c)
        aggs += [F.count(v).alias(f"{c}__p"), F.count(F.col(c)).alias(f"{c}__t"),
                 F.coalesce(F.bool_and(F.when(v.isNotNull(), v == F.floor(v))), F.lit(True))
                 .alias(f"{c}__w")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__p").alias("parsed"),
                 F.col(f"{c}__t").alias("total"), F.col(f"{c}__w").alias("whole"))
        for c in cols])).alias("s")
    return wide.select(stack).select(
        "s.column_name", "s.parsed", "s.total",
        F.when(F.col("s.parsed") == 0, F.lit("string"))
        .when(F.col("s.whole"), F.lit("bigint")).otherwise(F.lit("double"))
        .alias("inferred_type"))


def schema_to_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


SCHEMA_DIFF_SCHEMA = StructType([StructField("column_name", StringType(), False),
                                 StructField("side", StringType(), False),
                                 StructField("same_type", BooleanType(), False)])
