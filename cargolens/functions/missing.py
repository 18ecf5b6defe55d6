"""Missing values: null everywhere, and NaN in double columns.

Spark treats NaN as an ordinary value (``NaN > 0`` is true and ``coalesce`` keeps it), while
the shipment data uses NaN to mean "missing".  These helpers make that explicit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


WHITE_SPACE = " \t\n\r\f\v"


def strip(c: Column) -> Column:
    """Text without white space at its ends; Spark's own trim takes spaces only."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN for a floating-point column."""
    c = F.col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The value, with NaN turned into null for floating-point columns."""
    c = F.col(name)
    if is_floating(df, name):
        return F.when(~F.isnan(c), c)
    return c


def known(df: DataFrame, name: str) -> Column:
    """True when the value is present (not null, not NaN).

    Written as plain conjuncts so that a filter ``known(...) & (col op literal)`` keeps the
    comparison on the bare column, which Spark pushes into the Parquet scan; wrapping the
    column in ``present`` would hide it from pushdown.
    """
    c = F.col(name)
    if is_floating(df, name):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]
