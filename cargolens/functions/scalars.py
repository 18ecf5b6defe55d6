"""Row-level value repairs and encodings as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YES_NO = {"Yes": 1, "No": 0}
HOSPITAL_CLASS = {"Wealthy": 1, "Working Class": 0}


def binary_encode(c: Column, mapping: dict[str, int] | None = None) -> Column:
    """Map exact text to integers; any other value, null included, becomes null."""
    mapping = mapping or YES_NO
    out = None
    for text, code in mapping.items():
        out = (F.when(c == F.lit(text), F.lit(code)) if out is None
               else out.when(c == F.lit(text), F.lit(code)))
    return out.cast("int")


def flag_score(cols: list[str], value: str = "Yes") -> Column:
    """Number of columns equal to exactly ``value``; null counts as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).eqNullSafe(F.lit(value)).cast("int")
    return total.cast("int")


def safe_log1p(x: Column) -> Column:
    """ln(1 + x), null when x is null, NaN or x <= -1."""
    return F.when(x.isNotNull() & ~F.isnan(x) & (x > -1), F.log1p(x))


def double_log1p(x: Column) -> Column:
    """ln(1 + ln(1 + x)), null when either logarithm is undefined."""
    return safe_log1p(safe_log1p(x))


def inverse_log1p(x: Column, floor: float | None = 0.0) -> Column:
    """exp(x) - 1, optionally floored."""
    y = F.expm1(x)
    if floor is None:
        return y
    return F.when(y < F.lit(floor), F.lit(floor)).otherwise(y)


def zero_to(x: Column, value: float = 1.0) -> Column:
    """Replace exact zeros, e.g. ahead of a division."""
    return F.when(x == 0, F.lit(value)).otherwise(x)


def finite_or(x: Column, value: float = 0.0) -> Column:
    """Replace positive and negative infinity."""
    return F.when(F.abs(x) == F.lit(float("inf")), F.lit(value)).otherwise(x)


def ratio(num: Column, den: Column, infinite_as: float = 0.0) -> Column:
    """num / den without ANSI errors: a non-zero over zero gives ``infinite_as``; 0/0 is null."""
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
            .when((den == 0) & (num != 0), F.lit(infinite_as))
            .otherwise(F.try_divide(num, den)))


def hash_fraction_key(key: Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:' + key) as a non-negative integer in [0, 16^8)."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10).cast("long")
