"""Dates of tables that don't say how they write them.

A single text often fits several notations (1/2/20), a whole column hardly ever.  One aggregate counts how
many texts each notation can read, and the best one reads the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cargolens.functions.dates import NOTATIONS, parse_date


def read_dates(rows: DataFrame, columns: dict[str, str], by: str, strict: bool = False) -> DataFrame:
    """Adds ``notation`` and, for each text column, a date column of the name given for it.

    The notation is chosen for each value of ``by``, over all columns together; among equals the first of
    ``NOTATIONS`` wins.  Text that is no date in it becomes null.  With ``strict`` such a text is an error that
    names it; mark missing values as null before.
    """
    fits = [sum(F.count(parse_date(c, fmt)) for c in columns) for fmt in NOTATIONS.values()]
    order = F.array(*[F.struct(n.alias("n"), F.lit(-i).alias("rank"), F.lit(name).alias("notation"))
                      for i, (name, n) in enumerate(zip(NOTATIONS, fits))])
    chosen = rows.groupBy(F.col(by).alias("_of")).agg(F.array_max(order)["notation"].alias("notation"))
    out = rows.join(chosen, F.col(by).eqNullSafe(F.col("_of"))).drop("_of")

    def date(text: str):
        branches = F.lit(None).cast("date")
        for name, fmt in NOTATIONS.items():
            branches = F.when(F.col("notation") == name, parse_date(text, fmt)).otherwise(branches)
        if strict:
            return F.when(branches.isNull() & F.col(text).isNotNull(),
                          F.raise_error(F.concat(F.lit(f"not a date in {text}: "), F.col(text)))).otherwise(branches)
        return branches

    return out.withColumns({name: date(text) for text, name in columns.items()})
