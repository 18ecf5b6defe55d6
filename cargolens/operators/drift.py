"""How the values of a later table differ from those of an earlier one, column by column.

Rows collapse to counts per distinct value first, so a value that fills a third of a table is one row.  The
distance of numbers needs running shares in value order: the counts are written in value ranges, each range sums
its own, and a small table of range totals shifts the sums.  No task holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from cargolens.functions.missing import present


def _value(df: DataFrame, name: str) -> Column:
    """The column's name and its value, as a number or as text; dates are days."""
    kind, value = df.schema[name].dataType, present(df, name)
    text = isinstance(kind, StringType)
    number = F.unix_date(value) if isinstance(kind, DateType) else value
    return F.struct(F.lit(name).alias("column_name"),
                    (F.lit(None) if text else number).cast("double").alias("number"),
                    (value if text else F.lit(None)).cast("string").alias("text"))


def column_drift(before: DataFrame, after: DataFrame, columns: list[str], folder: str) -> DataFrame:
    """One row per column, comparing the values of ``after`` with those of ``before``; NaN is missing.

    ``missing_before`` and ``missing_after`` are shares of rows, null for a table without rows.  ``distance`` lies
    between 0 and 1: for numbers and dates the largest gap between the two tables' shares of values up to any
    value, for text half the sum of the gaps between the shares of each value.  ``unseen_share`` is the share of
    later values that are new: text that ``before`` lacks, numbers and dates outside its range.  Both are null if
    either table has no value.  Writes the counts below ``folder``.
    """
    sides = [table.select(F.explode(F.array(*[_value(table, c) for c in columns])).alias("v"), F.lit(i).alias("side"))
             for i, table in enumerate((before, after))]
    counts = (sides[0].unionAll(sides[1]).groupBy("v.column_name", "v.number", "v.text")
              .agg(F.count_if(F.col("side") == 0).alias("b"), F.count_if(F.col("side") == 1).alias("a")))
    (counts.repartitionByRange("column_name", "number", "text").withColumn("part", F.spark_partition_id())
     .write.parquet(f"{folder}/counts"))
    counts = before.sparkSession.read.parquet(f"{folder}/counts")
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    seen = F.when(F.col("b") > 0, F.col("number"))
    totals = counts.groupBy("column_name").agg(
        F.sum("b").alias("rows_b"), F.sum("a").alias("rows_a"), F.sum(F.when(has_value, F.col("b"))).alias("n_b"),
        F.sum(F.when(has_value, F.col("a"))).alias("n_a"), F.min(seen).alias("low"), F.max(seen).alias("high"))

    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.where("number is not null").groupBy("column_name", "part").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    ranges = ranges.select("column_name", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in "ba"])
    upto = Window.partitionBy("column_name", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    numbers = (counts.where("number is not null").withColumns({f"{c}_upto": F.sum(c).over(upto) for c in "ba"})
               .join(F.broadcast(ranges), ["column_name", "part"])  # one row per range and column
               .select("column_name", "number", "text", "b", "a", *[(F.col(f"{c}_upto") + F.col(f"{c}_earlier")).alias(f"{c}_upto") for c in "ba"]))
    texts = counts.where("text is not null").select("column_name", "number", "text", "b", "a", F.lit(None).cast("long").alias("b_upto"),
                                                    F.lit(None).cast("long").alias("a_upto"))

    def gap(b: str, a: str) -> Column:
        return F.abs(F.try_divide(b, "n_b") - F.try_divide(a, "n_a"))

    new = F.when(F.col("text").isNotNull(), F.col("b") == 0).otherwise(~F.col("number").between(F.col("low"), F.col("high")))
    compared = (numbers.unionAll(texts).join(F.broadcast(totals), "column_name").groupBy("column_name")
                .agg(F.coalesce(F.max(gap("b_upto", "a_upto")), F.sum(F.when(F.col("text").isNotNull(), gap("b", "a"))) / 2).alias("distance"),
                     F.coalesce(F.sum(F.when(new, F.col("a"))), F.lit(0)).alias("new")))
    names = before.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    both = (F.col("n_b") > 0) & (F.col("n_a") > 0)
    return names.join(totals, "column_name", "left").join(compared, "column_name", "left").select(
        "column_name", *[(1 - F.try_divide(F.coalesce(f"n_{c}", F.lit(0)), f"rows_{c}")).alias(f"missing_{name}")
                         for c, name in (("b", "before"), ("a", "after"))],
        F.when(both, F.col("distance")).alias("distance"), F.when(both, F.col("new") / F.col("n_a")).alias("unseen_share"))
