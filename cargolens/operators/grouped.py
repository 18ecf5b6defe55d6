"""Exact medians of many groups of any size, without a task that holds a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def grouped_medians(rows: DataFrame, by: list[str], value: str, path: str) -> DataFrame:
    """``by``, ``median`` (interpolated) and ``n`` for every group that has a non-null ``value``.

    Rows are dealt out in ranges of group and value, so a large group spans several ranges and many small ones
    share one.  A row's place in its group is its place in the range plus the group's rows in earlier ranges.
    The ranges are written to ``path`` once, since a second sort could cut them elsewhere.
    """
    keys = [F.col(c) for c in by]
    dealt = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    (dealt.repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id()).write.parquet(path))
    stored = rows.sparkSession.read.parquet(path)
    counts = stored.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*by)
    before = F.sum("_rows").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*by, "_range", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(group).alias("n"))
    middle = [F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1]
    # only ranges that hold a middle row are sorted
    holding = counts.withColumn("_next", F.coalesce(F.lead("_before").over(group.orderBy("_range")), F.col("n"))).where(
        (F.col("_before") < middle[1]) & (F.col("_next") >= middle[0]))
    holding = holding.select(*[F.col(c).alias(f"_of_{i}") for i, c in enumerate(by)], F.col("_range").alias("_at"), "_before", "n")
    match = [F.col("_range") == F.col("_at"), *[F.col(c).eqNullSafe(F.col(f"_of_{i}")) for i, c in enumerate(by)]]
    found = stored.join(holding, match)
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*by, "_range").orderBy("_v"))
    return (found.withColumn("_place", place).where(F.col("_place").isin(*middle))
            .groupBy(*by).agg(F.avg("_v").alias("median"), F.first("n").alias("n")))
