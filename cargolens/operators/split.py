"""Seeded, partitioning-independent train/validation splits and k-fold assignment.

A row's side depends only on a hash of its key, so every repeat of an id lands on the same
side and the result never depends on how the data is partitioned.  The hash is the first 8
hex digits of ``md5('<seed>:' + key)``, uniform on ``[0, 16^8)``.

Folds need the rank of each distinct key in hash order.  Because the hash is uniform, fixed
equal-width hash ranges hold near-equal numbers of keys: each range is ranked by its own
window task and shifted by the key counts of the ranges before it (a table of one row per
range), so no task ever sees more than its share of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.scalars import hash_fraction_key

HASH_SPACE = 16 ** 8


def with_hash(df: DataFrame, key: str, seed: int = 42, out: str = "_h") -> DataFrame:
    return df.withColumn(out, hash_fraction_key(F.col(key).cast("string"), seed))


def holdout_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42,
                  out: str = "split") -> DataFrame:
    """Adds ``split`` = 'validation' when hash < fraction * 16^8, else 'train'."""
    h = hash_fraction_key(F.col(key).cast("string"), seed)
    return df.withColumn(out, F.when(h < F.lit(fraction * HASH_SPACE), F.lit("validation"))
                         .otherwise(F.lit("train")))


def is_validation(key_col: str, fraction: float = 0.2, seed: int = 42):
    return hash_fraction_key(F.col(key_col).cast("string"), seed) < F.lit(fraction * HASH_SPACE)


def key_ranks(df: DataFrame, key: str, seed: int = 42, ranges: int | None = None) -> DataFrame:
    """``(key, rank)``: 0-based position of each distinct key ordered by (hash, key)."""
    keys = with_hash(df.select(key).where(F.col(key).isNotNull()).distinct(), key, seed)
    if ranges is None:
        ranges = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    width = HASH_SPACE // ranges + 1
    keys = keys.withColumn("_r", (F.col("_h") / F.lit(width)).cast("long"))
    counts = keys.groupBy("_r").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(
            Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = Window.partitionBy("_r").orderBy("_h", key)
    ranked = keys.withColumn("_local", F.row_number().over(local) - 1)
    return (ranked.join(F.broadcast(offsets.select("_r", "_off")), on="_r")
            .select(key, (F.col("_off") + F.col("_local")).alias("rank")))


def kfold_assign(df: DataFrame, key: str, k: int = 10, seed: int = 42,
                 out: str = "fold") -> DataFrame:
    """Adds ``fold`` = rank mod k; repeats of a key share its fold."""
    ranks = key_ranks(df, key, seed).select(key, (F.col("rank") % k).cast("int").alias(out))
    return df.join(ranks, on=key, how="left")
