"""Current version per key: an idempotent, order-independent keyed merge.

A keyed table keeps, for every shipment id, the row with the latest ``received_at`` (ties to
the larger ``record_id``), how many feed rows the id has had and when the first arrived.  The
merge rule is associative and commutative, so merging a feed in any split into batches, in any
order, yields the same table.  Rerunning a batch is harmless: the table keeps a log of the
``record_id`` values it has absorbed and a batch contributes only rows not in that log.

On disk the table is a folder of immutable Parquet snapshots and record logs plus small numbered
pointers.  A merge writes its files first and then a pointer with the next number; readers follow the
highest.  No pointer is ever deleted or replaced, so a stop at any moment leaves a whole version.  Of two
merges that run at once, the first to write the next pointer wins; the other starts again from its version.

Work per merge:

- the batch is deduplicated and anti-joined to the record log on ``record_id`` (both sides
  hash-partitioned on ``record_id``, so the join reuses the deduplication's exchange);
- the new rows are reduced per id with ``max_by`` / ``count`` / ``min`` (map-side partial
  aggregation: a hot id is one row per map task before the shuffle);
- that delta is unioned with the current snapshot and reduced per id again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens import storage

ORDER = ["received_at", "record_id"]
POINTER = "_latest"


def _winner(row_cols: list[str]) -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in row_cols]),
                    F.struct(*[F.col(c) for c in ORDER]))


def reduce_latest(rows: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the winning row's columns, ``versions`` and ``first_received_at``.

    ``rows`` are feed rows (each counts once) with ``record_id``, ``received_at`` and values.
    """
    row_cols = ORDER + value_cols
    agg = rows.groupBy(key).agg(_winner(row_cols).alias("_w"),
                                F.count(F.lit(1)).alias("versions"),
                                F.min("received_at").alias("first_received_at"))
    return agg.select(key, *[F.col(f"_w.{c}").alias(c) for c in row_cols], "versions",
                      "first_received_at")


def combine(states: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Merge partial states (output of ``reduce_latest``) that may share keys."""
    row_cols = ORDER + value_cols
    agg = states.groupBy(key).agg(_winner(row_cols).alias("_w"),
                                  F.sum("versions").alias("versions"),
                                  F.min("first_received_at").alias("first_received_at"))
    return agg.select(key, *[F.col(f"_w.{c}").alias(c) for c in row_cols],
                      F.col("versions").cast("long").alias("versions"), "first_received_at")


class LatestTable:
    """A persistent keyed table of current versions, merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str, key: str, value_cols: list[str]):
        self.spark, self.path, self.key, self.value_cols = spark, path.rstrip("/"), key, value_cols

    def _pointer(self, version: int | None = None) -> dict | None:
        text = storage.read_text(self.spark, f"{self.path}/{POINTER}-{version or self._version():09d}")
        return json.loads(text) if text else None

    def _version(self) -> int:
        """Number of the newest pointer; 0 before the first merge."""
        names = [n.removeprefix(f"{POINTER}-") for n in storage.list_children(self.spark, self.path)
                 if n.startswith(f"{POINTER}-")]
        return max([int(n) for n in names if n.isdigit()], default=0)

    def read(self) -> DataFrame | None:
        """The current snapshot, or None before the first merge."""
        p = self._pointer()
        return self.spark.read.parquet(f"{self.path}/{p['state']}") if p else None

    def _records(self, p: dict) -> DataFrame | None:
        if not p or not p["records"]:
            return None
        return self.spark.read.parquet(*[f"{self.path}/{r}" for r in p["records"]])

    def merge(self, batch: DataFrame) -> int:
        """Merge feed rows (already typed, keyed rows only); returns how many were new."""
        added = None
        while added is None:
            added = self._try_merge(batch)
        return added

    def _try_merge(self, batch: DataFrame) -> int | None:
        """One merge onto the newest version; None if another merge took the next version meanwhile."""
        version = self._version()
        p = self._pointer(version)
        rows = batch.dropDuplicates(["record_id"])
        log = self._records(p)
        if log is not None:
            rows = rows.join(log.select("record_id"), "record_id", "left_anti")
        tag = uuid.uuid4().hex[:12]
        rec_name, state_name = f"records-{tag}", f"state-{tag}"
        # The new rows are written first: both the log and the delta read this one copy.
        rows.select(self.key, *ORDER, *self.value_cols).write.parquet(
            f"{self.path}/{rec_name}")
        new_rows = self.spark.read.parquet(f"{self.path}/{rec_name}")
        added = new_rows.count()
        if added == 0 and p is not None:
            return 0
        merged = reduce_latest(new_rows, self.key, self.value_cols)
        if p is not None:
            current = self.spark.read.parquet(f"{self.path}/{p['state']}")
            merged = combine(current.unionByName(merged), self.key, self.value_cols)
        merged.write.parquet(f"{self.path}/{state_name}")
        records = (p["records"] if p else []) + [rec_name]
        created = storage.create_text(self.spark, f"{self.path}/{POINTER}-{version + 1:09d}",
                                      json.dumps({"state": state_name, "records": records}))
        return added if created else None
