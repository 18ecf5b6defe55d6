"""Current version of every shipment, maintained from the feed as a Structured Stream.

The feed folder is read as a file stream with its declared schema; each micro-batch is typed
and merged into the keyed table of ``cargolens.operators.latest`` through ``foreachBatch``.

Why no watermark or state store: the result is keyed by shipment, not by time window, and a
late row must still count, so nothing may ever be dropped for lateness.  The keyed table is
the state; it lives in shared storage and is written by upsert.  Exactly-once results follow
from two facts: the stream's checkpoint records which files each batch read, so a restart
resumes where it stopped, and a batch replayed after a failure adds nothing because the table
skips ``record_id`` values it already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens import storage
from cargolens.plans.feed_jobs import LATEST_COLUMNS, keyed_rows, latest_table
from cargolens.sources.feed import FEED_SCHEMA, type_feed
from cargolens.sources.tables import ID, table_path

STREAM_COLUMNS = [ID, "record_id", "received_at", "versions", "Transport_Cost"]


def run_current_state(spark: SparkSession, feed_path: str, table_dir: str,
                      checkpoint_dir: str, files_per_batch: int | None = None,
                      glob: str | None = None, timeout_s: float | None = None) -> None:
    """Consume every feed file now available, then stop (``availableNow``).

    Call again later (or after a crash) with the same folders to pick up new files.
    """
    table = latest_table(spark, table_dir)

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        table.merge(keyed_rows(type_feed(batch)))

    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    query = (reader.parquet(feed_path).writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def feed_stream_current_state(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Stream the feed table of ``tables_dir`` into a fresh keyed table; returns the table.

    The table is a folder of files or a single file.  A file stream reads folders, so a single file is picked
    from the folder around it.
    """
    out = out_dir or storage.run_folder(spark, "feed_stream_current_state")
    feed = table_path(tables_dir, "delivery_feed")
    source, glob = (feed, None) if storage.is_folder(spark, feed) else feed.rsplit("/", 1)
    run_current_state(spark, source, f"{out}/latest", f"{out}/stream-checkpoint", glob=glob)
    return latest_table(spark, f"{out}/latest").read().select(*STREAM_COLUMNS)


__all__ = ["run_current_state", "feed_stream_current_state", "LATEST_COLUMNS"]
