"""Documents stored in blocks, and questions that blocks ask about words of the whole corpus.

A block holds neighbouring documents by id, with a bounded amount of text.  A step that needs a
corpus-wide fact about each word or phrase of a block (its count, or who had it first) sends the
block's distinct keys to buckets by hash.  A bucket sees every block's keys, decides, and answers
each block.  Keys travel packed, once per block, so a very frequent key costs no more than a rare
one.  The texts are stored bucketed by block and stay where they are; only answers move.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cargolens.llm.scratch import Scratch

ASKED = "block int, bucket int, extra int, keys binary"
ANSWER = "block int, keys binary"


@dataclass
class Blocks:
    """``docs`` has the documents' columns as c0, c1, ... then block and row (order in the block)."""

    docs: DataFrame
    count: int
    names: list[str]
    table: str

    def meet(self, answers: DataFrame, run, schema: str) -> DataFrame:
        """Apply ``run(documents, answers)`` to each block; both are Arrow tables."""
        def ordered(docs: pa.Table, said: pa.Table) -> pa.Table:
            return run(docs.sort_by("row"), said)

        return self.docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ordered, schema)

    def each(self, run, schema: str) -> DataFrame:
        """Apply ``run(documents)`` to each block."""
        return self.docs.groupBy("block").applyInArrow(lambda docs: run(docs.sort_by("row")), schema)

    def drop(self) -> None:
        self.docs.sparkSession.sql(f"drop table if exists {self.table}")


def store_blocks(docs: DataFrame, scratch: Scratch, block_bytes: int = 8 << 20) -> Blocks:
    """Store documents in order of doc_id, in blocks of about ``block_bytes`` of text.

    A table may have no more buckets than ``spark.sql.sources.bucketing.maxBuckets``; beyond that, several
    blocks share a bucket.
    """
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    key, text = f"c{names.index('doc_id')}", f"c{names.index('text')}"
    size = plain.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, round(size / block_bytes))
    table = f"blocks_{uuid.uuid4().hex}"
    buckets = min(count, int(docs.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    (plain.repartitionByRange(count, key).sortWithinPartitions(key, text)
     .withColumn("block", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
     .write.bucketBy(buckets, "block").option("compression", "zstd")
     .option("path", f"{scratch.folder}/steps/{table}").saveAsTable(table))
    return Blocks(docs.sparkSession.table(table), count, names, table)


def ask(block: int, hashes: np.ndarray, keys: np.ndarray, extra: np.ndarray, buckets: int) -> pa.Table:
    """Rows that carry a block's distinct keys to their buckets.

    ``hashes`` choose the bucket, ``keys`` has one row of plain numbers per key, and keys whose
    ``extra`` is True come first; the column of that name counts them.
    """
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((~extra, bucket))
    bucket, keys, extra = bucket[order], keys[order], extra[order]
    at = np.flatnonzero(np.diff(bucket, prepend=-1))
    to = np.append(at[1:], len(bucket))
    flagged = np.add.reduceat(extra.astype(np.int64), at) if len(at) else at
    return pa.table({
        "block": pa.array(np.full(len(at), block), pa.int32()), "bucket": pa.array(bucket[at], pa.int32()),
        "extra": pa.array(flagged, pa.int32()),
        "keys": pa.array([keys[i:j].tobytes() for i, j in zip(at, to)], pa.binary())})


def answer(asked: DataFrame, decide) -> DataFrame:
    """Give each bucket's questions to ``decide`` and send the chosen keys back to their blocks.

    ``decide(keys, extra, block)`` gets each question's packed keys, how many of them are flagged,
    and its block; it returns one NumPy array of keys for each question.
    """
    def run(rows: pa.Table) -> pa.Table:
        sent = rows["keys"].to_pylist()
        chosen = decide(sent, np.asarray(rows["extra"]), np.asarray(rows["block"]))
        return pa.table({"block": rows["block"].cast(pa.int32()),
                         "keys": pa.array([k.tobytes() for k in chosen], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(run, ANSWER)


def all_keys(answers: pa.Table, dtype, width: int = 1) -> np.ndarray:
    """Every key that a block's answers carry."""
    keys = np.frombuffer(b"".join(answers["keys"].to_pylist()), dtype)
    return keys.reshape(-1, width) if width > 1 else keys
