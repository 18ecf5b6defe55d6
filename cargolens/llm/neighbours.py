"""Approximate nearest neighbours with balanced posting lists.

Vectors are divided over posting lists of nearly equal size.  A vector near the border of its list is
also copied to the lists next to it.  A query finds its nearest centroids by walking a graph that is
held in memory, and probes the lists whose distance is within a ratio of the nearest one's.  How many
lists it may probe grows with the number of lists, so that recall holds on large tables.
Distances to the lists' vectors are exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cargolens.llm.scratch import Scratch

PACKED = "list int, n long, ids binary, vectors binary"


@dataclass
class Centroids:
    """Centres of the posting lists, each one's nearest others, and where a walk begins."""

    points: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` nearest lists found from each vector, nearest first, and their distances."""
        width = min(width, len(self.points))
        found = np.tile(self.entries, (len(x), 1))
        far = self._far(x, found)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            best, near = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
            more = np.sort(np.concatenate([best, self.links[best].reshape(len(x), -1)], axis=1), axis=1)
            far = self._far(x, more)
            far[:, 1:][more[:, 1:] == more[:, :-1]] = np.inf
            found = more
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            if best.shape[1] == width and np.array_equal(np.take_along_axis(far, order, 1), near):
                return best, near

    def _far(self, x: np.ndarray, lists: np.ndarray) -> np.ndarray:
        points = self.points[lists]
        return np.sqrt(np.maximum(((points - x[:, None, :]) ** 2).sum(-1), 0))


def fit_centroids(sample: np.ndarray, lists: int, degree: int = 12) -> Centroids:
    """Halve the sample again and again across its widest direction, so all lists get equal shares."""
    groups = [np.arange(len(sample))]
    while len(groups) < lists:
        groups.sort(key=len)
        group = groups.pop()
        if len(group) < 2:
            groups.append(group)
            break
        x = sample[group] - sample[group].mean(0)
        direction = x[np.argmax((x ** 2).sum(1))]
        for _ in range(8):
            direction = x.T @ (x @ direction)
            direction /= max(np.linalg.norm(direction), 1e-30)
        order = np.argsort(x @ direction, kind="stable")
        groups += [group[order[:len(order) // 2]], group[order[len(order) // 2:]]]
    points = np.unique(np.stack([sample[g].mean(0) for g in groups]), axis=0)
    far = (points ** 2).sum(1)[:, None] - 2 * points @ points.T + (points ** 2).sum(1)
    links = np.argsort(far, axis=1, kind="stable")[:, :degree + 1]
    step = max(1, len(points) // 32)
    return Centroids(points, links, np.arange(0, len(points), step))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of vectors that can be compared.

    Null vectors, vectors of zeros, and vectors with null or non-finite components take no part; nor
    do null ids and vectors of another length than most.
    """
    v = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    usual = v.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return v.where(F.size("v") == (usual["n"] if usual else 0))


def _pack(lists: np.ndarray, ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    """One row per list with its ids and vectors."""
    order = np.argsort(lists, kind="stable")
    at = np.flatnonzero(np.diff(lists[order], prepend=-1))
    to = np.append(at[1:], len(order))
    return pa.RecordBatch.from_arrays([
        pa.array(lists[order][at], pa.int32()), pa.array(to - at, pa.int64()),
        pa.array([ids[order[i:j]].tobytes() for i, j in zip(at, to)], pa.binary()),
        pa.array([x[order[i:j]].tobytes() for i, j in zip(at, to)], pa.binary())], ["list", "n", "ids", "vectors"])


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids = np.asarray(batch.column(0), np.int64)
    return ids, np.asarray(batch.column(1).flatten(), np.float64).reshape(len(ids), -1)


def post(vectors: DataFrame, centroids, width: int, ratio: float) -> DataFrame:
    """Pack vectors by the lists whose centres are within ``ratio`` of the nearest one's distance."""
    rows = max(1, min(512, 24_576 // width))  # a walk holds a dozen centres per vector and list

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, rows):
                ids, x = _arrays(batch.slice(lo, rows))
                lists, far = centroids.value.nearest(x, width)
                row, rank = np.nonzero(far <= ratio * far[:, :1] + 1e-12)
                yield _pack(lists[row, rank], ids[row], x[row])

    return vectors.mapInArrow(run, PACKED)


def _merge(packed: DataFrame, size: int) -> DataFrame:
    """Join small packs of a list into packs of about ``size`` vectors; a large list gets several."""
    parts = packed.groupBy("list").agg(F.ceil(F.sum("n") / size).cast("int").alias("parts"))
    return (packed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("ids"), "parts"))
            .groupBy("list", "part").agg(F.collect_list(F.struct("ids", "vectors")).alias("packs")))


def probes_of(lists: int, least: int = 48) -> int:
    """How many of ``lists`` posting lists a query may probe.

    Neighbours spread over more lists as these get finer, so the number follows the root of theirs.
    """
    return min(lists, max(least, math.ceil(3 * math.sqrt(lists))))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, list_size: int = 400,
                       max_lists: int = 4096, max_sample: int = 40_000, copies: int = 4, border: float = 1.1,
                       probes: int = 48, reach: float = 1.5) -> DataFrame:
    """The ``k`` nearest vectors found for each query by Euclidean distance, without the query itself.

    Both tables have vec_id and embedding.  Returns query_id, rank, vec_id, score (the distance);
    ties go to the smaller vec_id.  The centroids are fitted on at most ``max_sample`` vectors, drawn
    by a hash; every vector is posted.  Repeated rows of an id count once.  ``probes`` is the least
    number of lists that a query may probe; see ``probes_of``.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "neighbours")
    usable = scratch.save(usable_vectors(vectors))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).toArrow().combine_chunks()
    result = "query_id long, rank int, vec_id long, score double"
    if not sample.num_rows:
        return spark.createDataFrame([], result)
    x = np.asarray(sample["v"].combine_chunks().flatten()).reshape(sample.num_rows, -1)
    lists = min(max_lists, max(1, usable.count() // list_size))
    centroids = spark.sparkContext.broadcast(fit_centroids(x, lists))
    dims = x.shape[1]
    stored = scratch.save(_merge(post(usable, centroids, copies, border), 4096))
    asked = scratch.save(_merge(post(usable_vectors(queries).where(F.size("v") == dims), centroids,
                               probes_of(lists, probes), reach), 256))

    def search(batches):
        for batch in batches:
            for own, theirs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (ids, x), (query, q) = _unpack(own, dims), _unpack(theirs, dims)
                for i in range(len(query)):
                    far = np.sqrt(((x - q[i]) ** 2).sum(1))
                    far[ids == query[i]] = np.inf
                    if len(far) > k:  # everything up to the k-th distance, so that ties are settled by id
                        close = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1])
                    else:
                        close = np.arange(len(far))
                    close = close[np.lexsort((ids[close], far[close]))][:k]
                    close = close[np.isfinite(far[close])]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(close), query[i])), pa.array(ids[close]),
                                                      pa.array(far[close])], ["query_id", "vec_id", "score"])

    pairs = stored.select("list", F.col("packs").alias("stored")).join(
        asked.select("list", F.col("packs").alias("asked")), "list").select("stored", "asked")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return scratch.finish(found.withColumn("rank", rank).where(F.col("rank") <= k)
                          .select("query_id", "rank", "vec_id", "score"))


def _unpack(packs: list[dict], dims: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(p["ids"] for p in packs), np.int64)
    x = np.frombuffer(b"".join(p["vectors"] for p in packs)).reshape(-1, dims)
    ids, first = np.unique(ids, return_index=True)
    return ids, x[first]


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)
