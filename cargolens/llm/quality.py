"""Text quality by Bradley-Terry ranking.

Labelled documents are compared in pairs: in each pair the good document is preferred to the bad
one.  Logistic loss on the difference of the two feature vectors gives one weight per feature, and
so a quality score for any text.  A quantile of the labelled documents' scores is the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cargolens.llm.words import hash_words, split_words, text_slices

ACCEPT = 0.7  # score at the threshold
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 32),
            "line": (10, 13), "stop": (44, 46), "shout": (33, 63), "quote": (34, 39, 40, 41, 45, 58, 59),
            "mark": (35, 36, 37, 38, 42, 43, 64, 94, 95, 126), "bar": (47, 60, 61, 62, 92, 123, 124, 125, 91, 93),
            "wide": range(128, 256)}
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _i, _codes in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_codes)] = _i
N_CLASSES = len(_CLASSES) + 1


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of character classes, word lengths and repetition."""
    words = split_words(texts)
    n_docs, counts = words.n_docs, np.diff(words.first)
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0), dtype=np.int64)
    doc_of_byte = np.repeat(np.arange(n_docs), sizes)
    classes = np.bincount(doc_of_byte * N_CLASSES + _CLASS_OF[words.data], minlength=n_docs * N_CLASSES)
    shares = classes.reshape(n_docs, N_CLASSES) / np.maximum(sizes, 1)[:, None]
    doc, length = words.doc_of_word(), words.end - words.start
    hashes = hash_words(words)
    order = np.lexsort((hashes, doc))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(doc[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    per_doc = lambda values: np.bincount(doc, values, n_docs) / np.maximum(counts, 1)
    distinct = np.bincount(doc[order], new, n_docs) / np.maximum(counts, 1)
    size = np.log1p(counts)
    return np.column_stack([np.sqrt(shares), per_doc(length), per_doc(length == 1), per_doc(length > 12),
                            distinct, distinct * size, size])


@dataclass
class QualityModel:
    """Feature weights, the raw score at the threshold, and the scale of raw scores."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; a text at the threshold gets ``ACCEPT``."""
        raw = np.clip((features(texts) - self.center) / self.scale, -8, 8) @ self.weights
        z = (raw - self.threshold) / self.spread + np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit(x: np.ndarray, good: np.ndarray, pairs: int = 40_000, ridge: float = 1e-3) -> QualityModel:
    """Learn from feature rows and their labels.  With one class only, every text is accepted or none."""
    center, scale = (x.mean(0), x.std(0)) if len(x) else (np.zeros(N_CLASSES + 6), np.ones(N_CLASSES + 6))
    scale = np.where(scale > 1e-9, scale, 1.0)
    z = np.clip((x - center) / scale, -8, 8) if len(x) else np.zeros((0, len(center)))
    if good.all() or not good.any():
        return QualityModel(center, scale, np.zeros(len(center)), -1.0 if good.all() else 1.0, 1.0)
    rng = np.random.default_rng(7)
    gap = z[rng.choice(np.flatnonzero(good), pairs)] - z[rng.choice(np.flatnonzero(~good), pairs)]
    weights = np.zeros(z.shape[1])
    for _ in range(25):  # Newton steps on the logistic loss of "the good one wins"
        p = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ (p - 1) / pairs + ridge * weights
        curve = (gap * (p * (1 - p))[:, None]).T @ gap / pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    raw = z @ weights
    cuts = np.quantile(raw, np.linspace(0, 1, 401))
    cuts = (cuts[:-1] + cuts[1:]) / 2  # between two neighbouring quantiles
    right = [((raw >= c) == good).mean() for c in cuts]
    best = cuts[np.flatnonzero(np.isclose(right, np.max(right)))]
    return QualityModel(center, scale, weights, float(np.median(best)), float(max(raw.std(), 1e-6)))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad); other values and null ids are left out.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("labelled_id"), "good").limit(max_labelled))
    texts = docs.select(F.col("doc_id").alias("labelled_id"), F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(chosen), "labelled_id")

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = features(part.column(0))
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array(list(rows), pa.list_(pa.float64()))], ["good", "x"])

    rows = texts.select("text", "good").mapInArrow(run, "good int, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist(), np.float64).reshape(rows.num_rows, N_CLASSES + 6)
    order = np.lexsort(x.T)  # the same fit whatever order the rows arrive in
    return fit(x[order], np.asarray(rows["good"]).astype(bool)[order])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document; null and empty texts get a score as well."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(model.score(part.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model accepts, with all their columns."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield part.filter(pa.array(model.score(part.column(at).cast(pa.string())) >= ACCEPT))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id) -> Column:
    """Documents kept for evaluation: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document, learnt from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id"))
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
