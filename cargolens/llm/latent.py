"""Benchmark passages in training documents, by latent semantic retrieval.

Documents are read as overlapping passages.  Passages are TF-IDF vectors over the benchmark's
words, and a randomised SVD over all of them gives a latent space in which a paraphrase lies near
its original.  Passages near a benchmark item are candidates.  A candidate counts if most of the
item's words occur in it in order (longest common subsequence), and so do those of its ending,
which holds the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.words import Words, hash_words, split_words, text_slices

UNIT = 32  # words; a passage is two neighbouring units


@dataclass
class Benchmark:
    """Benchmark items as word hashes, and the sorted distinct words: the terms of the space."""

    ids: list
    items: list[np.ndarray]
    terms: np.ndarray

    def locate(self, words: Words, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes, first unit of each text, and unit and term of each wanted word."""
        hashes = hash_words(words)
        slot = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        at = np.flatnonzero((self.terms[slot] == hashes) & wanted[slot])
        units = (np.diff(words.first) + UNIT - 1) // UNIT
        first = np.concatenate([[0], np.cumsum(units)])
        doc = np.searchsorted(words.first, at, "right") - 1
        return hashes, first, first[doc] + (at - words.first[doc]) // UNIT, slot[at]


def read_benchmark(items: DataFrame) -> Benchmark:
    """Load the items; those without a word are left out.  A benchmark must fit in memory."""
    rows = items.where("text is not null").select("item_id", F.col("text").cast("string")).orderBy("item_id", "text").toArrow()
    words = split_words(rows["text"], lower=True)
    hashes = hash_words(words)
    parts = [hashes[i:j] for i, j in zip(words.first[:-1], words.first[1:])]
    kept = [(i, p) for i, p in zip(rows["item_id"].to_pylist(), parts) if len(p)]
    return Benchmark([i for i, _ in kept], [p for _, p in kept], np.unique(hashes))


def _sum_rows(source: np.ndarray, row: np.ndarray, group: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum of ``source[row]`` over each group; ``group`` is in ascending order.

    Adds the first row of every group, then the second, and so on: few wide vector operations.
    """
    out = np.zeros((n_groups, source.shape[1]), np.float32)
    if len(group):
        begins = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(group)) - np.repeat(begins, np.diff(np.append(begins, len(group))))
        order = np.argsort(place, kind="stable")
        for at in np.split(order, np.cumsum(np.bincount(place))[:-1]):
            out[group[at]] += source[row[at]]
    return out


def _with_next(units: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each unit together with the next one of the same text: the passage that starts there."""
    out = units.copy()
    out[:-1] += units[1:]
    last = first[1:][np.diff(first) > 0] - 1
    out[last] = units[last]
    return out


def passage_counts(docs: DataFrame, bench: Benchmark) -> tuple[np.ndarray, int]:
    """Over all documents: how many units hold each term, and the number of units."""
    every = np.ones(len(bench.terms), bool)

    def run(batches):
        found, total = np.zeros(len(bench.terms), np.int64), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, first, unit, term = bench.locate(split_words(part.column(0), lower=True), every)
                pair = np.unique(unit * len(bench.terms) + term)
                found += np.bincount(pair % len(bench.terms), minlength=len(bench.terms))
                total += int(first[-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(found))), pa.array(np.append(total, found))],
                                         ["term", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "term long, n long") \
        .groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(bench.terms) + 1, np.int64)
    counts[np.asarray(rows["term"])] = np.asarray(rows["n"])
    return counts[:-1], int(counts[-1])


@dataclass
class LatentSpace:
    """Weighted terms in the latent space, the items in it, and the decision limits."""

    bench: Benchmark
    wanted: np.ndarray
    terms: np.ndarray
    items: np.ndarray
    nearness: float
    coverage: float

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float, float]]:
        """(text, item, cosine, share of the item's words found in order), best passage of each pair."""
        words = split_words(texts, lower=True)
        hashes, first, unit, term = self.bench.locate(words, self.wanted)
        passages = _with_next(_sum_rows(self.terms, term, unit, int(first[-1])), first) if first[-1] else np.zeros((0, self.terms.shape[1]), np.float32)
        passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
        best = {}
        for lo in range(0, len(passages), 8192):
            near = passages[lo:lo + 8192] @ self.items.T
            for p, i in zip(*np.nonzero(near >= self.nearness)):
                doc = int(np.searchsorted(first, lo + p, "right")) - 1
                item, start = self.bench.items[i], int(words.first[doc] + (lo + p - first[doc]) * UNIT)
                around = hashes[max(words.first[doc], start - len(item)):
                                min(words.first[doc + 1], start + 2 * UNIT + len(item))].tolist()
                ending = item[-max(1, len(item) // 4):]
                share = common_subsequence(item, around) / len(item)
                if share >= self.coverage and common_subsequence(ending, around) >= self.coverage * len(ending):
                    old = best.get((doc, int(i)), (0.0, 0.0))
                    best[doc, int(i)] = max(old, (share, float(near[p, i])))
        return [(d, i, cosine, share) for (d, i), (share, cosine) in sorted(best.items())]


def common_subsequence(a: np.ndarray, b: list[int]) -> int:
    """Length of the longest common subsequence, all of ``a`` at once in the bits of an integer."""
    places = {}
    for i, w in enumerate(a.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for w in b:
        if w in places:
            hit = row & places[w]
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def fit_space(docs: DataFrame, bench: Benchmark, dims: int = 160, common: float = 0.05,
              nearness: float = 0.4, coverage: float = 0.7) -> LatentSpace:
    """Latent space of all documents' passages and of the benchmark.

    Terms in more than ``common`` of the units carry no weight, except the rarer half of each item's
    terms: an item that is itself that frequent, or has only common words, keeps its place.  The
    benchmark's own passages weigh as much as all documents, so each item has a place in the space.
    """
    if not bench.items:
        return LatentSpace(bench, np.zeros(0, bool), np.zeros((0, 1), np.float32), np.zeros((0, 1), np.float32), nearness, coverage)
    counts, total = passage_counts(docs, bench)
    wanted = counts <= max(common * total, 20)
    for item in bench.items:
        own = np.searchsorted(bench.terms, np.unique(item))
        wanted[own[np.argsort(counts[own], kind="stable")][:(len(own) + 1) // 2]] = True
    weight = np.where(wanted, np.log((total + 2) / (counts + 1)), 0).astype(np.float32)
    dims = min(dims, len(bench.terms))
    random = np.random.default_rng(11).standard_normal((len(bench.terms), dims)).astype(np.float32) * weight[:, None]

    def run(batches):
        sketch = np.zeros((len(weight), dims), np.float32)
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, first, unit, term = bench.locate(split_words(part.column(0), lower=True), wanted)
                if not len(term):
                    continue
                image = _with_next(_sum_rows(random, term, unit, int(first[-1])), first)
                order = np.argsort(term, kind="stable")
                sketch += _sum_rows(image, unit[order], term[order], len(weight))
        rows = np.flatnonzero(np.abs(sketch).sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array([r.tobytes() for r in sketch[rows]], pa.binary())],
                                         ["term", "image"])

    def add(table: pa.Table) -> pa.Table:
        images = np.frombuffer(b"".join(table["image"].to_pylist()), np.float32).reshape(-1, dims)
        return pa.table({"term": table["term"][:1], "image": pa.array([images.sum(0).tobytes()], pa.binary())})

    sums = docs.select(F.col("text").cast("string")).mapInArrow(run, "term long, image binary") \
        .groupBy("term").applyInArrow(add, "term long, image binary").toArrow()
    sketch = np.zeros((len(weight), dims))
    if sums.num_rows:
        sketch[np.asarray(sums["term"])] = np.frombuffer(b"".join(sums["image"].to_pylist()), np.float32).reshape(-1, dims)
    owner = np.repeat(np.arange(len(bench.items)), [len(item) for item in bench.items])
    slot = np.searchsorted(bench.terms, np.concatenate(bench.items))
    by_slot = np.argsort(slot, kind="stable")
    own = _sum_rows(_sum_rows(random, slot, owner, len(bench.items)), owner[by_slot], slot[by_slot], len(weight))
    sketch = sketch / max(np.linalg.norm(sketch), 1e-9) + own / max(np.linalg.norm(own), 1e-9)
    basis = np.linalg.qr(sketch * weight[:, None])[0]
    terms = (basis * weight[:, None]).astype(np.float32)
    placed = _sum_rows(terms, slot, owner, len(bench.items))
    placed /= np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)
    return LatentSpace(bench, wanted, terms, placed.astype(np.float32), nearness, coverage)


def find_leaks(docs: DataFrame, space: LatentSpace) -> DataFrame:
    """One row per document and benchmark item that it contains, whole or paraphrased.

    Null and empty texts contain none; repeated document rows give repeated result rows.
    """
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = space.matches(part.column(1)) if space.bench.items else []
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([d for d, *_ in found], pa.int64())),
                     pa.array([space.bench.ids[i] for _, i, *_ in found], pa.int64()),
                     pa.array([c for *_, c, _ in found], pa.float64()), pa.array([s for *_, s in found], pa.float64())],
                    ["doc_id", "item_id", "cosine", "coverage"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, item_id long, cosine double, coverage double")


def without_leaks(docs: DataFrame, space: LatentSpace) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                clean = np.ones(part.num_rows, bool)
                if space.bench.items:
                    clean[[d for d, *_ in space.matches(part.column(at).cast(pa.string()))]] = False
                yield part.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_leaks(docs, fit_space(docs, read_benchmark(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))))
