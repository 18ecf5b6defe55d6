"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints that differ in few
bits are linked, and linked documents form groups.  The search follows the generalised
pigeonhole principle: the bits are cut into parts of correlated bits, each part gets its own
distance threshold, and two fingerprints within ``max_bits`` must agree within the threshold in
at least one part.  A dynamic program picks the thresholds with the fewest expected candidates.
Candidates are then verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.components import connected_components
from cargolens.llm.scratch import Scratch
from cargolens.llm.words import join_words, split_words, text_slices

PLAN_SAMPLE = 4000
COMPARE = 0.02  # cost of comparing two fingerprints, against that of one probe row
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprints of texts: a bit is set if it is set in over half the shingles' hashes."""
    words = split_words(texts, lower=True)
    data, start, end = join_words(words)
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), shingles)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[doc]
    last = np.minimum(at + shingle, words.first[doc + 1]) - 1
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[i:j], 42) for i, j in zip(start[at].tolist(), end[last].tolist())),
                         np.uint64, len(at))
    cell = (doc[:, None] * 8 + np.arange(8)) * 256 + hashes.view(np.uint8).reshape(-1, 8)
    by_byte = np.bincount(cell.ravel(), minlength=len(counts) * 2048).reshape(-1, 8, 256)
    ones = (by_byte @ _BITS_OF_BYTE).reshape(-1, 64)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, shingle: int = 3, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` (longs) and ``bits`` (the fingerprint as a long) of every document.

    Null and empty texts have fingerprint zero; a text shorter than a shingle is one shingle.
    """
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                bits = simhash(part.column(len(keys)), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keys)], pa.array(bits)], [*keys, "bits"])

    return docs.select(*(F.col(k).cast("long") for k in keys), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{k} long" for k in (*keys, "bits")))


def plan_probes(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint to probe, each with its distance threshold.

    Thresholds t of the parts satisfy sum(t + 1) = max_bits + 1, so no pair within ``max_bits``
    escapes.  A part that gets no share is not probed.  The sample only steers the cost.
    """
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    bits -= bits.mean(0)
    scale = np.sqrt((bits ** 2).sum(0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(scale, scale)
    left, right = sample[: len(sample) // 2], sample[len(sample) // 2:][: len(sample) // 2]
    best = (np.inf, [(list(range(64)), max_bits)])
    for n_parts in range(2, max_bits + 3):
        free, parts = set(range(64)), []
        for i in range(n_parts):
            part = [max(free, key=lambda b: (alike[b, list(free)].sum(), -b))]
            free.remove(part[0])
            while len(part) < (64 * (i + 1)) // n_parts - (64 * i) // n_parts:
                part.append(max(free, key=lambda b: (alike[b, part].sum(), -b)))
                free.remove(part[-1])
            parts.append(sorted(part))
        table = {0: (0.0, [])}  # shares given out so far: (cost, thresholds)
        for part in parts:
            mask = np.uint64(sum(1 << b for b in part))
            apart = np.bitwise_count((left[:, None] ^ right[None, :]) & mask) if len(left) else np.zeros((1, 1))
            grown = {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, max_bits - used + 1):
                    probes = sum(_choose(len(part), k) for k in range(t + 1))
                    near = max((apart <= t).mean(), 2.0 ** -len(part) * probes) if t >= 0 else 0
                    new = cost + total * probes + COMPARE * total * total / 2 * near
                    if used + t + 1 not in grown or new < grown[used + t + 1][0]:
                        grown[used + t + 1] = (new, [*chosen, t])
            table = grown
        cost, chosen = table[max_bits + 1]
        if cost < best[0]:
            best = (cost, [(p, t) for p, t in zip(parts, chosen) if t >= 0])
    return best[1]


def _choose(n: int, k: int) -> int:
    return len(list(combinations(range(n), k)))


def _flips(bits: list[int], radius: int) -> list[tuple[int, int]]:
    """(mask of flipped bits, how many) for every way to flip up to ``radius`` of ``bits``."""
    masks = [(sum(1 << b for b in c), n) for n in range(radius + 1) for c in combinations(bits, n)]
    return [(_signed(m), n) for m, n in masks]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flipped(bits: list[int], radius: int):
    return F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("far"))
                     for m, n in _flips(bits, radius)])


def link_fingerprints(prints: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Fingerprints that share a part's neighbourhood are compared, and those with a true neighbour
    stay.  Two of them are within ``max_bits`` exactly if some 64-bit value lies between them, at
    distances that add up to no more than that.  Each such meeting value links its few members to the nearest of
    them, so a dense cloud of near copies gives links in proportion to its size, not its square.
    """
    total = prints.count()
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("bits")).limit(PLAN_SAMPLE).collect()], np.int64)
    probes = plan_probes(sample.view(np.uint64), total, max_bits)
    keys = F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(_signed(sum(1 << b for b in part))))
                 .bitwiseXOR(F.lit(flip)).alias("value"))
        for i, (part, t) in enumerate(probes) for flip, _ in _flips(part, t)])
    probed = prints.select("bits", F.explode(keys).alias("key")).select("bits", "key.*")
    other = probed.select(F.col("part").alias("p"), F.col("value").alias("v"), F.col("bits").alias("other"))
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("other")))
    near = probed.join(other, (F.col("part") == F.col("p")) & (F.col("value") == F.col("v"))
                       & apart.between(1, max_bits), "left_semi")
    meet = near.select("bits").distinct().select("bits", F.explode(_flipped(list(range(64)), (max_bits + 1) // 2)).alias("f"))
    groups = (meet.groupBy(F.col("bits").bitwiseXOR(F.col("f.mask")).alias("between"))
              .agg(F.collect_list(F.struct(F.col("f.far").alias("far"), "bits")).alias("members"))
              .where(F.size("members") > 1)
              .select(F.array_min("members").alias("hub"), F.explode("members").alias("m")))
    return scratch.save(groups.where((F.col("hub.far") + F.col("m.far") <= max_bits)
                                     & (F.col("hub.bits") != F.col("m.bits")))
                        .select(F.col("hub.bits").alias("a"), F.col("m.bits").alias("b")).distinct())


def _grouped(distinct: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Distinct fingerprints and their other columns, with the ``component`` that each belongs to."""
    groups = connected_components(link_fingerprints(distinct.select("bits"), max_bits, scratch), scratch)
    return (distinct.join(groups, distinct.bits == groups.node, "left")
            .select(*distinct.columns, F.coalesce("component", "bits").alias("component")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints at most
    ``max_bits`` apart.  Rows with equal or null ids are kept; a null id never names a group
    unless all ids of the group are null.  An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    printed = scratch.save(fingerprints(docs, shingle))
    distinct = scratch.save(printed.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    named = _grouped(distinct, max_bits, scratch)
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_bits = named.join(first, "component").select("bits", "component_id")
    return scratch.finish(printed.join(by_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Rows are told apart by a key of their own, so repeated and null ids are no exception; a null id
    stays only if its group has no other.  The rows to keep grow with the documents, so the join is a
    sort-merge join at every size.
    """
    scratch = Scratch(docs.sparkSession, "distinct-documents")
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    stored = scratch.save(plain.withColumn("row", F.monotonically_increasing_id()))
    key, text = (F.col(f"c{docs.columns.index(name)}").alias(name) for name in ("doc_id", "text"))
    printed = scratch.save(fingerprints(stored.select(key, "row", text), shingle, ("doc_id", "row")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    distinct = scratch.save(printed.groupBy("bits").agg(first))
    kept = _grouped(distinct, max_bits, scratch).groupBy("component").agg(F.min("first").alias("first"))
    return scratch.finish(stored.join(kept.select("first.row").hint("merge"), "row", "left_semi")
                          .drop("row").toDF(*docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by three-word shingles and two bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=3, max_bits=2)
