"""Documents whose sets of word n-grams overlap: an exact Jaccard join, returned as groups.

1. Tiles.  Sets are cut by hash into more parts than two similar sets of their size can differ in, so
   similar sets agree in a part.  Set sizes fall into bands; a tile is a band and the content of a part.
2. Sets that share a tile, directly or through others, form a family.  Large families are cut into blocks.
3. Within a block, sets become bitmaps of their hashed members.  The bits in which two bitmaps differ bound
   the overlap from above, and only pairs that pass are intersected exactly.

Only links that join separate groups are kept, so a group of n near copies gives fewer than n links.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.components import connected_components
from cargolens.llm.scratch import Scratch
from cargolens.llm.words import hash_words, mix, split_words, text_slices

BLOCK = 1 << 21  # set members in a block, about 16 MB
HUBS = 16  # one in so many sets of a block meets every block of its family
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text's begin.

    A text with fewer words than ``length`` has one shingle, its whole sequence; one without words has none.
    """
    words = split_words(texts, lower=True)
    counts = np.diff(words.first)
    n = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    end = np.repeat(words.first[1:], n)
    hashes = np.append(hash_words(words), np.zeros(length, np.uint64))
    found = np.zeros(len(at), np.uint64)
    for i in range(length):
        found = found * _FACTOR + np.where(at + i < end, hashes[at + i], np.uint64(0))
    found = mix(found)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[first[:-1][n > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[first]


class Bands:
    """Bands of set sizes, and into how many parts the sets of each are cut.

    Of two sets with Jaccard similarity num / den or more, the smaller, of size s, differs from the larger in
    at most s * (den - num) / num members.  The larger lies in the same band or the next.
    """

    def __init__(self, num: int, den: int):
        if not 0.8 * den <= num <= den:
            raise ValueError("similarity must lie between 0.8 and 1")
        self.num, self.den = num, den
        self.low = [1]

    def of(self, sizes: np.ndarray) -> np.ndarray:
        while self.low[-1] <= sizes.max(initial=1):
            self.low.append(max(self.low[-1] + 1, math.ceil(1.5 * self.low[-1])))
        return np.searchsorted(self.low, sizes, "right") - 1

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Parts per band, and how many of them may be empty without losing the guarantee."""
        low = np.array(self.low)
        differ = (low[1:] - 1) * (self.den - self.num) // self.num
        spare = (2 * differ * np.exp(-low[:-1] / (differ + 1))).astype(np.int64)
        return differ + 1 + spare, spare

    def tiles(self, members: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tiles of every set, and the set that each belongs to.

        Two sets may agree in empty parts only.  Then both have more empty parts than are spare, and both
        are cut again by another hash.
        """
        size = np.diff(first)
        doc = np.flatnonzero(size)
        band = self.of(size[doc])
        parts, spare = self.parts()
        below = (band > 0) & (self.num * size[doc] <= self.den * (np.array(self.low)[band] - 1))
        doc, band = np.concatenate([doc, doc[below]]), np.concatenate([band, band[below] - 1])
        tiles, owners, cut = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while len(doc):
            n, p = size[doc], parts[band]
            row = np.repeat(np.arange(len(doc)), n)
            at = np.arange(len(row)) + np.repeat(first[doc] - (np.cumsum(n) - n), n)
            value = mix(members[at] + np.uint64(cut) * _FACTOR)
            base = np.cumsum(p) - p
            slot = base[row] + (((value >> np.uint64(32)) * p[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            total = int(p.sum())
            low = np.bincount(slot, value & np.uint64(0xFFFFFFFF), total).astype(np.uint64)
            high = np.bincount(slot, value >> np.uint64(32), total).astype(np.uint64)
            sums = low + (high << np.uint64(32))
            owner = np.repeat(np.arange(len(doc)), p)
            part = np.arange(total) - base[owner]
            place = mix((np.uint64(cut) << np.uint64(56)) + (band[owner].astype(np.uint64) << np.uint64(40)) + part.astype(np.uint64))
            filled = sums != 0
            tiles.append(mix(sums + place)[filled])
            owners.append(doc[owner[filled]])
            again = np.bincount(owner[~filled], minlength=len(doc)) > spare[band]
            doc, band, cut = doc[again], band[again], cut + 1
        return np.concatenate(tiles), np.concatenate(owners)


def _digests(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit number per set; equal sets have equal numbers."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members ^ _FACTOR))])[first]
    return mix(sums[1:] - sums[:-1] + np.diff(first).astype(np.uint64))


def _with_tiles(docs: DataFrame, length: int, num: int, den: int) -> DataFrame:
    """doc_id, text_key, n_shingles, node (the set's digest; null for an empty set) and the set's tiles."""
    def run(batches):
        bands = Bands(num, den)
        for batch in batches:
            for part in text_slices(batch, "text"):
                members, first = shingle_sets(part.column(2), length)
                tiles, owner = bands.tiles(members, first)
                tiles = tiles[np.argsort(owner, kind="stable")].view(np.int64)
                begin = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(first) - 1))])
                size = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(size),
                     pa.array(_digests(members, first).view(np.int64), mask=size == 0),
                     pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(tiles))],
                    ["doc_id", "text_key", "n_shingles", "node", "tiles"])

    return docs.mapInArrow(run, "doc_id long, text_key long, n_shingles long, node long, tiles array<long>")


def _with_members(docs: DataFrame, length: int) -> DataFrame:
    """family, node, size and the packed members of the set of every text."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                members, first = shingle_sets(part.column(2), length)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(first)),
                     pa.array([members[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["family", "node", "size", "members"])

    return docs.mapInArrow(run, "family long, node long, size long, members binary")


def link_sets(sets: list[np.ndarray], group: np.ndarray, num: int, den: int) -> list[tuple[int, int]]:
    """Links that, with the groups known already, connect all similar sets.

    From each set reached, the sets not reached yet are compared, so no comparison is made twice.
    """
    size = np.array([len(s) for s in sets])
    bits = 1 << int(8 * max(size.max(), 128) - 1).bit_length()
    bits = min(bits, 1 << 16)
    seen = np.zeros((len(sets), bits // 8), np.uint8)
    for i, s in enumerate(sets):
        cell = np.zeros(bits, np.uint8)
        cell[(s & np.uint64(bits - 1)).astype(np.int64)] = 1
        seen[i] = np.packbits(cell)
    seen = seen.view(np.uint64)
    every, begin = np.concatenate(sets), np.concatenate([[0], np.cumsum(size)])
    left, links = np.arange(len(sets)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            mates = group[left] == group[one]
            if mates.any():
                queue += left[mates].tolist()
                left = left[~mates]
            near = left[(num * size[left] <= den * size[one]) & (num * size[one] <= den * size[left])]
            if not len(near):
                continue
            apart = np.bitwise_count(seen[near] ^ seen[one]).sum(1, dtype=np.int64)
            both = size[near] + size[one]
            near = near[den * ((both - apart) // 2) >= num * (both - (both - apart) // 2)]
            if not len(near):
                continue
            n = size[near]
            values = every[np.arange(n.sum()) + np.repeat(begin[near] - (np.cumsum(n) - n), n)]
            own = sets[one]
            hit = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            shared = np.add.reduceat(hit.astype(np.int64), np.cumsum(n) - n)
            found = near[den * shared >= num * (n + size[one] - shared)]
            links += [(int(one), int(other)) for other in found]
            queue += found.tolist()
            left = np.setdiff1d(left, found, assume_unique=True)
    return links


def _compare(blocks: DataFrame, keys: list[str], num: int, den: int) -> DataFrame:
    """Links ``a``, ``b`` within each block of rows (node, component, members)."""
    def run(rows: pa.Table) -> pa.Table:
        node = np.asarray(rows["node"])
        _, one, which = np.unique(node, return_index=True, return_inverse=True)
        sets = [np.frombuffer(rows["members"][i].as_py(), np.uint64) for i in one.tolist()]
        links = link_sets(sets, np.asarray(rows["component"])[one], num, den) if len(one) > 1 else []
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": node[one[a]], "b": node[one[b]]})

    return blocks.groupBy(*keys).applyInArrow(run, "a long, b long")


def _link_families(sets: DataFrame, scratch: Scratch, num: int, den: int, block: int) -> DataFrame:
    """Links that connect all similar sets of each family.

    Blocks of a large family first meet a few sets in common, which joins most near copies in work that grows
    with the family.  Then the blocks of groups that are still apart meet in pairs.
    """
    weights = sets.groupBy("family").agg(F.ceil(F.sum("size") / block).cast("int").alias("blocks"))
    sized = sets.join(weights, "family")
    place = F.xxhash64("node")
    at = F.when(F.pmod(place, F.col("blocks") * HUBS) == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(place, F.col("blocks")).cast("int")))
    links = scratch.save(_compare(sized.withColumn("block", F.explode(at)).withColumn("component", F.col("node")),
                                  ["family", "block"], num, den))
    large = weights.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = connected_components(links, scratch)
    grouped = (sets.join(large.select("family"), "family", "left_semi").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    # a group that fills blocks of its own never meets itself; all smaller groups share blocks
    whole = grouped.groupBy("family", "component").agg(F.sum("size").alias("weight"))
    whole = scratch.save(whole.withColumn("own", F.when(F.col("weight") > block, F.col("component"))))
    counts = whole.groupBy("family", "own").agg(F.ceil(F.sum("weight") / block).cast("int").alias("blocks"))
    named = scratch.save(
        grouped.join(whole.select("family", "component", "own"), ["family", "component"])
        .join(counts.toDF("f", "of", "blocks"), (F.col("family") == F.col("f")) & F.col("own").eqNullSafe(F.col("of")))
        .withColumn("block", F.struct(
            F.col("own"), F.pmod(F.when(F.col("own").isNull(), F.xxhash64("component")).otherwise(F.xxhash64("node")),
                                 F.col("blocks")).alias("part"))))
    blocks = named.select("family", "block").distinct()
    left, right = blocks.withColumnRenamed("block", "x"), blocks.withColumnRenamed("block", "y")
    pairs = left.join(right, "family").where(
        (F.col("x") <= F.col("y")) & ~F.coalesce(F.col("x.own") == F.col("y.own"), F.lit(False)))
    met = pairs.select("family", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    return links.union(scratch.save(_compare(named.join(met, ["family", "block"]), ["family", "x", "y"], num, den)))


def similar_documents(docs: DataFrame, shingle: int = 3, num: int = 90, den: int = 100, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when the Jaccard similarity of their sets of ``shingle`` lower-case words is num / den or
    more; ``component_id`` is the smallest doc_id reachable over links.  Null, empty and blank texts have an empty
    set and are linked with nothing.  Repeated rows are kept; a null id names a group only if no other id is in it.
    Shingles and sets are told apart by 64-bit hashes.
    """
    scratch = Scratch(docs.sparkSession, "similar-sets")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    printed = scratch.save(_with_tiles(texts, shingle, num, den))
    tiles = printed.select("node", F.explode("tiles").alias("tile"))
    shared = tiles.groupBy("tile").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub < top")
    near = (tiles.join(shared.select("tile", "hub"), "tile").where("node <> hub")
            .groupBy("node").agg(F.array_sort(F.collect_set("hub")).alias("hubs")))  # no more than the node has tiles
    links = near.select(F.col("hubs")[0].alias("a"), F.explode(F.concat(F.array("node"), F.expr("slice(hubs, 2, size(hubs))"))).alias("b"))
    families = connected_components(links.distinct(), scratch)

    known = printed.where("node is not null")
    one = F.min(F.struct("doc_id", "text_key")).alias("one")
    wanted = (known.join(families, "node").groupBy("node").agg(one, F.first("component").alias("family"))
              .select("node", "family", F.col("one.doc_id").alias("id"), F.col("one.text_key").alias("key")))
    found = texts.join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    sets = scratch.save(_with_members(found.select("family", "node", "text"), shingle))
    groups = connected_components(_link_families(sets, scratch, num, den, block), scratch)

    named = (known.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(groups, "node", "left")
             .select("node", "first_id", F.coalesce("component", "node").alias("component")))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = known.join(named.join(first, "component").select("node", "component_id"), "node")
    alone = printed.where("node is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return scratch.finish(linked.select(columns).union(alone.select(columns)))


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=3, num=90, den=100)
