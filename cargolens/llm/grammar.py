"""Token-id files compressed by a Re-Pair grammar.

Documents are tokenized in order of doc_id and written in shards.  In each shard, frequent pairs
of neighbouring symbols are replaced by new symbols, again and again.  A shard stores the rules, the
number of ids each rule stands for, and the remaining symbols, so any document can be decoded alone.

File format: Parquet, one row per shard, ordered by (part, shard).
  doc_ids, symbols_of, ids_of   per document: its id, its number of stored symbols, and of ids
  rules                         pairs of symbols, 16-bit little-endian; rule k is symbol ``base + k``
  rule_lengths                  number of ids that each rule stands for, 32-bit
  symbols                       all documents' symbols in a row, 16-bit
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from cargolens.llm.scratch import Scratch
from cargolens.llm.words import hash_spans, split_words, text_slices

SHARD = ("part int, shard int, doc_ids array<long>, symbols_of array<int>, ids_of array<int>, base int, "
         "rules binary, rule_lengths binary, symbols binary, n_ids long")
_CELLS = 1 << 21
_LETTER = np.zeros(256, np.int8)
_LETTER[[*range(65, 91), *range(97, 123)]] = 1
_LETTER[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 2


class WordTokens:
    """Ids of texts by way of their distinct words, remembered between batches.

    The tokenizer must treat words apart from each other (white space dropped, lower case), so that a
    text's ids are its words' ids in a row.  Words also part between a letter and a punctuation mark,
    which its split pattern never joins.  The memory restarts when it is full.
    """

    def __init__(self, model: str, capacity: int = 1_500_000):
        self.tokenizer, self.capacity = Tokenizer.from_str(model), capacity
        self.clear()

    def clear(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins."""
        plain = b"<|" not in memoryview(split_words(texts).data).tobytes()  # no special token's name
        words = split_words(texts, lower=plain)
        start, end = words.start, words.end
        if plain and len(start):
            kind = _LETTER[words.data]
            cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
            start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
        first = np.searchsorted(start, np.append(words.start, len(words.data) + 1)[words.first])
        if not len(start):
            return np.zeros(0, np.int32), first
        distinct, one, which = np.unique(hash_spans(words.data, start, end), return_index=True, return_inverse=True)
        slot = self._slots(distinct, words.data, start[one], end[one])[which]
        size = np.diff(self.first)[slot]
        total = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(self.first[slot] - total[:-1], size) + np.arange(total[-1])], total[first]

    def _slots(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.known) > self.capacity:
            self.clear()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            raw = data.tobytes()
            words = [raw[i:j].decode() for i, j in zip(start[new].tolist(), end[new].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.ids = np.concatenate([self.ids, np.fromiter((i for w in ids for i in w), np.int32, sizes.sum())])
            slots = np.arange(len(ids)) + len(self.first) - 1
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
            self.slot = np.insert(self.slot, at[new], slots)
            self.known = np.insert(self.known, at[new], hashes[new])
            at = np.searchsorted(self.known, hashes)
        return self.slot[at]


_tokens: dict[int, WordTokens] = {}


def _word_tokens(model: str) -> WordTokens:
    """One tokenizer with its memory per Python worker."""
    key = zlib.crc32(model.encode())
    if key not in _tokens:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        _tokens[key] = WordTokens(model)
    return _tokens[key]


def compress(ids: np.ndarray, last: np.ndarray, base: int, least: int = 24,
             passes: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs; returns the symbols, their ``last`` marks, and the rules.

    ``last`` marks each document's last id, so no rule reaches over two documents.  Symbols have 16
    bits: if ``base`` ids leave no room for rules, none is made.  Each pass replaces every pair that is
    frequent at its start, from left to right.
    """
    rules = np.zeros((0, 2), np.int64)
    seq = ids.astype(np.int64)
    for _ in range(passes):
        room = (1 << 16) - base - len(rules)
        if room <= 0 or len(seq) < 2:
            break
        pair = (seq[:-1] << 16) | seq[1:]
        cell = ((pair * 0x9E3779B1) >> 13) & (_CELLS - 1)
        held = np.zeros(_CELLS, np.int64)  # each cell counts one of its pairs
        held[cell] = pair
        same = (held[cell] == pair) & ~last[:-1]
        counts = np.bincount(cell[same], minlength=_CELLS)
        frequent = np.flatnonzero(counts >= least)
        if not len(frequent):
            break
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:min(room, 4096)]]
        symbol = np.full(_CELLS, -1, np.int64)
        symbol[frequent] = base + len(rules) + np.arange(len(frequent))
        at = np.flatnonzero(same & (symbol[cell] >= 0))
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # overlapping pairs: every other one
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at = at[place % 2 == 0]
        rules = np.concatenate([rules, np.column_stack([held[frequent] >> 16, held[frequent] & 0xFFFF])])
        seq[at] = symbol[cell[at]]
        last = last.copy()
        last[at] = last[at + 1]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq, last = seq[keep], last[keep]
        if len(at) < 0.01 * len(seq):
            break
    return seq, last, rules


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that symbols stand for."""
    symbols = symbols.astype(np.int64)
    while (nested := symbols >= base).any():
        size = 1 + nested
        at = np.cumsum(size) - size
        out = np.repeat(symbols, size)
        out[at[nested]], out[at[nested] + 1] = rules[symbols[nested] - base].T
        symbols = out
    return symbols


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """Number of ids that each rule stands for; a rule uses earlier rules only."""
    length = np.ones(base + len(rules), np.int64)
    done = 0
    while done < len(rules):  # all rules whose parts are known so far
        ready = np.flatnonzero((rules[done:] >= base + done).any(axis=1))
        to = done + (int(ready[0]) if len(ready) else len(rules) - done)
        length[base + done:base + to] = length[rules[done:to]].sum(axis=1)
        done = to
    return length[base:]


def read_document(shard: dict, index: int, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``begin`` to ``end`` of one document of a shard's row, as a slice takes them.

    The stored rule lengths tell which symbols reach into the range; no others are expanded.
    """
    first = sum(shard["symbols_of"][:index])
    symbols = np.frombuffer(shard["symbols"], np.uint16)[first:first + shard["symbols_of"][index]].astype(np.int64)
    length = np.append(np.ones(shard["base"], np.int64), np.frombuffer(shard["rule_lengths"], np.uint32))[symbols]
    to = np.cumsum(length)
    begin, end, _ = slice(begin, end).indices(int(to[-1]))
    if begin >= end:
        return symbols[:0]
    low, high = np.searchsorted(to, begin, "right"), np.searchsorted(to, end, "left") + 1
    ids = expand(symbols[low:high], np.frombuffer(shard["rules"], np.uint16).astype(np.int64).reshape(-1, 2), shard["base"])
    return ids[begin - (to[low] - length[low]):][:end - begin]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, part_bytes: int = 16 << 20) -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending order of doc_id.

    Null texts count as empty and null ids come first.  ``tokenizer`` is the content of the model file.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(tokenizer)
    base = Tokenizer.from_str(tokenizer).get_vocab_size()
    if base > 1 << 16:
        raise ValueError("token ids must fit in 16 bits")
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = max(1, round((plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / part_bytes))

    def run(batches):
        shard, tokens = 0, _word_tokens(model.value)
        for batch in batches:
            for piece in text_slices(batch, "text", max_bytes=5 << 20, max_rows=50_000):
                ids, first = tokens.encode(piece.column(1))
                count = np.diff(first) + 1
                ids = np.insert(ids, first[1:], end_id)
                last = np.zeros(len(ids), bool)
                last[np.cumsum(count) - 1] = True
                symbols, last, rules = compress(ids, last, base)
                stored = np.diff(np.flatnonzero(last), prepend=-1)
                row = {"part": piece.column(2)[0], "shard": shard, "doc_ids": piece.column(0).to_pylist(), "symbols_of": stored,
                       "ids_of": count, "base": base, "rules": rules.astype(np.uint16).tobytes(),
                       "rule_lengths": rule_lengths(rules, base).astype(np.uint32).tobytes(),
                       "symbols": symbols.astype(np.uint16).tobytes(), "n_ids": len(ids)}
                yield pa.RecordBatch.from_pylist([row | {"part": row["part"].as_py()}], _SHARD_TYPES)
                shard += 1

    (plain.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("part", F.spark_partition_id()).mapInArrow(run, SHARD).write.parquet(path))


_SHARD_TYPES = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("symbols_of", pa.list_(pa.int32())),
    ("ids_of", pa.list_(pa.int32())), ("base", pa.int32()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
    ("symbols", pa.binary()), ("n_ids", pa.int64())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens, and ids_crc32."""
    files = spark.read.schema(SHARD).parquet(path)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], np.uint16).astype(np.int64).reshape(-1, 2)
                ids = expand(np.frombuffer(row["symbols"], np.uint16), rules, row["base"]).astype("<u4")
                ends = np.cumsum(row["ids_of"])
                begins = ends - row["ids_of"]
                raw = memoryview(ids.tobytes())
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "within": begins, "n_tokens": ends - begins,
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * i:4 * j]) for i, j in zip(begins, ends)], pa.int64())})

    before = files.select("part", "shard", F.coalesce(F.sum("n_ids").over(
        Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    read = files.drop("rule_lengths", "n_ids").mapInArrow(
        run, "part int, shard int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return read.join(before, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize all documents to grammar-compressed files and summarise what the files hold.

    ``tokenizer`` is the path of a model file; it defaults to the 49,000-word file in TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    path = f"{Scratch(spark, 'token-files').folder}/files"
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), model, path)
    return read_token_files(spark, path)
