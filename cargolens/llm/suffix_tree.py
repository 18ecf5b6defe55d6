"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts: the last one, two, ... tokens before a word.  A context is kept if its suffix
is and if it predicts what follows better than its suffix does.  This divergence is measured on the training
text itself, each occurrence predicted from the others, so a context seen twice with different words is
worth nothing.  Each distribution is smoothed towards that of the shorter context.  The longest kept context
scores a word.

No task holds the tree.  Documents lie in blocks; a block asks for the corpus-wide sums that its own words and
contexts need, and gets them back in the order of its question.  The first round of questions counts tokens and
pairs; each further one lengthens the contexts by a token.  Tokens and contexts are told apart by 64-bit hashes,
whose last bit marks the single tokens of the first round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cargolens.llm.blocks import store_blocks
from cargolens.llm.scratch import Scratch
from cargolens.llm.words import hash_words, mix, split_words

END = np.uint64(0xE7D)  # what ends a text; the first word of a text follows it, too
LONGEST = 2      # tokens in a context
STRENGTH = 200.0  # occurrences that the shorter context is worth
LEAST_GAIN = 3.0  # nats by which a context must predict its occurrences better than its suffix
SINGLE = np.uint64(1)  # last bit of the hash of a token by itself
_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_ANSWER = "block int, round int, bucket int, sums binary, distinct long, total double"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and one end per text, and where each text's tokens begin."""
    words = split_words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.uint64)
    inner = np.ones(len(out), bool)
    inner[first[1:] - 1] = False
    out[inner] = hash_words(words)
    return out, first


class _Open(Exception):
    """Sums over the whole corpus that a block needs before it can go on: keys, and its own share of each."""


class _Sums:
    """Corpus-wide sums by key.  Rounds that are answered are read; the first that isn't is raised.

    A block may have nothing to ask in a round; then there is no answer for it.
    """

    def __init__(self, answers: dict[int, np.ndarray], rounds: int, buckets: int):
        self.answers, self.rounds, self.buckets, self.round = answers, rounds, buckets, 0

    def ask(self, *questions: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """For each (keys, values): the sum of all values in the corpus under each key."""
        keys = np.concatenate([k for k, _ in questions])
        which, distinct = pd.factorize(keys)
        bucket = (distinct >> np.uint64(32)) % np.uint64(self.buckets)
        order = np.argsort(bucket.astype(np.uint16) if self.buckets <= 1 << 16 else bucket, kind="stable")  # short ones sort faster
        if self.round == self.rounds:
            own = np.bincount(which, np.concatenate([v for _, v in questions]), len(distinct))
            raise _Open(bucket[order].astype(np.int64), distinct[order], own[order])
        sums = np.empty(len(distinct))
        sums[order] = self.answers.get(self.round, ())
        self.round += 1
        return np.split(sums[which], np.cumsum([len(k) for k, _ in questions])[:-1])


def score_tokens(token: np.ndarray, first: np.ndarray, train: np.ndarray, sums: _Sums, total: float, distinct: float,
                 longest: int = LONGEST, strength: float = STRENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Training count and natural log probability of every token; ``train`` marks training tokens.

    ``total`` and ``distinct`` count training tokens; they are needed from the second round on.
    """
    weight = train.astype(float)
    place = np.arange(len(token)) - np.repeat(first[:-1], np.diff(first))
    begins = place == 0

    def grow(context: np.ndarray, length: int) -> np.ndarray:
        """The context with one more token in front; a text's start counts as a token, nothing lies before it."""
        before = np.full(len(token), END, np.uint64)
        before[length:] = token[:-length]
        before[place < length] = END
        return mix(context * _FACTOR + before + np.uint64(length))

    grown = grow(np.ones(len(token), np.uint64), 1)
    count, pairs = sums.ask((mix(token) | SINGLE, weight), (mix(grown ^ (token * _FACTOR)) & ~SINGLE, weight))
    p = (count + 1) / (total + distinct + 1)
    reached = np.arange(len(token))  # where the context one token shorter is kept, or may yet be
    seen = count                     # how often the training text has that context and then the token
    tried = None                     # contexts of the last length, until their gain is known
    for length in range(1, longest + 2):
        questions = []
        if length <= longest:
            times = np.append(0.0, seen[:-1])  # how often the training text has the longer context
            times[begins] = count[first[1:] - 1] if length == 1 else 0
            at = reached[times[reached] >= 2]
            if length > 1:
                grown = grow(context, length)
                questions.append((mix(grown[at] ^ (token[at] * _FACTOR)), weight[at]))
        if tried is not None:
            questions.append((context[tried[0]], tried[2]))
        answers = sums.ask(*questions) if questions else [pairs[at]]
        if tried is not None:
            keep = answers[-1] >= LEAST_GAIN
            kept = tried[0][keep]
            p[kept] = tried[1][keep]
        if length > longest:
            break
        seen = np.zeros(len(token))
        seen[at] = answers[0]
        if tried is not None:
            at = np.intersect1d(at, kept, assume_unique=True)
        pair, n, shorter = seen[at], times[at], p[at]
        longer = (pair + strength * shorter) / (n + strength)
        others = (np.maximum(pair - 1, 0) + strength * shorter) / (np.maximum(n - 1, 0) + strength)
        tried = (at, longer, weight[at] * np.log(others / shorter))
        context, reached = grown, at
    return count, np.log(p)


def score_texts(docs: DataFrame, train: Column, scratch: Scratch, longest: int = LONGEST,
                strength: float = STRENGTH) -> DataFrame:
    """Scores of all documents by a model of those where ``train`` holds.

    Returns doc_id, train, n_tokens, n_known, train_tokens, base_score (single tokens with one added
    to each count) and score (the tree), both log10 probabilities.  Null texts count as empty: one
    end token.  Without training documents every token is unknown.  Repeated rows and null ids are documents
    like any other.
    """
    blocks = store_blocks(docs.select("doc_id", F.col("text").cast("string").alias("text"), train.alias("train")), scratch)
    buckets = blocks.count

    def replay(table: pa.Table, told: pa.Table | None, rounds: int, totals: tuple[float, float]):
        token, first = tokens_of(table["c1"])
        answers = {}
        if told is not None and told.num_rows:
            told = told.sort_by([("round", "ascending"), ("bucket", "ascending")])
            packed, of = told["sums"].to_pylist(), np.asarray(told["round"])
            answers = {r: np.frombuffer(b"".join(packed[i] for i in np.flatnonzero(of == r)), np.float32 if r else np.float64)
                       .astype(float) for r in np.unique(of).tolist()}
        known = np.repeat(np.asarray(table["c2"]), np.diff(first))
        return token, first, score_tokens(token, first, known, _Sums(answers, rounds, buckets), *totals, longest, strength)

    def question(number: int, totals: tuple[float, float]):
        def run(table: pa.Table, told: pa.Table | None = None) -> pa.Table:
            try:
                replay(table, told, number, totals)
            except _Open as found:
                bucket, keys, own = found.args
            own = own.astype(np.float32 if number else np.uint32)  # a block has fewer tokens than that
            at = np.flatnonzero(np.diff(bucket, prepend=-1))
            cut = lambda values: pa.array([v.tobytes() for v in np.split(values, at[1:])] if len(at) else [], pa.binary())
            return pa.table({"block": pa.array(np.full(len(at), table["block"][0].as_py()), pa.int32()),
                             "bucket": pa.array(bucket[at], pa.int32()), "keys": cut(keys), "own": cut(own)})
        return run

    def add(number: int):
        def run(table: pa.Table) -> pa.Table:
            keys = [np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]]
            which, distinct = pd.factorize(np.concatenate(keys))
            own = np.concatenate([np.frombuffer(v.as_py(), np.float32 if number else np.uint32) for v in table["own"]])
            sums = np.bincount(which, own, len(distinct))
            back = np.split(sums[which].astype(np.float32 if number else np.float64), np.cumsum([len(k) for k in keys])[:-1])
            none = [0] * (len(keys) - 1)
            single = (distinct & SINGLE).astype(bool)  # what the totals count; only the first round's are read
            return pa.table({"block": table["block"], "round": pa.array(np.full(len(keys), number), pa.int32()),
                             "bucket": table["bucket"], "sums": pa.array([b.tobytes() for b in back], pa.binary()),
                             "distinct": pa.array([int((sums[single] > 0).sum()), *none], pa.int64()),
                             "total": pa.array([float(sums[single].sum()), *none], pa.float64())})
        return run

    told, totals = None, (0.0, 0.0)
    for number in range(longest + 1):
        schema = "block int, bucket int, keys binary, own binary"
        ask = question(number, totals)
        asked = blocks.each(ask, schema) if told is None else blocks.meet(told, ask, schema)
        answered = scratch.save(asked.groupBy("bucket").applyInArrow(add(number), _ANSWER))
        if number == 0:
            row = answered.agg(F.sum("total"), F.sum("distinct")).first()
            totals = (row[0] or 0.0, float(row[1] or 0))
        told = answered.drop("distinct", "total") if told is None else told.union(answered.drop("distinct", "total"))

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        token, first, (count, logs) = replay(table, told, longest + 1, totals)
        of_text = lambda values: np.add.reduceat(values, first[:-1])
        base = np.log10(count + 1) - np.log10(totals[0] + totals[1] + 1)
        return pa.table({
            "doc_id": table["c0"].cast(pa.int64()), "train": table["c2"], "n_tokens": np.diff(first),
            "n_known": of_text((count > 0).astype(np.int64)), "train_tokens": np.full(len(first) - 1, int(totals[0])),
            "base_score": of_text(base), "score": of_text(logs) / np.log(10)})

    out = scratch.finish(blocks.meet(told, score, "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, "
                                                  "base_score double, score double"))
    blocks.drop()
    return out


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    train = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2, F.lit(True))
    scored = score_texts(docs, train, Scratch(spark, "suffix-tree"))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
