"""Removal of passages that occur again: every repeat of ``window`` words, across all documents.

1. Confirm recurring phrases.  Each window of words is represented by one short phrase inside it,
   the one with the smallest hash, so equal windows choose equal phrases.  Buckets count them.
2. Compile an Aho-Corasick automaton per block of documents from the recurring phrases that the
   block asked about, and stream the block's documents through it to locate every occurrence.
3. Windows around an occurrence are compared over the whole corpus, and the first one stays.

Words enter the automaton as 16-bit codes of two characters each.  A small alphabet keeps every state's
list of next characters short.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cargolens.llm.blocks import ASKED, Blocks, all_keys, answer, ask, store_blocks
from cargolens.llm.scratch import Scratch
from cargolens.llm.words import Words, hash_runs, hash_words, join_words, split_words

PHRASE = 6


def _codes(hashes: np.ndarray) -> np.ndarray:
    """A 16-bit code per word."""
    return hashes.astype(np.uint16)


def _windows(words: Words, window: int) -> np.ndarray:
    """Start of every window that lies within one text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(last)) + window <= last)


def _chosen_phrases(codes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For every window start, the position of the phrase with the smallest hash in the window."""
    span = window - PHRASE + 1  # phrases in a window
    step = 1 << span.bit_length()
    low = np.uint64(step - 1)
    hashes = hash_runs(codes.astype(np.uint64), PHRASE)
    least = (hashes & ~low) | (np.arange(len(hashes)).astype(np.uint64) & low)  # the low bits tell the position
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[starts], least[starts + span - width]) if len(starts) else least[:0]
    return starts + ((least & low).astype(np.int64) - starts) % step


def _recurring(sent: list[bytes], twice: np.ndarray, block: np.ndarray) -> list[np.ndarray]:
    """Of each question's phrases, those that several blocks have, or one block repeatedly."""
    keys = [np.frombuffer(k, np.uint16).reshape(-1, PHRASE) for k in sent]
    rows = np.concatenate(keys)
    weight = np.concatenate([1 + (np.arange(len(k)) < n) for k, n in zip(keys, twice)])
    _, which = np.unique(hash_runs(rows.ravel().astype(np.uint64), PHRASE)[::PHRASE], return_inverse=True)
    again = np.bincount(which, weight)[which] > 1
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return [k[a] for k, a in zip(keys, np.split(again, cuts))]


def _seen_before(sent: list[bytes], _: np.ndarray, block: np.ndarray) -> list[np.ndarray]:
    """Of each question's windows, those that an earlier block has as well."""
    keys = [np.frombuffer(k, np.uint64) for k in sent]
    rows, owner = np.concatenate(keys), np.repeat(block, [len(k) for k in keys])
    order = np.lexsort((owner, rows))
    new = np.diff(rows[order], prepend=~rows[order][:1]) != 0
    earliest = np.empty(len(rows), owner.dtype)
    earliest[order] = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return [k[a] for k, a in zip(keys, np.split(earliest < owner, cuts))]


def _locate(codes: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Whether one of the phrases begins at each position."""
    found = np.zeros(len(codes), bool)
    if len(phrases) and len(codes):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        text, size = phrases.tobytes().decode("latin-1"), 2 * PHRASE
        for i in range(0, len(text), size):
            automaton.add_word(text[i:i + size])
        automaton.make_automaton()
        ends = np.fromiter((end for end, _ in automaton.iter(codes.tobytes().decode("latin-1"))), np.int64)
        begins = ends - size + 1
        found[begins[begins % 2 == 0] // 2] = True  # a word begins at an even place only
    return found


def repeated_words(words: Words, seen: np.ndarray, window: int) -> np.ndarray:
    """Words covered by a window that an earlier block has (``seen``) or this block had before."""
    starts = _windows(words, window)
    digests = hash_runs(hash_words(words), window)[starts] if len(starts) else np.zeros(0, np.uint64)
    again = np.ones(len(digests), bool)
    again[np.unique(digests, return_index=True)[1]] = False
    if len(seen):
        seen = np.sort(seen)
        again |= seen[np.minimum(np.searchsorted(seen, digests), len(seen) - 1)] == digests
    cover = np.zeros(len(words.start) + 1, np.int64)
    cover[starts[again]] += 1
    cover[starts[again] + window] -= 1
    return np.cumsum(cover[:-1]) > 0


def find_repeats(docs: DataFrame, scratch: Scratch, window: int) -> tuple[Blocks, DataFrame]:
    """The stored blocks, and for each block its windows that earlier blocks have."""
    if window < 2 * PHRASE:
        raise ValueError(f"window must be at least {2 * PHRASE} words")
    blocks = store_blocks(docs, scratch)
    text, buckets = f"c{blocks.names.index('text')}", blocks.count

    def phrases(table: pa.Table) -> pa.Table:
        codes = _codes(hash_words(words := split_words(table[text])))
        chosen = np.zeros(len(codes), bool)
        chosen[_chosen_phrases(codes, _windows(words, window), window)] = True
        at = np.flatnonzero(chosen)
        hashes, first, times = np.unique(hash_runs(codes.astype(np.uint64), PHRASE)[at] if len(at) else at.astype(np.uint64),
                                         return_index=True, return_counts=True)
        keys = codes[at[first][:, None] + np.arange(PHRASE)]
        return ask(table["block"][0].as_py(), hashes, keys, times > 1, buckets)

    recurring = scratch.save(answer(blocks.each(phrases, ASKED), _recurring))

    def windows(table: pa.Table, known: pa.Table) -> pa.Table:
        hashes = hash_words(words := split_words(table[text]))
        codes, starts = _codes(hashes), _windows(words, window)
        found = _locate(codes, all_keys(known, np.uint16, PHRASE).reshape(-1, PHRASE))
        starts = starts[found[_chosen_phrases(codes, starts, window)]]
        digests = np.unique(hash_runs(hashes, window)[starts]) if len(starts) else np.zeros(0, np.uint64)
        return ask(table["block"][0].as_py(), digests, digests, np.zeros(len(digests), bool), buckets)

    return blocks, scratch.save(answer(blocks.meet(recurring, windows, ASKED), _seen_before))


def kept_word_digests(docs: DataFrame, window: int = 20) -> DataFrame:
    """Per document: doc_id, words, removed words, and SHA-256 of the kept words joined by spaces.

    Null and empty texts have no words.  Documents with the same id count in the order of their
    texts, and null ids come first.  Windows are told apart by 64-bit digests.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    blocks, seen = find_repeats(docs.select("doc_id", "text"), scratch, window)

    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        words = split_words(table["c1"])
        gone = repeated_words(words, all_keys(known, np.uint64), window)
        data, start, end = join_words(words, ~gone)
        raw, kept = data.tobytes(), np.concatenate([[0], np.cumsum(~gone)])[words.first]
        digests = [hashlib.sha256(raw[start[i]:end[j - 1]] if j > i else b"").hexdigest()
                   for i, j in zip(kept[:-1], kept[1:])]
        total = np.diff(words.first)
        return pa.table({"doc_id": table["c0"].cast(pa.int64()), "n_words": total,
                         "n_removed": total - np.diff(kept), "kept_sha256": digests})

    out = scratch.finish(blocks.meet(seen, run, "doc_id long, n_words long, n_removed long, kept_sha256 string"))
    blocks.drop()
    return out


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """The documents with repeated passages cut out of their texts; all other text is unchanged."""
    scratch = Scratch(docs.sparkSession, "repeats")
    blocks, seen = find_repeats(docs, scratch, window)
    at, width = blocks.names.index("text"), len(blocks.names)

    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        words = split_words(table[f"c{at}"])
        gone = repeated_words(words, all_keys(known, np.uint64), window)
        texts = table[f"c{at}"].to_pylist()
        for i in np.unique(words.doc_of_word()[gone]):
            a, b = words.first[i], words.first[i + 1]
            origin, raw = words.start[a], texts[i].encode()
            lead = len(raw) - len(raw.lstrip(b" \t\n\v\f\r"))
            ends = np.append(words.start[a + 1:b] - origin + lead, len(raw))
            texts[i] = b"".join(raw[s - origin + lead:e] for s, e, g in
                                zip(words.start[a:b], ends, gone[a:b]) if not g).decode()
        table = table.select([f"c{i}" for i in range(width)])
        return table.set_column(at, f"c{at}", pa.array(texts, table.schema.field(at).type))

    schema = blocks.docs.select(*[f"c{i}" for i in range(width)]).schema
    out = scratch.finish(blocks.meet(seen, run, schema).toDF(*blocks.names))
    blocks.drop()
    return out


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when repeats of twenty or more words are removed."""
    return kept_word_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), window=20)
