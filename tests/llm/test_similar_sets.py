"""Jaccard join of documents against all pairs compared one by one.  All texts are made up for the tests."""

import re

import numpy as np
import pytest

from cargolens.llm.similar_sets import Bands, similar_documents

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _changed(rng, words, changes):
    words = list(words)
    for at in rng.choice(len(words), changes, replace=False):
        words[at] = f"new{rng.integers(1 << 30)}"
    return words


def _texts():
    rng = np.random.default_rng(11)
    base = [[f"w{rng.integers(3000)}" for _ in range(n)] for n in (12, 30, 60, 150, 400, 900)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "two one", "one  two\nthree", "é è"]
    for words in base:
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            texts.append(" ".join(_changed(rng, words, changes)))
        texts += [" ".join(words[:len(words) * 9 // 10]), " ".join(words) + " and some more", " ".join(words).upper()]
    chain = base[3]
    for _ in range(12):  # each text is near the one before, the last is far from the first
        chain = _changed(rng, chain, 2)
        texts.append(" ".join(chain))
    return texts


def _shingles(text, length=3):
    words = WORDS.findall((text or "").encode().translate(LOWER))
    return {b" ".join(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


def _groups(texts, num=90, den=100):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
             if x and y and den * len(x & y) >= num * len(x | y)]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("num, block", [(90, 1 << 21), (90, 700), (80, 1 << 21)])
def test_groups_equal_brute_force(spark, num, block):
    """Small blocks cut families apart, as happens to very large ones; extra columns carry names used inside."""
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, node int, family string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 3, num, 100, block).collect()}
    assert got == _groups(texts, num)


def test_odd_tables(spark):
    text = "".join(f"a{i} " for i in range(40))
    rows = [(3, text), (3, text), (None, text + "end"), (None, "b c"), (None, None), (5, "b c"), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in similar_documents(docs).collect())))
    assert got == sorted(map(str, [(3, 38, 3), (3, 38, 3), (None, 39, 3), (None, 1, 5), (None, 0, None), (5, 1, 5),
                                   (None, 1, None)]))
    assert similar_documents(docs.where("false")).count() == 0
    huge = spark.createDataFrame([(1, "x" * 3_000_000), (2, " ".join(map(str, range(300_000))))], docs.schema)
    assert {tuple(r) for r in similar_documents(huge).collect()} == {(1, 1, 1), (2, 299_998, 2)}


def test_similar_sets_share_a_tile():
    rng = np.random.default_rng(2)
    bands = Bands(90, 100)
    for size in (5, 10, 11, 12, 27, 100, 1000, 9000):
        for _ in range(20):
            whole = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            other = np.append(whole[:size - size // 19], rng.integers(0, 1 << 63, size // 19, dtype=np.uint64))
            both = [np.sort(whole), np.sort(other)]
            tiles, owner = bands.tiles(np.concatenate(both), np.array([0, size, 2 * size]))
            assert set(tiles[owner == 0]) & set(tiles[owner == 1])
