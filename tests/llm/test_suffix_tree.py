"""Suffix-tree scores against a tree kept in dictionaries.  All texts are made up for the tests."""

import re
from collections import Counter, defaultdict
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.llm import suffix_tree
from cargolens.llm.scratch import Scratch
from cargolens.llm.suffix_tree import LEAST_GAIN

STRENGTH = 3.0  # little, for little text

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _texts():
    rng = np.random.default_rng(4)
    words = np.array(["the", "Of", "and", "été", "run,", "Box", "über", "sky.", "tree", "a", "walk", "漢字"])
    step = rng.dirichlet(np.full(12, 0.15), (12, 12))  # the next word depends on the last two
    texts = [None, "", " \n", "only", "Only"]
    for _ in range(60):
        said = [0, 1]
        for _ in range(rng.integers(5, 80)):
            said.append(rng.choice(12, p=step[said[-2], said[-1]]))
        texts.append(" ".join(words[said]))
    return texts + texts[9:12]


def _by_hand(texts, train, longest):
    """log10 probability of each text; contexts are tuples of the tokens before, the text's start included."""
    token = [[*WORDS.findall((t or "").encode().translate(LOWER)), None] for t in texts]
    counts = Counter(w for t, ok in zip(token, train) if ok for w in t)
    total, known = sum(counts.values()), len(counts)
    follow = defaultdict(Counter)
    for t, ok in zip(token, train):
        for i in range(len(t) * ok):
            for k in range(1, longest + 1):
                if i - k >= -1:
                    follow[tuple(([None] + t)[i - k + 1:i + 1])][t[i]] += 1

    kept = {}

    def p(context, word, found=None):
        if not context:
            return (counts[word] + 1) / (total + known + 1)
        shorter = p(context[1:], word)
        if found is None and not keeps(context):
            return shorter
        own, n = follow[context][word] - (found or 0), sum(follow[context].values()) - (found or 0)
        return (own + STRENGTH * shorter) / (n + STRENGTH)

    def keeps(context):
        if context not in kept:
            n = sum(follow[context].values())
            kept[context] = n >= 2 and (len(context) == 1 or keeps(context[1:])) and sum(
                c * log(p(context, w, 1) / p(context[1:], w)) for w, c in follow[context].items()) >= LEAST_GAIN
        return kept[context]

    scores = []
    for t in token:
        padded = [None] + t
        scores.append(sum(log10(p(tuple(padded[max(0, i + 1 - longest):i + 1]), w)) for i, w in enumerate(t)))
    return token, counts, total, scores, kept


@pytest.mark.parametrize("longest", [1, 2])
def test_scores_equal_a_tree_in_dictionaries(spark, longest):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, round int").repartition(3)
    token, counts, total, scores, kept = _by_hand(texts, [i % 4 != 0 for i in range(len(texts))], longest)
    assert 0 < sum(kept.values()) < len(kept) and any(len(c) == longest for c, ok in kept.items() if ok)
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0, Scratch(spark, "test"), longest, STRENGTH).collect()}
    for i, words in enumerate(token):
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score == pytest.approx(scores[i], rel=1e-6), texts[i]
    held = [i for i in range(len(texts)) if i % 4 == 0]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None), (4, "x" * 2_000_000)], "doc_id long, text string")
    got = suffix_tree.score_texts(docs, F.lit(False), Scratch(spark, "test")).collect()
    assert len(got) == 4 and {(r.n_known, r.train_tokens, r.base_score) for r in got} == {(0, 0, 0.0)}
    assert suffix_tree.score_texts(docs.where("false"), F.lit(True), Scratch(spark, "test")).count() == 0


def test_counts_beyond_32_bits():
    """Answers to the first round keep every unit of a count."""
    token, first = np.array([5, 7, suffix_tree.END], np.uint64), np.array([0, 3])
    with pytest.raises(suffix_tree._Open) as question:
        suffix_tree.score_tokens(token, first, np.ones(3, bool), suffix_tree._Sums({}, 0, 1), 0, 0)
    keys = question.value.args[1]
    assert (keys & suffix_tree.SINGLE).sum() == 3 and len(keys) == 6  # three tokens, and each with the one before it
    answer = np.full(len(keys), 2.0 ** 40 + 1)
    count, = suffix_tree._Sums({0: answer}, 1, 1).ask((keys, np.ones(len(keys))))
    assert count.tolist() == [2 ** 40 + 1] * 6
