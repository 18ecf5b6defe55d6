"""Text operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests; the odd ones hold nulls, blanks and repeated rows.
"""

import hashlib
import json
import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargolens.llm import grammar, latent, licences, neighbours, phrases, pieces, quality, simhash
from cargolens.llm.blocks import store_blocks
from cargolens.llm.scratch import Scratch

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _texts():
    rng = np.random.default_rng(3)
    vocabulary = ["the", "Of", "and", "été", "run,", "Box", "über", "sky.", "tree", "a", "walk", "漢字"]
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    long = text(90)
    return [None, "", "  \t\n", "one", "One", long, long, long[:250] + " changed here " + long[250:], text(19), text(20),
            "same " * 60, "x y  double  blank\nline ", long.upper(), text(400), *(text(40) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, i, "x", 0) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, block int, score string, row int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_simhash_groups_equal_brute_force(docs, nothing):
    prints = {}
    for i, t in enumerate(_texts()):
        words = WORDS.findall((t or "").encode().translate(LOWER))
        runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = _by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == \
        {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    a, b, c = ("".join(f"{letter}{i} " for i in range(50)) for letter in "abc")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (2, c)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (2, c)])


def test_repeated_passages_equal_brute_force(docs, nothing):
    seen, want = set(), {}
    for i, t in enumerate(_texts()):
        words = WORDS.findall((t or "").encode())
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        kept = [w for w, g in zip(words, gone) if not g]
        want[i] = (len(words), sum(gone), hashlib.sha256(b" ".join(kept)).hexdigest(), kept)
    got = _by_id(phrases.kept_word_digests(docs))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: w[:3] for i, w in want.items()}
    cut = phrases.without_repeats(docs)
    assert cut.columns == docs.columns
    for i, r in _by_id(cut).items():
        assert WORDS.findall((r["text"] or "").encode()) == want[i][3]
        assert want[i][1] or r["text"] == _texts()[i]
    assert phrases.kept_word_digests(nothing).count() == 0


def test_quality_ranking_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        words = rng.choice(["water", "flows", "under", "the", "bridge", "and", "away."], 60)
        rows.append((i, " ".join(w if i % 3 else w.upper() + "!!" for w in words), int(i % 3 > 0)))
    docs = spark.createDataFrame([*rows, (None, None, 1)], "doc_id long, text string, quality int")
    model = quality.train(docs, docs.where("doc_id < 200").select("doc_id", "quality"))
    scored = _by_id(quality.score(docs, model))
    assert all((scored[i]["score"] >= quality.ACCEPT) == bool(q) for i, _, q in rows if i >= 200)
    assert 0 <= scored[None]["score"] <= 1
    assert quality.keep_good(docs, model).columns == docs.columns


def test_one_class_of_labels_accepts_or_rejects_all(docs):
    for good in (0, 1):
        model = quality.train(docs, docs.select("doc_id", F.lit(good).alias("quality")))
        assert {r["score"] >= quality.ACCEPT for r in quality.score(docs, model).collect()} == {bool(good)}


def test_benchmark_items_are_found_whole_and_paraphrased(spark, docs, nothing):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 6))
    items = [[word() for _ in range(30)] for _ in range(5)]
    noise = lambda: " ".join(word() for _ in range(150))
    changed = [w if k % 10 else word() for k, w in enumerate(items[3])]
    rows = [(0, noise() + " " + " ".join(items[2]) + " " + noise()), (1, noise()), (2, " ".join(changed)), (3, None),
            (4, " ".join(items[1][:12]) + " " + noise())]
    bench = latent.read_benchmark(spark.createDataFrame(
        [*((i, " ".join(w)) for i, w in enumerate(items)), (9, None), (10, "")], "item_id long, text string"))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    space = latent.fit_space(table, bench)
    assert {(r["doc_id"], r["item_id"]) for r in latent.find_leaks(table, space).collect()} == {(0, 2), (2, 3)}
    assert {r["doc_id"] for r in latent.without_leaks(table, space).collect()} == {1, 3, 4}
    assert latent.find_leaks(nothing, latent.fit_space(nothing, bench)).count() == 0


def test_frequent_benchmark_items_are_found_in_every_copy(spark):
    rng = np.random.default_rng(4)
    fill, rare = [f"fill{i}" for i in range(60)], [f"rare{i}" for i in range(400)]
    items = [" ".join(f"asked{i}" for i in range(30)), " ".join(rng.permutation(fill)[:30]),
             *(" ".join(rng.choice(rare, 30)) for _ in range(20))]
    text = lambda i: " ".join([*rng.choice(fill, 35), *([items[0]] if i % 3 == 0 else [items[1]] if i % 50 == 1 else []),
                               *rng.choice(fill + rare[:20], 35)])
    table = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    bench = latent.read_benchmark(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = {(r["doc_id"], r["item_id"]) for r in latent.find_leaks(table, latent.fit_space(table, bench)).collect()}
    assert found >= {(i, 0) for i in range(0, 600, 3)}
    assert found >= {(i, 1) for i in range(1, 600, 50) if i % 3}


def test_long_chunks_have_the_ids_of_the_plain_recursion(monkeypatch):
    """Without spaces: mixed characters, one letter repeated, unknown characters, runs of blanks."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("漢字中国人日本語a-é"), 300)), "a" * 333, "é▁🙂" * 60, "ab" + " " * 200 + "=" * 77, None, "x y", "",
             "".join(map(chr, rng.integers(0x20, 0x2000, 300)))]
    monkeypatch.setattr(pieces, "BLOCK", 100)
    cut, first = model.encode(pa.array(texts))
    monkeypatch.setattr(pieces, "LONG", 1 << 40)
    plain, first_plain = model.encode(pa.array(texts))
    assert cut.tolist() == plain.tolist() and first.tolist() == first_plain.tolist()


def test_a_very_long_text_without_spaces_is_restored(spark):
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = spark.createDataFrame([(1, "漢字中国人日本語" * 40_000), (2, "z" * 200_000)], "doc_id long, text string")
    assert [r["restored"] for r in pieces.encode_documents(texts, model).collect()] == [True, True]


def test_pieces_have_the_best_score_and_restore_every_text(docs):
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(r["restored"] for r in pieces.encode_documents(docs, model).collect())
    scores = {int(i): s for _, ids, values in model.by_length.values() for i, s in zip(ids, values)}
    known = {bytes(model.data[model.start[i]:model.start[i + 1]]): s for i, s in scores.items()}
    for text in ("hello world", "unbelievable", " two  blanks "):
        raw, best = b" " + text.encode(), [0.0]
        for end in range(1, len(raw) + 1):
            best.append(max(best[s] + known[raw[s:end]] for s in range(end) if raw[s:end] in known))
        ids, _ = model.encode(pa.array([text]))
        assert sum(scores[int(i)] for i in ids) == pytest.approx(best[-1])


def test_token_files_hold_the_tokenizers_ids(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    grammar.write_token_files(docs, open(path, encoding="utf-8").read(), f"{scratch}/files")
    tokenizer, start = Tokenizer.from_file(path), 0
    got, shard = _by_id(grammar.read_token_files(spark, f"{scratch}/files")), spark.read.parquet(f"{scratch}/files").first().asDict()
    for i, text in enumerate(_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(got[i])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert grammar.read_document(shard, i).tolist() == ids
        for begin, end in [(0, 1), (3, 40), (max(len(ids) - 2, 0), None), (5, 5), (len(ids), None)]:
            assert grammar.read_document(shard, i, begin, end).tolist() == ids[begin:end]
        start += len(ids)



def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)).round(3)
    x[:400] = x[0]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10, list_size=100).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    want = set()
    for q in range(0, 3000, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        want |= {(q, int(i)) for i in np.lexsort((np.arange(3000), far))[:10]}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)
    assert {p for p in found if p[0] == 0} == {(0, i) for i in range(1, 11)}
    assert neighbours.nearest_neighbours(table.where("false"), table).count() == 0


def test_neighbours_are_found_among_many_more_lists_than_probes(spark):
    x = np.random.default_rng(2).normal(size=(24_000, 16)).round(3)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x))}))
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 400 = 0"), k=10, list_size=12).collect()
    hits = 0
    for q in range(0, len(x), 400):
        far = ((x - x[q]) ** 2).sum(1)
        far[q] = np.inf
        hits += len({r["vec_id"] for r in got if r["query_id"] == q} & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.9 * 600


def test_licences_by_sentences_in_order(spark):
    grant, notice = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-notice"]
    rows = [(1, f"Intro\n{grant[:80]}\n{grant[80:]}\n\n{notice} More."), (2, f"{notice} {grant}"), (3, None),
            (4, "Some text.\nLicensed under the Apache License, Version 2.0."), (5, "The MIT License is short.")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"], len(r["sentences"])) for r in got} == {(1, "MIT", 2), (4, "Apache-2.0", 1)}


def test_reserved_rights_and_notices_of_every_licence_family(spark):
    free = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    by, later = "as published by\nthe Free Software Foundation; either", "or (at your option) any later version."
    bsd = "\n".join(licences.SENTENCES[f"bsd-{part}"] for part in ("grant", "source", "binary"))
    texts = {
        "Copyright 2020 Made-up Name. All rights reserved.": "All-Rights-Reserved",
        f"Copyright 2020 Made-up Name. All rights reserved.\n\n{bsd}": "BSD-2-Clause",
        f"This program {free} General\nPublic License {by} version 2 of the License, {later}\n\nThis program is distributed "
        "in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without more.": "GPL-2.0-or-later",
        f"This program {free} General Public License version 2 as published by the Free Software Foundation.": "GPL-2.0-only",
        f"This library {free} Lesser General Public License {by} version 2.1 of the License, {later}": "LGPL-2.1-or-later",
        f"This program {free} Affero General Public License {by} version 3 of the License, {later}": "AGPL-3.0-or-later",
        f"This program {free} General Public License {by} version 3 of the License, {later}": "GPL-3.0-or-later",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
        "which is available at https://www.eclipse.org/legal/epl-2.0/\n": "EPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "They reserved all rights to the hall.": None,
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r["doc_id"], r["licence"]) for r in licences.find_licences(table).collect())
    assert got == [(i, licence) for i, licence in enumerate(texts.values()) if licence]


def test_blocks_share_buckets_beyond_the_limit(spark, docs):
    """Small blocks and a low limit stand for a table of many terabytes."""
    texts = {i: t or "" for i, t in enumerate(_texts())}
    spark.conf.set("spark.sql.sources.bucketing.maxBuckets", 3)
    try:
        blocks = store_blocks(docs, Scratch(spark, "blocks"), block_bytes=300)
        assert blocks.count > 3
        lengths = lambda table: pa.table({"doc_id": table["c0"], "n": pa.compute.binary_length(table["c1"]).fill_null(0).cast(pa.int64()),
                                          "block": table["block"]})
        got = blocks.each(lengths, "doc_id long, n long, block int").collect()
        assert {r.doc_id: r.n for r in got} == {i: len(t.encode()) for i, t in texts.items()}
        assert len({r.block for r in got}) > 3
        blocks.drop()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.maxBuckets")
