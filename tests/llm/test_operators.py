"""Training-data operators against brute force, exact round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import base64
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from floodlake.llm import (bpe, forest, frames, langid, licenses, mixing, neardup, quality, textbuf, tokenstore, topk,
                           toxicity)

WORDS = [f"w{i}" for i in range(400)]
#: Rows that any text job has to take: null, empty, blank, one word, a repeated row, other scripts, very long.
ODD = [(None, "no id at all"), (-1, None), (-2, ""), (-3, " \n\t "), (-4, "Word"), (-5, "漢字 😀 é"), (-6, "ab " * 60_000)]


def _documents(spark, rows):
    """Documents with further columns whose names the jobs use themselves."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({"score": F.lit("x"), "kept": F.lit(1), "component_id": F.lit("y"), "ids": F.lit(None)})


def _texts(seed, count, words):
    draw = random.Random(seed)
    return [" ".join(draw.choice(WORDS) for _ in range(words)) for _ in range(count)]


@pytest.fixture()
def vectors(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((20, 16))
    rows = [(i, (centres[i % 20] + 0.1 * draw.standard_normal(16)).tolist()) for i in range(600)]
    rows += [(1000, rows[0][1]), (1100, rows[0][1])]  # ties
    odd = [(2000, None), (2100, []), (2200, [None] * 16), (2300, [float("nan")] * 16), (None, rows[1][1]), (2400, [1.0] * 3)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), rows


def _brute(rows, every, k, score):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = {}
    for at in np.flatnonzero(ids % every == 0):
        s = score(x, x[at])
        order = [i for i in np.lexsort((ids, -s)) if i != at][:k]
        found[int(ids[at])] = [(int(ids[i]), s[i]) for i in order]
    return found


def test_top_k_products_equal_brute_force(spark, vectors):
    got = topk.top_k_products(vectors[0], F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").collect()
    whole = lambda x: np.floor(1024 * x).astype(np.int64)
    want = _brute(vectors[1], 100, 10, lambda x, q: whole(x) @ whole(q))
    found = {q: [(r.vec_id, r.score) for r in got if r.query_id == q] for q in {r.query_id for r in got}}
    assert found == want


def test_sorted_lists_stop_before_their_end_and_keep_the_best():
    rows = np.floor(1024 * np.random.default_rng(6).standard_normal((3000, 32))).astype(np.int64)
    lists = topk.SortedLists(rows)
    for query in rows[::100]:
        possible, read = lists.candidates(query, 11)
        best = np.argsort(-(rows @ query), kind="stable")[:11]
        assert read < len(rows) and set(best) <= set(possible) and len(possible) <= topk.LEFT_OVER * 11


@pytest.mark.parametrize("search", [topk.top_k_products, forest.nearest_by_cosine])
def test_vector_searches_on_odd_tables(spark, search):
    schema = "vec_id long, embedding array<double>, score string, rank string, vector int"
    empty = search(spark.createDataFrame([], schema), F.col("vec_id") % 2 == 0, 3)
    assert empty.columns == ["query_id", "rank", "vec_id", "score"] and empty.count() == 0
    rows = [(i, [1.0, i / 8], "x", None, i) for i in (0, 1, 1, 2, 2)]  # repeated ids count once
    got = search(spark.createDataFrame(rows, schema), F.col("vec_id") % 2 == 0, 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got if r.query_id == 0] == [(0, 1, 1), (0, 2, 2)]
    assert sorted(r.vec_id for r in got if r.query_id == 2) == [0, 1]


def test_forest_finds_nine_tenths_of_the_nearest(spark, vectors):
    got = forest.nearest_by_cosine(vectors[0], F.col("vec_id") % 50 == 0, 5).collect()
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    want = _brute(vectors[1], 50, 5, lambda x, q: unit(x) @ unit(q))
    hits = sum(r.vec_id in dict(want[r.query_id]) for r in got)
    assert len(got) == 5 * len(want) and hits >= 0.9 * len(got)


def test_near_duplicates_equal_all_pairs(spark):
    draw, rows = random.Random(2), []
    for number, text in enumerate(_texts(1, 30, 120)):
        for copy in range(6):
            words = text.split()
            for _ in range(copy):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            rows.append((10 * number + copy, " ".join(words)))
    rows += [(900, "few words"), (901, "Few  words"), *ODD]
    got = {r.doc_id: r for r in neardup.near_duplicates(_documents(spark, rows)).collect()}
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) if doc is not None else []
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    assert {d: r.component_id for d, r in got.items()} == group
    assert all(r.n_shingles == len(sets[d]) for d, r in got.items() if d is not None)


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    rows = []
    for changed in (8, 9, 10, 11, 12):  # words at the end, each in a shingle of its own; 90 shingles in all
        words = [f"t{changed}w{i}" for i in range(94)]
        new = [f"t{changed}n{i}" for i in range(changed)]
        rows += [(changed, " ".join(words)), (100 + changed, " ".join(words[:-changed] + new))]
    got = corpus_pipeline.keep_distinct(spark, _documents(spark, rows), "")
    # 10 changed words leave 80 of 100 shingles shared, 11 leave 79 of 101
    assert sorted(r.doc_id for r in got.collect()) == [8, 9, 10, 11, 12, 111, 112]


def test_byte_level_bpe_equals_the_public_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    rows = ODD + [(i, "".join(draw.choice("ab cdéß漢\n\t  '’s're12٣😀.,!<|>") for _ in range(80))) for i in range(300)]
    for r in bpe.decode(bpe.encode(_documents(spark, rows), path), path).collect():
        text = dict(rows)[r.doc_id] or ""
        assert list(r.ids) == public.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_token_files_read_back_in_order(spark):
    draw = random.Random(5)
    rows = ODD[1:] + [(i, "".join(draw.choice("aB. cdé漢\n 's12|=,") for _ in range(60))) for i in range(200)]
    path = frames.fresh_dir(spark, "test-tokens")
    file = os.path.join(os.environ["TOKENIZER_DIR"], tokenstore.TOKENIZER_FILE)
    tokenstore.write_tokens(_documents(spark, rows), path, file)
    tokenizer, start = Tokenizer.from_file(file), 0
    for r in tokenstore.token_index(spark, path).orderBy("doc_id").collect():
        ids = tokenizer.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids + [tokenstore.END_ID]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_license_phrases(spark):
    rows = ODD + [(1, "All rights\nreserved. x CC BY-NC 4.0, all rights reserved"), (2, "general public"),
                  (3, "Licensed under the Apache License, Version 2.0.")]
    got = {r.doc_id: r for r in licenses.scan_licenses(_documents(spark, rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word) == (3, 0, 9)
    assert (got[1].base_labels, got[1].labels) == ("cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert got[2].labels == "" and got[2].first_word is None and got[3].labels == "apache" and got[-1].n_words == 0


def test_license_names_in_other_notices(spark):
    # notices made up for this test
    notices = [("MIT License", "mit"), ("Licensed under the MIT License (see file).", "mit"),
               ("licensed under the Apache License 2.0", "apache"), ("Apache License, Version 2.0", "apache"),
               ("Apache Software License", "apache"), ("Covered by the Mozilla Public License", "mpl"),
               ("the Lesser General Public License", "gpl,lgpl"), ("3-Clause BSD License", "bsd"),
               ("a license from MIT", ""), ("an Apache server needs no license", ""), ("in source and binary forms", "")]
    rows = [(i, text) for i, (text, _) in enumerate(notices)]
    rows += [(100 + i, "plain words of the public version") for i in range(50)]
    got = {r.doc_id: r for r in licenses.scan_licenses(_documents(spark, rows)).collect()}
    assert [got[i].labels for i in range(len(notices))] == [label for _, label in notices]
    assert 0 < got[0].score < 0.8


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(1, 80), draw.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(documents).toPandas()
    sums = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sums.target.sum() - sums["size"].sum()) < 1 and (sums.target <= 3 * sums["size"] + 1e-6).all()
    assert (abs(sums.taken / sums.target - 1) < 0.01).all() and got.copies.max() <= 3


def test_maximal_segments_by_hand():
    found = toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))
    assert found == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_classifiers_on_held_out_rows(spark, sf001):
    documents, labels = frames.read(spark, sf001, "documents"), frames.read(spark, sf001, "labels")
    good = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out AND quality IS NOT NULL")
    assert good.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    spoken = langid.document_languages(spark, sf001).join(documents, "doc_id").where("held_out AND lang IS NOT NULL")
    assert spoken.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    civil = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL")
    assert civil.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_clean_word_does_not_take_the_score_of_a_toxic_one(spark):
    # words made up for this test: the two differ only in bit 19 of the hash's last 20 bits
    seen = {}
    for word in (f"x{i}" for i in range(20_000)):
        tail = textbuf.hash_word(word) & ((1 << 20) - 1)
        if (other := seen.get(tail ^ (1 << 19))) is not None:
            break
        seen[tail] = word
    rows = list(enumerate(_texts(8, 300, 40)))
    rows = [(i, text + f" {other}" * 20 if i < 100 else text) for i, text in rows]
    rows += [(1000, f"{other} " * 20), (1001, f"{word} " * 20)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(_documents(spark, rows), labels, F.lit(True)).collect()}
    assert (got[1000], got[1001]) == (1, 0)


def test_quality_features_stay_within_their_text():
    texts = ["Word", "", "a", "b c", "", "", " é", "word word", "xy", "z"]
    def features(rows):
        raw = [t.encode() for t in rows]
        found, starts = quality.feature_buckets(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        return [[f[s[i]:s[i + 1]].tolist() for f, s in zip(found, starts)] for i in range(len(rows))]
    assert features(texts) == [features([text])[0] for text in texts]


def test_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(-4, 1, 0), (-5, 0, 1)], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    for rows in (ODD, []):
        documents = _documents(spark, rows).withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
        for result in (quality.score_quality(documents, labels, F.lit(True)), bpe.token_digests(documents, path),
                       toxicity.score_toxicity(documents, labels, F.lit(True)), neardup.near_duplicates(documents),
                       langid.identify(documents, F.lit(True)), licenses.scan_licenses(documents),
                       mixing.mix_sources(documents)):
            assert result.count() == len(rows)


def test_words_do_not_run_on_into_the_next_text():
    data, flags = np.frombuffer(b"abab cd", np.uint8), textbuf.byte_class("spaced")
    hashes, bounds = textbuf.word_hashes(data, np.array([0, 2, 4, 7]), flags)
    assert bounds.tolist() == [0, 1, 2, 3] and hashes[0] == hashes[1] == textbuf.hash_word("ab")


def test_long_pieces_take_time_in_proportion(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    vocabulary, draw = bpe.Vocabulary.read(path), random.Random(11)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.rank_of, special_tokens={})
    pieces = ["".join(draw.choices("abcdeinorst", k=size)) for size in (999, 1000, 5000)] + ["a" * 3000, "abab" * 900]
    ids, counts = vocabulary.encode_pieces([p.encode() for p in pieces])
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [public.encode_ordinary(p) for p in pieces]
    before = time.process_time()
    vocabulary.encode_pieces(["".join(draw.choices("abcdeinorst", k=400_000)).encode()])
    assert time.process_time() - before < 60  # a matrix of one row would take over half an hour


def test_many_segments_take_time_in_proportion():
    before = time.process_time()
    assert len(toxicity.maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000
    assert time.process_time() - before < 20


def _plain_segments(scores):
    """Maximal segments by their definition: the best one, then those on either side of it."""
    if not (scores > 0).any():
        return []
    spans = [(scores[a:z].sum(), a - z, a, z) for a in range(len(scores)) for z in range(a + 1, len(scores) + 1)]
    best = max(s for s, *_ in spans)
    _, _, first, last = max((x for x in spans if x[0] == best), key=lambda x: x[1])
    right = [(a + last, z + last, s) for a, z, s in _plain_segments(scores[last:])]
    return [*_plain_segments(scores[:first]), (first, last, best), *right]


def test_segments_equal_their_definition():
    draw = np.random.default_rng(12)
    for _ in range(60):
        scores = draw.integers(-40, 30, 14) + draw.random(14)
        found = toxicity.maximal_segments(scores)
        assert [(a, z) for a, z, _ in found] == [(a, z) for a, z, _ in _plain_segments(scores)]


def test_token_index_with_repeated_and_missing_ids(spark):
    rows = [(7, "a b c d e"), (7, "a"), (7, "a b"), (None, "x y"), (None, ""), (3, "a b c"), (7, "a")]
    path = frames.fresh_dir(spark, "test-tokens")
    file = os.path.join(os.environ["TOKENIZER_DIR"], tokenstore.TOKENIZER_FILE)
    tokenstore.write_tokens(_documents(spark, rows), path, file)
    start, stored = 0, sorted(((r.doc_id is not None, r.doc_id or 0, r.start, r.n_tokens)
                               for r in tokenstore.token_index(spark, path).collect()))
    assert [n for *_, n in stored] == [1, 3, 4, 2, 2, 3, 6]
    for *_, at, size in stored:
        assert at == start
        start += size


def test_mix_keeps_large_ids_beside_missing_ones(spark):
    rows = [((1 << 53) + 1, "a b", "x"), (None, "a", "x"), (5, "a b c", None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in got.collect()} == {(1 << 53) + 1, None, 5}


def test_texts_that_share_an_id_are_judged_by_themselves(spark):
    first, second, third = _texts(21, 3, 40)
    rows = [(5, first), (5, second), (5, second), (3, first), (9, second + " end"), (9, third), (None, first), (2, None)]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in neardup.near_duplicates(_documents(spark, rows)).collect()}
    assert got == {(5, 36, 3), (5, 36, 5), (3, 36, 3), (9, 37, 5), (9, 36, 9), (None, 36, None), (2, 0, 2)}
    kept = corpus_pipeline.keep_distinct(spark, _documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(5, second), (3, first), (9, third), (0, first), (2, "")])
