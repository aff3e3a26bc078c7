"""Whitening, SimHash groups and importance resampling against plain versions of the same rules, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from floodlake.llm import resampling, simhash, whitening

#: Rows that any text job has to take: null, empty, blank, one word, a repeated row, other scripts, very long.
ODD = [(None, "no id at all but enough words " * 5), (-1, None), (-2, ""), (-3, " \n\t "), (-4, "Word"), (-4, "Word"),
       (-5, "漢字 😀 é"), (-6, "ab " * 60_000), (-7, "two words"), (-8, "Straße-İ 'x'\x00y")]


def _documents(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({"print": F.lit("x"), "rank": F.lit(1), "component": F.lit("y"), "buckets": F.lit(None)})


def _texts(seed, count):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    return [(i, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for i in range(count)]


def _plain_print(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Smallest member of the group of every distinct fingerprint, all pairs compared."""
    group = {p: p for p in prints}
    for a, b in combinations(sorted(group), 2):
        if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {p: low if g == high else g for p, g in group.items()}
    return group


def test_fingerprints_equal_a_plain_loop(spark):
    rows = ODD + _texts(1, 200)
    got = simhash.similar_documents(_documents(spark, rows)).collect()
    assert len(got) == len(rows)
    want = {(doc, f"{_plain_print(text):016x}") for doc, text in rows}
    assert {(r.doc_id, r.fingerprint) for r in got} == want
    group = _groups({_plain_print(text) for _, text in rows})
    smallest = {}
    for doc, text in rows:
        if doc is not None:
            root = group[_plain_print(text)]
            smallest[root] = min(smallest.get(root, doc), doc)
    found = {(r.doc_id, r.component_id) for r in got}
    assert found == {(doc, smallest.get(group[_plain_print(text)])) for doc, text in rows}


def test_a_long_text_is_counted_in_parts(monkeypatch):
    text = " ".join(f"w{i * i % 97}" for i in range(1000))
    monkeypatch.setattr(simhash, "COUNTED_ROWS", 64)
    assert simhash.fingerprint(text.encode()) == _plain_print(text)


def _crowded_prints(count):
    """Fingerprints around a few centres, many of them in the same buckets."""
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(5)]
    near = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(count)}
    return near | {draw.getrandbits(64) for _ in range(count)} | {0, 1 << 63, (1 << 64) - 1}


def test_all_fingerprints_within_two_bits_are_connected(spark, monkeypatch):
    prints = _crowded_prints(60)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    frame = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    want = _groups(prints)
    for most in (simhash.BUCKET_ROWS, 20):  # with 20, most buckets are grouped by neighbouring values
        monkeypatch.setattr(simhash, "BUCKET_ROWS", most)
        group = {signed(p): signed(p) for p in prints}
        for a, b in sorted(map(tuple, simhash.close_fingerprints(frame).collect())):
            low, high = sorted((group[a], group[b]))
            group = {p: low if g == high else g for p, g in group.items()}
        together = lambda groups: {frozenset(p for p in groups if groups[p] == root) for root in set(groups.values())}
        assert together(group) == {frozenset(map(signed, g)) for g in together(want)}


def test_bit_planes_find_the_same_pairs_as_single_comparisons():
    prints = np.array(sorted(_crowded_prints(100)), dtype=np.uint64)
    planes = simhash.bit_planes(prints)
    for step in (1, 2, 63, 64, 65, 200):
        places = np.arange(len(prints) - step)
        near = places[np.bitwise_count(prints[step:] ^ prints[:-step]) <= 2]
        assert simhash.pairs_within_two(planes, step, places).tolist() == near.tolist()


def _plain_ngrams(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    runs = [b" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run) % 10_000 for run in runs]


def test_resampling_equals_a_plain_loop(spark):
    rows, target = ODD + _texts(2, 400), [(i, text) for i, text in _texts(5, 30)] + [(99, None)]
    got = resampling.resample(_documents(spark, rows), spark.createDataFrame(target, "item_id long, text string")).collect()
    found = [(doc, *_plain_ngrams(text)) for doc, text in rows]
    count = lambda runs: np.bincount(np.concatenate([np.array(r, int) for r in runs]), minlength=10_000).tolist()
    s, t = count([r for _, _, r in found]), count([_plain_ngrams(text)[1] for _, text in target])
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    want = []
    for doc, words, runs in found:
        weight = sum(gain[r] for r in runs)
        share = (int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / (1 << 32)
        want.append([doc, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, words])
    want[0][3] = None  # no score without an id
    drawable = sorted((w for w in want if w[0] is not None and w[5] >= 20), key=lambda w: (-w[3], w[0]))
    for rank, row in enumerate(drawable[:len(drawable) * 5 // 100], 1):
        row[4] = rank
    order = lambda rows: sorted(rows, key=str)
    assert order(tuple(r) for r in got) == order(tuple(w[:5]) for w in want)


def test_resampling_draws_documents_like_the_target(spark):
    animals, tools = "cat dog horse bird fish".split(), "saw drill hammer file axe".split()
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choices(animals if i % 10 == 0 else tools, k=30))) for i in range(600)]
    target = spark.createDataFrame([(" ".join(draw.choices(animals, k=30)),) for _ in range(20)], "text string")
    drawn = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank IS NOT NULL")
    assert [r.doc_id % 10 for r in drawn.collect()] == [0] * 30


def _vectors(count, dimensions):
    draw = np.random.default_rng(7)
    mixed = draw.standard_normal((count, dimensions)) @ draw.standard_normal((dimensions, dimensions)) + 3
    return [(i, row.tolist()) for i, row in enumerate(mixed)]


def test_whitening_equals_a_direct_covariance(spark):
    rows = _vectors(500, 8)
    rows += [(1000, rows[0][1]), (1000, rows[1][1]), (None, rows[2][1])]  # repeated vectors count once in the fit
    odd = [(2000, None), (2001, []), (2002, [None] * 8), (2003, [math.nan] * 8), (2004, [1.0, math.inf] * 4),
           (2005, [1.0] * 3), (2006, [1e300] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumns(
        {"entries": F.lit(1), "component": F.lit("x")})
    got = whitening.whiten(frame).collect()
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n} and {r.component for r in got} == {1, 2, 3, 4}
    assert max(r.identity_error for r in got) < 1e-9
    plain = {}
    for (vec_id, _), row in zip(rows, x):
        whitened = ((row - sums / n) @ axes[:, :4]) / np.sqrt(values[:4])
        plain.setdefault(vec_id, []).append((int(((n * row - sums) ** 2).sum()), whitened))
    signs = [np.sign(next(r.whitened for r in got if r.vec_id == 5 and r.component == c + 1) * plain[5][0][1][c])
             for c in range(4)]
    for r in got:
        k = r.component - 1
        assert any(int(r.deviation) == deviation and abs(signs[k] * r.whitened - whitened[k]) < 1e-9
                   for deviation, whitened in plain[r.vec_id])
        assert abs(r.explained - values[k] / values.sum()) < 1e-12


def test_large_entries_stay_exact(spark):
    rows = [(i, [float((i * 7919 % 101) << 40), float(i)]) for i in range(50)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1).collect()
    sums = [sum(int(v[k]) for _, v in rows) for k in range(2)]
    want = {i: sum((50 * int(v[k]) - sums[k]) ** 2 for k in range(2)) for i, v in rows}
    assert {r.vec_id: int(r.deviation) for r in got} == want


def test_tables_without_anything_to_fit(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
    nothing = _documents(spark, [])
    assert simhash.similar_documents(nothing).count() == 0
    assert resampling.resample(nothing, nothing).count() == 0
    assert resampling.resample(_documents(spark, ODD), nothing).count() == len(ODD)
