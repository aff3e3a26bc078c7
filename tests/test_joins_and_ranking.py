"""Station assignment, nearest lookups, exact splits and numbering against brute force."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodlake.operators.nearest import nearest_neighbours, pick_nearest
from floodlake.operators.ordering import number_rows
from floodlake.operators.scaling import seeded_split
from floodlake.plans.stations import assign_exclusive


def sequential(cands: dict[int, list[str]]) -> dict[int, str | None]:
    taken, out = set(), {}
    for site in sorted(cands):
        choice = next((s for s in cands[site] if s not in taken), None)
        out[site] = choice
        if choice:
            taken.add(choice)
    return out


def run_assign(spark, cands):
    rows = [(site, st_, rank + 1) for site, lst in cands.items() for rank, st_ in enumerate(lst)]
    df = spark.createDataFrame(rows, "geonameid long, station_id string, rank int")
    return {r.geonameid: r.station_id for r in assign_exclusive(df).collect()}


def test_assignment_example(spark):
    got = run_assign(spark, {1: ["s1", "s2"], 2: ["s1", "s2"], 3: ["s2", "s3"]})
    assert got == {1: "s1", 2: "s2", 3: "s3"}


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10_000))
def test_assignment_equals_the_sequential_rule(spark, seed):
    rnd = random.Random(seed)
    stations = [f"s{i}" for i in range(6)]
    cands = {site: rnd.sample(stations, rnd.randint(1, 4)) for site in range(1, rnd.randint(2, 7))}
    want = {k: v for k, v in sequential(cands).items() if v is not None}
    assert run_assign(spark, cands) == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=20), st.lists(st.integers(-60, 60), max_size=10))
def test_nearest_neighbours_match_brute_force(spark, refs, probes):
    r = spark.createDataFrame([("g", v) for v in refs], "g string, r long")
    p = spark.createDataFrame([("g", v) for v in probes], "g string, p long")
    got = {row.p: row.near for row in nearest_neighbours(p, r, ["g"], "p", "r", 7)
           .select("p", pick_nearest("below", "above", "p", "lower").alias("near")).collect()}
    for v in set(probes):
        best = min(refs, key=lambda x: (abs(x - v), x))
        assert got[v] == best


def test_split_is_exact_and_stable(spark):
    df = spark.range(352).select(F.col("id"), (F.col("id") % 7).alias("k"))
    a = {r.id: r.split for r in seeded_split(df, 0.2, 42).collect()}
    b = {r.id: r.split for r in seeded_split(df.repartition(5), 0.2, 42).collect()}
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * 352) == 71
    assert a == b
    c = {r.id: r.split for r in seeded_split(df, 0.2, 7).collect()}
    assert c != a


def test_numbering_spreads_a_hot_group(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = number_rows(df, ["v"], group=["g"], partitions=6).collect()
    by = {}
    for r in got:
        by.setdefault(r.g, []).append((r.v, r.seq))
    for g, pairs in by.items():
        assert sorted(pairs) == [(v, i + 1) for i, v in enumerate(sorted(v for v, _ in pairs))]
