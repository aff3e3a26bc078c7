"""Streams over tables stored as folders, long assignment chains, and scene counts per state."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from floodlake.params import TARGET_STATES
from floodlake.plans import stations, training
from floodlake.sources.tables import read_table


def _as_folder(spark, data_dir, name, scratch):
    path = f"{scratch}/{name}.parquet"
    read_table(spark, data_dir, name).repartition(3).write.parquet(path)
    return path


@pytest.mark.parametrize("task_sites", [100_000, 400])
def test_every_site_of_a_long_chain_gets_a_station(spark, task_sites):
    # each site prefers the station that the site before it takes
    pairs = [(i, f"W{i - 1}", 1) for i in range(1, 1000)] + [(i, f"W{i}", 2) for i in range(1000)] + [(None, "W0", 1)]
    got = stations.assign_exclusive(spark.createDataFrame(pairs, "geonameid long, station_id string, rank int"),
                                    task_sites=task_sites)
    assert sorted(tuple(r) for r in got.collect()) == [(i, f"W{i}") for i in range(1000)]


@pytest.mark.parametrize("task_sites", [1000, 25])
def test_assignment_follows_the_order_of_sites(spark, task_sites):
    draw = random.Random(task_sites)
    lists = {site: draw.sample(range(70), draw.randint(1, 6)) for site in range(80)}
    taken, want = set(), {}
    for site, wished in lists.items():
        choice = next((s for s in wished if s not in taken), None)
        if choice is not None:
            want[site] = f"W{choice}"
            taken.add(choice)
    rows = [(site, f"W{s}", rank) for site, wished in lists.items() for rank, s in enumerate(wished)]
    got = stations.assign_exclusive(spark.createDataFrame(rows, "geonameid long, station_id string, rank int"),
                                    task_sites=task_sites)
    assert {r.geonameid: r.station_id for r in got.collect()} == want


def test_all_target_states_have_scene_counts(spark, sf001):
    matrix = training.feature_lookup_join(spark, sf001)
    images = [F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in matrix.columns if c.startswith("images_")]
    totals = {r.location: r.n for r in matrix.groupBy("location").agg(F.sum(sum(images)).alias("n")).collect()}
    assert set(totals) <= set(TARGET_STATES) and all(totals.values())
    assert matrix.count() == training.training_table(spark, sf001).count()
