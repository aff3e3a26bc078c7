"""Exact quartiles against NumPy, with ties, odd sizes, missing values and long tails."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodlake.operators import summaries
from floodlake.operators.summaries import exact_quartiles


def test_exact_quartiles_equal_numpy(spark):
    draw = np.random.default_rng(3)
    size = 4001
    columns = {"tied": draw.integers(0, 4, size).astype(float), "wide": draw.lognormal(0, 4, size),
               "same": np.zeros(size), "one": np.where(np.arange(size) == 7, 5.0, np.nan), "none": np.full(size, np.nan)}
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    got = {r.measure: (r.p25, r.p50, r.p75) for r in exact_quartiles(frame, list(columns)).collect()}
    assert set(got) == set(columns) and got["none"] == (None, None, None)
    for name in ("tied", "wide", "same", "one"):
        values = columns[name][~np.isnan(columns[name])]
        assert got[name] == pytest.approx(tuple(np.quantile(values, [0.25, 0.5, 0.75])))


def test_long_columns_are_neither_sorted_nor_moved(spark, tmp_path):
    size, part = 400_000, F.xxhash64("id")
    frame = spark.range(size).select(
        F.when(part % 7 > 0, (part % 1_000_003) / 7).alias("wide"), (part % 3).cast("double").alias("tied"),
        F.when(part % 5 < 2, float("nan")).otherwise(part % 1000).alias("odd"), F.lit(None).cast("double").alias("none"))
    rows = frame.toPandas()
    kept, moved = summaries._near_quartiles, []

    def counted(values, bounds):
        near = kept(values, bounds)
        moved.extend(name for name, ranges in bounds.items() if ranges is None)
        return near
    summaries._near_quartiles = counted
    try:
        got = {r.measure: (r.p25, r.p50, r.p75) for r in exact_quartiles(frame, list(rows)).collect()}
    finally:
        summaries._near_quartiles = kept
    assert moved == ["none"]  # the others are told apart only near their quartiles
    for name in ("wide", "tied", "odd"):
        values = np.sort(rows[name].dropna() if name == "wide" else rows[name])  # NaN sorts last
        place = (len(values) - 1) * np.array([0.25, 0.5, 0.75])
        low, high, share = values[np.floor(place).astype(int)], values[np.ceil(place).astype(int)], place % 1
        assert got[name] == pytest.approx(tuple(np.where(share > 0, low * (1 - share) + high * share, low)), nan_ok=True)
