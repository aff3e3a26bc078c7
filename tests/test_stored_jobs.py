"""Stored results read back equal what the job returns."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from floodlake.plans import floods, stored, training, weather
from floodlake.session import shared_dir


def newest(spark, name: str) -> Path:
    """The last folder written for a result."""
    root = Path(shared_dir(spark).removeprefix("file:")) / "floodlake"
    return max(root.glob(f"{name}-*"), key=lambda p: p.stat().st_mtime)


def test_archive_table_and_audit_are_stored(spark, sf0001):
    got = stored.archive_floods(spark, sf0001)
    table = spark.read.parquet(str(newest(spark, "archive_floods")))
    assert got.count() == table.count() > 0
    assert table.exceptAll(floods.archive_floods(spark, sf0001)).isEmpty()
    assert spark.read.parquet(str(newest(spark, "archive_floods_audit"))).count() >= table.count()


def test_train_and_test_files_are_stored(spark, sf0001):
    rows = stored.training_table(spark, sf0001)
    sizes = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    folder = newest(spark, "training_files")
    for part in ("train", "test"):
        file = spark.read.csv(str(folder / part), header=True)
        assert file.count() == sizes[part] > 0 and "split" not in file.columns


def test_box_extract_is_stored_as_geojson(spark, sf0001):
    kept = stored.landuse_box_extract(spark, sf0001)
    files = sorted(newest(spark, "box_extract").glob("layer=*/part-*"))
    assert len(json.loads("".join(f.read_text() for f in files))["features"]) == kept.count() > 0


def test_land_use_areas_come_with_repaired_layers(spark, sf0001):
    assert stored.landuse_features(spark, sf0001).count() > 0
    assert list(newest(spark, "repaired_layers").rglob("part-*"))


def counts(spark, out: str, name: str) -> dict[str, int]:
    return {r.name: r.rows for r in spark.read.parquet(f"{out}/{name}_counts").collect()}


def test_jobs_count_what_they_drop_while_they_run(spark, sf0001, scratch):
    archive, obs = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("flood_archive", "weather_obs"))
    stored.coordinate_split(spark, sf0001, out=scratch)
    located = archive.where("long IS NOT NULL AND lat IS NOT NULL").count()
    assert counts(spark, scratch, "coordinate_split") == {"located": located, "unlocated": archive.count() - located}
    kept = stored.drop_invalid_time(spark, sf0001, out=scratch).count()
    assert counts(spark, scratch, "timed_observations") == {"input": obs.count(), "bad_time": obs.count() - kept}
    stored.monitor_floods(spark, sf0001, out=scratch)
    assert counts(spark, scratch, "monitor_floods") == {r.stage: r.rows for r in floods.stage_counts(spark, sf0001).collect()}
    first = stored.weather_feature_table(spark, sf0001, out=scratch)
    named = weather.with_parsed_time(obs).where("ts IS NOT NULL AND city IS NULL").count()
    assert counts(spark, scratch, f"weather_features_{stored.params.RUN_DATE}") == {
        "input": obs.count(), "bad_time": obs.count() - kept, "no_city": named}
    assert stored.weather_feature_table(spark, sf0001, run_date="2024-12-01", out=scratch).count() == first.count()


def test_counting_adds_no_pass(spark, sf0001, scratch):
    seen = stored.Observation()
    text = weather.drop_invalid_time(spark, sf0001, seen)._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan") == text.count("CollectMetrics") == 1


def test_jobs_take_their_parameters(spark, sf0001, scratch):
    abroad = stored.archive_floods(spark, sf0001, pattern="osrand", targets=["Abakor", "Unknown"], out=scratch)
    assert abroad.exceptAll(floods.archive_floods(spark, sf0001, "osrand", ["Abakor", "Unknown"])).isEmpty()
    assert {"osrand" in r.country.lower() for r in abroad.collect()} == {True}
    assert counts(spark, scratch, "archive_floods")["in_2012"] == abroad.where(F.year("date") == 2012).count()
    early = stored.monitor_floods(spark, sf0001, years=(2010, 2012), out=scratch)
    assert {r.date.year for r in early.collect()} <= {2010, 2011, 2012} and early.count() > 0
    rows = stored.training_table(spark, sf0001, test_share=0.5, seed=7, out=scratch)
    assert rows.where("split = 'test'").count() == -(-rows.count() // 2)
    assert counts(spark, scratch, "training_table") == {
        f"{part}_{label}": rows.where((F.col("split") == part) & (F.col("flood_risk") == label)).count()
        for part in ("train", "test") for label in (0, 1)}
    found = stored.scene_search(spark, sf0001, regions=["Abakor", "Olotu"], out=scratch)
    assert {r.region for r in found.collect()} <= {"Abakor", "Olotu"}
    with pytest.raises(Exception, match="already exists"):
        stored.archive_floods(spark, sf0001, out=scratch)


def test_feature_files_and_dashboard_tables_come_from_stored_tables(spark, sf0001, scratch):
    samples = stored.training_table(spark, sf0001, out=scratch)
    areas = stored.landuse.landuse_features(spark, sf0001).checkpoint()
    matrix = stored.feature_matrix(spark, sf0001, samples=samples, areas=areas, out=scratch)
    assert matrix.count() == samples.count()
    for part in ("train", "test"):
        file = spark.read.csv(f"{scratch}/feature_files/{part}", header=True)
        assert file.count() == samples.where(F.col("split") == part).count()
        assert file.columns == [c for c in matrix.columns if c != "split"]
    shown = stored.serving_tables(spark, sf0001, matrix=matrix, out=scratch)
    sizes = {r.table_name: r["count"] for r in shown.groupBy("table_name").count().collect()}
    stored_sizes = {name: spark.read.parquet(f"{scratch}/{name}").count()
                    for name in ("socioeconomic", "sentinel_features", "weather_features")}
    assert sizes == stored_sizes and min(sizes.values()) > 0
    table = spark.read.parquet(f"{scratch}/socioeconomic")
    places = {r.location for r in samples.select("location").distinct().collect()}
    assert table.count() == len(places) * len([c for c in matrix.columns if c.startswith("area_")])
    known = {(r.state, r.landuse_type): r.area_sqm for r in areas.collect()}
    for r in table.where("area_sqm > 0").collect():
        same = [v for (state, kind), v in known.items()
                if state == r.state and kind.lower().replace(" ", "_") == r.landuse_type]
        assert r.area_sqm == pytest.approx(sum(same))


def test_wide_training_files_are_compressed(spark, scratch):
    wide = spark.range(2000).select(F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"), "id",
                                    *[F.lit(123456.789).alias(f"area_{i}") for i in range(50)])
    stored.store_parts(wide, "files", scratch)
    for part, rows in (("train", 1600), ("test", 400)):
        files = list(Path(f"{scratch}/files/{part}".removeprefix("file:")).glob("part-*"))
        assert sum(f.stat().st_size for f in files) < rows * 50
        assert spark.read.csv(f"{scratch}/files/{part}", header=True).count() == rows
