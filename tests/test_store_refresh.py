"""The stored tables built from landed files, and the jobs that compare and log what goes into them."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from floodlake.operators.summaries import describe
from floodlake.plans import refresh, risk, scenes
from floodlake.schemas import TABLES
from floodlake.sources.csv import write_csv
from floodlake.sources.tables import read_table, table_path

SERIES = "city string, timestamp date, temperature double, humidity double, precipitation double"


@pytest.fixture()
def landed(spark, sf0001, scratch) -> dict[str, str]:
    """Paths of all inputs: two as CSV, the gazetteer as tab-separated text, the rest as stored tables."""
    inputs = {name: table_path(sf0001, name) for name in TABLES}
    for name in ("flood_archive", "flood_monitor"):
        inputs[name] = f"{scratch}/{name}"
        write_csv(read_table(spark, sf0001, name), inputs[name])
    inputs["gazetteer"] = f"{scratch}/gazetteer"
    read_table(spark, sf0001, "gazetteer").write.options(sep="\t", escape='"', emptyValue="").csv(inputs["gazetteer"])
    return inputs


def test_text_files_land_unchanged_and_bad_lines_are_kept(spark, sf0001, landed, scratch):
    # a deliberately broken line, made up for this test
    header = ",".join(TABLES["flood_monitor"].names)
    spark.createDataFrame([(f"{header}\nnot-a-number,g-1,2020-01-01,,,x",)], "value string").coalesce(1) \
        .write.mode("append").text(landed["flood_monitor"])
    tables = refresh.land_files(spark, landed, f"{scratch}/out")
    for name in refresh.TEXT_INPUTS:
        stored = read_table(spark, sf0001, name)
        stored = stored.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if t == "string" else F.col(f"`{c}`")
                                 for c, t in stored.dtypes])
        got = spark.read.parquet(tables[name])
        assert got.exceptAll(stored).isEmpty() and stored.exceptAll(got).isEmpty(), name
    assert spark.read.parquet(f"{scratch}/out/quarantine/flood_monitor").first()[0].startswith("not-a-number")


def test_refreshing_twice_leaves_the_same_store(spark, landed, scratch):
    store = f"{scratch}/store"
    first = {r.table_name: r for r in refresh.refresh_store(spark, landed, store).collect()}
    again = {r.table_name: r for r in refresh.refresh_store(spark, landed, store).collect()}
    assert first == again and len(first) == 6 and all(r.rows > 0 for r in first.values())
    files = spark.read.option("recursiveFileLookup", True).option("header", True).csv(f"{store}/runs/*/t*")
    assert files.count() == 2 * first["training"].rows


def test_panel_has_every_day_and_no_future(spark):
    obs = "id long, city string, timestamp string, temperature double, humidity double, precipitation double"
    rows = [(1, "Abakor", "2013-12-31", 20.0, 50.0, 3.0), (2, "Abakor", "2014-01-02 10:00:00", None, 70.0, 1.0),
            (3, "Abakor", "2014-01-09", 90.0, 90.0, 90.0), (4, "abakor", "2014-01-01", 1.0, 1.0, 1.0)]
    floods = spark.createDataFrame([(date(2014, 1, 2), "Abakor", "High")], "date date, location string, severity string")
    panel = risk.risk_panel(floods, spark.createDataFrame(rows, obs), ["Abakor", "Coramo"], ("2014-01-01", "2014-01-09"))
    got = {(r.location, r.date.day): tuple(r)[2:] for r in panel.collect()}
    assert len(got) == 18
    assert got["Abakor", 2] == ("High", 1, 3.0, 20.0, 50.0, 3.0)
    assert got["Abakor", 3] == ("No Flood", 0, 2.0, 10.0, 60.0, 2.0)
    assert got["Abakor", 9] == ("No Flood", 0, 1.0, 0.0, 70.0, 2.0)
    assert got["Coramo", 9] == ("No Flood", 0, None, None, None, None)


def test_search_log_keeps_every_row(spark, sf0001):
    dates = ["2024-09-23", "2024-09-30", "2024-09-30"]
    log = scenes.scene_search_log(spark, sf0001, dates)
    want = scenes.scene_metadata(spark, sf0001)
    for run_date in dates:
        want = want.unionByName(scenes.scene_search(spark, sf0001, run_date))
    assert log.exceptAll(want).isEmpty() and want.exceptAll(log).isEmpty()


def test_quartiles_are_found_without_gathering_a_column(spark):
    rows = spark.createDataFrame([(1.0, None, 7.0), (2.0, None, None), (4.0, None, None), (10.0, None, None)],
                                 "a double, b double, c double")
    got = describe(rows, ["a", "b", "c"])
    quartiles = {r.measure: (r["count"], r.p25, r.p50, r.p75) for r in got.collect()}
    assert quartiles == {"a": (4, 1.75, 3.0, 5.5), "b": (0, None, None, None), "c": (1, 7.0, 7.0, 7.0)}
    assert "percentile" not in got._jdf.queryExecution().toString()
