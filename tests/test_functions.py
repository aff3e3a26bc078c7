"""Column functions on hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from floodlake.functions.text import before_first, recode_default, recode_passthrough, title_case
from floodlake.functions.time import floor_days_between, from_epoch_ms, parse_timestamp, week_start
from floodlake.functions.weather import kelvin_to_celsius, relative_humidity
from floodlake.plans.floods import severity_from_days


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_timestamp_layouts_and_junk(spark):
    texts = ["2019-02-03 10:00:00", "2021-04-28 00:13:10.280305", "2016-01-10T05:14:07", "2019-06-25",
             "2017/06/08 20:51", "12/31/2019", "1/2/2019", "2019-02-30 10:00:00", "31/12/2019", "??", "",
             "N/A", None, " 2019-06-25"]
    got = [r[0] for r in one_col(spark, texts).select(parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2019, 2, 3, 10), dt.datetime(2021, 4, 28, 0, 13, 10, 280305),
                   dt.datetime(2016, 1, 10, 5, 14, 7), dt.datetime(2019, 6, 25), dt.datetime(2017, 6, 8, 20, 51),
                   dt.datetime(2019, 12, 31), dt.datetime(2019, 1, 2), None, None, None, None, None, None, None]


def test_epoch_ms_range(spark):
    got = [r[0] for r in one_col(spark, [0, None, 1727392695267, 10 ** 15], "long")
           .select(from_epoch_ms("v")).collect()]
    assert got == [dt.datetime(1970, 1, 1), None, dt.datetime(2024, 9, 26, 23, 18, 15, 267000), None]


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 2, 23, 59, 59),), (dt.datetime(2024, 6, 3),)], "v timestamp")
    assert [r[0] for r in df.select(week_start("v")).collect()] == [dt.date(2024, 5, 27), dt.date(2024, 6, 3)]


def test_duration_floor_and_severity(spark):
    start = dt.datetime(2020, 1, 1)
    ends = [start + dt.timedelta(days=5, hours=23), start + dt.timedelta(days=6), start - dt.timedelta(hours=1), None]
    df = spark.createDataFrame([(start, e) for e in ends], "s timestamp, e timestamp")
    days = floor_days_between("s", "e")
    got = [(r[0], r[1]) for r in df.select(days, severity_from_days(days)).collect()]
    assert got == [(5, "Moderate"), (6, "High"), (-1, "Moderate"), (None, "Unknown")]


def test_recoding(spark):
    df = one_col(spark, ["Moderate", "moderate", None, "Yemosa", "yemosa"])
    got = df.select(recode_default("v", {"Moderate": "Medium"}), recode_passthrough("v", {"Yemosa": "Dunesi"})) \
        .collect()
    assert [tuple(r) for r in got] == [("Medium", "Moderate"), ("Unknown", "moderate"), ("Unknown", None),
                                       ("Unknown", "Dunesi"), ("Unknown", "yemosa")]


def test_title_case_and_first_part(spark):
    df = one_col(spark, ["osrand, TALMERIA", "o'neil-smith x2y", "Talmeria ", None])
    got = [tuple(r) for r in df.select(title_case("v"), before_first("v")).collect()]
    assert got == [("Osrand, Talmeria", "osrand"), ("O'Neil-Smith X2Y", "o'neil-smith x2y"),
                   ("Talmeria ", "Talmeria "), (None, None)]
    assert [s.title() for s in ["osrand, TALMERIA", "o'neil-smith x2y"]] == [got[0][0], got[1][0]]


def test_relative_humidity_fixtures(spark):
    df = spark.createDataFrame([(300.15, 295.15), (303.15, 288.15), (298.15, 299.15), (None, 290.0),
                                (float("nan"), 290.0)], "t double, d double")
    got = [r[0] for r in df.select(relative_humidity(kelvin_to_celsius("t"), kelvin_to_celsius("d"))).collect()]
    assert got[0] == pytest.approx(74.157277, abs=1e-6)
    assert got[1] == pytest.approx(40.192674, abs=1e-6)
    assert got[2] == 100.0 and got[3] is None and got[4] is None


def test_column_helpers(spark):
    from floodlake.operators.columns import region_filter, select_rename, stamp_constants
    df = spark.createDataFrame([("2020-01-01", "Abakor", 1), ("2020-01-02", "Unknown", 2), (None, "Elsewhere", 3)],
                               "Began string, location string, helper int")
    renamed = select_rename(df, {"Began": "date", "location": "location", "absent": "x"}, drop=["helper"])
    assert renamed.columns == ["date", "location"]
    assert region_filter(renamed, "location", ["Abakor"]).count() == 1
    assert region_filter(renamed, "location", ["Abakor"], keep_unknown=True).count() == 2
    assert stamp_constants(renamed, {"country": "Talmeria"}).first().country == "Talmeria"


def test_gazetteer_tsv_keeps_codes_as_text(spark, scratch):
    from floodlake.sources.csv import read_gazetteer_tsv
    # Made-up gazetteer lines for this test.
    lines = ["101\tAbakor\tAbakor\t\t5.09375\t4.03125\tP\tPPLA\tTM\t\t05",
             "102\tNowhere\tNowhere\t\tnot-a-number\t4.0\tP\tPPL\tTM\t\t5"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/gaz")
    got = [tuple(r) for r in read_gazetteer_tsv(spark, f"{scratch}/gaz").orderBy("geonameid").collect()]
    assert got == [("101", "Abakor", 5.09375, 4.03125, "05"), ("102", "Nowhere", None, 4.0, "5")]
