"""Stored-table operations, file formats and streams equal to their batch forms."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from floodlake.plans.scenes import weekly_counts
from floodlake.schemas import TABLES
from floodlake.sources.csv import read_csv, write_csv
from floodlake.sources.tables import read_table
from floodlake.streaming import scene_counts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_spaces_and_quarantines(spark, scratch):
    schema = TABLES["flood_monitor"]
    df = spark.createDataFrame([(1, " g-1", "2020-01-01", None, 1.5, 'a "quoted", title'),
                                (2, "", "x", "y", None, "line\nbreak")], schema)
    write_csv(df, f"{scratch}/csv", single_file=True)
    good, bad = read_csv(spark, f"{scratch}/csv", schema)
    assert rows(good) == [(1, " g-1", "2020-01-01", None, 1.5, 'a "quoted", title'),
                          (2, None, "x", "y", None, "line\nbreak")]
    assert bad.count() == 0


def test_one_large_csv_file_is_read_in_pieces(spark, scratch):
    schema = TABLES["flood_monitor"]
    row = F.struct(F.col("id").alias("event_id"), F.lit(" g-1").alias("location_id"), F.lit("2020-01-01").alias("start"),
                   F.lit(None).cast("string").alias("end"), F.lit(1.5).alias("area_km2"),
                   F.when(F.col("id") % 2 == 0, 'a "quoted", title').otherwise('"').alias("title"))
    df = spark.range(5000).select(row.alias("r")).select("r.*")
    write_csv(df, f"{scratch}/plain", single_file=True)
    write_csv(df.withColumn("title", F.when(F.col("event_id") == 9, 'two\n"lines", here').otherwise(F.col("title"))),
              f"{scratch}/broken", single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    try:
        plain, broken = (read_csv(spark, f"{scratch}/{name}", schema)[0] for name in ("plain", "broken"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert plain.rdd.getNumPartitions() > 3 and rows(plain) == rows(df)
    assert broken.count() == 5000 and broken.where("event_id = 9").first().title == 'two\n"lines", here'


def split_into_files(spark, df, folder, parts):
    """Land a table as several files, oldest first, as a stream would see them."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_scene_count_stream_equals_batch(spark, sf0001, scratch):
    meta = read_table(spark, sf0001, "scene_metadata")
    split_into_files(spark, meta, f"{scratch}/in", 3)
    scene_counts.run_scene_count_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck",
                                        max_files_per_trigger=1)
    got = scene_counts.restore_late_rows(spark, f"{scratch}/in", f"{scratch}/table")
    assert rows(got) == rows(weekly_counts(meta))
