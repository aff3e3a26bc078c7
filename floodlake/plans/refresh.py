"""Build or renew every stored table from landed files and tables in one run."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake import params
from floodlake.plans.dashboard import export_tables
from floodlake.plans.floods import flood_catalog
from floodlake.plans.landuse import refresh_socioeconomic
from floodlake.plans.observations import write_weather_table
from floodlake.plans.scenes import refresh_scene_features
from floodlake.plans.training import training_rows
from floodlake.plans.weather import weather_feature_store, weather_features
from floodlake.schemas import FLOODS, TABLES
from floodlake.session import shared_dir
from floodlake.sources.csv import read_csv, write_csv
from floodlake.sources.store import VersionedTable

#: Inputs that land as text files, and how they are written.
TEXT_INPUTS = {"flood_archive": {}, "flood_monitor": {}, "gazetteer": {"sep": "\t", "header": False}}


def land_files(spark: SparkSession, inputs: Mapping[str, str], out_dir: str) -> dict[str, str]:
    """Turn the landed text files into Parquet tables below `out_dir`, and return where every input now lies.

    Lines that don't fit their table's schema are kept as they are below `out_dir`/quarantine.
    """
    tables = dict(inputs)
    for name, layout in TEXT_INPUTS.items():
        good, bad = read_csv(spark, inputs[name], TABLES[name], **layout)
        tables[name] = f"{out_dir}/{name}"
        good.write.parquet(tables[name])
        bad.write.parquet(f"{out_dir}/quarantine/{name}")
    return tables


def table_report(table: DataFrame, name: str, place: str, day: str | None) -> DataFrame:
    """Rows, distinct places, and first and last date of one table."""
    dates = F.to_date(day) if day else F.lit(None).cast("date")
    return table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(place).alias("places"),
                     F.min(dates).alias("first_date"), F.max(dates).alias("last_date")) \
        .select(F.lit(name).alias("table_name"), "rows", "places", "first_date", "last_date")


def refresh_store(spark: SparkSession, inputs: Mapping[str, str], store: str,
                  run_date: str = params.RUN_DATE) -> DataFrame:
    """Build the six stored tables below `store` and report what each then holds.

    `inputs` maps every table name to its path: archive and monitor as CSV with a header, the gazetteer as
    tab-separated text without one, the others as Parquet. Tables that exist are replaced or upserted, and
    of the land-use table only the areas are updated, so running again on the same inputs changes nothing.
    Each run also writes train and test files and the dashboard's exports to a new folder below `store`/runs.
    """
    shared_dir(spark)
    run = f"{store.rstrip('/')}/runs/{run_date}-{uuid.uuid4().hex}"
    tables = land_files(spark, inputs, f"{run}/landed")

    floods = VersionedTable(spark, f"{store}/historical_floods", FLOODS).replace(flood_catalog(spark, tables))
    weather = write_weather_table(spark, tables, f"{store}/weather")
    features = weather_feature_store(spark, f"{store}/weather_features").upsert(weather_features(weather, run_date))
    scenes = refresh_scene_features(spark, tables, f"{store}/sentinel_features", run_date)
    areas = refresh_socioeconomic(spark, tables, f"{store}/socioeconomic")
    samples = training_rows(floods, weather.withColumn("id", F.lit(None).cast("bigint")))
    training = VersionedTable(spark, f"{store}/training", samples.schema).replace(samples)

    for part in ("train", "test"):
        write_csv(training.where(F.col("split") == part).drop("split"), f"{run}/{part}")
    export_tables(features, areas, scenes, f"{run}/dashboard")

    return table_report(floods, "historical_floods", "location", "date") \
        .unionByName(table_report(weather, "weather", "city", "timestamp")) \
        .unionByName(table_report(features, "weather_features", "city", "window_start_date")) \
        .unionByName(table_report(scenes, "sentinel_features", "region", "week_start_date")) \
        .unionByName(table_report(areas, "socioeconomic", "state", None)) \
        .unionByName(table_report(training, "training", "location", "date"))
