"""Jobs that store their results as tables, CSV files or GeoJSON layers.

Each takes the parameters of the plain job, and `out`, the folder to write to. There a result has the job's
name; without `out`, each gets a new folder of its own below the shared folder. What a job read, dropped or
could not place is counted while the rows pass, and stored beside the result as `<name>_counts`. Nothing is
overwritten: a result that exists fails the job. Every job returns the rows it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from floodlake import params
from floodlake.operators.counts import observed
from floodlake.plans import floods, grid, landuse, observations, risk, scenes, stations, training, weather
from floodlake.schemas import TABLES
from floodlake.session import fresh_dir
from floodlake.sources.csv import write_csv
from floodlake.sources.store import AppendLog


def place(spark: SparkSession, name: str, out: str | None) -> str:
    return f"{out.rstrip('/')}/{name}" if out else fresh_dir(spark, name)


def store_counts(spark: SparkSession, seen: Observation, name: str, out: str | None) -> None:
    """Write what `seen` counted during the last write, one row per count."""
    counts = [(count, int(rows or 0)) for count, rows in seen.get.items()]
    spark.createDataFrame(counts, "name string, rows long").coalesce(1).write.parquet(place(spark, f"{name}_counts", out))


def store_table(rows: DataFrame, name: str, out: str | None = None, seen: Observation | None = None) -> DataFrame:
    """Write rows as a Parquet table, with the counts in `seen` if any, and read them from it."""
    spark, path = rows.sparkSession, place(rows.sparkSession, name, out)
    rows.write.parquet(path)
    if seen:
        store_counts(spark, seen, name, out)
    return spark.read.schema(rows.schema).parquet(path)


def store_csv(rows: DataFrame, name: str, out: str | None = None, seen: Observation | None = None) -> DataFrame:
    """Write rows as CSV with a header; they are computed once and returned as they were."""
    rows = rows.checkpoint(eager=True)
    write_csv(rows, place(rows.sparkSession, name, out))
    if seen:
        store_counts(rows.sparkSession, seen, name, out)
    return rows


def store_layers(before: DataFrame, kept: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write features as one GeoJSON collection per layer, and a table of input and kept counts."""
    kept = kept.checkpoint(eager=True)
    landuse.write_cleaned_layers(kept, place(kept.sparkSession, name, out))
    store_table(landuse.layer_counts(before, kept), f"{name}_counts", out)
    return kept


def coordinate_split(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The archive with a flag for located rows, and how many there are of both kinds."""
    seen = Observation()
    return store_table(floods.coordinate_split(spark, data_dir, seen), "coordinate_split", out, seen)


def drop_invalid_time(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Observations with a valid time, and how many were dropped."""
    seen = Observation()
    return store_table(weather.drop_invalid_time(spark, data_dir, seen), "timed_observations", out, seen)


def weather_feature_table(spark: SparkSession, data_dir: str, run_date: str = params.RUN_DATE,
                          out: str | None = None) -> DataFrame:
    """The weekly weather features, upserted into the table in `out` if there is one, and what was left out.

    The counts are those of this run, in a folder named after the run date.
    """
    seen = Observation()
    rows = weather.refresh_weather_features(spark, data_dir, place(spark, "weather_features", out), run_date, seen)
    store_counts(spark, seen, f"weather_features_{run_date}", out)
    return rows


def archive_floods(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN,
                   targets: Sequence[str] = params.TARGET_STATES, year: int = 2012, out: str | None = None) -> DataFrame:
    """The archive flood table, with an audit table of every row of the country and where it was placed.

    Counts the audited rows without coordinates and in no state, and the floods of the given year.
    """
    placed, kept = Observation(), Observation()
    audit = observed(floods.audit_rows(spark, data_dir, pattern), placed, rows=F.count(F.lit(1)),
                     unlocated=F.count_if(~floods.has_point()),
                     in_no_state=F.count_if(floods.has_point() & F.col("name_1").isNull()))
    audit = store_table(audit, "archive_floods_audit", out, placed)
    rows = floods.floods_from_audit(audit, targets).select("date", "country", "location", "severity")
    rows = observed(rows, kept, **{"rows": F.count(F.lit(1)), f"in_{year}": F.count_if(F.year("date") == year)})
    return store_table(rows, "archive_floods", out, kept)


def archive_floods_all(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN,
                       out: str | None = None) -> DataFrame:
    """A flood file of all states."""
    return store_csv(floods.archive_floods_all(spark, data_dir, pattern), "archive_floods_all", out)


def clean_floods(spark: SparkSession, data_dir: str, targets: Sequence[str] = params.TARGET_STATES,
                 pattern: str = params.COUNTRY_PATTERN, out: str | None = None) -> DataFrame:
    """A flood file of the target states and unknown places."""
    return store_csv(floods.clean_floods(spark, data_dir, targets, pattern), "clean_floods", out)


def monitor_floods(spark: SparkSession, data_dir: str, years: tuple[int, int] = params.STUDY_YEARS,
                   targets: Sequence[str] = params.TARGET_STATES, out: str | None = None) -> DataFrame:
    """A flood file of the monitor's events, and the rows left after each stage."""
    seen = Observation()
    return store_csv(floods.monitor_floods(spark, data_dir, years, targets, seen), "monitor_floods", out, seen)


def flood_catalog(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN,
                  years: tuple[int, int] = params.STUDY_YEARS, targets: Sequence[str] = params.TARGET_STATES,
                  out: str | None = None) -> DataFrame:
    """The catalog table merged from archive and monitor."""
    return store_table(floods.flood_catalog(spark, data_dir, pattern, years, targets), "flood_catalog", out)


def store_parts(rows: DataFrame, name: str, out: str | None) -> None:
    """Train and test rows as gzipped CSV, below `train` and `test`: their many columns per place repeat in every row."""
    folder = place(rows.sparkSession, name, out)
    for part in ("train", "test"):
        write_csv(rows.where(F.col("split") == part).drop("split"), f"{folder}/{part}", compression="gzip")


def training_table(spark: SparkSession, data_dir: str, test_share: float = params.TEST_SHARE, seed: int = params.SEED,
                   out: str | None = None) -> DataFrame:
    """The training table, its two parts as CSV below `training_files`, and the rows of each part by label."""
    balance = Observation()
    rows = observed(training.training_table(spark, data_dir, test_share, seed), balance, **{
        f"{part}_{label}": F.count_if((F.col("split") == part) & (F.col("flood_risk") == label))
        for part in ("train", "test") for label in (0, 1)})
    rows = store_table(rows, "training_table", out, balance)
    store_parts(rows, "training_files", out)
    return rows


def feature_matrix(spark: SparkSession, data_dir: str, nearest: str = "nearest", samples: DataFrame | None = None,
                   areas: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """The feature matrix, with its two parts as CSV below `feature_files`.

    `samples` and `areas` may be the stored training and socioeconomic tables, which are else computed anew.
    """
    rows = store_table(training.feature_matrix(spark, data_dir, nearest, samples, areas), "feature_matrix", out)
    store_parts(rows, "feature_files", out)
    return rows


def serving_tables(spark: SparkSession, data_dir: str, matrix: DataFrame | None = None,
                   out: str | None = None) -> DataFrame:
    """The dashboard's three tables, each stored under its name, and returned as one with their names.

    `matrix` may be the stored feature matrix, which is else computed anew.
    """
    matrix = training.feature_matrix(spark, data_dir).checkpoint(eager=True) if matrix is None else matrix
    return training.stacked({name: store_table(table, name, out)
                             for name, table in training.dashboard_tables(matrix).items()})


def daily_risk_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily risk panel, with a table of its rows per label."""
    rows = store_table(risk.daily_risk_panel(spark, data_dir), "daily_risk_panel")
    store_table(rows.groupBy("flood_risk").agg(F.count(F.lit(1)).alias("rows")), "daily_risk_panel_balance")
    return rows


def scene_search(spark: SparkSession, data_dir: str, run_date: str = "2024-09-30", mode: str = "IW",
                 regions: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """The found scenes, appended to the scene metadata log in `out`. Returns the whole log."""
    found = scenes.scene_search(spark, data_dir, run_date, mode, regions)
    return AppendLog(spark, place(spark, "scene_search", out), TABLES["scene_metadata"]).append(found)


def landuse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The socioeconomic table of land-use areas, with the repaired layers as GeoJSON."""
    landuse_repair_layers(spark, data_dir)
    return landuse.refresh_socioeconomic(spark, data_dir, fresh_dir(spark, "socioeconomic"))


def grid_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weather table of the sites' grid cells."""
    return store_table(grid.grid_weather(spark, data_dir), "grid_weather")


def station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weather table of the sites' stations."""
    return store_table(stations.station_weather(spark, data_dir), "station_weather")


def weather_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table of grid, stations and payloads."""
    return store_table(observations.weather_sources_union(spark, data_dir), "weather")


def landuse_repair_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired layers as GeoJSON, with counts."""
    return store_layers(landuse.land_use(spark, data_dir), landuse.landuse_repair_layers(spark, data_dir),
                        "repaired_layers")


def landuse_strict_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers of valid features as GeoJSON, with counts."""
    return store_layers(landuse.land_use(spark, data_dir), landuse.landuse_strict_layers(spark, data_dir),
                        "strict_layers")


def landuse_box_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that touch the study box as GeoJSON, with counts."""
    return store_layers(landuse.land_use(spark, data_dir), landuse.landuse_box_extract(spark, data_dir), "box_extract")
