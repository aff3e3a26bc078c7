"""Declared-schema scans of the stored Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from floodlake.schemas import TABLES


def table_path(data_dir: str | Mapping[str, str], name: str) -> str:
    """Where a table lies: in a folder of ``<table>.parquet``, or at its own path in a mapping of table names."""
    if isinstance(data_dir, Mapping):
        return data_dir[name]
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | Mapping[str, str], name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Catalyst prunes the columns a job does not use and pushes its filters into
    the Parquet scan, so callers select and filter freely after this.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one landed table, stored as a folder or as a single file."""
    schema = TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, own_name = source.rstrip("/").rsplit("/", 1)
    files = spark.read.schema(schema).parquet(source).inputFiles()
    if len(files) == 1 and files[0].rsplit("/", 1)[1] == own_name:
        # A stream watches folders: take the file's own, filtered to its name.
        return reader.option("pathGlobFilter", own_name).parquet(folder)
    return reader.parquet(source)
