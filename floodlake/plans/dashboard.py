"""Dashboard feeds: JSON record exports and per-region chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlake import params
from floodlake.session import fresh_dir

WEATHER_EXPORT = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("window_start_date", T.StringType()),
    T.StructField("avg_precipitation_7d", T.DoubleType()), T.StructField("avg_temperature_7d", T.DoubleType()),
    T.StructField("avg_humidity_7d", T.IntegerType()), T.StructField("avg_precipitation_30d", T.DoubleType())])


def export_records(df: DataFrame, out_dir: str) -> None:
    """Write rows as JSON records, dates as yyyy-MM-dd, null fields written out."""
    dated = df.select(*[F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name)
                        if isinstance(f.dataType, T.DateType) else F.col(f.name) for f in df.schema.fields])
    dated.write.option("ignoreNullFields", "false").json(out_dir)


def export_tables(weather_features: DataFrame, areas: DataFrame, scene_counts: DataFrame, out_dir: str) -> None:
    """Export weather features, land-use areas and weekly scene counts below a new folder."""
    export_records(weather_features.drop("feature_date"), f"{out_dir}/weather")
    export_records(areas, f"{out_dir}/socioeconomic")
    export_records(scene_counts.drop("feature_date"), f"{out_dir}/scenes")


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's three tables as JSON records and read the weather features back."""
    from floodlake.plans.landuse import landuse_features
    from floodlake.plans.scenes import scene_feature_rows, scene_metadata
    from floodlake.plans.weather import weather_feature_rows
    out = fresh_dir(spark, "dashboard")
    export_tables(weather_feature_rows(spark, data_dir), landuse_features(spark, data_dir),
                  scene_feature_rows(scene_metadata(spark, data_dir)), out)
    return spark.read.schema(WEATHER_EXPORT).json(f"{out}/weather")


def series(df: DataFrame, key: str, region: str, x: str, y: str, drop_zero: bool = False) -> DataFrame:
    """Rows of one region (case ignored, nothing trimmed) as an (x, y) series;
    null y dropped, zero y dropped only when asked."""
    keep = (F.lower(F.col(key)) == F.lower(F.lit(region))) & F.col(y).isNotNull()
    if drop_zero:
        keep = keep & (F.col(y) != 0)
    return df.where(keep).select(F.col(x).alias("x"), F.col(y).alias("y"))


def region_series(spark: SparkSession, data_dir: str, region: str = "abakor") -> DataFrame:
    """Weekly 7-day rain of one region from the weather feature table."""
    from floodlake.plans.weather import weather_feature_rows
    return series(weather_feature_rows(spark, data_dir), "city", region, "window_start_date",
                  "avg_precipitation_7d").select("x", F.col("y").cast("double"))


def area_series(spark: SparkSession, data_dir: str, region: str = "abakor") -> DataFrame:
    from floodlake.plans.landuse import landuse_features
    return series(landuse_features(spark, data_dir), "state", region, "landuse_type", "area_sqm", drop_zero=True)


def scene_series(spark: SparkSession, data_dir: str, region: str = params.TARGET_STATES[0]) -> DataFrame:
    from floodlake.plans.scenes import scene_feature_rows, scene_metadata
    return series(scene_feature_rows(scene_metadata(spark, data_dir)), "region", region, "week_start_date",
                  "image_count")


# ---------------------------------------------------------------- reference SQL

def _features_sql() -> str:
    from floodlake.plans.weather import WEATHER_FEATURE_TABLE_SQL
    return WEATHER_FEATURE_TABLE_SQL


DASHBOARD_EXPORT_SQL = f"""
SELECT city, strftime(window_start_date, '%Y-%m-%d') AS window_start_date, avg_precipitation_7d,
       avg_temperature_7d, avg_humidity_7d, avg_precipitation_30d FROM ({_features_sql()})"""

REGION_SERIES_SQL = f"""
SELECT window_start_date AS x, avg_precipitation_7d AS y FROM ({_features_sql()})
WHERE lower(city) = 'abakor' AND avg_precipitation_7d IS NOT NULL"""
