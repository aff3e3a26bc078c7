"""Training-set jobs: flood samples joined to weather, scaled, labelled and split,
then widened with land-use, scene and nearest-window weather features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake import params
from floodlake.functions.text import recode_passthrough
from floodlake.operators.dedup import keep_first
from floodlake.operators.joins import left_join_skew_safe
from floodlake.operators.nearest import nearest_neighbours, pick_nearest
from floodlake.operators.scaling import minmax_scale, risk_label, seeded_split
from floodlake.plans.floods import flood_catalog
from floodlake.plans.weather import observed_at, weather_feature_rows, weather_obs

WEATHER_COLUMNS = ["id", "city", "timestamp", "temperature", "humidity", "precipitation"]
FEATURES = ["avg_precipitation_7d", "avg_temperature_7d", "avg_humidity_7d", "avg_precipitation_30d"]
TRAINING_COLUMNS = ["date", "country", "location", "severity", *WEATHER_COLUMNS, "flood_risk", "split"]


def daily_weather(obs: DataFrame, city_map: dict) -> DataFrame:
    """Observations with the city renamed to its state and the parsed calendar day."""
    return obs.select("id", recode_passthrough("city", city_map).alias("city"),
                      F.to_date(observed_at(obs)).alias("timestamp"),
                      "temperature", "humidity", "precipitation")


def event_weather_rows(floods: DataFrame, obs: DataFrame, start: str = params.TRAINING_START,
                       city_map: dict | None = None) -> DataFrame:
    """Floods since ``start`` left-joined to same-state, same-day observations.

    The join reads the floods twice, so they are checkpointed once.
    """
    events = floods.where(F.col("date") >= F.lit(start).cast("date")).checkpoint(eager=True)
    weather = daily_weather(obs, params.CITY_TO_STATE if city_map is None else city_map)
    joined = left_join_skew_safe(events, weather, [("location", "city"), ("date", "timestamp")])
    return joined.select("date", "country", "location", "severity", *WEATHER_COLUMNS)


def event_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog floods since 2014 with every same-state, same-day observation."""
    return event_weather_rows(flood_catalog(spark, data_dir), weather_obs(spark, data_dir))


def constant_weather(floods: DataFrame, start: str = params.TRAINING_START) -> DataFrame:
    """The fallback when no weather table is given: imputed constants only."""
    events = floods.where(F.col("date") >= F.lit(start).cast("date"))
    return events.select("date", "country", "location", "severity", F.lit(None).cast("bigint").alias("id"),
                         F.lit(None).cast("string").alias("city"), F.lit(None).cast("date").alias("timestamp"),
                         F.lit(None).cast("double").alias("temperature"),
                         F.lit(None).cast("double").alias("humidity"),
                         F.lit(None).cast("double").alias("precipitation"))


def training_rows(floods: DataFrame, obs: DataFrame | None, test_share: float = params.TEST_SHARE,
                  seed: int = params.SEED, impute: dict | None = None) -> DataFrame:
    """Join, impute, scale over all rows, label and split.

    The joined rows are checkpointed once so the range scan, the row count and
    the ranking below reuse them instead of recomputing the catalog.
    """
    joined = constant_weather(floods) if obs is None else event_weather_rows(floods, obs)
    filled = joined.withColumn("severity", F.coalesce("severity", F.lit("No Flood"))) \
        .na.fill(impute or params.IMPUTE)
    filled = filled.checkpoint(eager=True)
    scaled = minmax_scale(filled, ["temperature", "humidity", "precipitation"])
    labelled = scaled.withColumn("flood_risk", risk_label("severity"))
    return seeded_split(labelled, test_share, seed).select(*TRAINING_COLUMNS)


def training_table(spark: SparkSession, data_dir: str, test_share: float = params.TEST_SHARE,
                   seed: int = params.SEED) -> DataFrame:
    """The labelled train/test table, one DataFrame with a ``split`` column."""
    return training_rows(flood_catalog(spark, data_dir), weather_obs(spark, data_dir), test_share, seed)


def class_balance(training: DataFrame) -> DataFrame:
    """Rows per split and label."""
    return training.groupBy("split", "flood_risk").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------ nearest window

def day_number(c) -> F.Column:
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def window_site(city: str = "city", city_map: dict | None = None) -> F.Column:
    return F.lower(recode_passthrough(city, params.CITY_TO_STATE if city_map is None else city_map))


def nearest_windows(samples: DataFrame, windows: DataFrame, bucket_days: int = 64) -> DataFrame:
    """Attach to each sample (date, site) the same site's window nearest in start
    date, either direction; ties go to the earlier start, then the smallest
    original city text. Null dates and unknown sites get nulls."""
    w = windows.withColumn("site", window_site()).withColumn("_day", day_number("window_start_date"))
    s = samples.withColumn("_day", day_number("date"))
    near = nearest_neighbours(s.select("site", "_day"), w.select("site", F.col("_day").alias("_wday")),
                              ["site"], "_day", "_wday", bucket_days)
    chosen = near.select("site", "_day", pick_nearest("below", "above", "_day", "lower").alias("_wday"))
    best = keep_first(w.select("site", F.col("_day").alias("_wday"), "city", "window_start_date", *FEATURES),
                      ["site", "_wday"], ["city"])
    keyed = chosen.join(best, ["site", "_wday"], "inner").drop("_wday", "city")
    return s.join(keyed, ["site", "_day"], "left").drop("_day")


def catalog_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog events with their site, checkpointed because the nearest-window join reads them twice."""
    return flood_catalog(spark, data_dir).withColumn("site", F.lower("location")).checkpoint(eager=True)


def nearest_date_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog event with its site's weather window closest in start date."""
    windows = weather_feature_rows(spark, data_dir).checkpoint(eager=True)
    joined = nearest_windows(catalog_samples(spark, data_dir), windows)
    return joined.select("date", "location", "window_start_date", *FEATURES)


def site_means(windows: DataFrame) -> DataFrame:
    return windows.groupBy(window_site().alias("site")).agg(*[F.avg(f).alias(f"_mean_{f}") for f in FEATURES])


def fill_from_site_means(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Replace each null feature with the site's mean over all its windows."""
    joined = rows.join(site_means(windows), "site", "left")
    return joined.withColumns({f: F.coalesce(F.col(f).cast("double"), F.col(f"_mean_{f}")) for f in FEATURES}) \
        .drop(*[f"_mean_{f}" for f in FEATURES])


def group_mean_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-window features with gaps filled by the site's window means."""
    windows = weather_feature_rows(spark, data_dir).checkpoint(eager=True)
    joined = nearest_windows(catalog_samples(spark, data_dir), windows)
    return fill_from_site_means(joined, windows).select("date", "location", "window_start_date", *FEATURES)


# ------------------------------------------------------------ feature matrix

def lookup_features(samples: DataFrame, tables: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join wide lookup tables on the lower-cased region, dropping their keys."""
    out = samples.withColumn("_region", F.lower("location"))
    for table, key in tables:
        t = table.withColumn("_region", F.lower(key)).drop(key)
        out = out.join(t, "_region", "left")
    return out.drop("_region")


def feature_lookup_join(spark: SparkSession, data_dir: str, samples: DataFrame | None = None,
                        areas: DataFrame | None = None) -> DataFrame:
    """Training samples with the land-use and scene-count pivots attached.

    ``samples`` and ``areas`` may be the stored training and socioeconomic tables."""
    from floodlake.plans.landuse import landuse_pivot
    from floodlake.plans.scenes import scene_pivot
    samples = training_table(spark, data_dir) if samples is None else samples
    return lookup_features(samples, [(landuse_pivot(spark, data_dir, areas), "state"),
                                     (scene_pivot(spark, data_dir, params.CITY_TO_STATE), "region")])


def feature_matrix(spark: SparkSession, data_dir: str, weather: str = "nearest", samples: DataFrame | None = None,
                   areas: DataFrame | None = None) -> DataFrame:
    """Train and test samples with land-use areas, weekly scene counts and weather
    window features (nearest window, then the site mean; ``weather='site_mean'``
    uses the site mean only). Remaining numeric gaps become 0; text stays.
    Weekly windows and samples feed two joins each, so they are checkpointed once.
    ``samples`` and ``areas`` may be the stored training and socioeconomic tables."""
    windows = weather_feature_rows(spark, data_dir).checkpoint(eager=True)
    wide = feature_lookup_join(spark, data_dir, samples, areas).drop("city").withColumn("site", F.lower("location"))
    if weather == "site_mean":
        with_weather = wide.withColumns({f: F.lit(None).cast("double") for f in FEATURES})
    else:
        with_weather = nearest_windows(wide.checkpoint(eager=True), windows).drop("window_start_date")
    filled = fill_from_site_means(with_weather, windows).drop("site")
    numeric = [f.name for f in filled.schema.fields
               if f.dataType.typeName() in ("double", "long", "integer", "float")]
    return filled.na.fill(0, numeric)


def dashboard_tables(matrix: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's tables by name, from a written or checkpointed feature matrix: land-use areas per state and
    class, weekly scene counts per region, weather features per location and date.

    Areas and scene counts depend on the location alone, so distinct locations are taken before columns become rows.
    """
    def unfolded(prefix: str, place: str, key: Column, value: Column, names: tuple[str, str]) -> DataFrame | None:
        columns = [c for c in matrix.columns if c.startswith(prefix)]
        if not columns:
            return None
        cells = F.array(*[F.struct(F.lit(c.removeprefix(prefix)).alias("key"), F.col(f"`{c}`").cast("double").alias("value"))
                          for c in columns])
        wide = matrix.select(F.col("location").alias(place), *[f"`{c}`" for c in columns]).distinct()
        return wide.select(place, F.explode(cells).alias("cell")).select(place, key.alias(names[0]), value.alias(names[1]))

    key, value = F.col("cell.key"), F.col("cell.value")
    areas = unfolded("area_", "state", key, value, ("landuse_type", "area_sqm"))
    scenes = unfolded("images_", "region", key.cast("date"), value.cast("bigint"), ("week_start_date", "image_count"))
    weather = matrix.select(F.col("location").alias("city"), F.col("date").alias("window_start_date"), *FEATURES).distinct()
    tables = {"socioeconomic": areas, "sentinel_features": None if scenes is None else scenes.where("image_count > 0"),
              "weather_features": weather}
    return {name: table for name, table in tables.items() if table is not None}


def stacked(tables: dict[str, DataFrame]) -> DataFrame:
    """All tables in one, with their names in ``table_name``."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [table.withColumn("table_name", F.lit(name)) for name, table in tables.items()])


def serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's three tables derived from the feature matrix, stacked."""
    return stacked(dashboard_tables(feature_matrix(spark, data_dir).checkpoint(eager=True)))


def training_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and flood-risk label of the training table."""
    return class_balance(training_table(spark, data_dir))
