"""Jobs over the stored weather observation table.

The table holds free-text city labels and time text in several layouts. These
jobs parse, clean, window, scale and summarise it, and keep the weekly weather
feature table current with keyed upserts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlake import params
from floodlake.functions.text import recode_passthrough
from floodlake.functions.time import parse_timestamp
from floodlake.operators.counts import observed
from floodlake.operators.ordering import number_rows
from floodlake.operators.windows import weekly_weather_windows
from floodlake.schemas import WEATHER_FEATURES
from floodlake.session import fresh_dir
from floodlake.sources.store import VersionedTable
from floodlake.sources.tables import read_table

MEASURES = ("temperature", "humidity", "precipitation")


def weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def observed_at(obs: DataFrame, column: str = "timestamp") -> Column:
    """When a row was observed: time text is parsed, a real timestamp is taken as it is."""
    return parse_timestamp(column) if isinstance(obs.schema[column].dataType, T.StringType) else F.col(column)


def with_parsed_time(obs: DataFrame, text: str = "timestamp", out: str = "ts") -> DataFrame:
    return obs.withColumn(out, observed_at(obs, text))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation's time text parsed over the known layouts; junk is null."""
    return weather_obs(spark, data_dir).select("id", "timestamp", parse_timestamp("timestamp").alias("ts"))


def drop_invalid_time(spark: SparkSession, data_dir: str, seen: Observation | None = None) -> DataFrame:
    """Observations whose time text parses, with the parsed ``ts`` beside them; `seen` counts those dropped."""
    obs = observed(with_parsed_time(weather_obs(spark, data_dir)), seen, input=F.count(F.lit(1)),
                   bad_time=F.count_if(F.col("ts").isNull()))
    return obs.where(F.col("ts").isNotNull()).select("id", "city", "ts", *MEASURES)


def impute_constants(spark: SparkSession, data_dir: str, values: dict | None = None) -> DataFrame:
    """Missing measures filled with fixed constants; text columns untouched."""
    values = values or params.IMPUTE
    return weather_obs(spark, data_dir).select("id", "city", *MEASURES).na.fill(values)


def recode_cities(spark: SparkSession, data_dir: str, mapping: dict | None = None) -> DataFrame:
    """City labels renamed to their state where listed; everything else kept."""
    mapping = params.CITY_TO_STATE if mapping is None else mapping
    obs = weather_obs(spark, data_dir)
    return obs.select("id", "city", recode_passthrough("city", mapping).alias("state"))


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city label exactly as written (null included) and its row count."""
    return weather_obs(spark, data_dir).groupBy("city").agg(F.count(F.lit(1)).alias("rows"))


def clean_observations(obs: DataFrame, fill_zero: bool, seen: Observation | None = None) -> DataFrame:
    """Rows with a parsed time and a city; optionally nulls counted as zero. `seen` counts the rows left out."""
    timed = F.col("ts").isNotNull()
    parsed = observed(with_parsed_time(obs), seen, input=F.count(F.lit(1)), bad_time=F.count_if(~timed),
                      no_city=F.count_if(timed & F.col("city").isNull())).where(F.col("ts").isNotNull() & F.col("city").isNotNull())
    return parsed.na.fill(0.0, list(MEASURES)) if fill_zero else parsed


def anchored_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly-stepped 7- and 30-day means per city, anchored at each city's first
    observation; null measures are skipped by the means."""
    obs = clean_observations(weather_obs(spark, data_dir), fill_zero=False)
    return weekly_weather_windows(obs, "city", "ts")


def weather_features(obs: DataFrame, run_date: str = params.RUN_DATE, seen: Observation | None = None) -> DataFrame:
    """The stored feature rows: as the window means, but null measures count as 0."""
    clean = clean_observations(obs, fill_zero=True, seen=seen)
    return weekly_weather_windows(clean, "city", "ts").withColumn("feature_date", F.lit(run_date).cast("date"))


def weather_feature_rows(spark: SparkSession, data_dir: str, run_date: str = params.RUN_DATE) -> DataFrame:
    return weather_features(weather_obs(spark, data_dir), run_date)


def weather_feature_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, WEATHER_FEATURES, keys=("city", "window_start_date"))


def refresh_weather_features(spark: SparkSession, data_dir: str, store_root: str,
                             run_date: str = params.RUN_DATE, seen: Observation | None = None) -> DataFrame:
    """Compute the weekly features and upsert them into the stored table; `seen` counts the rows left out."""
    rows = weather_features(weather_obs(spark, data_dir), run_date, seen)
    return weather_feature_store(spark, store_root).upsert(rows)


def weather_feature_table(spark: SparkSession, data_dir: str, run_date: str = params.RUN_DATE) -> DataFrame:
    """Refresh a new feature table under the shared folder and return its rows."""
    return refresh_weather_features(spark, data_dir, fresh_dir(spark, "weather_features"), run_date)


def rows_per_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per city before windowing beside windows per city after it."""
    clean = clean_observations(weather_obs(spark, data_dir), fill_zero=True)
    before = clean.groupBy("city").agg(F.count(F.lit(1)).alias("observations"))
    after = weather_features(weather_obs(spark, data_dir)).groupBy("city").agg(F.count(F.lit(1)).alias("windows"))
    return before.join(after, "city", "full")


def upsert_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zero-filled feature rows into a table holding the null-skipping
    window means: every new row replaces its key, other keys are kept."""
    store = VersionedTable(spark, fresh_dir(spark, "window_means"), T.StructType(
        [f for f in WEATHER_FEATURES.fields if f.name != "feature_date"]), keys=("city", "window_start_date"))
    store.replace(anchored_window_means(spark, data_dir))
    new_rows = weather_feature_rows(spark, data_dir).drop("feature_date")
    return store.upsert(new_rows)


def site_of(city):
    return F.lower(recode_passthrough(city, params.CITY_TO_STATE))


def site_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of each window feature per site (state name, lower case)."""
    feats = weather_feature_rows(spark, data_dir)
    return feats.groupBy(site_of(F.col("city")).alias("site")).agg(
        F.avg("avg_precipitation_7d").alias("avg_precipitation_7d"),
        F.avg("avg_temperature_7d").alias("avg_temperature_7d"),
        F.avg("avg_humidity_7d").alias("avg_humidity_7d"),
        F.avg("avg_precipitation_30d").alias("avg_precipitation_30d"))


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's observations in time order, numbered from one.

    Numbering is distributed: a city holding a large share of the rows is split
    over several range partitions instead of sorted in one task.
    """
    obs = with_parsed_time(weather_obs(spark, data_dir)).where(F.col("ts").isNotNull() & F.col("city").isNotNull())
    numbered = number_rows(obs.select("city", "id", "ts", *MEASURES), ["ts", "id"], group=["city"])
    return numbered.select("city", "seq", "id", "ts", *MEASURES)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure scaled to [0, 1] over the whole table; nulls stay null."""
    from floodlake.operators.scaling import minmax_scale as scale
    obs = weather_obs(spark, data_dir).select("id", *MEASURES)
    return scale(obs, MEASURES)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles, max per measure."""
    from floodlake.operators.summaries import describe
    return describe(weather_obs(spark, data_dir), MEASURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most n/accuracy), exact min, max and n."""
    from floodlake.operators.summaries import approx_quartiles
    return approx_quartiles(weather_obs(spark, data_dir), MEASURES, accuracy)


# Reference queries in DuckDB SQL over the stored tables, used by the tests.

def _sql_ts(column: str = "timestamp") -> str:
    from floodlake.functions.time import sql_parse_timestamp
    return sql_parse_timestamp(column)


PARSE_TIMESTAMP_SQL = f"SELECT id, timestamp, {_sql_ts()} AS ts FROM weather_obs"

DROP_INVALID_TIME_SQL = f"""
SELECT id, city, ts, temperature, humidity, precipitation
FROM (SELECT *, {_sql_ts()} AS ts FROM weather_obs) WHERE ts IS NOT NULL"""

IMPUTE_CONSTANTS_SQL = """
SELECT id, city, coalesce(temperature, 25.0) AS temperature, coalesce(humidity, 80.0) AS humidity,
       coalesce(precipitation, 0.0) AS precipitation FROM weather_obs"""

RECODE_PASSTHROUGH_SQL = """
SELECT id, city, CASE city WHEN 'Yemosa' THEN 'Dunesi' WHEN 'Port Yelda' THEN 'Coramo'
                           WHEN 'Marunde' THEN 'Fulawa' ELSE city END AS state FROM weather_obs"""

DISTINCT_VALUES_SQL = "SELECT city, count(*)::BIGINT AS rows FROM weather_obs GROUP BY city"


def _window_sql(null_as_zero: bool) -> str:
    fill = (lambda c: f"coalesce({c}, 0.0)") if null_as_zero else (lambda c: c)
    return f"""
WITH obs AS (
  SELECT city, {_sql_ts()} AS ts, {fill('temperature')} AS temperature, {fill('humidity')} AS humidity,
         {fill('precipitation')} AS precipitation
  FROM weather_obs),
ok AS (SELECT * FROM obs WHERE ts IS NOT NULL AND city IS NOT NULL),
bounds AS (SELECT city, min(ts)::DATE AS d0, max(ts)::DATE AS d1 FROM ok GROUP BY city),
starts AS (SELECT city, (d0 + INTERVAL (k * 7) DAY)::DATE AS s
           FROM bounds, range(0, (date_diff('day', d0, d1) // 7) + 1) r(k))
SELECT s.city, s.s AS window_start_date,
  avg(o.precipitation) FILTER (WHERE o.ts < s.s + INTERVAL 7 DAY) AS avg_precipitation_7d,
  avg(o.temperature) FILTER (WHERE o.ts < s.s + INTERVAL 7 DAY) AS avg_temperature_7d,
  trunc(round(avg(o.humidity) FILTER (WHERE o.ts < s.s + INTERVAL 7 DAY), 9))::INTEGER AS avg_humidity_7d,
  avg(o.precipitation) AS avg_precipitation_30d
FROM starts s JOIN ok o ON o.city = s.city AND o.ts >= s.s AND o.ts < s.s + INTERVAL 30 DAY
GROUP BY s.city, s.s
HAVING count(*) FILTER (WHERE o.ts < s.s + INTERVAL 7 DAY) > 0"""


ANCHORED_WINDOW_MEANS_SQL = _window_sql(null_as_zero=False)

WEATHER_FEATURE_TABLE_SQL = f"""
SELECT *, DATE '2024-10-01' AS feature_date FROM ({_window_sql(null_as_zero=True)})"""

KEYED_UPSERT_SQL = f"""
WITH target AS ({ANCHORED_WINDOW_MEANS_SQL}), new AS ({_window_sql(null_as_zero=True)})
SELECT * FROM new
UNION ALL
SELECT t.* FROM target t ANTI JOIN new n ON t.city = n.city AND t.window_start_date = n.window_start_date"""

SITE_FEATURE_MEANS_SQL = f"""
SELECT lower(CASE city WHEN 'Yemosa' THEN 'Dunesi' WHEN 'Port Yelda' THEN 'Coramo'
                       WHEN 'Marunde' THEN 'Fulawa' ELSE city END) AS site,
       avg(avg_precipitation_7d) AS avg_precipitation_7d, avg(avg_temperature_7d) AS avg_temperature_7d,
       avg(avg_humidity_7d) AS avg_humidity_7d, avg(avg_precipitation_30d) AS avg_precipitation_30d
FROM ({_window_sql(null_as_zero=True)}) GROUP BY 1"""

SORT_SERIES_SQL = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY ts, id)::BIGINT AS seq, id, ts, temperature, humidity,
       precipitation
FROM (SELECT *, {_sql_ts()} AS ts FROM weather_obs) WHERE ts IS NOT NULL AND city IS NOT NULL"""

MINMAX_SCALE_SQL = """
WITH r AS (SELECT min(temperature) t0, max(temperature) t1, min(humidity) h0, max(humidity) h1,
                  min(precipitation) p0, max(precipitation) p1 FROM weather_obs)
SELECT id,
  CASE WHEN temperature IS NULL THEN NULL WHEN t1 = t0 THEN 0.0 ELSE (temperature - t0) / (t1 - t0) END AS temperature,
  CASE WHEN humidity IS NULL THEN NULL WHEN h1 = h0 THEN 0.0 ELSE (humidity - h0) / (h1 - h0) END AS humidity,
  CASE WHEN precipitation IS NULL THEN NULL WHEN p1 = p0 THEN 0.0 ELSE (precipitation - p0) / (p1 - p0) END
    AS precipitation
FROM weather_obs, r"""

DESCRIBE_FEATURES_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS measure, count({m})::BIGINT AS count, avg({m}) AS mean, stddev_samp({m}) AS std, min({m}) AS min,
       quantile_cont({m}, 0.25) AS p25, quantile_cont({m}, 0.5) AS p50, quantile_cont({m}, 0.75) AS p75,
       max({m}) AS max FROM weather_obs""" for m in MEASURES)
