"""Daily flood risk per state: every day of the study, wet or dry, with the weather known before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlake import params
from floodlake.operators.scaling import risk_label
from floodlake.operators.windows import daily_partials
from floodlake.plans.floods import FLOOD_CATALOG_SQL, flood_catalog
from floodlake.plans.training import daily_weather
from floodlake.plans.weather import MEASURES, _sql_ts, weather_obs

PANEL_COLUMNS = ["location", "date", "severity", "flood_risk", "avg_precipitation_7d", "avg_temperature_7d",
                 "avg_humidity_7d", "avg_precipitation_30d"]


def calendar(spark: SparkSession, states: Sequence[str], first: str, last: str, lead: int = 0) -> DataFrame:
    """Every state and day from `lead` days before `first` up to `last`."""
    names = spark.createDataFrame([(s,) for s in states], "location string")
    start = F.date_sub(F.lit(first).cast("date"), lead)
    return names.withColumn("date", F.explode(F.sequence(start, F.lit(last).cast("date"))))


def risk_panel(floods: DataFrame, obs: DataFrame, states: Sequence[str] = params.TARGET_STATES,
               days: tuple[str, str] = params.PANEL_DAYS, short: int = params.SHORT_WINDOW_DAYS,
               long: int = params.LONG_WINDOW_DAYS, city_map: dict | None = None) -> DataFrame:
    """One row per state and day: the severity of that day's flood, and means over the days before it.

    `floods` has one row per (date, location). Observations (city, timestamp and the measures) are reduced to
    daily sums first, so the windows run over the calendar and not over the observations. A null measure
    counts as 0; an average without any observation is null. The day itself is never part of its averages.
    """
    weather = daily_weather(obs, params.CITY_TO_STATE if city_map is None else city_map) \
        .where(F.col("city").isin(list(states)) & F.col("timestamp").isNotNull()).na.fill(0.0, list(MEASURES))
    daily = daily_partials(weather, "city", "timestamp", MEASURES) \
        .withColumnsRenamed({"site": "location", "day": "date"})
    rows = calendar(spark=obs.sparkSession, states=states, first=days[0], last=days[1], lead=long) \
        .join(daily, ["location", "date"], "left")
    ordered = Window.partitionBy("location").orderBy(F.unix_date("date"))

    def mean(measure: str, back: int) -> F.Column:
        before = ordered.rangeBetween(-back, -1)
        return F.try_divide(F.sum(f"s_{measure}").over(before), F.sum("n_rows").over(before))

    averaged = rows.select("location", "date", mean("precipitation", short).alias("avg_precipitation_7d"),
                           mean("temperature", short).alias("avg_temperature_7d"),
                           mean("humidity", short).alias("avg_humidity_7d"),
                           mean("precipitation", long).alias("avg_precipitation_30d")) \
        .where(F.col("date") >= F.lit(days[0]).cast("date"))
    joined = averaged.join(floods.select("location", "date", "severity"), ["location", "date"], "left")
    return joined.withColumn("severity", F.coalesce("severity", F.lit("No Flood"))) \
        .withColumn("flood_risk", risk_label("severity")).select(*PANEL_COLUMNS)


def daily_risk_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel of the target states over the study years."""
    return risk_panel(flood_catalog(spark, data_dir), weather_obs(spark, data_dir))


DAILY_RISK_PANEL_SQL = f"""
SELECT p.location, p.date, coalesce(f.severity, 'No Flood') AS severity,
       CASE WHEN coalesce(f.severity, 'No Flood') = 'No Flood' THEN 0 ELSE 1 END::INTEGER AS flood_risk,
       avg(o.precipitation) FILTER (o.day >= p.date - 7) AS avg_precipitation_7d,
       avg(o.temperature) FILTER (o.day >= p.date - 7) AS avg_temperature_7d,
       avg(o.humidity) FILTER (o.day >= p.date - 7) AS avg_humidity_7d,
       avg(o.precipitation) AS avg_precipitation_30d
FROM (SELECT location, d::DATE AS date FROM (VALUES ('Abakor'), ('Coramo'), ('Fulawa'), ('Dunesi')) s(location),
             generate_series(DATE '2014-01-01', DATE '2023-12-31', INTERVAL 1 DAY) t(d)) p
LEFT JOIN ({FLOOD_CATALOG_SQL}) f ON f.location = p.location AND f.date = p.date
LEFT JOIN (SELECT CASE city WHEN 'Yemosa' THEN 'Dunesi' WHEN 'Port Yelda' THEN 'Coramo' WHEN 'Marunde' THEN 'Fulawa'
                  ELSE city END AS state, {_sql_ts()}::DATE AS day, coalesce(temperature, 0) AS temperature,
                  coalesce(humidity, 0) AS humidity, coalesce(precipitation, 0) AS precipitation
           FROM weather_obs) o ON o.state = p.location AND o.day < p.date AND o.day >= p.date - 30
GROUP BY 1, 2, 3, 4"""
