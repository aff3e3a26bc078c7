"""Station jobs: nearby stations per site, an exclusive station per site, and
the site weather series built from the chosen stations' daily records."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlake import params
from floodlake.operators.dedup import keep_first
from floodlake.plans.grid import sites
from floodlake.sources.tables import read_table


def haversine_km(lat1, lon1, lat2, lon2, radius: float = params.EARTH_RADIUS_KM) -> F.Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _cell_range(lo, hi, cell):
    return F.sequence(F.floor(lo / cell).cast("long"), F.floor(hi / cell).cast("long"))


def stations_within(site_rows: DataFrame, station_rows: DataFrame, radius_km: float, cell: float = 0.5) -> DataFrame:
    """(site, station, distance_km) for every station within ``radius_km``.

    Stations sit in one grid cell each; a site visits only the cells its search
    circle can reach (wider in longitude away from the equator), so the join is
    an equi-join on the cell and never pairs every site with every station.
    """
    dlat = math.degrees(radius_km / params.EARTH_RADIUS_KM)
    cos_lat = F.greatest(F.cos(F.radians(F.least(F.abs("site_latitude") + dlat, F.lit(90.0)))), F.lit(1e-9))
    dlon = F.least(F.lit(180.0), F.lit(dlat) / cos_lat)
    s = site_rows.withColumn("ci", F.explode(_cell_range(F.col("site_latitude") - dlat,
                                                         F.col("site_latitude") + dlat, cell))) \
        .withColumn("cj", F.explode(_cell_range(F.col("site_longitude") - dlon, F.col("site_longitude") + dlon,
                                                cell))) \
        .withColumn("cj", F.pmod(F.col("cj"), F.lit(int(round(360 / cell)))))
    st = station_rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .withColumn("ci", F.floor(F.col("latitude") / cell).cast("long")) \
        .withColumn("cj", F.pmod(F.floor(F.col("longitude") / cell).cast("long"), F.lit(int(round(360 / cell)))))
    pairs = s.join(st, ["ci", "cj"]).drop("ci", "cj").distinct()
    dist = haversine_km("site_latitude", "site_longitude", "latitude", "longitude")
    return pairs.withColumn("distance_km", dist).where(F.col("distance_km") <= radius_km)


def candidate_stations(site_rows: DataFrame, station_rows: DataFrame, k: int = params.STATION_CANDIDATES,
                       radius_km: float = params.STATION_RADIUS_KM) -> DataFrame:
    """Up to ``k`` nearest stations per site (ties by station id), within the radius.

    Ranking only the stations inside the radius gives the same ranks as ranking
    all stations, because every station outside ranks after every one inside.
    """
    near = stations_within(site_rows, station_rows.select("station_id", "latitude", "longitude"), radius_km)
    w = Window.partitionBy("geonameid").orderBy("distance_km", "station_id")
    return near.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten nearest stations per site within 50 km, ranked by distance."""
    cand = candidate_stations(sites(spark, data_dir), read_table(spark, data_dir, "stations"))
    return cand.select("site", "station_id", "distance_km", F.col("rank").cast("int"))


def stations_with_data(days: DataFrame, first: str = "2014-01-01", last: str = "2023-12-31") -> DataFrame:
    return days.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))) \
        .select("station_id").distinct()


def _taken_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (site, station, ...) sorted by site and preference, those by which a site takes a free station."""
    settled, taken = None, set()
    for batch in batches:
        takes = []
        for site, station in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            takes.append(site != settled and station not in taken)
            if takes[-1]:
                settled = site
                taken.add(station)
        yield batch.select([0, 1]).filter(pa.array(takes, pa.bool_()))


def assign_exclusive(candidates: DataFrame, order: str = "geonameid", task_sites: int = 100_000) -> DataFrame:
    """Exclusive assignment: sites in ``order`` each take their lowest-ranked candidate that no earlier site took.

    One task settles up to ``task_sites`` sites, the first in order, one after the other; it holds just the stations
    taken. While more sites are left, a parallel round follows: it fixes every site whose best remaining station
    no earlier unfinished site lists, which can't disagree with the rule. Most sites of a large table are settled
    by the rounds, and long chains of sites that wait for each other by the tasks. Sites without an ``order`` get
    no station. Returns (order, station_id) for the sites that got one.
    """
    columns = [order, "station_id"]
    schema = candidates.select(*columns).schema
    in_order = lambda rows: rows.repartition(1).sortWithinPartitions(order, "rank", "station_id").mapInArrow(
        _taken_in_order, schema)
    remaining = candidates.select(*columns, "rank").where(F.col(order).isNotNull()).checkpoint(eager=True)
    fixed = []
    while True:
        first = remaining.select(order).distinct().orderBy(order).limit(task_sites + 1)
        sites, last = first.agg(F.count("*"), F.max(order)).first()
        if sites <= task_sites:
            return reduce(DataFrame.unionByName, [*fixed, in_order(remaining)])
        now = in_order(remaining.where(F.col(order) < last)).checkpoint(eager=True)
        remaining = remaining.where(F.col(order) >= last).join(now, "station_id", "left_anti").checkpoint(eager=True)
        best = keep_first(remaining, [order], ["rank", "station_id"])
        claimant = remaining.groupBy("station_id").agg(F.min(order).alias("_first"))
        free = best.join(claimant, "station_id").where(F.col("_first") == F.col(order)).select(*columns) \
            .checkpoint(eager=True)
        fixed += [now, free]
        remaining = remaining.join(free.select(order), order, "left_anti").join(
            free.select("station_id"), "station_id", "left_anti").select(*columns, "rank").checkpoint(eager=True)


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(geonameid, site, station_id) per site; station_id null when none remains."""
    site_rows = sites(spark, data_dir)
    cand = candidate_stations(site_rows, read_table(spark, data_dir, "stations"))
    with_data = cand.join(stations_with_data(read_table(spark, data_dir, "station_days")), "station_id", "left_semi")
    fixed = assign_exclusive(with_data.select("geonameid", "station_id", "rank"))
    return site_rows.select("geonameid", "site").join(fixed, "geonameid", "left")


def assign_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's own station, taken in site order."""
    return assignments(spark, data_dir).select("site", "station_id")


def station_daily_series(spark: SparkSession, data_dir: str, station_id: str = "W000000",
                         first: str = "2018-01-01", last: str = "2019-12-31") -> DataFrame:
    """One station's daily rows in an inclusive range, renamed to observation columns."""
    days = read_table(spark, data_dir, "station_days")
    rows = days.where((F.col("station_id") == station_id)
                      & F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return rows.select("station_id", F.col("date").alias("timestamp"), F.col("tavg").alias("temperature"),
                       F.col("prcp").alias("precipitation"), F.col("rhum").alias("humidity"))


def station_weather(spark: SparkSession, data_dir: str, first: str = "2014-01-01",
                    last: str = "2023-12-31") -> DataFrame:
    """Every in-range daily record of each site's assigned station, as observations."""
    chosen = assignments(spark, data_dir).where(F.col("station_id").isNotNull()).select("site", "station_id")
    days = read_table(spark, data_dir, "station_days").where(
        F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    rows = days.join(chosen, "station_id")
    return rows.select(F.col("site").alias("city"), F.col("date").alias("timestamp"),
                       F.col("tavg").alias("temperature"), F.col("rhum").alias("humidity"),
                       F.col("prcp").alias("precipitation"), "station_id")


# ---------------------------------------------------------------- reference SQL

_CANDIDATES_SQL = """
sites AS (SELECT geonameid, name AS site, latitude AS la, longitude AS lo FROM gazetteer
          WHERE feature_code IN ('PPLA', 'PPLC')),
dist AS (
  SELECT s.geonameid, s.site, t.station_id,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(t.latitude - s.la) / 2), 2)
      + cos(radians(s.la)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - s.lo) / 2), 2))))
      AS distance_km
  FROM sites s, stations t WHERE t.latitude IS NOT NULL AND t.longitude IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY geonameid ORDER BY distance_km, station_id) AS rank
           FROM dist),
candidates AS (SELECT * FROM ranked WHERE rank <= 10 AND distance_km <= 50)"""

NEAREST_STATIONS_SQL = f"""
WITH {_CANDIDATES_SQL}
SELECT site, station_id, distance_km, rank::INTEGER AS rank FROM candidates"""

STATION_DAILY_SERIES_SQL = """
SELECT station_id, date AS timestamp, tavg AS temperature, prcp AS precipitation, rhum AS humidity
FROM station_days WHERE station_id = 'W000000' AND date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31'"""
