"""Reanalysis grid jobs: unit conversion, humidity, and site series taken from
the grid cell nearest each site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake import params
from floodlake.functions.weather import kelvin_to_celsius, metres_to_mm, nan_to_null, relative_humidity
from floodlake.operators.nearest import nearest_neighbours, pick_nearest
from floodlake.sources.tables import read_table

GRID_VARIABLES = ("tp", "t2m", "d2m")
CELL = ["valid_time", "latitude", "longitude"]


def reanalysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reanalysis")


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures in Celsius and precipitation in millimetres, row by row."""
    grid = reanalysis(spark, data_dir)
    v = F.col("variable")
    converted = F.when(v.isin("t2m", "d2m"), kelvin_to_celsius("value")).when(v == "tp", metres_to_mm("value"))
    unit = F.when(v.isin("t2m", "d2m"), F.lit("C")).when(v == "tp", F.lit("mm"))
    return grid.select("valid_time", "latitude", "longitude", "variable", converted.alias("converted"),
                       unit.alias("unit"))


def cell_variables(grid: DataFrame, variables: Sequence[str] = GRID_VARIABLES) -> DataFrame:
    """One row per cell and time with one column per variable (NaN as null).

    Repeated rows are copies, so any of them gives the value.
    """
    return grid.groupBy(*CELL).agg(*[F.max(F.when(F.col("variable") == v, nan_to_null("value"))).alias(v)
                                     for v in variables])


def require_variables(grid: DataFrame, variables: Sequence[str] = GRID_VARIABLES) -> None:
    """Fail when any variable has no row at all in the grid."""
    row = grid.agg(*[F.count_if(F.col("variable") == v).alias(v) for v in variables]).first()
    missing = [v for v in variables if not row[v]]
    if missing:
        raise ValueError(f"grid variables missing: {', '.join(missing)}")


def grid_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-form grid as one row per cell and time with tp, t2m and d2m."""
    grid = reanalysis(spark, data_dir)
    require_variables(grid)
    return cell_variables(grid).select(*CELL, *GRID_VARIABLES)


def relative_humidity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative humidity per cell and time from t2m and d2m."""
    grid = reanalysis(spark, data_dir).where(F.col("variable").isin("t2m", "d2m"))
    cells = cell_variables(grid, ("t2m", "d2m"))
    rh = relative_humidity(kelvin_to_celsius("t2m"), kelvin_to_celsius("d2m"))
    return cells.select(*CELL, rh.alias("rh"))


def sites(spark: SparkSession, data_dir: str, codes: Sequence[str] = params.SITE_FEATURE_CODES) -> DataFrame:
    """Study sites: the capitals listed in the gazetteer."""
    gaz = read_table(spark, data_dir, "gazetteer")
    return gaz.where(F.col("feature_code").isin(list(codes))).select(
        "geonameid", F.col("name").alias("site"), F.col("latitude").alias("site_latitude"),
        F.col("longitude").alias("site_longitude"))


def nearest_cells(site_rows: DataFrame, grid: DataFrame, width: float = 1.0) -> DataFrame:
    """Per site: the nearest grid latitude, then the nearest longitude among the
    cells at that latitude; ties take the larger value; no distance limit."""
    lats = grid.select(F.col("latitude").alias("lat"))
    near_lat = nearest_neighbours(site_rows.select(F.col("site_latitude").alias("v")), lats, [], "v", "lat", width)
    lat_pick = near_lat.select(F.col("v").alias("site_latitude"),
                               pick_nearest("below", "above", "v", "higher").alias("grid_latitude"))
    with_lat = site_rows.join(lat_pick, "site_latitude", "left")
    cells = grid.select(F.col("latitude").alias("grid_latitude"), F.col("longitude").alias("lon"))
    near_lon = nearest_neighbours(with_lat.select("grid_latitude", F.col("site_longitude").alias("v")), cells,
                                  ["grid_latitude"], "v", "lon", width)
    lon_pick = near_lon.select("grid_latitude", F.col("v").alias("site_longitude"),
                               pick_nearest("below", "above", "v", "higher").alias("grid_longitude"))
    return with_lat.join(lon_pick, ["grid_latitude", "site_longitude"], "left")


def site_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with their grid cells; the grid is read once for its distinct positions."""
    lattice = reanalysis(spark, data_dir).select("latitude", "longitude").distinct().checkpoint(eager=True)
    return nearest_cells(sites(spark, data_dir), lattice)


def nearest_grid_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's nearest grid cell, chosen axis by axis."""
    cells = site_cells(spark, data_dir)
    return cells.select("site", "site_latitude", "site_longitude", "grid_latitude", "grid_longitude")


def site_grid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's grid variables on valid time (raw units).

    Only rows of the sites' cells are aggregated; the rest of the grid is dropped right after the scan.
    """
    cells = site_cells(spark, data_dir).select("site", "grid_latitude", "grid_longitude").checkpoint(eager=True)
    wanted = cells.select(F.col("grid_latitude").alias("latitude"), F.col("grid_longitude").alias("longitude"))
    grid = reanalysis(spark, data_dir).where(F.col("variable").isin(*GRID_VARIABLES))
    values = cell_variables(grid.join(wanted, ["latitude", "longitude"], "left_semi"))
    joined = values.join(cells, (values["latitude"] == cells["grid_latitude"])
                         & (values["longitude"] == cells["grid_longitude"]), "inner")
    return joined.select("site", "valid_time", *GRID_VARIABLES)


def grid_align_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulated and instantaneous variables paired per site and valid time."""
    return site_grid_series(spark, data_dir)


def grid_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site observations from the grid: Celsius, millimetres, relative humidity."""
    require_variables(reanalysis(spark, data_dir))
    series = site_grid_series(spark, data_dir)
    return series.select(F.col("site").alias("city"), F.col("valid_time").alias("timestamp"),
                         kelvin_to_celsius("t2m").alias("temperature"),
                         relative_humidity(kelvin_to_celsius("t2m"), kelvin_to_celsius("d2m")).alias("humidity"),
                         metres_to_mm("tp").alias("precipitation"))


# ---------------------------------------------------------------- reference SQL

CONVERT_UNITS_SQL = """
SELECT valid_time, latitude, longitude, variable,
  CASE WHEN NOT isfinite(value) THEN NULL WHEN variable IN ('t2m', 'd2m') THEN value - 273.15
       WHEN variable = 'tp' THEN value * 1000 END AS converted,
  CASE WHEN variable IN ('t2m', 'd2m') THEN 'C' WHEN variable = 'tp' THEN 'mm' END AS unit
FROM reanalysis"""

_CELLS_SQL = """
cells AS (
  SELECT valid_time, latitude, longitude,
    max(CASE WHEN variable = 'tp' AND isfinite(value) THEN value END) AS tp,
    max(CASE WHEN variable = 't2m' AND isfinite(value) THEN value END) AS t2m,
    max(CASE WHEN variable = 'd2m' AND isfinite(value) THEN value END) AS d2m
  FROM reanalysis GROUP BY 1, 2, 3)"""

GRID_SCAN_SQL = f"WITH {_CELLS_SQL} SELECT * FROM cells"

RELATIVE_HUMIDITY_SQL = f"""
WITH {_CELLS_SQL.replace("FROM reanalysis", "FROM reanalysis WHERE variable IN ('t2m', 'd2m')")}
SELECT valid_time, latitude, longitude,
  CASE WHEN t2m IS NULL OR d2m IS NULL THEN NULL ELSE least(100.0, greatest(0.0,
    100 * (6.1078 * pow(10, 7.5 * (d2m - 273.15) / (237.3 + (d2m - 273.15))))
        / (6.1078 * pow(10, 7.5 * (t2m - 273.15) / (237.3 + (t2m - 273.15)))))) END AS rh
FROM cells"""

_SITE_CELLS_SQL = """
sites AS (SELECT geonameid, name AS site, latitude AS site_latitude, longitude AS site_longitude FROM gazetteer
          WHERE feature_code IN ('PPLA', 'PPLC')),
lats AS (SELECT DISTINCT latitude FROM reanalysis),
lat_pick AS (SELECT s.*, CASE WHEN s.site_latitude IS NOT NULL THEN
                      arg_min(l.latitude, [abs(l.latitude - s.site_latitude), -l.latitude]) END AS grid_latitude
             FROM sites s, lats l GROUP BY s.geonameid, s.site, s.site_latitude, s.site_longitude),
lons AS (SELECT DISTINCT latitude, longitude FROM reanalysis),
site_cells AS (
  SELECT p.*, CASE WHEN p.site_longitude IS NOT NULL THEN
           arg_min(o.longitude, [abs(o.longitude - p.site_longitude), -o.longitude]) END AS grid_longitude
  FROM lat_pick p LEFT JOIN lons o ON o.latitude = p.grid_latitude
  GROUP BY p.geonameid, p.site, p.site_latitude, p.site_longitude, p.grid_latitude)"""

NEAREST_GRID_JOIN_SQL = f"""
WITH {_SITE_CELLS_SQL}
SELECT site, site_latitude, site_longitude, grid_latitude, grid_longitude FROM site_cells"""

GRID_ALIGN_JOIN_SQL = f"""
WITH {_SITE_CELLS_SQL}, {_CELLS_SQL.replace("FROM reanalysis", "FROM reanalysis WHERE variable IN ('tp', 't2m', 'd2m')")}
SELECT s.site, c.valid_time, c.tp, c.t2m, c.d2m FROM site_cells s
JOIN cells c ON c.latitude = s.grid_latitude AND c.longitude = s.grid_longitude"""

GRID_WEATHER_SQL = f"""
WITH {_SITE_CELLS_SQL}, {_CELLS_SQL.replace("FROM reanalysis", "FROM reanalysis WHERE variable IN ('tp', 't2m', 'd2m')")}
SELECT s.site AS city, c.valid_time AS timestamp, c.t2m - 273.15 AS temperature,
  CASE WHEN c.t2m IS NULL OR c.d2m IS NULL THEN NULL ELSE least(100.0, greatest(0.0,
    100 * (6.1078 * pow(10, 7.5 * (c.d2m - 273.15) / (237.3 + (c.d2m - 273.15))))
        / (6.1078 * pow(10, 7.5 * (c.t2m - 273.15) / (237.3 + (c.t2m - 273.15)))))) END AS humidity,
  c.tp * 1000 AS precipitation
FROM site_cells s JOIN cells c ON c.latitude = s.grid_latitude AND c.longitude = s.grid_longitude"""
