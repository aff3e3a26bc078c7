"""Declared schemas of the stored tables.

Every input is read with one of these schemas instead of inferring types, so a
drifted file fails at the scan and not three joins later.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Geometry: parts, rings, vertices; ring 0 of a part is its shell; x is longitude
# (or easting) and y latitude (or northing).
VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coords", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, L, TS, DT = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.DateType()

TABLES: dict[str, T.StructType] = {
    "state_boundaries": _schema(("name_1", S), ("hasc_1", S), ("name_0", S), ("geometry", GEOMETRY)),
    "gazetteer": _schema(("geonameid", L), ("name", S), ("asciiname", S), ("latitude", D), ("longitude", D),
                         ("feature_class", S), ("feature_code", S), ("country_code", S), ("admin1_code", S),
                         ("population", L), ("modification_date", DT)),
    "flood_archive": _schema(("register_no", L), ("began", S), ("ended", S), ("country", S), ("severity", D),
                             ("long", D), ("lat", D), ("dead", L), ("displaced", L), ("main_cause", S)),
    "flood_monitor": _schema(("event_id", L), ("location_id", S), ("start", S), ("end", S), ("area_km2", D),
                             ("title", S)),
    "land_use": _schema(("feature_id", L), ("layer", S), ("osm_id", S), ("landuse", S), ("crs", S),
                        ("geometry", GEOMETRY)),
    "stations": _schema(("station_id", S), ("name", S), ("country", S), ("region", S), ("latitude", D),
                        ("longitude", D), ("elevation", D), ("timezone", S), ("daily_start", DT), ("daily_end", DT)),
    "station_days": _schema(("station_id", S), ("date", DT), ("tavg", D), ("tmin", D), ("tmax", D), ("prcp", D),
                            ("rhum", D), ("pres", D)),
    "reanalysis": _schema(("valid_time", TS), ("latitude", D), ("longitude", D), ("variable", S), ("value", D),
                          ("units", S)),
    "weather_obs": _schema(("id", L), ("city", S), ("timestamp", S), ("temperature", D), ("humidity", D),
                           ("precipitation", D)),
    "weather_payloads": _schema(("payload_id", L), ("site", S), ("fetched_at", TS), ("body", S)),
    "scene_catalog": _schema(("image_id", S), ("time_start", L), ("instrument_mode", S), ("orbit_direction", S),
                             ("relative_orbit", L), ("footprint", GEOMETRY)),
    "scene_metadata": _schema(("image_id", S), ("date", L), ("region", S)),
}

# Stored outputs.
WEATHER_FEATURES = _schema(("city", S), ("window_start_date", DT), ("avg_precipitation_7d", D),
                           ("avg_temperature_7d", D), ("avg_humidity_7d", T.IntegerType()),
                           ("avg_precipitation_30d", D), ("feature_date", DT))
SCENE_FEATURES = _schema(("region", S), ("week_start_date", DT), ("image_count", L), ("feature_date", DT))
OBSERVATIONS = _schema(("city", S), ("timestamp", TS), ("temperature", D), ("humidity", D), ("precipitation", D))
FLOODS = _schema(("date", DT), ("country", S), ("location", S), ("severity", S))
