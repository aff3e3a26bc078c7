"""Flood catalog jobs: archive records, monitor events and their merge.

The archive holds global flood records with free-text countries and point
coordinates; the monitor holds events keyed by gazetteer ids. Both are placed
in states (by admin code or point-in-polygon), given one severity vocabulary
and merged into one catalog with one row per date and state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from floodlake import params
from floodlake.functions.text import before_first, decimal_text, strip_literal, title_case
from floodlake.functions.time import floor_days_between, parse_date, parse_timestamp, week_start, year_between
from floodlake.operators.counts import observed
from floodlake.operators.dedup import keep_first, priority_union
from floodlake.operators.scaling import risk_label as risk_label_expr
from floodlake.operators.scaling import seeded_split
from floodlake.operators.spatial import DEFAULT_CELL, locate_points, point_geometry, points_in_polygons
from floodlake.sources.tables import read_table

UNKNOWN = "Unknown"
ARCHIVE_COLUMNS = ["register_no", "began", "country", "severity", "long", "lat"]


# ---------------------------------------------------------------- archive

def country_matches(c: str, pattern: str) -> F.Column:
    """Case-insensitive substring test; null never matches."""
    return F.coalesce(F.lower(F.col(c)).contains(pattern.lower()), F.lit(False))


def has_point(x: str = "long", y: str = "lat") -> F.Column:
    return F.col(x).isNotNull() & F.col(y).isNotNull()


def contains_filter(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN) -> DataFrame:
    """Archive rows whose country mentions the study country, ignoring case."""
    archive = read_table(spark, data_dir, "flood_archive")
    return archive.where(country_matches("country", pattern)).select(*ARCHIVE_COLUMNS)


def coordinate_split(spark: SparkSession, data_dir: str, seen: Observation | None = None) -> DataFrame:
    """Each archive row flagged as located (both coordinates present) or not; `seen` counts both kinds."""
    archive = observed(read_table(spark, data_dir, "flood_archive"), seen, located=F.count_if(has_point()),
                       unlocated=F.count_if(~has_point()))
    return archive.select("register_no", "long", "lat", has_point().alias("located"))


def points_from_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point geometries (longitude first) for archive rows with both coordinates."""
    archive = read_table(spark, data_dir, "flood_archive")
    return archive.select("register_no", point_geometry("long", "lat").alias("geometry"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case, title-case and before-the-first-comma forms of the country text."""
    archive = read_table(spark, data_dir, "flood_archive")
    return archive.select("register_no", "country", F.lower("country").alias("lower"),
                          title_case("country").alias("title"), before_first("country").alias("first"))


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_boundaries").select("name_1", "geometry")


def point_in_polygon_join(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Each archive point with every state it lies in or on (border points get
    both states); a point in no state keeps one row with a null state."""
    archive = read_table(spark, data_dir, "flood_archive").where(has_point()).select("register_no", "long", "lat")
    return locate_points(archive, states(spark, data_dir), "name_1", "long", "lat", "name_1", cell)


def audit_rows(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN,
               cell: float = DEFAULT_CELL) -> DataFrame:
    """Country-matched archive rows, located ones once per containing state (null
    when none) and unlocated ones as 'Unknown', stacked by column name."""
    archive = read_table(spark, data_dir, "flood_archive").where(country_matches("country", pattern)) \
        .select(*ARCHIVE_COLUMNS)
    located = locate_points(archive.where(has_point()), states(spark, data_dir), "name_1", "long", "lat", "name_1",
                            cell)
    unlocated = archive.where(~has_point()).withColumn("name_1", F.lit(UNKNOWN))
    return located.unionByName(unlocated, allowMissingColumns=True)


def union_by_name(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN) -> DataFrame:
    """The archive audit table: began, country, name_1, severity, long, lat."""
    return audit_rows(spark, data_dir, pattern).select("began", "country", "name_1", "severity", "long", "lat")


def archive_severity_name(c: str = "severity") -> F.Column:
    mapping = F.create_map(*[x for k, v in params.ARCHIVE_SEVERITY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.when(F.col(c).isNull(), F.lit(UNKNOWN)).otherwise(
        F.coalesce(F.try_element_at(mapping, F.col(c)), decimal_text(c)))


def floods_from_audit(audit: DataFrame, targets: Sequence[str] = params.TARGET_STATES) -> DataFrame:
    """The audited rows that lie in the target states, with dates and named severities."""
    rows = audit.select("register_no", parse_date("began").alias("date"), "country",
                        F.coalesce("name_1", F.lit(UNKNOWN)).alias("location"),
                        archive_severity_name("severity").alias("severity"))
    return rows.where(F.col("location").isin(list(targets)))


def archive_flood_rows(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN,
                       targets: Sequence[str] = params.TARGET_STATES, cell: float = DEFAULT_CELL) -> DataFrame:
    """Archive floods in the target states, keeping register_no for later merges."""
    return floods_from_audit(audit_rows(spark, data_dir, pattern, cell), targets)


def archive_floods(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN,
                   targets: Sequence[str] = params.TARGET_STATES) -> DataFrame:
    """Archive flood records of the country placed in the target states, severity named."""
    return archive_flood_rows(spark, data_dir, pattern, targets).select("date", "country", "location", "severity")


def archive_floods_all(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN,
                       cell: float = DEFAULT_CELL) -> DataFrame:
    """Located archive floods of the country in any state, severity as number text."""
    archive = read_table(spark, data_dir, "flood_archive").where(country_matches("country", pattern) & has_point()) \
        .select(*ARCHIVE_COLUMNS)
    located = locate_points(archive, states(spark, data_dir), "name_1", "long", "lat", "name_1", cell)
    return located.select(parse_date("began").alias("date"), "country",
                          F.coalesce("name_1", F.lit(UNKNOWN)).alias("location"),
                          F.coalesce(decimal_text("severity"), F.lit(UNKNOWN)).alias("severity"))


def clean_floods(spark: SparkSession, data_dir: str, targets: Sequence[str] = params.TARGET_STATES,
                 pattern: str = params.COUNTRY_PATTERN) -> DataFrame:
    """Located archive floods narrowed to the target states plus 'Unknown'."""
    floods = archive_floods_all(spark, data_dir, pattern)
    loc = F.coalesce("location", F.lit(UNKNOWN))
    return floods.where(loc.isin([*targets, UNKNOWN])).withColumn("location", loc)


def coverage_check(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """Whether the archive flood result holds any event in the given year."""
    floods = archive_floods(spark, data_dir)
    return floods.agg(F.coalesce(F.bool_or(F.year("date") == F.lit(year)), F.lit(False)).alias("found")) \
        .select(F.lit(year).cast("int").alias("year"), "found")


# ---------------------------------------------------------------- monitor

def gazetteer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    gaz = read_table(spark, data_dir, "gazetteer")
    return gaz.select(F.col("geonameid").cast("string").alias("_gid_text"), "geonameid", "name", "latitude",
                      "longitude", "admin1_code")


def with_gazetteer(monitor: DataFrame, gaz: DataFrame) -> DataFrame:
    """Left-join gazetteer rows whose decimal id equals the location id with every
    literal 'g-' removed (nothing trimmed)."""
    keyed = monitor.withColumn("_id_text", strip_literal("location_id", "g-"))
    return keyed.join(gaz, keyed["_id_text"] == gaz["_gid_text"], "left").drop("_id_text", "_gid_text")


def gazetteer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor events with the gazetteer name, coordinates and admin code."""
    monitor = read_table(spark, data_dir, "flood_monitor")
    joined = with_gazetteer(monitor, gazetteer_ids(spark, data_dir))
    return joined.select("event_id", "location_id", "geonameid", "name", "latitude", "longitude", "admin1_code")


def recode_default(spark: SparkSession, data_dir: str, mapping: dict | None = None) -> DataFrame:
    """Admin codes mapped to target state names; everything else 'Unknown'."""
    from floodlake.functions.text import recode_default as recode
    gaz = read_table(spark, data_dir, "gazetteer")
    return gaz.select("geonameid", "admin1_code",
                      recode("admin1_code", mapping or params.ADMIN_CODE_TO_STATE).alias("state"))


def resolve_locations(events: DataFrame, polygons: DataFrame, code_map: dict, cell: float = DEFAULT_CELL) -> DataFrame:
    """Add ``location``: admin-code lookup first; only rows the lookup leaves
    unresolved and that have coordinates go to point-in-polygon (lowest state
    name on borders); the rest are 'Unknown'."""
    from floodlake.functions.text import recode_default as recode
    coded = events.withColumn("_by_code", F.when(F.col("admin1_code").isin(list(code_map)),
                                                 recode("admin1_code", code_map)))
    pending = coded.where(F.col("_by_code").isNull()).select(F.col("longitude").alias("x"),
                                                             F.col("latitude").alias("y"))
    hits = points_in_polygons(pending, polygons, ["name_1"], cell=cell) \
        .groupBy("x", "y").agg(F.min("name_1").alias("_by_point"))
    joined = coded.join(hits, (coded["longitude"] == hits["x"]) & (coded["latitude"] == hits["y"])
                        & coded["_by_code"].isNull(), "left")
    return joined.withColumn("location", F.coalesce("_by_code", "_by_point", F.lit(UNKNOWN))) \
        .drop("_by_code", "_by_point", "x", "y")


def resolve_region(spark: SparkSession, data_dir: str, code_map: dict | None = None) -> DataFrame:
    """Each monitor event's state, by admin code, else by coordinates, else 'Unknown'."""
    monitor = read_table(spark, data_dir, "flood_monitor")
    joined = with_gazetteer(monitor, gazetteer_ids(spark, data_dir))
    resolved = resolve_locations(joined, states(spark, data_dir), code_map or params.ADMIN_CODE_TO_STATE)
    return resolved.select("event_id", "location_id", "location")


def period_filter(spark: SparkSession, data_dir: str, years: tuple[int, int] = params.STUDY_YEARS) -> DataFrame:
    """Monitor events whose parsed start falls in the inclusive year range."""
    monitor = read_table(spark, data_dir, "flood_monitor")
    return monitor.where(year_between(parse_timestamp("start"), *years)).select("event_id", "location_id", "start",
                                                                                 "end")


def severity_from_days(days: F.Column, high_above: int = 5) -> F.Column:
    return F.when(days.isNull(), F.lit(UNKNOWN)).when(days > high_above, F.lit("High")).otherwise(F.lit("Moderate"))


def duration_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from start to end (floored) and the severity they imply."""
    monitor = read_table(spark, data_dir, "flood_monitor")
    days = floor_days_between(parse_timestamp("start"), parse_timestamp("end"))
    return monitor.select("event_id", days.alias("days"), severity_from_days(days).alias("severity"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-event-id report per (location_id, start); null keys group together."""
    monitor = read_table(spark, data_dir, "flood_monitor")
    return keep_first(monitor, ["location_id", "start"], ["event_id"])


def resolved_monitor(spark: SparkSession, data_dir: str, years: tuple[int, int], whole: bool) -> DataFrame:
    """Monitor rows with parsed times, gazetteer columns and location; all of them, with a flag for those in
    the period, or only those."""
    monitor = read_table(spark, data_dir, "flood_monitor").select("event_id", "location_id", "start", "end") \
        .withColumn("start_ts", parse_timestamp("start")) \
        .withColumn("in_period", F.coalesce(year_between(F.col("start_ts"), *years), F.lit(False)))
    chosen = (monitor if whole else monitor.where("in_period")).withColumn("end_ts", parse_timestamp("end"))
    joined = with_gazetteer(chosen, gazetteer_ids(spark, data_dir))
    return resolve_locations(joined, states(spark, data_dir), params.ADMIN_CODE_TO_STATE)


def monitor_stages(targets: Sequence[str] = params.TARGET_STATES) -> dict[str, Column]:
    """How many monitor rows each stage reads, loses or keeps, as aggregates over all resolved rows."""
    in_period = F.col("in_period")
    unmapped = ~F.coalesce(F.col("admin1_code").isin(list(params.ADMIN_CODE_TO_STATE)), F.lit(False))
    return {"input": F.count(F.lit(1)), "bad_start": F.count_if(F.col("start_ts").isNull()),
            "in_period": F.count_if(in_period), "code_unmapped": F.count_if(in_period & unmapped),
            "unresolved": F.count_if(in_period & (F.col("location") == UNKNOWN)),
            "in_targets": F.count_if(in_period & F.col("location").isin(list(targets)))}


def monitor_flood_rows(spark: SparkSession, data_dir: str, years: tuple[int, int] = params.STUDY_YEARS,
                       targets: Sequence[str] = params.TARGET_STATES, country: str = params.COUNTRY,
                       seen: Observation | None = None) -> DataFrame:
    """Monitor floods in the study years and target states, keeping event_id.

    With `seen`, rows outside the period are placed too, so that every stage can be counted.
    """
    resolved = observed(resolved_monitor(spark, data_dir, years, whole=seen is not None), seen, **monitor_stages(targets))
    days = floor_days_between("start_ts", "end_ts")
    return resolved.where(F.col("in_period") & F.col("location").isin(list(targets))) \
        .select("event_id", F.to_date("start_ts").alias("date"), "location",
                severity_from_days(days).alias("severity"), F.lit(country).alias("country"))


def monitor_floods(spark: SparkSession, data_dir: str, years: tuple[int, int] = params.STUDY_YEARS,
                   targets: Sequence[str] = params.TARGET_STATES, seen: Observation | None = None) -> DataFrame:
    """Monitor events geocoded, placed in states, given a duration severity; `seen` counts the stages."""
    return monitor_flood_rows(spark, data_dir, years, targets, seen=seen).select("date", "location", "severity", "country")


def stage_counts(spark: SparkSession, data_dir: str, years: tuple[int, int] = params.STUDY_YEARS,
                 targets: Sequence[str] = params.TARGET_STATES) -> DataFrame:
    """Rows left after each monitor stage, in one pass over the resolved rows."""
    stages = monitor_stages(targets)
    counts = resolved_monitor(spark, data_dir, years, whole=True).agg(*[c.alias(n) for n, c in stages.items()])
    stacked = ", ".join(f"'{n}', `{n}`" for n in stages)
    return counts.selectExpr(f"stack({len(stages)}, {stacked}) as (stage, rows)") \
        .select("stage", F.col("rows").cast("bigint"))


# ---------------------------------------------------------------- catalog

def catalog_severity(c: str = "severity") -> F.Column:
    from floodlake.functions.text import recode_default as recode
    return recode(c, params.CATALOG_SEVERITY)


def flood_catalog_from(archive: DataFrame, monitor: DataFrame, recode: bool = True) -> DataFrame:
    """One row per (date, location): archive rows beat monitor rows; within a
    source the lowest register_no / event_id wins."""
    a = archive.select("date", "location", "country", "severity", F.col("register_no").alias("_id"))
    m = monitor.select("date", "location", "country", "severity", F.col("event_id").alias("_id"))
    if recode:
        a = a.withColumn("severity", catalog_severity())
        m = m.withColumn("severity", catalog_severity())
    merged = priority_union([a, m], ["date", "location"], ["_id"], ["archive", "monitor"])
    return merged


def flood_catalog(spark: SparkSession, data_dir: str, pattern: str = params.COUNTRY_PATTERN,
                  years: tuple[int, int] = params.STUDY_YEARS,
                  targets: Sequence[str] = params.TARGET_STATES) -> DataFrame:
    """The merged flood catalog: date, country, location, severity."""
    merged = flood_catalog_from(archive_flood_rows(spark, data_dir, pattern, targets),
                                monitor_flood_rows(spark, data_dir, years, targets))
    return merged.select("date", "country", "location", "severity")


def priority_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and monitor rows merged per (date, location) with severities as they
    come, and the winning source."""
    merged = flood_catalog_from(archive_flood_rows(spark, data_dir), monitor_flood_rows(spark, data_dir),
                                recode=False)
    return merged.select("date", "location", "country", "severity", "source")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog severity frequencies, largest first."""
    cat = flood_catalog(spark, data_dir).where(F.col("severity").isNotNull())
    return cat.groupBy("severity").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "severity")


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog events per location, largest first."""
    cat = flood_catalog(spark, data_dir)
    return cat.groupBy("location").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "location")


def events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog events per calendar year, in year order."""
    cat = flood_catalog(spark, data_dir).where(F.col("date").isNotNull())
    return cat.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("events")).orderBy("year")


def flood_counts_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog events per (location, year)."""
    cat = flood_catalog(spark, data_dir).where(F.col("date").isNotNull())
    return cat.groupBy("location", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("events"))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last catalog date."""
    cat = flood_catalog(spark, data_dir)
    return cat.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` catalog rows by date (nulls last), then location."""
    cat = flood_catalog(spark, data_dir)
    return cat.orderBy(F.col("date").asc_nulls_last(), F.col("location").asc()).limit(n)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday week start, year, ISO text and the date a week later, per catalog row."""
    cat = flood_catalog(spark, data_dir)
    return cat.select("date", "location", week_start("date").alias("week_start"), F.year("date").alias("year"),
                      F.date_format("date", "yyyy-MM-dd").alias("date_text"),
                      F.date_add("date", 7).alias("date_plus_7"))


def risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary flood-risk label of each catalog row."""
    cat = flood_catalog(spark, data_dir)
    return cat.select("date", "location", "severity", risk_label_expr("severity").alias("flood_risk"))


def train_test_split(spark: SparkSession, data_dir: str, test_share: float = params.TEST_SHARE,
                     seed: int = params.SEED) -> DataFrame:
    """Each catalog row marked 'test' or 'train'; exactly ceil(share·n) are test."""
    cat = flood_catalog(spark, data_dir)
    return seeded_split(cat, test_share, seed).select("date", "location", "split")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL that states what the jobs above return, used by the tests. Point
# in polygon is brute force here: every point against every state edge.

def _sql_ts(column: str) -> str:
    from floodlake.functions.time import sql_parse_timestamp
    return sql_parse_timestamp(column)


STATE_EDGES_SQL = """
state_parts AS (
  SELECT name_1, p AS part, geometry.coords[p] AS rings
  FROM state_boundaries, generate_series(1, len(geometry.coords)) t(p)),
state_rings AS (
  SELECT name_1, part, r AS ring, rings[r] AS verts FROM state_parts, generate_series(1, len(rings)) t(r)),
state_edges AS (
  SELECT name_1, part, verts[i].x AS x1, verts[i].y AS y1,
         verts[CASE WHEN i = len(verts) THEN 1 ELSE i + 1 END].x AS x2,
         verts[CASE WHEN i = len(verts) THEN 1 ELSE i + 1 END].y AS y2
  FROM state_rings, generate_series(1, len(verts)) t(i))"""


def _sql_point_states(points: str) -> str:
    """CTE text: ``point_states(px, py, name_1)`` for the distinct points of ``points``
    (a query with columns px, py)."""
    return f"""
pts AS (SELECT DISTINCT px, py FROM ({points}) WHERE px IS NOT NULL AND py IS NOT NULL),
pe AS (
  SELECT px, py, name_1, part,
    ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
      AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS touch,
    ((y1 > py) <> (y2 > py)) AND (((px - x1) * (y2 - y1) - (x2 - x1) * (py - y1)) < 0) = (y2 > y1)
      AND ((px - x1) * (y2 - y1) - (x2 - x1) * (py - y1)) <> 0 AS crosses
  FROM pts, state_edges),
point_states AS (
  SELECT DISTINCT px, py, name_1 FROM (
    SELECT px, py, name_1, part FROM pe GROUP BY px, py, name_1, part
    HAVING bool_or(touch) OR sum(CASE WHEN crosses THEN 1 ELSE 0 END) % 2 = 1))"""


ARCHIVE_SEVERITY_SQL = """CASE WHEN severity IS NULL THEN 'Unknown' WHEN severity = 1.0 THEN 'Low'
  WHEN severity = 1.5 THEN 'Medium' WHEN severity = 2.0 THEN 'High' ELSE severity::VARCHAR END"""

POINT_IN_POLYGON_JOIN_SQL = f"""
WITH {STATE_EDGES_SQL},
{_sql_point_states("SELECT long AS px, lat AS py FROM flood_archive")}
SELECT a.register_no, a.long, a.lat, s.name_1
FROM flood_archive a LEFT JOIN point_states s ON a.long = s.px AND a.lat = s.py
WHERE a.long IS NOT NULL AND a.lat IS NOT NULL"""

_AUDIT_SQL = f"""
WITH {STATE_EDGES_SQL},
{_sql_point_states("SELECT long AS px, lat AS py FROM flood_archive")},
matched AS (SELECT * FROM flood_archive WHERE lower(country) LIKE '%talmeria%'),
audit AS (
  SELECT m.register_no, m.began, m.country, s.name_1, m.severity, m.long, m.lat
  FROM matched m LEFT JOIN point_states s ON m.long = s.px AND m.lat = s.py
  WHERE m.long IS NOT NULL AND m.lat IS NOT NULL
  UNION ALL
  SELECT register_no, began, country, 'Unknown', severity, long, lat FROM matched
  WHERE long IS NULL OR lat IS NULL)"""

UNION_BY_NAME_SQL = _AUDIT_SQL + "\nSELECT began, country, name_1, severity, long, lat FROM audit"

ARCHIVE_FLOOD_ROWS_SQL = _AUDIT_SQL + f""",
archive AS (
  SELECT register_no, {_sql_ts('began')}::DATE AS date, country, coalesce(name_1, 'Unknown') AS location,
         {ARCHIVE_SEVERITY_SQL} AS severity
  FROM audit WHERE coalesce(name_1, 'Unknown') IN ('Abakor', 'Coramo', 'Fulawa', 'Dunesi'))"""

ARCHIVE_FLOODS_SQL = ARCHIVE_FLOOD_ROWS_SQL + "\nSELECT date, country, location, severity FROM archive"

COVERAGE_CHECK_SQL = ARCHIVE_FLOOD_ROWS_SQL + """
SELECT 2012 AS year, coalesce(bool_or(year(date) = 2012), false) AS found FROM archive"""

ARCHIVE_FLOODS_ALL_SQL = f"""
WITH {STATE_EDGES_SQL},
{_sql_point_states("SELECT long AS px, lat AS py FROM flood_archive")}
SELECT {_sql_ts('a.began')}::DATE AS date, a.country, coalesce(s.name_1, 'Unknown') AS location,
       coalesce(a.severity::VARCHAR, 'Unknown') AS severity
FROM flood_archive a LEFT JOIN point_states s ON a.long = s.px AND a.lat = s.py
WHERE lower(a.country) LIKE '%talmeria%' AND a.long IS NOT NULL AND a.lat IS NOT NULL"""

CLEAN_FLOODS_SQL = f"""
SELECT * FROM ({ARCHIVE_FLOODS_ALL_SQL})
WHERE location IN ('Abakor', 'Coramo', 'Fulawa', 'Dunesi', 'Unknown')"""

CONTAINS_FILTER_SQL = """
SELECT register_no, began, country, severity, long, lat FROM flood_archive WHERE lower(country) LIKE '%talmeria%'"""

COORDINATE_SPLIT_SQL = """
SELECT register_no, long, lat, (long IS NOT NULL AND lat IS NOT NULL) AS located FROM flood_archive"""

GAZETTEER_JOIN_SQL = """
SELECT m.event_id, m.location_id, g.geonameid, g.name, g.latitude, g.longitude, g.admin1_code
FROM flood_monitor m LEFT JOIN gazetteer g ON replace(m.location_id, 'g-', '') = g.geonameid::VARCHAR"""

RECODE_DEFAULT_SQL = """
SELECT geonameid, admin1_code, CASE admin1_code WHEN '05' THEN 'Abakor' WHEN '50' THEN 'Coramo'
  WHEN '26' THEN 'Fulawa' WHEN '52' THEN 'Dunesi' ELSE 'Unknown' END AS state FROM gazetteer"""

_MONITOR_SQL = f"""
WITH {STATE_EDGES_SQL},
mon AS (
  SELECT m.event_id, m.location_id, {_sql_ts('m.start')} AS s, {_sql_ts('m."end"')} AS e,
         g.latitude, g.longitude, g.admin1_code,
         CASE g.admin1_code WHEN '05' THEN 'Abakor' WHEN '50' THEN 'Coramo' WHEN '26' THEN 'Fulawa'
                            WHEN '52' THEN 'Dunesi' END AS by_code
  FROM flood_monitor m LEFT JOIN gazetteer g ON replace(m.location_id, 'g-', '') = g.geonameid::VARCHAR),
{_sql_point_states("SELECT longitude AS px, latitude AS py FROM mon WHERE by_code IS NULL")},
lowest AS (SELECT px, py, min(name_1) AS name_1 FROM point_states GROUP BY px, py),
resolved AS (
  SELECT mon.*, coalesce(by_code, CASE WHEN by_code IS NULL THEN l.name_1 END, 'Unknown') AS location
  FROM mon LEFT JOIN lowest l ON mon.longitude = l.px AND mon.latitude = l.py)"""

RESOLVE_REGION_SQL = _MONITOR_SQL + "\nSELECT event_id, location_id, location FROM resolved"

MONITOR_FLOODS_SQL = _MONITOR_SQL + """
SELECT s::DATE AS date, location,
  CASE WHEN e IS NULL OR s IS NULL THEN 'Unknown'
       WHEN floor((epoch_us(e) - epoch_us(s)) / 86400000000.0) > 5 THEN 'High' ELSE 'Moderate' END AS severity,
  'Talmeria' AS country
FROM resolved WHERE year(s) BETWEEN 2014 AND 2023 AND location IN ('Abakor', 'Coramo', 'Fulawa', 'Dunesi')"""

STAGE_COUNTS_SQL = _MONITOR_SQL + """,
flags AS (SELECT *, coalesce(year(s) BETWEEN 2014 AND 2023, false) AS in_period FROM resolved)
SELECT 'input' AS stage, count(*)::BIGINT AS rows FROM flags
UNION ALL SELECT 'bad_start', count(*) FILTER (WHERE s IS NULL) FROM flags
UNION ALL SELECT 'in_period', count(*) FILTER (WHERE in_period) FROM flags
UNION ALL SELECT 'code_unmapped', count(*) FILTER (WHERE in_period AND coalesce(admin1_code, '') NOT IN
  ('05', '50', '26', '52')) FROM flags
UNION ALL SELECT 'unresolved', count(*) FILTER (WHERE in_period AND location = 'Unknown') FROM flags
UNION ALL SELECT 'in_targets', count(*) FILTER (WHERE in_period AND location IN ('Abakor', 'Coramo', 'Fulawa',
  'Dunesi')) FROM flags"""

PERIOD_FILTER_SQL = f"""
SELECT event_id, location_id, start, "end" FROM flood_monitor
WHERE year({_sql_ts('start')}) BETWEEN 2014 AND 2023"""

DURATION_SEVERITY_SQL = f"""
WITH t AS (SELECT event_id, {_sql_ts('start')} AS s, {_sql_ts('"end"')} AS e FROM flood_monitor),
d AS (SELECT event_id, floor((epoch_us(e) - epoch_us(s)) / 86400000000.0)::BIGINT AS days FROM t)
SELECT event_id, days, CASE WHEN days IS NULL THEN 'Unknown' WHEN days > 5 THEN 'High' ELSE 'Moderate' END
  AS severity FROM d"""

DEDUP_KEEP_FIRST_SQL = """
SELECT event_id, location_id, start, "end", area_km2, title FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, start ORDER BY event_id) AS rn FROM flood_monitor)
WHERE rn = 1"""

_CATALOG_SQL = ARCHIVE_FLOOD_ROWS_SQL.replace("WITH ", "WITH ", 1) + ",\n" + \
    _MONITOR_SQL[len("WITH "):].replace(f"{STATE_EDGES_SQL},", "", 1).replace("pts AS", "mpts AS") \
    .replace("FROM pts,", "FROM mpts,").replace("pe AS", "mpe AS").replace("FROM pe ", "FROM mpe ") \
    .replace("point_states AS", "mpoint_states AS").replace("FROM point_states", "FROM mpoint_states") + """,
monitor AS (
  SELECT event_id, s::DATE AS date, location,
    CASE WHEN e IS NULL OR s IS NULL THEN 'Unknown'
         WHEN floor((epoch_us(e) - epoch_us(s)) / 86400000000.0) > 5 THEN 'High' ELSE 'Moderate' END AS severity,
    'Talmeria' AS country
  FROM resolved WHERE year(s) BETWEEN 2014 AND 2023 AND location IN ('Abakor', 'Coramo', 'Fulawa', 'Dunesi')),
stacked AS (
  SELECT date, location, country, severity, 0 AS src, register_no AS id FROM archive
  UNION ALL SELECT date, location, country, severity, 1, event_id FROM monitor),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, location ORDER BY src, id, country, severity) AS rn
  FROM stacked),
kept AS (SELECT * FROM ranked WHERE rn = 1),
catalog AS (
  SELECT date, country, location,
    CASE severity WHEN 'Low' THEN 'Low' WHEN 'Medium' THEN 'Medium' WHEN 'High' THEN 'High'
      WHEN 'Unknown' THEN 'Unknown' WHEN 'Moderate' THEN 'Medium' ELSE 'Unknown' END AS severity
  FROM kept)"""

FLOOD_CATALOG_SQL = _CATALOG_SQL + "\nSELECT date, country, location, severity FROM catalog"

PRIORITY_MERGE_SQL = _CATALOG_SQL + """
SELECT date, location, country, severity, CASE src WHEN 0 THEN 'archive' ELSE 'monitor' END AS source FROM kept"""

VALUE_COUNTS_SQL = _CATALOG_SQL + """
SELECT severity, count(*)::BIGINT AS count FROM catalog WHERE severity IS NOT NULL GROUP BY severity"""

EVENTS_PER_YEAR_SQL = _CATALOG_SQL + """
SELECT year(date)::INTEGER AS year, count(*)::BIGINT AS events FROM catalog WHERE date IS NOT NULL GROUP BY 1"""

FLOOD_COUNTS_BY_STATE_YEAR_SQL = _CATALOG_SQL + """
SELECT location, year(date)::INTEGER AS year, count(*)::BIGINT AS events FROM catalog
WHERE date IS NOT NULL GROUP BY 1, 2"""

DATE_RANGE_SQL = _CATALOG_SQL + "\nSELECT min(date) AS first_date, max(date) AS last_date FROM catalog"

PREVIEW_SQL = _CATALOG_SQL + """
SELECT date, country, location, severity FROM catalog ORDER BY date ASC NULLS LAST, location ASC LIMIT 5"""

DATE_PARTS_SQL = _CATALOG_SQL + """
SELECT date, location, date_trunc('week', date)::DATE AS week_start, year(date)::INTEGER AS year,
       strftime(date, '%Y-%m-%d') AS date_text, (date + INTERVAL 7 DAY)::DATE AS date_plus_7 FROM catalog"""

RISK_LABEL_SQL = _CATALOG_SQL + """
SELECT date, location, severity,
  CASE WHEN severity IS NULL OR severity = 'No Flood' THEN 0 ELSE 1 END::INTEGER AS flood_risk FROM catalog"""
