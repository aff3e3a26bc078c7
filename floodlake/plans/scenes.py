"""Radar-scene jobs: scene search over a catalog, the landed metadata log, and
weekly scene counts per region."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake import params
from floodlake.functions.text import recode_passthrough
from floodlake.functions.time import from_epoch_ms, week_start
from floodlake.operators.boxes import geometry_meets_box
from floodlake.operators.dedup import keep_first
from floodlake.schemas import SCENE_FEATURES, TABLES
from floodlake.session import fresh_dir
from floodlake.sources.store import AppendLog, VersionedTable
from floodlake.sources.tables import read_table

# Scene metadata dated before 2000-01-01 (epoch milliseconds) is malformed.
MIN_VALID_SCENE_MS = 946_684_800_000


def scene_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scene_metadata")


def from_epoch_ms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scene epoch milliseconds as UTC timestamps; out-of-range values are null."""
    meta = scene_metadata(spark, data_dir)
    return meta.select("image_id", "date", from_epoch_ms("date").alias("ts"))


def weekly_counts(meta: DataFrame) -> DataFrame:
    """Distinct scenes per (region, Monday week); rows lacking date or region dropped."""
    rows = meta.where(F.col("date").isNotNull() & F.col("region").isNotNull()) \
        .withColumn("week_start_date", week_start(from_epoch_ms("date")))
    return rows.groupBy("region", "week_start_date").agg(F.count_distinct("image_id").alias("image_count"))


def weekly_scene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes per region and week, a scene counted once per region."""
    return weekly_counts(scene_metadata(spark, data_dir))


def first_scene_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest scene of each region (then the lowest image id)."""
    meta = scene_metadata(spark, data_dir).where(F.col("date").isNotNull() & F.col("region").isNotNull())
    return keep_first(meta, ["region"], ["date", "image_id"]).select("region", "image_id", "date")


def scene_feature_rows(meta: DataFrame, run_date: str = params.RUN_DATE) -> DataFrame:
    """Weekly counts after keeping one row per image id (earliest date, then
    lowest region), as stored in the scene feature table."""
    rows = meta.where(F.col("date").isNotNull() & F.col("region").isNotNull())
    one = keep_first(rows.select("image_id", "date", "region"), ["image_id"], ["date", "region"])
    counted = one.withColumn("week_start_date", week_start(from_epoch_ms("date"))) \
        .groupBy("region", "week_start_date").agg(F.count(F.lit(1)).alias("image_count"))
    return counted.withColumn("feature_date", F.lit(run_date).cast("date"))


def scene_feature_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, SCENE_FEATURES, keys=("region", "week_start_date"))


def refresh_scene_features(spark: SparkSession, data_dir: str, store_root: str,
                           run_date: str = params.RUN_DATE) -> DataFrame:
    rows = scene_feature_rows(scene_metadata(spark, data_dir), run_date)
    return scene_feature_store(spark, store_root).upsert(rows)


def scene_feature_table(spark: SparkSession, data_dir: str, run_date: str = params.RUN_DATE) -> DataFrame:
    """Upsert the weekly scene counts into a new feature table and return it."""
    return refresh_scene_features(spark, data_dir, fresh_dir(spark, "scene_features"), run_date)


def scene_pivot(spark: SparkSession, data_dir: str, region_names: dict[str, str] | None = None) -> DataFrame:
    """Region by week matrix of scene counts, columns ``images_YYYY-MM-DD``, gaps 0.

    ``region_names`` renames regions first, such as cities to their states; counts that then share a
    region and week are added up.
    """
    from floodlake.operators.pivots import pivot_wide
    counts = scene_feature_rows(scene_metadata(spark, data_dir)) \
        .withColumn("column", F.concat(F.lit("images_"), F.date_format("week_start_date", "yyyy-MM-dd")))
    if region_names:
        counts = counts.withColumn("region", recode_passthrough(F.col("region"), region_names)) \
            .groupBy("region", "column").agg(F.sum("image_count").alias("image_count"))
    return pivot_wide(counts, "region", "column", "image_count", fill=0)


def split_malformed(meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    bad = F.col("date").isNull() | (F.col("date") < MIN_VALID_SCENE_MS) | F.col("region").isNull()
    return meta.where(~bad), meta.where(bad)


def bootstrap_scene_metadata(spark: SparkSession, data_dir: str, store_root: str,
                             quarantine_root: str) -> DataFrame:
    """Load validated, de-duplicated scene metadata only when the store is empty.

    Malformed rows go to the quarantine table; one row per image id is kept
    (earliest date, then lowest region). A store that already holds rows is
    returned unchanged.
    """
    store = VersionedTable(spark, store_root, TABLES["scene_metadata"], keys=("image_id",))
    if not store.is_empty():
        return store.read()
    good, bad = split_malformed(scene_metadata(spark, data_dir))
    AppendLog(spark, quarantine_root, TABLES["scene_metadata"]).append(bad)
    kept = keep_first(good, ["image_id"], ["date", "region"])
    return store.upsert(kept)


def scene_metadata_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new, empty scene metadata store and return its rows."""
    root = fresh_dir(spark, "scene_metadata")
    return bootstrap_scene_metadata(spark, data_dir, f"{root}/store", f"{root}/quarantine")


def site_boxes(spark: SparkSession, data_dir: str, half: float = 0.125,
               codes: Sequence[str] = params.SITE_FEATURE_CODES) -> DataFrame:
    """A closed box of ± ``half`` degrees around each capital in the gazetteer."""
    gaz = read_table(spark, data_dir, "gazetteer").where(F.col("feature_code").isin(list(codes))
                                                         & F.col("latitude").isNotNull()
                                                         & F.col("longitude").isNotNull())
    return gaz.select(F.col("name").alias("region"), (F.col("longitude") - half).alias("minx"),
                      (F.col("latitude") - half).alias("miny"), (F.col("longitude") + half).alias("maxx"),
                      (F.col("latitude") + half).alias("maxy"))


def _cells(minx, miny, maxx, maxy, cell: float):
    xs = F.sequence(F.floor(minx / cell), F.floor(maxx / cell))
    ys = F.sequence(F.floor(miny / cell), F.floor(maxy / cell))
    return F.flatten(F.transform(xs, lambda i: F.transform(ys, lambda j: F.struct(i.alias("i"), j.alias("j")))))


def search_scenes(catalog: DataFrame, boxes: DataFrame, run_date: str, mode: str = "IW", days: int = 7,
                  cell: float = 1.0) -> DataFrame:
    """For each box, the first scene in mode ``mode`` of the ``days`` before the
    run date whose footprint shares a point with the box.

    Boxes and footprints meet through an equi-join on the grid cells their
    envelopes cover; the exact test runs only on those candidate pairs.
    """
    run = datetime.fromisoformat(run_date).replace(tzinfo=timezone.utc)
    hi = int(run.timestamp() * 1000)
    lo = int((run - timedelta(days=days)).timestamp() * 1000)
    scenes = catalog.where((F.col("instrument_mode") == mode) & (F.col("time_start") >= lo)
                           & (F.col("time_start") < hi) & F.col("footprint").isNotNull())
    verts = F.flatten(F.flatten(F.col("footprint.coords")))
    env = scenes.select("image_id", "time_start", "footprint",
                        F.array_min(F.transform(verts, lambda v: v["x"])).alias("fx0"),
                        F.array_min(F.transform(verts, lambda v: v["y"])).alias("fy0"),
                        F.array_max(F.transform(verts, lambda v: v["x"])).alias("fx1"),
                        F.array_max(F.transform(verts, lambda v: v["y"])).alias("fy1"))
    env = env.withColumn("cell", F.explode(_cells(F.col("fx0"), F.col("fy0"), F.col("fx1"), F.col("fy1"), cell)))
    bx = boxes.withColumn("cell", F.explode(_cells(F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy"),
                                                   cell)))
    pairs = env.join(bx, "cell").where(
        (F.col("fx0") <= F.col("maxx")) & (F.col("fx1") >= F.col("minx"))
        & (F.col("fy0") <= F.col("maxy")) & (F.col("fy1") >= F.col("miny"))) \
        .select("region", "image_id", "time_start", "footprint", "minx", "miny", "maxx", "maxy").distinct()
    hits = pairs.where(geometry_meets_box(F.col("footprint"), F.col("minx"), F.col("miny"), F.col("maxx"),
                                          F.col("maxy")))
    first = keep_first(hits.select("region", "time_start", "image_id"), ["region"], ["time_start", "image_id"])
    return first.select("image_id", F.col("time_start").alias("date"), "region")


def scene_search(spark: SparkSession, data_dir: str, run_date: str = "2024-09-30", mode: str = "IW",
                 regions: Sequence[str] | None = None) -> DataFrame:
    """The first scene of the week before the run date over each capital's box; `regions` names some capitals."""
    boxes = site_boxes(spark, data_dir)
    boxes = boxes if regions is None else boxes.where(F.col("region").isin(list(regions)))
    return search_scenes(read_table(spark, data_dir, "scene_catalog"), boxes, run_date, mode)


def log_scene_search(spark: SparkSession, data_dir: str, log_root: str, run_date: str = "2024-09-30",
                     mode: str = "IW") -> DataFrame:
    """Run the search and append its rows to the scene metadata log."""
    found = scene_search(spark, data_dir, run_date, mode)
    return AppendLog(spark, log_root, TABLES["scene_metadata"]).append(found)


def scene_search_log(spark: SparkSession, data_dir: str,
                     run_dates: Sequence[str] = params.SCENE_SEARCH_DATES) -> DataFrame:
    """The landed scene metadata with the rows of one search for each run date appended.

    Nothing is merged: a scene found again has one more row, so the order of the searches doesn't matter.
    """
    root = fresh_dir(spark, "scene_metadata_log")
    log = AppendLog(spark, root, TABLES["scene_metadata"])
    log.append(scene_metadata(spark, data_dir))
    for run_date in run_dates:
        log_scene_search(spark, data_dir, root, run_date)
    return log.read()


# ---------------------------------------------------------------- reference SQL

FROM_EPOCH_MS_SQL = """
SELECT image_id, date, CASE WHEN date BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(date * 1000)
  END AS ts FROM scene_metadata"""

WEEKLY_SCENE_COUNTS_SQL = """
SELECT region, date_trunc('week', make_timestamp(date * 1000))::DATE AS week_start_date,
       count(DISTINCT image_id)::BIGINT AS image_count
FROM scene_metadata WHERE date IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2"""

FIRST_SCENE_PER_REGION_SQL = """
SELECT region, image_id, date FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY date, image_id) AS rn FROM scene_metadata
  WHERE date IS NOT NULL AND region IS NOT NULL) WHERE rn = 1"""

SCENE_FEATURE_TABLE_SQL = """
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY date, region) AS rn
                 FROM scene_metadata WHERE date IS NOT NULL AND region IS NOT NULL) WHERE rn = 1)
SELECT region, date_trunc('week', make_timestamp(date * 1000))::DATE AS week_start_date,
       count(*)::BIGINT AS image_count, DATE '2024-10-01' AS feature_date
FROM one GROUP BY 1, 2"""

SCENE_METADATA_BOOTSTRAP_SQL = """
SELECT image_id, date, region FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY date, region) AS rn FROM scene_metadata
  WHERE date IS NOT NULL AND date >= 946684800000 AND region IS NOT NULL) WHERE rn = 1"""

STREAM_SCENE_COUNTS_SQL = WEEKLY_SCENE_COUNTS_SQL
