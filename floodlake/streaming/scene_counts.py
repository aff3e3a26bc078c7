"""Weekly scene counts kept current from the scene metadata stream.

Scenes are de-duplicated per (image_id, region) within an event-time watermark
and counted in tumbling Monday-aligned weekly windows; the watermark bounds the
state kept for both. Every micro-batch upserts the updated counts into the
scene feature table. Rows behind the watermark are dropped by the stream, so
a batch restore step recomputes the counts of the weeks present in the input
and upserts them, which makes the final table exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlake.schemas import TABLES
from floodlake.sources.store import VersionedTable
from floodlake.sources.tables import stream_table

COUNTS = T.StructType([T.StructField("region", T.StringType()), T.StructField("week_start_date", T.DateType()),
                       T.StructField("image_count", T.LongType())])
KEYS = ("region", "week_start_date")


def scene_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, source, "scene_metadata", max_files_per_trigger)


def weekly_stream_counts(scenes: DataFrame, watermark: str = "14 days") -> DataFrame:
    """Streaming counts of distinct (image_id, region) per region and week."""
    rows = scenes.where(F.col("date").isNotNull() & F.col("region").isNotNull()) \
        .withColumn("ts", F.timestamp_millis("date"))
    unique = rows.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["image_id", "region"])
    # A 7-day tumbling window offset by 4 days starts on Mondays.
    weeks = unique.groupBy("region", F.window("ts", "7 days", "7 days", "4 days").alias("w")).count()
    return weeks.select("region", F.to_date(F.col("w.start")).alias("week_start_date"),
                        F.col("count").alias("image_count"))


def run_scene_count_stream(spark: SparkSession, source: str, table_root: str, checkpoint_dir: str,
                           watermark: str = "14 days", max_files_per_trigger: int | None = None) -> None:
    """Process every scene available now, upserting each batch's updated counts."""
    table = VersionedTable(spark, table_root, COUNTS, keys=KEYS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    counts = weekly_stream_counts(scene_stream(spark, source, max_files_per_trigger), watermark)
    query = counts.writeStream.outputMode("update").foreachBatch(upsert) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def restore_late_rows(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """Recompute exact counts from the landed scenes and upsert them."""
    from floodlake.plans.scenes import weekly_counts
    scenes = spark.read.schema(TABLES["scene_metadata"]).parquet(source)
    return VersionedTable(spark, table_root, COUNTS, keys=KEYS).upsert(weekly_counts(scenes))
