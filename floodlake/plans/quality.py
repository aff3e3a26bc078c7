"""Data-quality reports: table health and the schema of the training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlake.schemas import TABLES
from floodlake.sources.tables import read_table

HEALTH = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("layer", T.StringType()),
                       T.StructField("rows", T.LongType()), T.StructField("readable", T.BooleanType())])


def table_health(spark: SparkSession, data_dir: str, tables: Sequence[str] | None = None) -> DataFrame:
    """Row count per stored table (null and unreadable when it cannot be read)
    and per land-use layer. Parquet row counts come from file footers."""
    names = list(tables or TABLES)
    rows, layers = [], None
    for name in names:
        try:
            df = read_table(spark, data_dir, name)
            rows.append((name, None, df.count(), True))
            if name == "land_use":
                layers = df.groupBy("layer").agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit("land_use").alias("table_name"), "layer", "rows", F.lit(True).alias("readable"))
        except Exception:
            rows.append((name, None, None, False))
    report = spark.createDataFrame(rows, HEALTH)
    return report.unionByName(layers) if layers is not None else report


def schema_report_of(tables: DataFrame, split: str = "split") -> DataFrame:
    """Per split value and column: type, position, row count and non-null count,
    from one aggregation over the table."""
    cols = [f for f in tables.schema.fields if f.name != split]
    agg = tables.groupBy(split).agg(F.count(F.lit(1)).alias("_rows"),
                                    *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.lit(i + 1).alias("position"), F.col(f"_nn{i}").alias("non_null"))
                        for i, f in enumerate(cols)])
    return agg.select(F.col(split).alias("table_name"), F.col("_rows").alias("rows"), F.explode(entries).alias("e")) \
        .select("table_name", "e.column_name", "e.data_type", F.col("e.position").cast("int").alias("position"),
                "rows", "e.non_null")


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types, row counts and non-null counts of the train and test tables."""
    from floodlake.plans.training import training_table
    return schema_report_of(training_table(spark, data_dir))
