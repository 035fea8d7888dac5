"""Readers for the trip, lookup and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(base_dir, name))


def with_source_row_number(df: DataFrame, column: str = "source_row_number") -> DataFrame:
    """Number the rows of a Parquet scan from 1 in file order, files taken in path order.

    The number is the row's position inside its file (``_metadata.row_index``) plus the rows of all
    files with a smaller path. The per-file offsets, one row for each file, are sent to the rows. Shuffled by file, all rows of
    a large file would go through one task.
    """
    meta = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    counts = meta.groupBy("_file_path").agg(F.count(F.lit(1)).alias("_file_rows"))
    ordered = Window.orderBy("_file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_file_path", F.coalesce(F.sum("_file_rows").over(ordered), F.lit(0)).alias("_file_offset")
    )
    numbered = meta.join(F.broadcast(offsets), "_file_path").withColumn(
        column, F.col("_file_offset") + F.col("_row_index") + 1
    )
    return numbered.drop("_file_path", "_row_index", "_file_offset")


def read_trips(spark: SparkSession, base_dir: str, name: str = "trip_records") -> DataFrame:
    """Raw trip records numbered by ``source_row_number``."""
    return with_source_row_number(read_table(spark, base_dir, name))


ZONE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """A zone lookup kept as CSV with a header; the text 'N/A' stays a label, never NULL."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("nullValue", None)
        .schema(ZONE_CSV_SCHEMA)
        .csv(path)
    )
