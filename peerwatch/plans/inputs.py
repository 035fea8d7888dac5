"""Inputs shared by the queries: raw trips, the zone lookup, evaluated rows and Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerwatch.operators.quality import copied_rows, evaluate_trips, silver_rows
from peerwatch.presets import DEFAULT_PERIOD, DEFAULT_RECORD_PREFIX, Period
from peerwatch.sources.staging import written
from peerwatch.sources.tables import read_table, read_trips

# What reviews read of Silver.
REVIEW_COLUMNS = [
    "record_id",
    "source_row_number",
    "pickup_date",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
    "payment_type",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "trip_duration_seconds",
]

# What the detectors and daily metrics add up of it. They name no single trip, and row ids take most of the time and room to write.
SUMMED_COLUMNS = [
    "pickup_date",
    "tpep_pickup_datetime",
    "PULocationID",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "payment_type",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "trip_duration_seconds",
]


def raw_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_trips(spark, base_dir, "trip_records")


def zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_zones")


def evaluated(
    spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD, prefix: str = DEFAULT_RECORD_PREFIX
) -> DataFrame:
    """All raw rows with their rule flags; the keys of copied rows are found and written first."""
    trips = raw_trips(spark, base_dir)
    return evaluate_trips(trips, zones(spark, base_dir), period, prefix, written(copied_rows(trips), "copied-rows"))


def silver(
    spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD, prefix: str = DEFAULT_RECORD_PREFIX
) -> DataFrame:
    """Silver computed from the raw tables (not read back from a written run), for queries that read it once."""
    return silver_rows(evaluated(spark, base_dir, period, prefix))


def review_trips(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The columns of Silver that detectors add up, written once, for queries that read them several times."""
    return written(silver(spark, base_dir, period).select(*SUMMED_COLUMNS), "review-trips")


def judged_trips(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """All raw rows with what reviews read of them and how they were judged, written once."""
    judged = evaluated(spark, base_dir, period).select(*REVIEW_COLUMNS, "pickup_outside_month", "should_quarantine", "quality_warning_codes")
    return written(judged, "judged-trips")
