"""What surrounds an alert: the raw records behind it, their quality, named windows, and demand during those windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerwatch.operators.evaluation import alerts_in_windows
from peerwatch.operators.evidence import replay_query
from peerwatch.operators.review import review_status_upsert
from peerwatch.presets import RAW_COLUMNS

ZONE_HOUR = ["service_date", "hour_of_day", "PULocationID"]
SCORES = [
    "trip_volume_robust_z",
    "trip_volume_relative_deviation",
    "gross_fare_per_trip_robust_z",
    "gross_fare_per_trip_relative_deviation",
    "median_duration_robust_z",
    "median_duration_relative_deviation",
    "fare_per_mile_robust_z",
    "fare_per_mile_relative_deviation",
    "jensen_shannon_divergence",
    "total_variation_distance",
]


def _zone_hour() -> list[Column]:
    return [F.col("pickup_date").alias("service_date"), F.hour("tpep_pickup_datetime").alias("hour_of_day"), F.col("PULocationID")]


def incident_demand_shift(cells: DataFrame, windows: DataFrame) -> DataFrame:
    """Per named window and zone, trips seen against those of the peers; hours without trips count with their own baseline."""
    inside = alerts_in_windows(cells.select(*ZONE_HOUR, "pickup_borough", "pickup_zone", "trip_count", "baseline_trip_count"), windows)
    zones = inside.groupBy("window_id", "PULocationID").agg(
        F.min("_alert_borough").alias("pickup_borough"),
        F.min("pickup_zone").alias("pickup_zone"),
        F.sum("trip_count").alias("observed_trips"),
        F.sum("baseline_trip_count").cast("double").alias("expected_trips"),
    )
    change = F.col("observed_trips") - F.col("expected_trips")
    return windows.select("window_id", "window_name").join(zones, "window_id").select(
        "window_id",
        "window_name",
        "PULocationID",
        "pickup_borough",
        "pickup_zone",
        "observed_trips",
        "expected_trips",
        change.alias("trip_change"),
        F.try_divide(change, F.col("expected_trips")).alias("relative_change"),
    )


def zone_hour_quality_overlay(evaluated: DataFrame, cells: DataFrame) -> DataFrame:
    """Rejected and warned shares of the raw rows of each zone-hour beside its scores, to tell data faults from real events.

    Rows without pickup time or zone, or picked up outside the period, belong to no zone-hour.
    """
    placed = evaluated.where("tpep_pickup_datetime is not null and PULocationID is not null and not pickup_outside_month")
    raw = placed.select(*_zone_hour(), "should_quarantine", "quality_warning_codes").groupBy(*ZONE_HOUR).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("should_quarantine").alias("_rejected"),
        F.count_if(F.col("quality_warning_codes") != "").alias("_warned"),
    )
    both = raw.join(cells.select(*ZONE_HOUR, "trip_count", *SCORES), ZONE_HOUR, "full")
    counts = {"raw_rows": "_rows", "rejected_rows": "_rejected", "warned_rows": "_warned"}
    return both.select(
        *ZONE_HOUR,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in counts.items()],
        (F.col("_rejected") / F.col("_rows")).alias("reject_rate"),
        (F.col("_warned") / F.col("_rows")).alias("warning_rate"),
        "trip_count",
        *SCORES,
    )


def alert_evidence_rows(alerts: DataFrame, silver: DataFrame) -> DataFrame:
    """The clean trips of each alert's zone-hour, once for every alert on it.

    There are few alerts, so Spark sends them to the trips; the trips themselves are read once and not shuffled.
    """
    keys = alerts.select("alert_id", "metric_name", *[F.col(c).alias(f"_{c}") for c in ZONE_HOUR])
    date, hour, zone = F.col("pickup_date"), F.hour("tpep_pickup_datetime"), F.col("PULocationID")
    same = (date == F.col("_service_date")) & (hour == F.col("_hour_of_day")) & (zone == F.col("_PULocationID"))
    return silver.join(keys, same).select(
        "alert_id", "metric_name", "record_id", "source_row_number", *RAW_COLUMNS, "trip_duration_seconds", "quality_warning_codes"
    )


def review_packets(queue: DataFrame, overlay: DataFrame, windows: DataFrame, updates: DataFrame) -> DataFrame:
    """All that a reviewer needs to see about one alert, in one row; it states no cause and changes no status."""
    quality = overlay.select(*ZONE_HOUR, "raw_rows", "reject_rate", "warning_rate")
    context = alerts_in_windows(queue, windows).groupBy("alert_id").agg(F.sort_array(F.collect_set("window_id")).alias("_windows"))
    state = review_status_upsert(queue, updates).select("alert_id", F.col("review_status").alias("_status"), F.col("disposition").alias("_disposition"))
    here = F.collect_set("metric_name").over(Window.partitionBy(*ZONE_HOUR))
    others = F.sort_array(F.array_remove(here, F.col("metric_name")))
    joined = queue.withColumn("other_metrics", others).join(quality, ZONE_HOUR, "left").join(context, "alert_id", "left").join(state, "alert_id", "left")
    return joined.select(
        "queue_rank",
        "alert_id",
        "metric_name",
        "review_priority",
        replay_query().alias("replay_query"),
        "raw_rows",
        "reject_rate",
        "warning_rate",
        F.coalesce("_windows", F.array().cast("array<bigint>")).alias("context_windows"),
        "other_metrics",
        F.col("_status").alias("review_status"),
        F.col("_disposition").alias("disposition"),
    )
