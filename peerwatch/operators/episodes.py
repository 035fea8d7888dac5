"""Derived views of alerts and arrivals: incident episodes, drop-off volume alerts, arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerwatch.functions.columns import epoch_micros, ntz
from peerwatch.operators.baselines import PEERS, peer_count, with_peer_median_and_mad, with_peers
from peerwatch.operators.dense import relative_deviation, robust_z
from peerwatch.operators.metrics import hour_grid
from peerwatch.operators.ranking import previous_max
from peerwatch.presets import DEFAULT_PERIOD, DENSE_DEFAULT, DenseProfile, Period


def _hour_start():
    return F.col("service_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour_of_day"))


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Runs of alerts of one zone and metric in consecutive hours (also across midnight)."""
    hour_index = F.unix_date("service_date").cast("long") * 24 + F.col("hour_of_day")
    order = Window.partitionBy("PULocationID", "metric_name").orderBy(hour_index)
    islands = alerts.select(
        "PULocationID",
        "metric_name",
        "robust_z",
        _hour_start().alias("_start"),
        (hour_index - F.row_number().over(order)).alias("_island"),
    )
    episodes = islands.groupBy("PULocationID", "metric_name", "_island").agg(
        F.min("_start").alias("episode_start"),
        F.max("_start").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.max(F.abs("robust_z")).alias("max_abs_robust_z"),
    )
    return episodes.select(
        "PULocationID",
        "metric_name",
        "episode_start",
        (F.col("_last") + F.expr("INTERVAL '1' HOUR")).alias("episode_end"),
        "hours",
        "max_abs_robust_z",
    )


def dropoff_zone_volume_alerts(
    silver: DataFrame, period: Period = DEFAULT_PERIOD, profile: DenseProfile = DENSE_DEFAULT
) -> DataFrame:
    """The dense trip-volume rule over drop-off zones and drop-off hours."""
    start, end = ntz(period.start_text), ntz(period.end_text)
    drop = F.col("tpep_dropoff_datetime")
    in_period = silver.where((drop >= start) & (drop < end))
    observed = in_period.groupBy(
        F.to_date(drop).alias("service_date"), F.hour(drop).alias("hour_of_day"), "DOLocationID"
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    zones = silver.where(F.col("DOLocationID").isNotNull()).select("DOLocationID").distinct()
    grid = hour_grid(zones, period).join(observed, ["service_date", "hour_of_day", "DOLocationID"], "left")
    grid = grid.withColumn("trip_count", F.coalesce("trip_count", F.lit(0)).cast("long"))
    cells = with_peers(grid, ["DOLocationID", "iso_weekday", "hour_of_day"], "service_date", ["trip_count"])
    cells = cells.where(F.size(PEERS) > 0)
    cells = with_peer_median_and_mad(cells, "trip_count", "baseline_trip_count", "baseline_trip_count_mad")
    x = F.col("trip_count").cast("double")
    scored = cells.select(
        "service_date",
        "hour_of_day",
        "DOLocationID",
        "trip_count",
        peer_count().alias("baseline_periods"),
        "baseline_trip_count",
        "baseline_trip_count_mad",
    ).withColumns(
        {
            "robust_z": robust_z(x, F.col("baseline_trip_count"), F.col("baseline_trip_count_mad"), profile.scale_floors.trip_volume),
            "relative_deviation": relative_deviation(x, F.col("baseline_trip_count")),
        }
    )
    p = profile
    gate = (
        (F.col("baseline_periods") >= p.minimum_baseline_periods)
        & ((F.col("trip_count") >= p.minimum_zone_hour_trips) | (F.col("baseline_trip_count") >= p.minimum_zone_hour_trips))
        & (F.abs("robust_z") >= p.robust_z_threshold)
        & (F.abs("relative_deviation") >= p.volume_relative_threshold)
    )
    high = (F.abs("robust_z") >= 10) | (F.abs("relative_deviation") >= 2)
    return scored.where(F.coalesce(gate, F.lit(False))).withColumns(
        {
            "direction": F.when(x > F.col("baseline_trip_count"), "high").otherwise("low"),
            "review_priority": F.when(high, "high").otherwise("medium"),
        }
    )


LATENESS_BUCKETS = [
    (1, "on_time", None, 0.0),
    (2, "up_to_1h", 0.0, 3600.0),
    (3, "up_to_6h", 3600.0, 21600.0),
    (4, "up_to_24h", 21600.0, 86400.0),
    (5, "up_to_7d", 86400.0, 604800.0),
    (6, "over_7d", 604800.0, None),
]

# Rows per block of the running maximum over arrival order.
ARRIVAL_BLOCK_ROWS = 1 << 20


def arrival_lateness_profile(spark: SparkSession, numbered: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """How far each considered row's drop-off lies behind the newest drop-off received before it."""
    start, end = ntz(period.start_text), ntz(period.end_text)
    drop = F.col("tpep_dropoff_datetime")
    considered = numbered.where(drop.isNotNull() & (drop >= start) & (drop < end)).select("source_row_number", drop)
    marked = previous_max(
        considered,
        F.floor(F.col("source_row_number") / ARRIVAL_BLOCK_ROWS),
        F.col("source_row_number"),
        epoch_micros(drop),
        "_mark",
    )
    lateness = F.greatest(
        F.coalesce((F.col("_mark") - epoch_micros(drop)) / F.lit(1_000_000.0), F.lit(0.0)), F.lit(0.0)
    )
    bucket = F.when(lateness == 0, 1)
    for order, _, low, high in LATENESS_BUCKETS[1:-1]:
        bucket = bucket.when((lateness > low) & (lateness <= high), order)
    bucket = bucket.otherwise(6)
    counts = marked.select(bucket.alias("bucket_order"), lateness.alias("_late")).groupBy("bucket_order").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_late").alias("max_lateness_seconds")
    )
    buckets = spark.createDataFrame([(o, n) for o, n, _, _ in LATENESS_BUCKETS], "bucket_order int, lateness_bucket string")
    joined = buckets.join(counts, "bucket_order", "left")
    return joined.select(
        "bucket_order",
        "lateness_bucket",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "max_lateness_seconds",
    )
