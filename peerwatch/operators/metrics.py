"""Zone-hour and daily measures of clean trips.

Trips are reduced to cells (date, hour, zone) before anything is joined: the cell table is
orders of magnitude smaller than the trips, and every later step (grid fill, peer windows,
payment mixes) runs on cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerwatch.functions.columns import is_finite, iso_weekday, ntz, sunday_weekday
from peerwatch.operators.selection import exact_medians
from peerwatch.presets import DEFAULT_PERIOD, Period

CELL_KEYS = ["service_date", "hour_of_day", "PULocationID"]


def zone_dimension(silver: DataFrame) -> DataFrame:
    """One label row per pickup zone present in the clean trips (labels agree within a zone)."""
    return silver.groupBy("PULocationID").agg(
        F.min("pickup_borough").alias("pickup_borough"),
        F.min("pickup_zone").alias("pickup_zone"),
        F.min("pickup_service_zone").alias("pickup_service_zone"),
    )


def fare_per_mile(minimum_distance: float) -> Column:
    """fare_amount / trip_distance for trips of at least the minimum distance with a finite, non-negative fare."""
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    eligible = is_finite(fare) & is_finite(dist) & (dist >= minimum_distance) & (fare >= 0)
    return F.when(eligible, F.try_divide(fare, dist))


def _features(minimum_distance: float) -> list[Column]:
    return [
        F.col("PULocationID"),
        F.col("pickup_date").alias("service_date"),
        iso_weekday(F.col("pickup_date")).alias("iso_weekday"),
        F.hour("tpep_pickup_datetime").alias("hour_of_day"),
        F.col("total_amount"),
        F.col("fare_amount"),
        F.col("trip_duration_seconds"),
        F.col("payment_type"),
        fare_per_mile(minimum_distance).alias("fare_per_mile"),
    ]


def trip_features(silver: DataFrame, minimum_distance: float = 0.25) -> DataFrame:
    """Per clean trip: calendar position and fare per mile, as the dense detector aggregates them."""
    return silver.select("record_id", *_features(minimum_distance))


def observed_dense_cells(features: DataFrame) -> DataFrame:
    """Measures of each cell that has trips; partial aggregation runs before the shuffle."""
    return features.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("gross_fare_total"),
        F.avg("total_amount").alias("gross_fare_per_trip"),
        F.median("trip_duration_seconds").alias("median_trip_duration_seconds"),
        F.count("fare_per_mile").alias("fare_per_mile_trip_count"),
        F.median("fare_per_mile").alias("median_fare_per_mile"),
    )


def observed_payment_counts(features: DataFrame) -> DataFrame:
    """Trips per cell and payment type, folded into one map per cell (a handful of entries)."""
    per_type = features.groupBy(*CELL_KEYS, "payment_type").agg(F.count(F.lit(1)).alias("_n"))
    return per_type.groupBy(*CELL_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("payment_type", "_n"))).alias("payment_counts_by_type")
    )


def hour_grid(zones: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every zone x every hour of the period, generated per zone row (no join)."""
    hours = F.sequence(
        ntz(period.start_text),
        ntz(period.end_text) - F.expr("INTERVAL '1' HOUR"),
        F.expr("INTERVAL '1' HOUR"),
    )
    return zones.select("*", F.explode(hours).alias("_hour_start")).select(
        F.to_date("_hour_start").alias("service_date"),
        iso_weekday(F.to_date("_hour_start")).alias("iso_weekday"),
        F.hour("_hour_start").alias("hour_of_day"),
        *zones.columns,
    )


def dense_zone_hour_grid(
    silver: DataFrame,
    period: Period = DEFAULT_PERIOD,
    minimum_distance: float = 0.25,
    with_payment_counts: bool = False,
) -> DataFrame:
    """Zero-filled hourly measures for every zone seen in Silver, every date and hour of the period.

    Empty cells get count 0 and NULL sums, means and medians. With ``with_payment_counts`` the
    cell also carries its trips per payment type as a map.
    """
    features = silver.select(*_features(minimum_distance))
    grid = hour_grid(zone_dimension(silver), period)
    cells = grid.join(observed_dense_cells(features), CELL_KEYS, "left")
    if with_payment_counts:
        cells = cells.join(observed_payment_counts(features), CELL_KEYS, "left")
    cells = cells.withColumns(
        {
            "trip_count": F.coalesce("trip_count", F.lit(0)).cast("long"),
            "fare_per_mile_trip_count": F.coalesce("fare_per_mile_trip_count", F.lit(0)).cast("long"),
        }
    )
    columns = [
        "service_date",
        "iso_weekday",
        "hour_of_day",
        "PULocationID",
        "pickup_borough",
        "pickup_zone",
        "pickup_service_zone",
        "trip_count",
        "gross_fare_total",
        "gross_fare_per_trip",
        "median_trip_duration_seconds",
        "fare_per_mile_trip_count",
        "median_fare_per_mile",
    ]
    if with_payment_counts:
        columns.append("payment_counts_by_type")
    return cells.select(*columns)


def sparse_eligibility_columns() -> dict[str, Column]:
    """Eligible durations (60-14,400 s) and total-based fare per mile (0 < distance <= 200, total >= 0)."""
    duration = F.col("trip_duration_seconds")
    dist, total = F.col("trip_distance"), F.col("total_amount")
    duration_ok = duration.between(60, 14400)
    fpm_ok = (dist > 0) & (dist <= 200) & (total >= 0)
    return {
        "_duration_ok": F.coalesce(duration_ok, F.lit(False)),
        "_duration": F.when(duration_ok, duration),
        "_fpm_ok": F.coalesce(fpm_ok, F.lit(False)),
        "_fpm": F.when(fpm_ok, F.try_divide(total, dist)),
    }


def _sparse_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("gross_fare_total"),
        F.avg("total_amount").alias("gross_fare_per_trip"),
        F.count_if("_duration_ok").alias("duration_eligible_trips"),
        F.count_if("_fpm_ok").alias("fare_per_mile_eligible_trips"),
    ]


SPARSE_MEDIANS = {"median_trip_duration_seconds": "_duration", "median_fare_per_mile": "_fpm"}


def daily_trip_metrics(silver: DataFrame) -> DataFrame:
    """Per pickup date: volume, active zones, fares, and exact medians over eligible trips.

    A date may hold any share of the trips: totals are added up per zone first, and the medians are found without
    bringing a date's values together. ``silver`` is read twice.
    """
    prepared = silver.withColumns(sparse_eligibility_columns())
    zones = prepared.groupBy("pickup_date", "PULocationID").agg(*_sparse_measures())
    totals = ["trip_count", "duration_eligible_trips", "fare_per_mile_eligible_trips"]
    daily = zones.groupBy("pickup_date").agg(
        F.count("PULocationID").cast("int").alias("active_pickup_zones"),
        F.sum("gross_fare_total").alias("gross_fare_total"),
        *[F.sum(c).alias(c) for c in totals],
    )
    medians = exact_medians(prepared, ["pickup_date"], SPARSE_MEDIANS)
    return daily.join(medians, "pickup_date", "left").select(
        "pickup_date",
        sunday_weekday(F.col("pickup_date")).alias("weekday_number"),
        "trip_count",
        "active_pickup_zones",
        "gross_fare_total",
        (F.col("gross_fare_total") / F.col("trip_count")).alias("gross_fare_per_trip"),
        "duration_eligible_trips",
        "median_trip_duration_seconds",
        "fare_per_mile_eligible_trips",
        "median_fare_per_mile",
    )


def sparse_zone_hour_metrics(silver: DataFrame) -> DataFrame:
    """Measures of each observed pickup zone-hour; hours without trips have no row."""
    prepared = silver.withColumns(sparse_eligibility_columns()).withColumn(
        "pickup_hour", F.hour("tpep_pickup_datetime")
    )
    cells = prepared.groupBy("pickup_date", "pickup_hour", F.col("PULocationID").alias("pickup_location_id")).agg(
        F.min("pickup_borough").alias("pickup_borough"),
        F.min("pickup_zone").alias("pickup_zone"),
        *_sparse_measures(),
        *[F.median(value).alias(name) for name, value in SPARSE_MEDIANS.items()],
    )
    return cells.select(
        "pickup_date",
        sunday_weekday(F.col("pickup_date")).alias("weekday_number"),
        "pickup_hour",
        "pickup_location_id",
        "pickup_borough",
        "pickup_zone",
        "trip_count",
        "gross_fare_total",
        "gross_fare_per_trip",
        "duration_eligible_trips",
        "median_trip_duration_seconds",
        "fare_per_mile_eligible_trips",
        "median_fare_per_mile",
    )


def sparse_payment_distribution(silver: DataFrame) -> DataFrame:
    """Share of each observed payment type in each observed zone-hour."""
    per_type = silver.groupBy(
        "pickup_date",
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.col("PULocationID").alias("pickup_location_id"),
        "payment_type",
    ).agg(F.count(F.lit(1)).alias("payment_trip_count"))
    cell = ["pickup_date", "pickup_hour", "pickup_location_id"]
    total = F.sum("payment_trip_count").over(Window.partitionBy(*cell))
    return per_type.select(
        "pickup_date",
        sunday_weekday(F.col("pickup_date")).alias("weekday_number"),
        "pickup_hour",
        "pickup_location_id",
        "payment_type",
        "payment_trip_count",
        total.alias("zone_hour_trip_count"),
    ).withColumn("payment_share", F.col("payment_trip_count") / F.col("zone_hour_trip_count"))
