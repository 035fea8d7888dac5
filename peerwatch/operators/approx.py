"""Quantile sketches for cells too large to hold exactly.

``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group, merged across tasks, so
memory no longer grows with a day's distinct values. With accuracy A the returned value's rank is
within n / A of the requested rank; the default below gives 1/1000 of n, well inside 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.operators.metrics import sparse_eligibility_columns

SKETCH_ACCURACY = 1000


def approx_daily_medians(silver: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    prepared = silver.withColumns(sparse_eligibility_columns())
    return prepared.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("gross_fare_total"),
        F.count_if("_duration_ok").alias("duration_eligible_trips"),
        F.percentile_approx(F.col("_duration").cast("double"), 0.5, accuracy).alias("approx_median_trip_duration_seconds"),
        F.count_if("_fpm_ok").alias("fare_per_mile_eligible_trips"),
        F.percentile_approx("_fpm", 0.5, accuracy).alias("approx_median_fare_per_mile"),
    )


def approx_zone_hour_quantiles(silver: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    cells = silver.groupBy(
        "pickup_date",
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.col("PULocationID").alias("pickup_location_id"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx(F.col("trip_duration_seconds").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    )
    return cells.select(
        "pickup_date",
        "pickup_hour",
        "pickup_location_id",
        "trip_count",
        F.get("_q", 0).alias("approx_p50_duration_seconds"),
        F.get("_q", 1).alias("approx_p90_duration_seconds"),
    )
