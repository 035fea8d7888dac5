"""Sketch medians and quantiles must land within the stated rank error of the exact rank."""

from __future__ import annotations

from pyspark.sql import functions as F

from peerwatch.operators import approx as X
from peerwatch.operators.metrics import sparse_eligibility_columns
from peerwatch.plans import inputs


def _within(values, approx_col, key, q, spark_df, min_slack=0.0):
    joined = values.join(spark_df.select(*key, approx_col), key)
    ranks = joined.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("v") < F.col(approx_col)).alias("below"),
        F.count_if(F.col("v") <= F.col(approx_col)).alias("at_or_below"),
    )
    slack = F.greatest(F.col("n") * 0.01, F.lit(min_slack))
    target = F.col("n") * q
    bad = ranks.where((F.col("at_or_below") < target - slack) | (F.col("below") > target + slack))
    return bad.count()


def test_daily_sketch_medians_respect_the_rank_bound(spark, data_root):
    silver = inputs.silver(spark, f"{data_root}/sf0.01")
    approx = X.approx_daily_medians(silver)
    prepared = silver.withColumns(sparse_eligibility_columns())
    durations = prepared.where("_duration_ok").select("pickup_date", F.col("_duration").cast("double").alias("v"))
    fpm = prepared.where("_fpm_ok").select("pickup_date", F.col("_fpm").alias("v"))
    assert _within(durations, "approx_median_trip_duration_seconds", ["pickup_date"], 0.5, approx) == 0
    assert _within(fpm, "approx_median_fare_per_mile", ["pickup_date"], 0.5, approx) == 0


def test_zone_hour_sketch_quantiles_respect_the_rank_bound(spark, data_root):
    silver = inputs.silver(spark, f"{data_root}/sf0.01")
    approx = X.approx_zone_hour_quantiles(silver)
    key = ["pickup_date", "pickup_hour", "pickup_location_id"]
    values = silver.select(
        "pickup_date",
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("trip_duration_seconds").cast("double").alias("v"),
    )
    assert _within(values, "approx_p50_duration_seconds", key, 0.5, approx, min_slack=1.0) == 0
    assert _within(values, "approx_p90_duration_seconds", key, 0.9, approx, min_slack=1.0) == 0
