"""Audits of the sparse detector's tables, with a repeated key and an alert without evidence put in by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from peerwatch.operators import alerts as A

DAY = dt.date(2025, 3, 4)
CELL = "pickup_date date, pickup_hour int, pickup_location_id int"


@pytest.fixture()
def tables(spark):
    cells = spark.createDataFrame([(DAY, 8, 57), (DAY, 9, 57)], CELL)
    return {
        "daily_metrics": spark.createDataFrame([(DAY,)], "pickup_date date"),
        "zone_hour_metrics": cells,
        "zone_hour_peer_baselines": cells.union(cells.limit(1)),
        "payment_method_distribution": spark.createDataFrame([(DAY, 8, 57, 1), (DAY, 8, 57, 2)], f"{CELL}, payment_type long"),
    }


@pytest.fixture()
def queue(spark):
    return spark.createDataFrame(
        [("a", "trip_volume", DAY, 8, 57), ("b", "trip_volume", DAY, 8, 99)], f"alert_id string, metric_name string, {CELL}"
    )


def test_dense_alert_counts_group_by_metric_priority_and_direction(spark):
    rows = [("trip_volume", "high", "above"), ("trip_volume", "high", "above"), ("trip_volume", "medium", "below")]
    alerts = spark.createDataFrame(rows, "metric_name string, review_priority string, direction string")
    assert {tuple(r) for r in A.dense_alert_counts(alerts).collect()} == {(*rows[0], 2), (*rows[2], 1)}
