"""Alerts against labels, time windows and the other detector, with rows small enough to count by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from peerwatch.operators import evaluation as E

DAY = dt.date(2025, 3, 4)


@pytest.fixture()
def alerts(spark):
    rows = [
        ("trip_volume", DAY, 8, 57, "North", "Mill"),
        ("trip_volume", DAY, 9, 57, "North", "Mill"),
        ("gross_fare_per_trip", DAY, 9, 12, "North", "Quay"),
        ("trip_volume", DAY, 9, 3, "South", "Park"),
        ("trip_volume", DAY, 10, 12, "North", "Quay"),
    ]
    return spark.createDataFrame(
        rows, "metric_name string, service_date date, hour_of_day int, PULocationID int, pickup_borough string, pickup_zone string"
    )


def test_precision_and_recall_count_distinct_keys(spark, alerts):
    labels = spark.createDataFrame(
        [
            (1, " Trip_Volume ", DAY, 8, 57, "incident"),
            (2, "trip_volume", DAY, 8, 57, "no_incident"),
            (3, "trip_volume", DAY, 9, 3, "no_incident"),
            (4, "trip_volume", DAY, 23, 3, "incident"),
            (5, "trip_volume", DAY, None, 3, "incident"),
        ],
        "label_id long, metric_name string, service_date date, hour_of_day int, zone_id int, label string",
    )
    row = E.incident_precision_recall(alerts, labels).first()
    assert (row.true_positives, row.false_positives, row.false_negatives) == (1, 4, 1)
    assert (row.precision, row.recall) == (0.2, 0.5)
    nothing = E.incident_precision_recall(alerts.limit(0), labels.limit(0)).first()
    assert (nothing.precision, nothing.recall) == (0.0, None)


@pytest.fixture()
def windows(spark):
    at = lambda hour, minute=0: dt.datetime(2025, 3, 4, hour, minute)
    rows = [
        (1, "morning", at(8), at(10), None),
        (2, "north only", at(8, 1), at(10, 1), "North"),
        (3, None, at(10), at(8), None),
    ]
    return spark.createDataFrame(
        rows, "window_id long, window_name string, starts_at timestamp_ntz, ends_at timestamp_ntz, borough string"
    )


def test_window_summary_keeps_windows_without_alerts(alerts, windows):
    found = {r.window_id: r for r in E.incident_window_summary(alerts, windows).collect()}
    assert {k: (r.alerts, r.zones, r.share_trip_volume) for k, r in found.items()} == {
        1: (4, 3, 0.75), 2: (3, 2, pytest.approx(2 / 3)), 3: (0, 0, None)
    }


def test_top_zones_rank_by_alerts_then_zone(alerts, windows):
    found = E.incident_top_zones(alerts, windows, 2).orderBy("window_id", "zone_rank").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, 57, "Mill", 2), (1, 2, 3, "Park", 1), (2, 1, 12, "Quay", 2), (2, 2, 57, "Mill", 1)
    ]


def test_agreement_of_two_detectors_by_metric(spark, alerts):
    queue = spark.createDataFrame(
        [("trip_volume", DAY, 8, 57), ("fare_per_mile", DAY, 8, 57)],
        "metric_name string, pickup_date date, pickup_hour int, pickup_location_id int",
    )
    found = {r.metric_name: (r.both, r.dense_only, r.sparse_only) for r in E.profile_agreement(spark, alerts, queue).collect()}
    assert found == {
        "trip_volume": (1, 3, 0),
        "gross_fare_per_trip": (0, 1, 0),
        "median_trip_duration": (0, 0, 0),
        "median_fare_per_mile": (0, 0, 1),
        "payment_method_distribution": (0, 0, 0),
    }
