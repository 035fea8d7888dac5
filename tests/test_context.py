"""What surrounds an alert, on the small tables with a profile that raises alerts, and on hand-counted rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from peerwatch.operators import alerts as A
from peerwatch.operators import context
from peerwatch.operators import dense as D
from peerwatch.operators import review as R
from peerwatch.plans import inputs
from peerwatch.presets import DENSE_DEFAULT
from peerwatch.sources.staging import written
from peerwatch.sources.tables import read_table

SMALL = DENSE_DEFAULT.with_changes(minimum_zone_hour_trips=3, minimum_fare_per_mile_trips=3, robust_z_threshold=3.0)


@pytest.fixture(scope="module")
def review(spark, data_root):
    """Judged rows, cells, alerts, queue and overlay of the smallest tables."""
    folder = f"{data_root}/sf0.001"
    judged = written(inputs.evaluated(spark, folder), "judged")
    silver = judged.where("not should_quarantine")
    cells = written(D.dense_cells(silver, profile=SMALL), "cells")
    alerts = written(A.dense_alerts(cells, SMALL), "alerts")
    overlay = written(context.zone_hour_quality_overlay(judged, cells), "overlay")
    return folder, judged, cells, alerts, written(A.dense_review_queue(alerts), "queue"), overlay


def test_overlay_counts_raw_rows(review):
    _, judged, cells, _, _, overlay = review
    expected = defaultdict(Counter)
    for r in judged.select(*inputs.REVIEW_COLUMNS, "should_quarantine", "quality_warning_codes").collect():
        at = r.tpep_pickup_datetime
        if at and r.PULocationID is not None and dt.datetime(2025, 3, 1) <= at < dt.datetime(2025, 4, 1):
            expected[at.date(), at.hour, r.PULocationID] += Counter(raw=1, rejected=r.should_quarantine, warned=r.quality_warning_codes != "")
    rows = {(r.service_date, r.hour_of_day, r.PULocationID): r for r in overlay.collect()}
    keys = {(r.service_date, r.hour_of_day, r.PULocationID) for r in cells.select(*context.ZONE_HOUR).collect()}
    assert set(rows) == keys | set(expected)
    for key, r in rows.items():
        e = expected.get(key, Counter())
        assert (r.raw_rows, r.rejected_rows, r.warned_rows) == (e["raw"], e["rejected"], e["warned"])
        assert r.reject_rate == (e["rejected"] / e["raw"] if e["raw"] else None)
        assert r.trip_count is None or r.trip_count == r.raw_rows - r.rejected_rows


def test_every_alert_has_its_trips(review):
    _, judged, _, alerts, _, _ = review
    found = Counter(r.alert_id for r in context.alert_evidence_rows(alerts, judged.where("not should_quarantine")).select("alert_id").collect())
    expected = {r.alert_id: r.current_trip_count for r in alerts.collect()}
    assert sum(expected.values()) > 0 and found == Counter({a: n for a, n in expected.items() if n})


def test_packets_gather_windows_metrics_and_decisions(spark, review):
    folder, _, _, alerts, queue, overlay = review
    first = queue.orderBy("queue_rank").first()
    at = dt.datetime.combine(first.service_date, dt.time(first.hour_of_day))
    hour = dt.timedelta(hours=1)
    rows = [(2, at, at + hour, None), (1, at - hour, at + hour, first.pickup_borough), (3, at + hour, at + 2 * hour, None), (4, at, at + hour, "elsewhere")]
    windows = spark.createDataFrame(
        [(i, f"w{i}", a, b, c) for i, a, b, c in rows], "window_id long, window_name string, starts_at timestamp_ntz, ends_at timestamp_ntz, borough string"
    )
    made = f"SELECT 1L update_id, '{first.alert_id}' alert_id, ' In  Review' review_status, 'needs_context' disposition, timestamp_ntz'2025-04-02 10:00:00' updated_at"
    updates = read_table(spark, folder, "review_updates").limit(0).unionByName(spark.sql(made), allowMissingColumns=True)
    packets = {r.alert_id: r for r in context.review_packets(queue, overlay, windows, updates).collect()}
    assert len(packets) == queue.count()
    own = packets[first.alert_id]
    assert own.context_windows == [1, 2] and (own.review_status, own.disposition) == ("in_review", "needs_context")
    metrics = defaultdict(set)
    for r in alerts.collect():
        metrics[r.service_date, r.hour_of_day, r.PULocationID].add(r.metric_name)
    for r in alerts.collect():
        packet = packets[r.alert_id]
        assert packet.other_metrics == sorted(metrics[r.service_date, r.hour_of_day, r.PULocationID] - {r.metric_name})
        assert packet.raw_rows >= r.current_trip_count and packet.context_windows is not None


def test_demand_shift_counts_empty_hours(spark):
    day = dt.date(2025, 3, 4)
    cells = spark.createDataFrame(
        [(day, 8, 1, "North", "Quay", 10, 4.0), (day, 9, 1, "North", "Quay", 0, 6.0), (day, 9, 2, "South", "Park", 0, 0.0), (day, 10, 1, "North", "Quay", 99, 1.0)],
        "service_date date, hour_of_day int, PULocationID int, pickup_borough string, pickup_zone string, trip_count long, baseline_trip_count double",
    )
    at = [dt.datetime(2025, 3, 4, h) for h in range(12)]
    windows = spark.createDataFrame(
        [(1, "all", at[8], at[10], None), (2, "north", at[9], at[10], "North"), (3, "reversed", at[10], at[8], None)],
        "window_id long, window_name string, starts_at timestamp_ntz, ends_at timestamp_ntz, borough string",
    )
    found = sorted(tuple(r) for r in context.incident_demand_shift(cells, windows).collect())
    assert found == [
        (1, "all", 1, "North", "Quay", 10, 10.0, 0.0, 0.0),
        (1, "all", 2, "South", "Park", 0, 0.0, 0.0, None),
        (2, "north", 1, "North", "Quay", 0, 6.0, -6.0, -1.0),
    ]


def test_dismissal_rates_follow_the_latest_status(spark):
    """The reviewer actions are made up for the test."""
    at = [dt.datetime(2025, 4, 1, h) for h in range(5)]
    rows = [
        (1, "a", "m", "Dismissed ", at[0]),
        (1, "a", "m", "Dismissed ", at[0]),
        (2, "b", "m", "dismissed", at[0]),
        (3, "b", "m", "confirmed", at[1]),
        (4, "b", "m", None, at[2]),
        (5, "c", "m", "in review", at[0]),
        (6, "a", "n", None, at[3]),
        (7, "d", "o", None, at[0]),
    ]
    updates = spark.createDataFrame(rows, "update_id long, alert_id string, metric_name string, review_status string, updated_at timestamp_ntz").withColumns(
        {"service_date": F.lit(None).cast("date"), **{c: F.lit(None).cast("int") for c in ("hour_of_day", "zone_id")}, **{c: F.lit(None).cast("string") for c in ("reviewer", "disposition", "review_notes")}}
    )
    found = sorted(tuple(r) for r in R.alert_dismissal_rates(updates).collect())
    assert found == [("m", 3, 1, 1, 1, 0.5), ("n", 1, 0, 1, 0, 1.0), ("o", 1, 0, 0, 1, None)]
