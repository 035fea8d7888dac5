"""The whole dense job over the smallest tables: what it writes agrees with the tables it was made from."""

from __future__ import annotations

import json
import os

from peerwatch.plans import catalog
from peerwatch.plans import detectors as J
from peerwatch.plans.prepare import PrepareInputs
from peerwatch.presets import DENSE_SCALED


def test_written_tables_agree(spark, data_root):
    base = f"{data_root}/sf0.001"
    inputs = PrepareInputs(f"{base}/trip_records.parquet", f"{base}/taxi_zones.parquet")
    report = J.run_dense(spark, inputs, DENSE_SCALED)
    rows, paths = report["artifact_rows"], report["paths"]
    silver = spark.read.parquet(report["silver_path"])
    assert rows["zone_hour_metrics"] == silver.select("PULocationID").distinct().count() * 31 * 24
    assert rows["zone_hour_scored_metrics"] == rows["payment_method_shifts"]
    assert rows["payment_distribution_metrics"] == rows["zone_hour_scored_metrics"] * silver.select("payment_type").distinct().count()
    assert rows["anomaly_alerts"] == rows["review_queue"] == rows["evidence_receipts"] > 0
    assert sum(c["alerts"] for c in report["alert_counts"]) == rows["anomaly_alerts"]
    assert all(c["passed"] for c in report["input_checks"])
    alone = catalog.dense_zone_hour_grid(spark, base)
    assert spark.read.parquet(paths["zone_hour_metrics"]).select("service_date", "hour_of_day", "PULocationID", "trip_count").exceptAll(
        alone.select("service_date", "hour_of_day", "PULocationID", "trip_count")
    ).isEmpty()

    folder = paths["evidence_receipts"]
    receipts = [line for name in sorted(os.listdir(folder)) if name.endswith(".json") for line in open(f"{folder}/{name}")]
    assert len(receipts) == rows["evidence_receipts"]
    first = json.loads(receipts[0])
    assert list(first) == sorted(first) and list(first["thresholds"]) == sorted(first["thresholds"])
