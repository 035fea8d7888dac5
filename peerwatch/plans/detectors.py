"""The dense and sparse detector jobs over a published Silver table.

Both refuse Silver whose fingerprint differs from the one the preparation run approved, check the
columns they need, write their tables into a fresh run folder, and publish the run only after the
input is verified unchanged. Each detector has its own folder, so neither overwrites the other.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators import alerts as A
from peerwatch.operators import contracts as C
from peerwatch.operators import dense as D
from peerwatch.operators import evaluation as E
from peerwatch.operators import evidence as V
from peerwatch.operators import metrics as M
from peerwatch.operators import sparse as S
from peerwatch.plans import runs
from peerwatch.plans.prepare import PrepareInputs, ensure_prepared
from peerwatch.presets import DENSE_DEFAULT, SPARSE_DEFAULT, DenseProfile, SparseProfile
from peerwatch.sources import fingerprints as FP
from peerwatch.sources import sinks

DENSE_ARTIFACTS = [
    "zone_hour_metrics",
    "zone_hour_scored_metrics",
    "payment_distribution_metrics",
    "payment_method_shifts",
    "anomaly_alerts",
    "review_queue",
    "evidence_receipts",
]


def guarded_silver(spark: SparkSession, prep: dict, expected_fingerprint: str | None) -> tuple[DataFrame, dict]:
    """Silver after the fingerprint, schema and period checks; returns the 'before_run' check."""
    expected = expected_fingerprint or prep["silver_fingerprint"]
    actual = FP.dataset_fingerprint(spark, prep["silver_path"])
    check = {"check_name": "before_run", "expected_fingerprint": expected, "actual_fingerprint": actual, "passed": actual == expected}
    C.require(check["passed"], "Silver does not match the approved fingerprint")
    silver = spark.read.parquet(prep["silver_path"])
    C.require_no_rows(C.silver_schema_check(spark, silver), "Silver lacks columns the detectors need")
    return silver, check


def after_check(spark: SparkSession, prep: dict, expected: str) -> dict:
    actual = FP.dataset_fingerprint(spark, prep["silver_path"])
    return {"check_name": "after_run", "expected_fingerprint": expected, "actual_fingerprint": actual, "passed": actual == expected}


def run_dense(
    spark: SparkSession,
    inputs: PrepareInputs,
    profile: DenseProfile = DENSE_DEFAULT,
    expected_fingerprint: str | None = None,
) -> dict:
    prep = ensure_prepared(spark, inputs)
    silver, before = guarded_silver(spark, prep, expected_fingerprint)
    C.require_passed(C.period_check(silver, inputs.period), "Silver has pickups outside the period")
    root = runs.inputs_root(spark, *inputs.identity())
    run_id, run_dir = runs.new_run_dir(root, f"dense-{profile.name}")

    # The grid and the wide cell table are written once; the other Gold tables are projections of them. The cells leave out those without a
    # peer, which the grid has too.
    wide_grid = M.dense_zone_hour_grid(silver, inputs.period, profile.fare_per_mile_minimum_distance, with_payment_counts=True)
    wide_grid = spark.read.parquet(sinks.write_table(wide_grid, f"{run_dir}/_grid"))
    grid = wide_grid.select(*D.GRID_COLUMNS)
    cells_path = sinks.write_table(D.dense_cells(silver, inputs.period, profile, grid=wide_grid), f"{run_dir}/_cells")
    cells = spark.read.parquet(cells_path)
    paths = {
        "zone_hour_metrics": sinks.write_table(grid, f"{run_dir}/zone_hour_metrics"),
        "zone_hour_scored_metrics": sinks.write_searchable(D.scored_cells(cells), f"{run_dir}/zone_hour_scored_metrics", V.CELL),
        "payment_distribution_metrics": sinks.write_searchable(D.payment_shares(cells), f"{run_dir}/payment_distribution_metrics", V.CELL),
        "payment_method_shifts": sinks.write_table(D.payment_shifts(cells), f"{run_dir}/payment_method_shifts"),
        "anomaly_alerts": sinks.write_searchable(A.dense_alerts(cells, profile), f"{run_dir}/anomaly_alerts", V.CELL, ("alert_id",)),
    }
    alerts = spark.read.parquet(paths["anomaly_alerts"])
    queue = A.dense_review_queue(alerts)
    paths["review_queue_table"] = sinks.write_table(queue, f"{run_dir}/review_queue_table")
    paths["review_queue"] = sinks.write_csv(spark.read.parquet(paths["review_queue_table"]), f"{run_dir}/review_queue", ["queue_rank"])
    receipts = V.evidence_receipts(alerts, prep["silver_fingerprint"], profile.minimum_baseline_periods)
    paths["evidence_receipts"] = sinks.write_jsonl(V.receipts_for_json(receipts), f"{run_dir}/evidence_receipts", ["alert_id"])

    counts = [r.asDict() for r in A.dense_alert_counts(alerts).collect()]
    eligibility = A.dense_eligibility(cells, profile).collect()[0].asDict()
    artifact_rows = {
        name: spark.read.parquet(paths[name]).count() for name in DENSE_ARTIFACTS[:5]
    }
    artifact_rows["review_queue"] = spark.read.option("header", True).csv(paths["review_queue"]).count()
    artifact_rows["evidence_receipts"] = spark.read.json(paths["evidence_receipts"]).count()
    after = after_check(spark, prep, before["expected_fingerprint"])
    C.require(after["passed"], "Silver changed during the dense run")
    report = {
        "run_id": run_id,
        "run_dir": run_dir,
        "profile": profile.name,
        "silver_path": prep["silver_path"],
        "prepare_run_id": prep["run_id"],
        "input_checks": [before, after],
        "paths": paths,
        "artifact_rows": artifact_rows,
        "alert_counts": counts,
        "eligibility": eligibility,
    }
    runs.publish(spark, root, f"dense-{profile.name}", run_id, report)
    return report


def ensure_dense(spark: SparkSession, inputs: PrepareInputs, profile: DenseProfile = DENSE_DEFAULT) -> dict:
    """The published dense run over the current Silver, running the job when there is none."""
    prep = ensure_prepared(spark, inputs)
    root = runs.inputs_root(spark, *inputs.identity())
    report = runs.current_run(spark, root, f"dense-{profile.name}")
    if report is not None and report.get("prepare_run_id") == prep["run_id"]:
        return report
    return run_dense(spark, inputs, profile)


SPARSE_TABLES = ["daily_metrics", "zone_hour_metrics", "zone_hour_peer_baselines", "payment_method_distribution"]


def run_sparse(
    spark: SparkSession,
    inputs: PrepareInputs,
    cases: DataFrame | None,
    profile: SparseProfile = SPARSE_DEFAULT,
    expected_fingerprint: str | None = None,
) -> dict:
    started = time.monotonic()
    prep = ensure_prepared(spark, inputs)
    silver, before = guarded_silver(spark, prep, expected_fingerprint)
    C.require_passed(C.period_check(silver, inputs.period), "Silver has pickups outside the period")
    root = runs.inputs_root(spark, *inputs.identity())
    run_id, run_dir = runs.new_run_dir(root, f"sparse-{profile.name}")
    paths = {
        "daily_metrics": sinks.write_table(M.daily_trip_metrics(silver), f"{run_dir}/daily_metrics"),
        "zone_hour_metrics": sinks.write_table(M.sparse_zone_hour_metrics(silver), f"{run_dir}/zone_hour_metrics"),
        "payment_method_distribution": sinks.write_table(
            M.sparse_payment_distribution(silver), f"{run_dir}/payment_method_distribution"
        ),
    }
    zone_hours = spark.read.parquet(paths["zone_hour_metrics"])
    paths["zone_hour_peer_baselines"] = sinks.write_table(
        S.sparse_peer_baselines(zone_hours), f"{run_dir}/zone_hour_peer_baselines"
    )
    baselines = spark.read.parquet(paths["zone_hour_peer_baselines"])
    distribution = spark.read.parquet(paths["payment_method_distribution"])
    numeric = A.sparse_numeric_alerts(baselines, profile)
    payment = A.sparse_payment_alerts(S.sparse_payment_baselines_wide(distribution), zone_hours, profile)
    paths["review_queue"] = sinks.write_table(A.sparse_review_queue(numeric, payment), f"{run_dir}/review_queue")
    queue = spark.read.parquet(paths["review_queue"])
    paths["review_queue_csv"] = sinks.write_csv(queue, f"{run_dir}/review_queue_csv", ["queue_rank"])

    views = {name: spark.read.parquet(paths[name]) for name in SPARSE_TABLES}
    views["review_queue"] = spark.read.parquet(paths["review_queue"])
    paths["audit_receipts"] = sinks.write_table(V.audit_receipts(spark, views), f"{run_dir}/audit_receipts")
    audits = spark.read.parquet(paths["audit_receipts"])
    audits_passed = audits.agg(F.min(F.col("passed").cast("int"))).collect()[0][0] == 1

    if cases is None:
        evaluation, cases_passed = None, False
    else:
        evaluation = E.case_sensitivity_specificity(cases).collect()[0].asDict()
        cases_passed = evaluation["sensitivity"] == 1.0 and evaluation["specificity"] == 1.0
    after = after_check(spark, prep, before["expected_fingerprint"])
    C.require(after["passed"], "Silver changed during the sparse run")
    alerts = queue.count()
    status = "pass" if audits_passed and cases_passed else "fail"
    report = {
        "run_id": run_id,
        "run_dir": run_dir,
        "profile": profile.name,
        "prepare_run_id": prep["run_id"],
        "silver_path": prep["silver_path"],
        "input_checks": [before, after],
        "paths": paths,
        "alerts": alerts,
        "alert_counts": [r.asDict() for r in A.sparse_alert_counts(queue).collect()],
        "audits_passed": audits_passed,
        "cases_passed": cases_passed,
        "case_evaluation": evaluation,
        "status": status,
        "elapsed_seconds": round(time.monotonic() - started, 3),
    }
    runs.publish(spark, root, f"sparse-{profile.name}", run_id, report)
    return report


def ensure_sparse(spark: SparkSession, inputs: PrepareInputs, cases: DataFrame | None, profile: SparseProfile = SPARSE_DEFAULT) -> dict:
    prep = ensure_prepared(spark, inputs)
    root = runs.inputs_root(spark, *inputs.identity())
    report = runs.current_run(spark, root, f"sparse-{profile.name}")
    if report is not None and report.get("prepare_run_id") == prep["run_id"]:
        return report
    return run_sparse(spark, inputs, cases, profile)
