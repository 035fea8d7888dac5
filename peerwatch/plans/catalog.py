"""Ready-made queries: each takes (spark, base_dir) and returns a DataFrame over the tables there.

``base_dir`` holds the tables as ``<name>.parquet``. Queries that need a written run (the jobs,
fingerprints, audits), and tables that a query reads several times, write under the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators import alerts as A
from peerwatch.operators import approx as X
from peerwatch.operators import context
from peerwatch.operators import contracts as C
from peerwatch.operators import dense as D
from peerwatch.operators import episodes as EP
from peerwatch.operators import evaluation as E
from peerwatch.operators import metrics as M
from peerwatch.operators import quality as Q
from peerwatch.operators import review as R
from peerwatch.operators import sparse as S
from peerwatch.plans import detectors as J
from peerwatch.plans import history as H
from peerwatch.plans import inputs, peer_store
from peerwatch.plans import prepare as P
from peerwatch.presets import DEFAULT_PERIOD, DENSE_DEFAULT, SPARSE_DEFAULT, Period
from peerwatch.session import work_root
from peerwatch.sources import fingerprints as FP
from peerwatch.sources.staging import written
from peerwatch.sources.tables import read_table, table_path

# ------------------------------------------------------------------ contracts and preparation


def trip_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.trip_schema_check(spark, read_table(spark, base_dir, "trip_records"))


def zone_lookup_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.zone_lookup_check(inputs.zones(spark, base_dir))


def trip_reject_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.reject_flags(inputs.evaluated(spark, base_dir))


def trip_warning_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.warning_flags(inputs.evaluated(spark, base_dir))


def silver_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.silver(spark, base_dir)


def quarantine_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quarantine_rows(inputs.evaluated(spark, base_dir))


def rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.rule_counts(inputs.evaluated(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.null_profile(inputs.raw_trips(spark, base_dir))


def source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.source_profile(inputs.raw_trips(spark, base_dir), DEFAULT_PERIOD)


def zone_key_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.zone_key_coverage(inputs.raw_trips(spark, base_dir), inputs.zones(spark, base_dir))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.exact_duplicate_groups(inputs.raw_trips(spark, base_dir))


def period_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.period_check(inputs.silver(spark, base_dir), DEFAULT_PERIOD)


def vendor_daily_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.vendor_daily_quality(inputs.evaluated(spark, base_dir))


def zone_quality_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.zone_quality_hotspots(inputs.evaluated(spark, base_dir))


# ------------------------------------------------------------------ dense detector


def _dense_cells(spark: SparkSession, base_dir: str, with_payments: bool = True) -> DataFrame:
    return D.dense_cells(inputs.review_trips(spark, base_dir), DEFAULT_PERIOD, DENSE_DEFAULT, with_payments)


def zone_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.zone_dimension(inputs.silver(spark, base_dir))


def trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.trip_features(inputs.silver(spark, base_dir), DENSE_DEFAULT.fare_per_mile_minimum_distance)


def dense_zone_hour_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dense_grid(inputs.review_trips(spark, base_dir), DEFAULT_PERIOD, DENSE_DEFAULT.fare_per_mile_minimum_distance)


def dense_scored_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.scored_cells(_dense_cells(spark, base_dir, with_payments=False))


def dense_payment_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.payment_shares(_dense_cells(spark, base_dir))


def dense_payment_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.payment_shifts(_dense_cells(spark, base_dir))


def dense_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.dense_alerts(_dense_cells(spark, base_dir), DENSE_DEFAULT)


def dense_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.dense_review_queue(written(dense_alerts(spark, base_dir), "dense-alerts"))


def dense_alert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.dense_alert_counts(dense_alerts(spark, base_dir))


def dense_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.dense_eligibility(_dense_cells(spark, base_dir, with_payments=False), DENSE_DEFAULT)


# ------------------------------------------------------------------ sparse detector


def daily_trip_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.daily_trip_metrics(inputs.review_trips(spark, base_dir))


def sparse_zone_hour_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.sparse_zone_hour_metrics(inputs.silver(spark, base_dir))


def sparse_payment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.sparse_payment_distribution(inputs.silver(spark, base_dir))


def sparse_peer_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sparse_peer_baselines(sparse_zone_hour_metrics(spark, base_dir))


def sparse_payment_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sparse_payment_baselines(S.sparse_payment_baselines_wide(sparse_payment_distribution(spark, base_dir)))


def sparse_numeric_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.sparse_numeric_alerts(sparse_peer_baselines(spark, base_dir), SPARSE_DEFAULT)


def sparse_payment_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = inputs.review_trips(spark, base_dir)
    wide = S.sparse_payment_baselines_wide(M.sparse_payment_distribution(silver))
    return A.sparse_payment_alerts(wide, M.sparse_zone_hour_metrics(silver), SPARSE_DEFAULT)


def _sparse_queue(silver: DataFrame) -> DataFrame:
    """Both sparse alert kinds in one queue. Ranking reads the alerts twice, so they are written first."""
    zone_hours = written(M.sparse_zone_hour_metrics(silver), "zone-hours")
    numeric = A.sparse_numeric_alerts(S.sparse_peer_baselines(zone_hours), SPARSE_DEFAULT)
    wide = S.sparse_payment_baselines_wide(M.sparse_payment_distribution(silver))
    payment = A.sparse_payment_alerts(wide, zone_hours, SPARSE_DEFAULT)
    return A.sparse_review_queue(written(numeric, "numeric-alerts"), written(payment, "payment-alerts"))


def sparse_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sparse_queue(inputs.review_trips(spark, base_dir))


def sparse_alert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.sparse_alert_counts(sparse_review_queue(spark, base_dir))


def sparse_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.sparse_eligibility(sparse_peer_baselines(spark, base_dir), SPARSE_DEFAULT)


# ------------------------------------------------------------------ evaluation and drill-down



def score_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.score_cases(read_table(spark, base_dir, "scoring_cases"))


def share_case_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.share_case_distance(read_table(spark, base_dir, "scoring_cases"))


def case_sensitivity_specificity(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.case_sensitivity_specificity(read_table(spark, base_dir, "scoring_cases"))


def case_threshold_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.case_threshold_fit(read_table(spark, base_dir, "scoring_cases"))


def incident_precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.incident_precision_recall(dense_alerts(spark, base_dir), read_table(spark, base_dir, "labeled_incidents"))


def incident_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.incident_window_summary(dense_alerts(spark, base_dir), read_table(spark, base_dir, "incident_windows"))


def incident_top_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.incident_top_zones(dense_alerts(spark, base_dir), read_table(spark, base_dir, "incident_windows"), 10)


def profile_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = inputs.review_trips(spark, base_dir)
    dense = A.dense_alerts(D.dense_cells(silver, DEFAULT_PERIOD, DENSE_DEFAULT), DENSE_DEFAULT)
    return E.profile_agreement(spark, dense, _sparse_queue(silver))


def alert_budget_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.alert_budget_search(_dense_cells(spark, base_dir, with_payments=False), DENSE_DEFAULT, 50)


def latest_review_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.latest_review_state(read_table(spark, base_dir, "review_updates"))


def review_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the reviewer actions into the queue table of the published dense run."""
    from peerwatch.plans.review_job import apply_review_updates

    dense = J.ensure_dense(spark, prepare_inputs(base_dir))
    written = apply_review_updates(
        spark,
        dense["paths"]["review_queue_table"],
        read_table(spark, base_dir, "review_updates"),
        f"{dense['run_dir']}/review_state",
    )
    return spark.read.parquet(written["review_state"])


def review_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    queue = dense_review_queue(spark, base_dir)
    merged = R.review_status_upsert(queue, read_table(spark, base_dir, "review_updates"))
    return R.review_backlog(queue, merged)


def orphan_review_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.orphan_review_updates(read_table(spark, base_dir, "review_updates"), dense_alerts(spark, base_dir))


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.reviewer_activity(read_table(spark, base_dir, "review_updates"))


def label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.label_conflicts(read_table(spark, base_dir, "labeled_incidents"))


def alert_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return EP.alert_episodes(dense_alerts(spark, base_dir))


def dropoff_zone_volume_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    drop_offs = written(inputs.silver(spark, base_dir).select("tpep_dropoff_datetime", "DOLocationID"), "drop-offs")
    return EP.dropoff_zone_volume_alerts(drop_offs, DEFAULT_PERIOD, DENSE_DEFAULT)


def arrival_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return EP.arrival_lateness_profile(spark, inputs.raw_trips(spark, base_dir), DEFAULT_PERIOD)


def approx_daily_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_daily_medians(inputs.silver(spark, base_dir))


def approx_zone_hour_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_zone_hour_quantiles(inputs.silver(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    differences = len(C.schema_differences(read_table(spark, base_dir, "trip_records").schema))
    return Q.quality_report(
        inputs.evaluated(spark, base_dir), C.zone_lookup_check(inputs.zones(spark, base_dir)), len(Q.RAW_COLUMNS), differences
    )


# ------------------------------------------------------------------ jobs and written outputs



def prepare_inputs(base_dir: str) -> P.PrepareInputs:
    return P.PrepareInputs(table_path(base_dir, "trip_records"), table_path(base_dir, "taxi_zones"))


def prepare_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    r = P.run_preparation(spark, prepare_inputs(base_dir))
    return spark.createDataFrame(
        [(r["input_rows"], r["silver_rows"], r["quarantine_rows"], r["manifest_status"], r["conserved"])],
        "input_rows bigint, silver_rows bigint, quarantine_rows bigint, manifest_status string, conserved boolean",
    )


def row_conservation(spark: SparkSession, base_dir: str) -> DataFrame:
    r = P.ensure_prepared(spark, prepare_inputs(base_dir))
    return P.row_conservation(spark, inputs.raw_trips(spark, base_dir), r["silver_path"], r["quarantine_path"])


def silver_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    r = P.ensure_prepared(spark, prepare_inputs(base_dir))
    return C.silver_schema_check(spark, spark.read.parquet(r["silver_path"]))


def file_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    return FP.file_fingerprints(spark, prepare_inputs(base_dir).datasets())


def manifest_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current input fingerprints against the manifest pinned by the first preparation run."""
    from peerwatch.plans import runs

    inputs_ = prepare_inputs(base_dir)
    root = runs.inputs_root(spark, *inputs_.identity())
    pinned = FP.read_manifest(spark, f"{root}/manifest")
    current = FP.file_fingerprints(spark, inputs_.datasets())
    if pinned is None:
        FP.pin_manifest(spark, f"{root}/manifest", current)
    return FP.manifest_drift(current, pinned)


def input_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of the Silver files as they are now against the one that each check of the dense run expected."""
    report = J.ensure_dense(spark, prepare_inputs(base_dir))
    actual = FP.dataset_fingerprint(spark, report["silver_path"])
    return spark.createDataFrame(
        [(c["check_name"], c["expected_fingerprint"], actual, c["expected_fingerprint"] == actual) for c in report["input_checks"]],
        "check_name string, expected_fingerprint string, actual_fingerprint string, passed boolean",
    )


def dense_review(spark: SparkSession, base_dir: str) -> DataFrame:
    report = J.run_dense(spark, prepare_inputs(base_dir))
    return spark.createDataFrame(
        [(name, report["artifact_rows"][name]) for name in J.DENSE_ARTIFACTS], "artifact string, rows bigint"
    )


def artifact_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory of the tables written by the preparation run and the dense run over it."""
    dense = J.ensure_dense(spark, prepare_inputs(base_dir))
    prep = P.ensure_prepared(spark, prepare_inputs(base_dir))
    items = [("silver", prep["silver_path"], "parquet"), ("quarantine", prep["quarantine_path"], "parquet")]
    items.append(("quality_report", prep["quality_report_path"], "json"))
    for name in J.DENSE_ARTIFACTS:
        fmt = {"review_queue": "csv", "evidence_receipts": "json"}.get(name, "parquet")
        items.append((name, dense["paths"][name], fmt))
    parts = [FP.artifact_record(spark, name, path, fmt) for name, path, fmt in items]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evidence_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts of the published dense run, read back from its alert table."""
    from peerwatch.operators import evidence as V

    dense = J.ensure_dense(spark, prepare_inputs(base_dir))
    prep = P.ensure_prepared(spark, prepare_inputs(base_dir))
    alerts = spark.read.parquet(dense["paths"]["anomaly_alerts"])
    return V.evidence_receipts(alerts, prep["silver_fingerprint"], DENSE_DEFAULT.minimum_baseline_periods)


def evidence_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    from peerwatch.operators import evidence as V

    dense = J.ensure_dense(spark, prepare_inputs(base_dir))
    paths = dense["paths"]
    return V.evidence_lookup(
        spark.read.parquet(paths["anomaly_alerts"]),
        spark.read.parquet(paths["zone_hour_scored_metrics"]),
        spark.read.parquet(paths["payment_distribution_metrics"]),
    )


def _sparse_run(spark: SparkSession, base_dir: str) -> dict:
    return J.ensure_sparse(spark, prepare_inputs(base_dir), read_table(spark, base_dir, "scoring_cases"))


def sparse_review(spark: SparkSession, base_dir: str) -> DataFrame:
    r = J.run_sparse(spark, prepare_inputs(base_dir), read_table(spark, base_dir, "scoring_cases"))
    return spark.createDataFrame(
        [(r["status"], r["alerts"], r["audits_passed"], r["cases_passed"])],
        "status string, alerts bigint, audits_passed boolean, cases_passed boolean",
    )


def _sparse_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    paths = _sparse_run(spark, base_dir)["paths"]
    return {name: spark.read.parquet(paths[name]) for name in J.SPARSE_TABLES}


def gold_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from peerwatch.operators import evidence as V

    return V.gold_row_counts(_sparse_tables(spark, base_dir))


def gold_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    from peerwatch.operators import evidence as V

    return V.gold_key_duplicates(_sparse_tables(spark, base_dir))


def alert_evidence_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    from peerwatch.operators import evidence as V

    paths = _sparse_run(spark, base_dir)["paths"]
    return V.alert_evidence_coverage(spark.read.parquet(paths["review_queue"]), spark.read.parquet(paths["zone_hour_metrics"]))


def audit_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(_sparse_run(spark, base_dir)["paths"]["audit_receipts"])


def threshold_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    from peerwatch.plans.calibration import threshold_calibration as calibrate

    return calibrate(spark, inputs.review_trips(spark, base_dir), read_table(spark, base_dir, "threshold_profiles"))


def prepare_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    from peerwatch.plans.rerun import prepare_rerun as rerun

    return rerun(spark, prepare_inputs(base_dir))


# ------------------------------------------------------------------ what surrounds the alerts


def incident_demand_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    return context.incident_demand_shift(_dense_cells(spark, base_dir, with_payments=False), read_table(spark, base_dir, "incident_windows"))


def _judged_cells(judged: DataFrame) -> DataFrame:
    """The dense cells over the accepted rows, written once."""
    return written(D.dense_cells(judged.where("not should_quarantine"), DEFAULT_PERIOD, DENSE_DEFAULT), "dense-cells")


def zone_hour_quality_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    judged = inputs.judged_trips(spark, base_dir)
    return context.zone_hour_quality_overlay(judged, _judged_cells(judged))


def alert_evidence_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = written(inputs.silver(spark, base_dir), "silver")
    alerts = A.dense_alerts(D.dense_cells(silver, DEFAULT_PERIOD, DENSE_DEFAULT), DENSE_DEFAULT)
    return context.alert_evidence_rows(written(alerts, "dense-alerts"), silver)


def review_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    judged = inputs.judged_trips(spark, base_dir)
    cells = _judged_cells(judged)
    queue = written(A.dense_review_queue(written(A.dense_alerts(cells, DENSE_DEFAULT), "dense-alerts")), "review-queue")
    overlay = context.zone_hour_quality_overlay(judged, cells)
    return context.review_packets(queue, overlay, read_table(spark, base_dir, "incident_windows"), read_table(spark, base_dir, "review_updates"))


def alert_dismissal_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.alert_dismissal_rates(read_table(spark, base_dir, "review_updates"))


# ------------------------------------------------------------------ histories of several months


def _month_files(base_dir: str) -> list[H.Delivery]:
    return [H.Delivery(table_path(base_dir, "trip_records"), dt.date(2025, 3, 1)), H.Delivery(table_path(base_dir, "next_month_trips"), dt.date(2025, 4, 1))]


#: March and the part of April that the second file covers.
BOTH_MONTHS = Period(dt.date(2025, 3, 1), dt.date(2025, 4, 22))


def _new_history(spark: SparkSession) -> str:
    return f"{work_root(spark)}/peerwatch/histories/{uuid.uuid4().hex}"


def multi_month_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean both monthly files as one history, run the dense detector with peers from both, and sum up each month."""
    state = H.bring_up_to_date(spark, _new_history(spark), _month_files(base_dir), table_path(base_dir, "taxi_zones"), BOTH_MONTHS)
    return H.months(spark, state)


def growing_peer_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all but the last week of the period, add that week to the stored peers, and return every cell as scored then."""
    grid = written(M.dense_zone_hour_grid(inputs.review_trips(spark, base_dir), DEFAULT_PERIOD, DENSE_DEFAULT.fare_per_mile_minimum_distance), "grid")
    root, last_week = f"{work_root(spark)}/peerwatch/peer-stores/{uuid.uuid4().hex}", DEFAULT_PERIOD.end - dt.timedelta(days=7)
    peer_store.add_cells(spark, root, grid.where(F.col("service_date") < last_week))
    return peer_store.read_scores(spark, peer_store.add_cells(spark, root, grid.where(F.col("service_date") >= last_week)))


def monthly_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the April file into a history of March, and show what each table gained and lost."""
    root, files, lookup = _new_history(spark), _month_files(base_dir), table_path(base_dir, "taxi_zones")
    before = H.bring_up_to_date(spark, root, files[:1], lookup, DEFAULT_PERIOD)
    after = H.bring_up_to_date(spark, root, files[1:], lookup, BOTH_MONTHS)
    return H.table_changes(spark, before, after)
