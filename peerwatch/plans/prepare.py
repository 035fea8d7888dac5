"""The preparation job: contracts, manifest, Silver, quarantine, quality report, conservation.

Order of work: check the raw schema and the lookup (stop on failure), pin or verify the input
manifest (stop on drift), evaluate every row once and write the result, write Silver and quarantine from it, count
rows back from the written tables, write the quality report, re-verify the inputs, and only then
publish the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators import contracts as C
from peerwatch.operators import quality as Q
from peerwatch.plans import runs
from peerwatch.presets import DEFAULT_PERIOD, DEFAULT_RECORD_PREFIX, ZONE_LOOKUP_SIZE, Period
from peerwatch.sources import fingerprints as FP
from peerwatch.sources import sinks
from peerwatch.sources.staging import staged
from peerwatch.sources.tables import read_zone_csv, with_source_row_number

JOB = "prepare"


class StoppedRun(RuntimeError):
    """Raised by a run asked to stop part way (used to show that restarts are safe)."""


@dataclass(frozen=True)
class PrepareInputs:
    trips_path: str
    zones_path: str
    period: Period = DEFAULT_PERIOD
    record_prefix: str = DEFAULT_RECORD_PREFIX
    zones_format: str = "parquet"
    expected_zone_rows: int = ZONE_LOOKUP_SIZE
    namespace: str = ""

    def identity(self) -> tuple[str, ...]:
        return (
            self.trips_path,
            self.zones_path,
            self.period.start_text,
            self.period.end_text,
            self.record_prefix,
            self.namespace,
        )

    def datasets(self) -> dict[str, str]:
        return {"trip_records": self.trips_path, "taxi_zones": self.zones_path}


def read_zones(spark: SparkSession, inputs: PrepareInputs) -> DataFrame:
    if inputs.zones_format == "csv":
        return read_zone_csv(spark, inputs.zones_path)
    return spark.read.parquet(inputs.zones_path)


def verify_manifest(spark: SparkSession, root: str, inputs: PrepareInputs) -> tuple[str, DataFrame]:
    """Pin the input fingerprints on the first run; later runs must match them exactly."""
    current = FP.file_fingerprints(spark, inputs.datasets())
    manifest_path = f"{root}/manifest"
    pinned = FP.read_manifest(spark, manifest_path)
    if pinned is None:
        FP.pin_manifest(spark, manifest_path, current)
        return "created", FP.manifest_drift(FP.read_manifest(spark, manifest_path), None)
    drift = FP.manifest_drift(current, pinned)
    changed = drift.where(F.col("status") != "preserved").limit(5).collect()
    C.require(not changed, f"inputs differ from the pinned manifest: {[r.asDict() for r in changed]}")
    return "preserved", drift


def run_preparation(spark: SparkSession, inputs: PrepareInputs, stop_after: str | None = None) -> dict:
    """Run the whole preparation job and return its report."""
    root = runs.inputs_root(spark, *inputs.identity())
    raw_plain = spark.read.parquet(inputs.trips_path)
    C.require_no_rows(C.trip_schema_check(spark, raw_plain), "raw trip schema breaks the contract")
    zones = read_zones(spark, inputs)
    C.require_passed(C.zone_lookup_check(zones, inputs.expected_zone_rows), "zone lookup check failed")

    run_id, run_dir = runs.new_run_dir(root, JOB)
    manifest_status, _ = verify_manifest(spark, root, inputs)

    numbered = with_source_row_number(raw_plain)
    with (
        staged(Q.copied_rows(numbered), "copied-rows") as copied,
        staged(Q.evaluate_trips(numbered, zones, inputs.period, inputs.record_prefix, copied), "evaluated-trips") as evaluated,
    ):
        silver_path = sinks.write_table(Q.silver_rows(evaluated), f"{run_dir}/silver", ["source_row_number"])
        if stop_after == "silver":
            raise StoppedRun(f"stopped after writing {silver_path}")
        quarantine_path = sinks.write_table(Q.quarantine_rows(evaluated), f"{run_dir}/quarantine", ["source_row_number"])
        report_rows = Q.quality_report(evaluated, C.zone_lookup_check(zones, inputs.expected_zone_rows), len(raw_plain.columns), 0)
        report_path = f"{run_dir}/quality_report"
        report_rows.coalesce(1).write.mode("errorifexists").json(report_path)
        input_rows = evaluated.count()

    conservation = row_conservation(spark, input_rows, silver_path, quarantine_path).collect()[0].asDict()
    C.require(bool(conservation["conserved"]), f"row conservation failed: {conservation}")
    silver_fingerprint = FP.dataset_fingerprint(spark, silver_path)

    after = FP.manifest_drift(FP.file_fingerprints(spark, inputs.datasets()), FP.read_manifest(spark, f"{root}/manifest"))
    moved = after.where(F.col("status") != "preserved").limit(5).collect()
    C.require(not moved, f"inputs changed during the run: {[r.asDict() for r in moved]}")

    report = {
        "run_id": run_id,
        "run_dir": run_dir,
        "manifest_status": manifest_status,
        "input_rows": conservation["input_rows"],
        "silver_rows": conservation["silver_rows"],
        "quarantine_rows": conservation["quarantine_rows"],
        "conserved": bool(conservation["conserved"]),
        "silver_path": silver_path,
        "quarantine_path": quarantine_path,
        "quality_report_path": report_path,
        "silver_fingerprint": silver_fingerprint,
        "period": [inputs.period.start.isoformat(), inputs.period.end.isoformat()],
    }
    runs.publish(spark, root, JOB, run_id, report)
    return report


def row_conservation(spark: SparkSession, input_rows: int | DataFrame, silver_path: str | list[str], quarantine_path: str) -> DataFrame:
    """Input rows against the rows read back from the written Silver and quarantine tables."""
    silver = spark.read.parquet(*([silver_path] if isinstance(silver_path, str) else silver_path)).select("record_id")
    quarantine = spark.read.parquet(quarantine_path).select("record_id")
    counts = silver.select(F.lit(1).alias("_s"), F.lit(0).alias("_q"), "record_id").unionByName(
        quarantine.select(F.lit(0).alias("_s"), F.lit(1).alias("_q"), "record_id")
    )
    inputs_col = F.lit(input_rows).cast("long") if isinstance(input_rows, int) else input_rows.select(F.count(F.lit(1))).scalar()
    summary = counts.agg(
        F.sum("_s").cast("long").alias("silver_rows"),
        F.sum("_q").cast("long").alias("quarantine_rows"),
        F.countDistinct("record_id").alias("distinct_record_ids"),
    )
    return summary.select(
        inputs_col.alias("input_rows"),
        F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("quarantine_rows", F.lit(0)).alias("quarantine_rows"),
        "distinct_record_ids",
    ).withColumn(
        "conserved",
        (F.col("input_rows") == F.col("silver_rows") + F.col("quarantine_rows"))
        & (F.col("distinct_record_ids") == F.col("input_rows")),
    )


def ensure_prepared(spark: SparkSession, inputs: PrepareInputs) -> dict:
    """The last published run over these inputs if they still match its manifest, else a new run."""
    root = runs.inputs_root(spark, *inputs.identity())
    report = runs.current_run(spark, root, JOB)
    if report is not None:
        pinned = FP.read_manifest(spark, f"{root}/manifest")
        if pinned is not None:
            drift = FP.manifest_drift(FP.file_fingerprints(spark, inputs.datasets()), pinned)
            if drift.where(F.col("status") != "preserved").limit(1).count() == 0:
                return report
    return run_preparation(spark, inputs)


