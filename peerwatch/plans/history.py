"""A history of trips that grows with each monthly delivery, with its clean and rejected rows, grid and alerts.

Bringing in a delivery cleans only its own rows. Clean rows of earlier deliveries stay as they were written; earlier rows that were rejected for
their date are judged again, as the longer period may now hold them. The state of a history is one small file that names its tables and
the fingerprint of every delivery. It is written last, so a stopped run leaves all tables as they were.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators import alerts as A
from peerwatch.operators import contracts as C
from peerwatch.operators import dense as D
from peerwatch.operators import metrics as M
from peerwatch.operators import quality as Q
from peerwatch.plans.inputs import REVIEW_COLUMNS
from peerwatch.plans.prepare import StoppedRun, row_conservation
from peerwatch.presets import DEFAULT_RECORD_PREFIX, DENSE_DEFAULT, RAW_COLUMNS, ZONE_LOOKUP_SIZE, DenseProfile, Period
from peerwatch.sources import fingerprints as FP
from peerwatch.sources import sinks, storage
from peerwatch.sources.staging import staged, written
from peerwatch.sources.tables import with_source_row_number

#: The tables of a history and what identifies a row of each.
TABLE_KEYS = {
    "silver": ["record_id"],
    "quarantine": ["record_id"],
    "zone_hour_metrics": ["service_date", "hour_of_day", "PULocationID"],
    "anomaly_alerts": ["alert_id"],
}


@dataclass(frozen=True)
class Delivery:
    """The trips filed for one month, as a file or a folder of files."""

    path: str
    month: dt.date


def current_state(spark: SparkSession, root: str) -> dict | None:
    """What the history consists of now; None before the first delivery."""
    text = storage.read_pointer(spark, root, "STATE")
    return json.loads(text) if text else None


def read_history(spark: SparkSession, state: dict, table: str) -> DataFrame:
    return spark.read.parquet(*state["tables"][table])


def _new_deliveries(spark: SparkSession, state: dict | None, deliveries: list[Delivery], zones_path: str) -> tuple[list[dict], str]:
    """Deliveries whose content is not in the history yet. Raises if anything that it was made from has changed."""
    zones_print = FP.dataset_fingerprint(spark, zones_path)
    known = state["deliveries"] if state else []
    for d in known:
        C.require(FP.dataset_fingerprint(spark, d["path"]) == d["fingerprint"], f"an earlier delivery has changed: {d['path']}")
    C.require(state is None or state["zones_fingerprint"] == zones_print, "the zone lookup has changed")
    seen, new = {d["fingerprint"] for d in known}, []
    for d in deliveries:
        content = FP.dataset_fingerprint(spark, d.path)
        if content not in seen:
            new.append({"path": d.path, "month": d.month.isoformat(), "fingerprint": content})
            seen.add(content)
    return new, zones_print


def bring_up_to_date(
    spark: SparkSession,
    root: str,
    deliveries: list[Delivery],
    zones_path: str,
    period: Period,
    profile: DenseProfile = DENSE_DEFAULT,
    record_prefix: str = DEFAULT_RECORD_PREFIX,
    expected_zone_rows: int = ZONE_LOOKUP_SIZE,
    stop_after: str | None = None,
) -> dict:
    """Add deliveries, in the given order, to the history under ``root`` and return its new state.

    Row numbers run on from delivery to delivery, and a copy of a row of an earlier one is an exact duplicate. The period may only
    grow. A delivery whose content is already there changes nothing.
    """
    state = current_state(spark, root)
    new, zones_print = _new_deliveries(spark, state, deliveries, zones_path)
    span = [period.start.isoformat(), period.end.isoformat()]
    if state and not new and state["period"] == span:
        return state
    C.require(state is None or (span[0] <= state["period"][0] and span[1] >= state["period"][1]), "the period of a history can only grow")
    zones = spark.read.parquet(zones_path)
    C.require_passed(C.zone_lookup_check(zones, expected_zone_rows), "zone lookup check failed")

    run = f"{root}/runs/{uuid.uuid4().hex}"
    rows = state["rows"] if state else 0
    parts = []
    for d in new:
        plain = spark.read.parquet(d["path"])
        C.require_no_rows(C.trip_schema_check(spark, plain), f"the schema of {d['path']} breaks the contract")
        parts.append(with_source_row_number(plain).withColumn("source_row_number", F.col("source_row_number") + rows))
        d["first_row"], rows = rows + 1, rows + plain.count()
        d["last_row"] = rows

    judged, keys, kept = [], list(state["keys"] if state else []), None
    if parts:
        numbered = parts[0]
        for part in parts[1:]:
            numbered = numbered.unionByName(part)
        earlier = spark.read.parquet(*keys) if keys else None
        copied = written(Q.copied_rows(numbered, earlier), "copied-rows")
        judged.append(Q.evaluate_trips(numbered, zones, period, record_prefix, copied))
        keys.append(sinks.write_table(numbered.select(*[k.alias(n) for n, k in Q.copy_keys().items()]), f"{run}/keys"))
    if state:
        rejected = read_history(spark, state, "quarantine")
        kept = rejected.where("not pickup_outside_month")
        again = rejected.where("pickup_outside_month").select("source_row_number", *RAW_COLUMNS, "exact_duplicate")
        judged.append(Q.evaluate_flagged(again, zones, period, record_prefix))
    evaluated = judged[0]
    for other in judged[1:]:
        evaluated = evaluated.unionByName(other)
    evaluated = written(evaluated, "evaluated-trips")

    tables = {"silver": [*(state["tables"]["silver"] if state else []), sinks.write_table(Q.silver_rows(evaluated), f"{run}/silver", ["source_row_number"])]}
    if stop_after == "silver":
        raise StoppedRun("stopped after writing Silver")
    quarantine = Q.quarantine_rows(evaluated)
    tables["quarantine"] = [sinks.write_table(quarantine if kept is None else kept.unionByName(quarantine), f"{run}/quarantine", ["source_row_number"])]
    counts = row_conservation(spark, rows, tables["silver"], tables["quarantine"][0]).first()
    C.require(counts["conserved"], f"row conservation failed: {counts.asDict()}")

    trips = spark.read.parquet(*tables["silver"]).select(*REVIEW_COLUMNS)
    # The cells are scored from the grid, so that the trips are summed up once.
    with staged(M.dense_zone_hour_grid(trips, period, profile.fare_per_mile_minimum_distance, with_payment_counts=True), "wide-grid") as grid:
        tables["zone_hour_metrics"] = [sinks.write_table(grid.select(*D.GRID_COLUMNS), f"{run}/zone_hour_metrics")]
        tables["cells"] = [sinks.write_table(D.dense_cells(trips, period, profile, grid=grid), f"{run}/cells")]
    tables["anomaly_alerts"] = [sinks.write_table(A.dense_alerts(spark.read.parquet(*tables["cells"]), profile), f"{run}/anomaly_alerts")]
    tables["review_queue"] = [sinks.write_table(A.dense_review_queue(spark.read.parquet(*tables["anomaly_alerts"])), f"{run}/review_queue")]

    found = {
        "deliveries": [*(state["deliveries"] if state else []), *new],
        "zones_fingerprint": zones_print,
        "period": span,
        "rows": rows,
        "keys": keys,
        "tables": tables,
    }
    storage.write_pointer(spark, root, json.dumps(found), "STATE")
    return found


def table_changes(spark: SparkSession, before: dict, after: dict) -> DataFrame:
    """For each table of a history, its rows in two states and the keys that only one of them has."""
    parts = []
    for name, keys in TABLE_KEYS.items():
        old, new = (read_history(spark, s, name).select(*keys) for s in (before, after))
        both = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
        each = both.groupBy(*keys).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
        counts = {
            "rows_before": F.sum("_old"),
            "rows_after": F.sum("_new"),
            "rows_added": F.count_if(F.col("_old") == 0),
            "rows_withdrawn": F.count_if(F.col("_new") == 0),
        }
        parts.append(each.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in counts.items()]).select(F.lit(name).alias("artifact"), *counts))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def _month(date: str) -> Column:
    return F.trunc(date, "month").cast("date").alias("month_start")


def _or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).cast("long").alias(name)


def months(spark: SparkSession, state: dict) -> DataFrame:
    """One row for each month of the period: its clean trips, those filed under another month, its cells, fewest peers and alerts."""
    filed = F.lit(None).cast("date")
    for d in state["deliveries"]:
        filed = F.when(F.col("source_row_number").between(d["first_row"], d["last_row"]), F.lit(d["month"]).cast("date")).otherwise(filed)
    trips = read_history(spark, state, "silver").groupBy(_month("pickup_date")).agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if(F.trunc("pickup_date", "month") != filed).alias("other_file_rows")
    )
    grid = read_history(spark, state, "zone_hour_metrics").groupBy(_month("service_date")).agg(F.count(F.lit(1)).alias("grid_cells"))
    # The cell table leaves out cells without a peer.
    peers = read_history(spark, state, "cells").groupBy(_month("service_date")).agg(F.count(F.lit(1)).alias("_cells"), F.min("baseline_periods").alias("_fewest"))
    alerts = read_history(spark, state, "anomaly_alerts").groupBy(_month("service_date")).agg(F.count(F.lit(1)).alias("alerts"))
    start, last = dt.date.fromisoformat(state["period"][0]), dt.date.fromisoformat(state["period"][1]) - dt.timedelta(days=1)
    firsts = F.sequence(F.lit(start.replace(day=1)), F.lit(last), F.expr("interval 1 month"))
    found = spark.range(1).select(F.explode(firsts).alias("month_start"))
    for part in (trips, grid, peers, alerts):
        found = found.join(part, "month_start", "left")
    fewest = F.when(F.coalesce("_cells", F.lit(0)) < F.col("grid_cells"), 0).otherwise(F.col("_fewest")).cast("int")
    return found.select("month_start", *map(_or_zero, ["silver_rows", "other_file_rows", "grid_cells"]), fewest.alias("fewest_peers"), _or_zero("alerts"))
