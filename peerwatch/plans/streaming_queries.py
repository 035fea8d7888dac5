"""Streaming queries over the trip table of a folder: validation, running counts and live alerts.

Each call streams the trip files into a fresh stream folder under the session's work folder and
returns the committed outputs once the available input is consumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from peerwatch.plans import inputs
from peerwatch.session import work_root
from peerwatch.streaming import alerts as SA
from peerwatch.streaming import validation as SV


def trip_source(base_dir: str) -> str:
    """A glob naming the trip table's files, which the file stream source accepts for files and folders."""
    return f"{base_dir.rstrip('/')}/trip_records.parque[t]"


def new_layout(spark: SparkSession, name: str) -> SV.StreamLayout:
    return SV.StreamLayout(f"{work_root(spark)}/peerwatch/streams/{name}-{uuid.uuid4().hex[:12]}")


def run_stream(spark: SparkSession, base_dir: str, with_alerts: bool = False) -> SV.StreamLayout:
    layout = new_layout(spark, "validation")
    on_commit = (lambda b: SA.refresh_dense_alerts(spark, layout, b)) if with_alerts else None
    SV.run_validation_stream(spark, trip_source(base_dir), inputs.zones(spark, base_dir), layout, on_commit=on_commit)
    return layout


def streaming_trip_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.streamed_silver(spark, run_stream(spark, base_dir))


def streaming_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.streamed_rule_counts(spark, run_stream(spark, base_dir))


def streaming_zone_hour_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.streamed_zone_hour_counts(spark, run_stream(spark, base_dir))


def streaming_dense_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return SA.current_alerts(spark, run_stream(spark, base_dir, with_alerts=True))
