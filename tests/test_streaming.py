"""The validation stream in several batches, stopped inside a batch and restarted."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from peerwatch.operators import quality as Q
from peerwatch.plans import inputs
from peerwatch.presets import RAW_COLUMNS, TRIP_CONTRACT
from peerwatch.streaming import alerts as SA
from peerwatch.streaming import validation as SV


def test_restarted_stream_matches_the_batch_job(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    raw = inputs.raw_trips(spark, base)
    landing = f"{scratch}/landing"
    # Three files written one after another, so arrival order follows row order.
    bounds = raw.agg(F.max("source_row_number")).collect()[0][0]
    for part in range(3):
        low, high = part * bounds // 3, (part + 1) * bounds // 3
        chunk = raw.where((F.col("source_row_number") > low) & (F.col("source_row_number") <= high))
        chunk.orderBy("source_row_number").coalesce(1).select(*RAW_COLUMNS).write.mode("append").parquet(landing)
    zones = inputs.zones(spark, base)
    layout = SV.StreamLayout(f"{scratch}/stream")

    def refresh(batch_id: int) -> None:
        SA.refresh_dense_alerts(spark, layout, batch_id)

    assert not SV.run_validation_stream(spark, landing, zones, layout, 1, stop_at=(1, "silver"), on_commit=refresh)
    assert SV.run_validation_stream(spark, landing, zones, layout, 1, on_commit=refresh)
    assert SV.committed_batches(spark, layout)[:3] == [0, 1, 2]

    evaluated = inputs.evaluated(spark, base)
    silver, quarantine = Q.silver_rows(evaluated), Q.quarantine_rows(evaluated)
    s, q = SV.streamed_silver(spark, layout), SV.streamed_quarantine(spark, layout)
    assert s.exceptAll(silver).count() == 0 and silver.exceptAll(s).count() == 0
    assert q.exceptAll(quarantine).count() == 0 and quarantine.exceptAll(q).count() == 0

    counts = {r.rule: r.rows for r in SV.streamed_rule_counts(spark, layout).collect()}
    assert counts == {r.rule: r.rows for r in Q.rule_counts(evaluated).collect()}

    from peerwatch.operators.metrics import sparse_zone_hour_metrics

    expected = sparse_zone_hour_metrics(silver).select("pickup_date", "pickup_hour", "pickup_location_id", "trip_count")
    got = SV.streamed_zone_hour_counts(spark, layout)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    from peerwatch.operators import alerts as A
    from peerwatch.operators import dense as D
    from peerwatch.presets import DENSE_DEFAULT

    live = SA.current_alerts(spark, layout).select("alert_id")
    batch = A.dense_alerts(D.dense_cells(silver, profile=DENSE_DEFAULT), DENSE_DEFAULT).select("alert_id")
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def test_files_in_reverse_order_get_the_row_numbers_of_the_batch_job(spark, data_root, scratch):
    """Files are written last one first; a second delivery repeats one of them whole."""
    raw = inputs.raw_trips(spark, f"{data_root}/odd")
    last = raw.agg(F.max("source_row_number")).first()[0]
    landing = f"{scratch}/landing"
    for part in (2, 1, 0):
        rows = raw.where(F.col("source_row_number").between(part * last // 3 + 1, (part + 1) * last // 3))
        rows.repartitionByRange(2, "source_row_number").sortWithinPartitions("source_row_number").select(*RAW_COLUMNS).write.parquet(f"{landing}/part={part}")
    zones, layout = inputs.zones(spark, f"{data_root}/odd"), SV.StreamLayout(f"{scratch}/stream")
    assert SV.run_validation_stream(spark, f"{landing}/*", zones, layout)
    expected = Q.silver_rows(inputs.evaluated(spark, f"{data_root}/odd"))
    streamed = SV.streamed_silver(spark, layout)
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0

    accepted = expected.count()
    spark.read.parquet(f"{landing}/part=1").write.parquet(f"{landing}/part=3")
    assert SV.run_validation_stream(spark, f"{landing}/*", zones, layout)
    assert SV.streamed_silver(spark, layout).count() == accepted
    copies = SV.streamed_quarantine(spark, layout).where(F.col("source_row_number") > last)
    assert copies.count() == copies.where("exact_duplicate").count() == spark.read.parquet(f"{landing}/part=1").count()


def test_streamed_tables_are_written_as_compactly_as_those_of_jobs(spark, scratch):
    """Two equal trips, made up for the test: one is accepted, its copy is rejected, and both tables are compressed with ZSTD."""
    start = dt.datetime(2025, 3, 3, 8)
    trip = (1, start, start + dt.timedelta(minutes=9), 1, 2.5, 1, "N", 1, 1, 1, 12.0, 0.0, 0.5, 2.0, 0.0, 1.0, 15.5, 0.0, 0.0, 0.0)
    spark.createDataFrame([trip, trip], TRIP_CONTRACT).coalesce(1).write.parquet(f"{scratch}/landing")
    zones = spark.createDataFrame([(1, "Queens", "Astoria", "Boro Zone")], "LocationID long, Borough string, Zone string, service_zone string")
    layout = SV.StreamLayout(f"{scratch}/stream")
    assert SV.run_validation_stream(spark, f"{scratch}/landing", zones, layout)
    assert SV.streamed_silver(spark, layout).count() == SV.streamed_quarantine(spark, layout).where("exact_duplicate").count() == 1
    for name in ("silver", "quarantine"):
        files = list(Path(layout.output(name)).rglob("*.parquet"))
        assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_rows} == {"ZSTD"}
