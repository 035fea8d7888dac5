"""The preparation job over copies of the test tables: numbering across files, reruns and refusals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerwatch.operators.contracts import ContractError
from peerwatch.plans.prepare import PrepareInputs, run_preparation
from peerwatch.presets import RAW_COLUMNS
from peerwatch.session import work_root
from peerwatch.sources import storage
from peerwatch.sources.tables import read_trips


def test_row_numbers_continue_across_files_in_path_order(spark, data_root, scratch):
    raw = read_trips(spark, f"{data_root}/sf0.001")
    folder = f"{scratch}/trips"
    raw.repartitionByRange(3, "source_row_number").sortWithinPartitions("source_row_number").select(
        *RAW_COLUMNS
    ).write.parquet(folder)
    again = spark.read.parquet(folder)
    from peerwatch.sources.tables import with_source_row_number

    renumbered = with_source_row_number(again)
    assert len(again.inputFiles()) == 3
    a = raw.select("source_row_number", *RAW_COLUMNS)
    b = renumbered.select("source_row_number", *RAW_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _copy_inputs(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    trips, zones = f"{scratch}/trip_records", f"{scratch}/taxi_zones"
    spark.read.parquet(f"{base}/trip_records.parquet").write.parquet(trips)
    spark.read.parquet(f"{base}/taxi_zones.parquet").write.parquet(zones)
    return PrepareInputs(trips, zones)


def test_rerun_preserves_and_changed_input_is_refused(spark, data_root, scratch):
    inputs = _copy_inputs(spark, data_root, scratch)
    first = run_preparation(spark, inputs)
    second = run_preparation(spark, inputs)
    assert first["manifest_status"] == "created" and second["manifest_status"] == "preserved"
    assert first["conserved"] and (first["silver_rows"], first["quarantine_rows"]) == (
        second["silver_rows"],
        second["quarantine_rows"],
    )
    # Add one more file to the trip folder: the manifest no longer matches.
    spark.read.parquet(inputs.trips_path).limit(3).write.mode("append").parquet(inputs.trips_path)
    with pytest.raises(ContractError):
        run_preparation(spark, inputs)


def test_reordered_columns_and_duplicate_lookup_keys_stop_the_job(spark, data_root, scratch):
    inputs = _copy_inputs(spark, data_root, scratch)
    reordered = f"{scratch}/reordered"
    cols = RAW_COLUMNS[1:] + RAW_COLUMNS[:1]
    spark.read.parquet(inputs.trips_path).select(*cols).write.parquet(reordered)
    with pytest.raises(ContractError, match="schema"):
        run_preparation(spark, PrepareInputs(reordered, inputs.zones_path))
    doubled = f"{scratch}/zones_doubled"
    z = spark.read.parquet(inputs.zones_path)
    z.unionByName(z.where(F.col("LocationID") == 1)).write.parquet(doubled)
    with pytest.raises(ContractError, match="lookup"):
        run_preparation(spark, PrepareInputs(inputs.trips_path, doubled))


def test_preparation_keeps_no_intermediate_tables(spark, data_root, scratch):
    staged = f"{work_root(spark)}/peerwatch/staged"
    before = set(storage.list_names(spark, staged))
    run_preparation(spark, _copy_inputs(spark, data_root, scratch))
    assert set(storage.list_names(spark, staged)) == before
