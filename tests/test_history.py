"""A trip history that grows delivery by delivery, against one cleaned in a single run and against the first file alone."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from peerwatch.operators import dense
from peerwatch.operators.contracts import ContractError
from peerwatch.plans import catalog
from peerwatch.plans import history as H
from peerwatch.plans.prepare import StoppedRun
from peerwatch.presets import DEFAULT_PERIOD, DENSE_DEFAULT
from peerwatch.sources import fingerprints

#: Few trips an hour are enough to raise alerts on the small tables.
SMALL = DENSE_DEFAULT.with_changes(minimum_zone_hour_trips=3, minimum_fare_per_mile_trips=3, robust_z_threshold=3.0)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_appended_month_equals_a_whole_run(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    lookup, files = f"{base}/taxi_zones.parquet", []
    for d in catalog._month_files(base):
        path = f"{scratch}/{d.month}"
        spark.read.parquet(d.path).write.parquet(path)
        files.append(H.Delivery(path, d.month))
    one, grown = f"{scratch}/one", f"{scratch}/grown"
    whole = H.bring_up_to_date(spark, one, files, lookup, catalog.BOTH_MONTHS, SMALL)
    before = H.bring_up_to_date(spark, grown, files[:1], lookup, DEFAULT_PERIOD, SMALL)
    with pytest.raises(StoppedRun):
        H.bring_up_to_date(spark, grown, files[1:], lookup, catalog.BOTH_MONTHS, SMALL, stop_after="silver")
    assert H.current_state(spark, grown) == before
    after = H.bring_up_to_date(spark, grown, files[1:], lookup, catalog.BOTH_MONTHS, SMALL)
    for table in H.TABLE_KEYS:
        assert same(H.read_history(spark, whole, table).drop("observed_value"), H.read_history(spark, after, table).drop("observed_value")), table
    assert H.read_history(spark, after, "anomaly_alerts").count() > 0
    assert H.bring_up_to_date(spark, grown, files, lookup, catalog.BOTH_MONTHS, SMALL) == after

    silver = H.read_history(spark, after, "silver")
    first = silver.where(F.col("source_row_number") <= before["rows"])
    back = first.join(H.read_history(spark, before, "silver"), "record_id", "left_anti")
    assert back.count() == back.where("pickup_date >= '2025-04-01'").count() > 0
    for r in H.table_changes(spark, before, after).collect():
        assert r.rows_before + r.rows_added - r.rows_withdrawn == r.rows_after
        if r.artifact == "quarantine":
            assert r.rows_withdrawn == back.count()

    found = {r.month_start: r for r in H.months(spark, after).collect()}
    assert set(found) == {dt.date(2025, 3, 1), dt.date(2025, 4, 1)}
    assert found[dt.date(2025, 4, 1)].silver_rows == silver.where("pickup_date >= '2025-04-01'").count()
    assert found[dt.date(2025, 4, 1)].other_file_rows == back.count()
    assert sum(r.grid_cells for r in found.values()) == silver.select("PULocationID").distinct().count() * 52 * 24
    # 52 days from a Saturday on: Saturday to Monday come eight times, the other days seven.
    assert {r.fewest_peers for r in found.values()} == {6}

    spark.read.parquet(f"{base}/trip_records.parquet").limit(1).write.mode("append").parquet(files[0].path)
    with pytest.raises(ContractError, match="changed"):
        H.bring_up_to_date(spark, grown, files, lookup, catalog.BOTH_MONTHS, SMALL)


def test_large_files_are_hashed_in_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(fingerprints, "WHOLE_FILE_BYTES", 1000)
    contents = {"small": b"x" * 1000, "large": os.urandom(9_000_001)}
    for name, data in contents.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(data)
    found = {r.file_path.rsplit("/", 1)[1]: (r.byte_size, r.sha256) for r in fingerprints.file_fingerprints(spark, {"d": scratch}).collect()}
    assert found == {n: (len(d), hashlib.sha256(d).hexdigest()) for n, d in contents.items()}


def test_cells_are_scored_from_the_grid_of_the_history(spark, data_root, scratch, monkeypatch):
    def second_grid(*args, **kwargs):
        raise AssertionError("the trips are summed up again")

    monkeypatch.setattr(dense, "dense_zone_hour_grid", second_grid)
    base = f"{data_root}/sf0.001"
    files = [H.Delivery(f"{base}/trip_records.parquet", dt.date(2025, 3, 1))]
    state = H.bring_up_to_date(spark, f"{scratch}/history", files, f"{base}/taxi_zones.parquet", DEFAULT_PERIOD)
    cells, grid = H.read_history(spark, state, "cells"), H.read_history(spark, state, "zone_hour_metrics")
    assert 0 < cells.count() <= grid.count()
