"""Peers that are kept between runs, against a whole run, and tables that are searched for single rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peerwatch.operators import dense as D
from peerwatch.operators.metrics import dense_zone_hour_grid
from peerwatch.plans import inputs, peer_store
from peerwatch.presets import DEFAULT_PERIOD, DENSE_DEFAULT


@pytest.fixture()
def grid(spark, data_root, scratch):
    trips = inputs.review_trips(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/grid"
    dense_zone_hour_grid(trips, DEFAULT_PERIOD, DENSE_DEFAULT.fare_per_mile_minimum_distance).where("hour_of_day in (8, 18)").write.parquet(path)
    return spark.read.parquet(path)


def test_added_dates_give_the_scores_of_a_whole_run(spark, grid, scratch):
    root, date = f"{scratch}/store", F.col("service_date")
    last = DEFAULT_PERIOD.end - dt.timedelta(days=2)
    # The first delivery has a wrong count for one day, which the second one puts right.
    first = grid.where(date < last).withColumn("trip_count", F.when(date == last - dt.timedelta(days=7), 99).otherwise(F.col("trip_count")).cast("long"))
    before = peer_store.add_cells(spark, root, first)
    assert peer_store.add_cells(spark, root, grid.limit(0)) == before
    after = peer_store.add_cells(spark, root, grid.where((date >= last) | (date == last - dt.timedelta(days=7))))
    changed = {str((last + dt.timedelta(days=k)).isoweekday()) for k in (0, 1)}
    assert {d for d in after if after[d] != before[d]} == changed and peer_store.current_folders(spark, root) == after

    found = peer_store.read_scores(spark, after).select(*D.SCORED_COLUMNS)
    whole = D.dense_cells(grid, with_payments=False, grid=grid).select(*D.SCORED_COLUMNS)
    assert found.count() == whole.count() > 0
    assert found.exceptAll(whole).isEmpty()


def test_a_single_date_has_no_peers(spark, grid, scratch):
    folders = peer_store.add_cells(spark, f"{scratch}/store", grid.where(F.col("service_date") == DEFAULT_PERIOD.start))
    assert len(folders) == 1 and peer_store.read_scores(spark, folders).isEmpty()


def rows_read(df) -> int:
    """Rows that the scan of a table let through; skipped row groups do not count."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
