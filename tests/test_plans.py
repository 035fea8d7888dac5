"""Plan checks: no Python evaluation anywhere, column pruning reaches the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerwatch.operators.metrics import dense_zone_hour_grid
from peerwatch.plans import catalog, inputs
from peerwatch.presets import TRIP_CONTRACT
from peerwatch.sources.tables import with_source_row_number


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sparse_review_queue", "rule_counts", "latest_review_state"])
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(getattr(catalog, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_review_queries_read_only_needed_columns(spark, data_root):
    text = plan_text(catalog.reviewer_activity(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema" in text
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "review_notes" not in schema and "disposition" not in schema


def test_numbering_rows_does_not_gather_a_file_in_one_task(spark, scratch):
    spark.range(1000).repartition(2).write.parquet(f"{scratch}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    try:
        numbered = with_source_row_number(spark.read.parquet(f"{scratch}/rows"))
        assert "SortMergeJoin" not in plan_text(numbered)
        assert sorted(r.source_row_number for r in numbered.collect()) == list(range(1, 1001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_detectors_add_up_trips_without_their_ids(spark, scratch):
    moment = F.lit("2025-03-03 10:00:00")
    trip = [(moment if "datetime" in f.name else F.lit(1)).cast(f.dataType).alias(f.name) for f in TRIP_CONTRACT]
    spark.range(1).select(*trip).write.parquet(f"{scratch}/trip_records.parquet")
    zone = "LocationID long, Borough string, Zone string, service_zone string"
    spark.createDataFrame([(1, "Queens", "Astoria", "Boro Zone")], zone).write.parquet(f"{scratch}/taxi_zones.parquet")
    trips = inputs.review_trips(spark, scratch)
    assert not {"record_id", "source_row_number"} & set(trips.columns)
    assert dense_zone_hour_grid(trips).agg(F.sum("trip_count")).first()[0] == 1
