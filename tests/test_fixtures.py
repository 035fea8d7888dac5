"""Hand-built fixtures: the eleven-row rule case, the demand spike, and the scoring cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from peerwatch.operators import alerts as A
from peerwatch.operators import dense as D
from peerwatch.operators import evaluation as E
from peerwatch.operators import quality as Q
from peerwatch.presets import DENSE_DEFAULT, RAW_COLUMNS, TRIP_CONTRACT, Period

JAN = Period.month(2026, 1)
BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2026, 1, 10, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2026, 1, 10, 10, 20, 0),
    "passenger_count": 1,
    "trip_distance": 3.2,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 15.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 20.0,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
}


def trips_frame(spark, changes: list[dict]):
    rows = []
    for i, change in enumerate(changes):
        row = dict(BASE, **change)
        rows.append(tuple([i + 1] + [row[c] for c in RAW_COLUMNS]))
    schema = "source_row_number bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_CONTRACT.fields)
    return spark.createDataFrame(rows, schema)


def zones_frame(spark):
    return spark.createDataFrame(
        [(i, "Borough A", f"Zone {i}", "Yellow Zone") for i in range(1, 266)],
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )


ELEVEN = [
    {},
    {"passenger_count": None, "fare_amount": -15.0, "total_amount": -20.0},
    {"tpep_pickup_datetime": dt.datetime(2025, 12, 31, 23, 59, 0)},
    {"tpep_dropoff_datetime": dt.datetime(2026, 1, 10, 9, 59, 0)},
    {"PULocationID": 999},
    {"DOLocationID": 999},
    {"trip_distance": -1.0},
    {"passenger_count": 10},
    {"VendorID": None},
    {"fare_amount": float("nan")},
    {},
]


def test_eleven_rows_split_two_and_nine(spark):
    ev = Q.evaluate_trips(trips_frame(spark, ELEVEN), zones_frame(spark), JAN, "seed:")
    silver = {r.source_row_number: r for r in Q.silver_rows(ev).collect()}
    quarantine = {r.source_row_number: r for r in Q.quarantine_rows(ev).collect()}
    assert sorted(silver) == [1, 2]
    assert sorted(quarantine) == list(range(3, 12))
    assert silver[1].quality_warning_codes == ""
    assert silver[2].quality_warning_codes == "passenger_count_missing|negative_fare_amount|negative_total_amount"
    expected = {
        3: "pickup_outside_month",
        4: "dropoff_before_pickup",
        5: "unknown_pickup_zone",
        6: "unknown_dropoff_zone",
        7: "invalid_trip_distance",
        8: "invalid_passenger_count",
        9: "required_field_missing",
        10: "nonfinite_monetary_value",
        11: "exact_duplicate",
    }
    assert {k: r.quarantine_reasons for k, r in quarantine.items()} == expected
    assert quarantine[3].quality_warning_codes == "duration_over_24h"
    counts = {r.rule: r.rows for r in Q.rule_counts(ev).collect()}
    for rule in expected.values():
        assert counts[rule] == 1
    assert counts["passenger_count_missing"] == 1 and counts["duration_over_24h"] == 1
    assert counts["zero_duration"] == 0 and counts["zero_trip_distance"] == 0 and counts["trip_distance_over_200"] == 0
    assert silver[1].record_id == "seed:0000001"


def test_edge_cases_of_the_rules(spark):
    cases = [
        {"tpep_pickup_datetime": dt.datetime(2026, 1, 1), "tpep_dropoff_datetime": dt.datetime(2026, 1, 1, 0, 5)},
        {"tpep_pickup_datetime": dt.datetime(2026, 2, 1), "tpep_dropoff_datetime": dt.datetime(2026, 2, 1, 0, 5)},
        {"passenger_count": 0, "trip_distance": 200.0},
        {"passenger_count": 9, "tpep_dropoff_datetime": dt.datetime(2026, 1, 11, 10, 0, 0)},
        {"trip_distance": float("inf")},
        {"Airport_fee": None, "congestion_surcharge": None},
        {"trip_distance": float("nan"), "tolls_amount": 1.0},
        {"trip_distance": float("nan"), "tolls_amount": 1.0},
        {"VendorID": None, "tip_amount": 7.0, "PULocationID": 5, "tpep_pickup_datetime": dt.datetime(2026, 1, 10, 10, 0, 0, 500000)},
        {"VendorID": None, "tip_amount": 7.0, "PULocationID": 5, "tpep_pickup_datetime": dt.datetime(2026, 1, 10, 10, 0, 0, 500000)},
        {"trip_distance": -0.0, "tip_amount": 9.0},
        {"trip_distance": 0.0, "tip_amount": 9.0},
    ]
    ev = {r.source_row_number: r for r in Q.evaluate_trips(trips_frame(spark, cases), zones_frame(spark), JAN).collect()}
    assert not ev[1].should_quarantine
    assert ev[2].pickup_outside_month
    assert not ev[3].should_quarantine and ev[3].quality_warning_codes == ""
    assert not ev[4].should_quarantine and not ev[4].duration_over_24h
    assert ev[5].invalid_trip_distance
    assert not ev[6].should_quarantine
    assert ev[7].invalid_trip_distance and not ev[7].exact_duplicate
    assert ev[8].exact_duplicate and ev[8].quarantine_reasons == "invalid_trip_distance|exact_duplicate"
    assert ev[9].quarantine_reasons == "required_field_missing"
    assert ev[10].quarantine_reasons == "required_field_missing|exact_duplicate"
    assert ev[9].trip_duration_seconds == 1200
    assert not ev[11].exact_duplicate and ev[12].exact_duplicate
    assert ev[11].zero_trip_distance and ev[12].zero_trip_distance


def test_duplicate_groups_match_flags(spark):
    rows = [{}, {}, {"tip_amount": 1.0}, {}, {"tip_amount": 1.0}, {"tip_amount": 2.0}]
    numbered = trips_frame(spark, rows)
    groups = {r.first_row_number: (r.copies, r.later_row_numbers) for r in Q.exact_duplicate_groups(numbered).collect()}
    assert groups == {1: (3, [2, 4]), 3: (2, [5])}
    flagged = {r.source_row_number: r.exact_duplicate for r in Q.flag_exact_duplicates(numbered).collect()}
    assert flagged == {1: False, 2: True, 3: False, 4: True, 5: True, 6: False}


def spike_silver(spark, zone1_spike=220):
    counts = {1: [100, 102, 98, 101, zone1_spike], 2: [100, 104, 97, 103, 99]}
    dates = [dt.date(2026, 1, d) for d in (1, 8, 15, 22, 29)]
    rows = []
    n = 0
    for zone, per_date in counts.items():
        for date, count in zip(dates, per_date):
            for i in range(count):
                n += 1
                rows.append(
                    (
                        f"r{n}",
                        zone,
                        date,
                        dt.datetime.combine(date, dt.time(10, 0, 0)) + dt.timedelta(seconds=i),
                        12.0,
                        10.0,
                        2.0,
                        600,
                        1,
                        "Borough A",
                        f"Zone {zone}",
                        "Yellow Zone",
                    )
                )
    schema = (
        "record_id string, PULocationID int, pickup_date date, tpep_pickup_datetime timestamp_ntz, total_amount double, "
        "fare_amount double, trip_distance double, trip_duration_seconds bigint, payment_type bigint, "
        "pickup_borough string, pickup_zone string, pickup_service_zone string"
    )
    return spark.createDataFrame(rows, schema)


def test_demand_spike_gives_one_dense_alert(spark):
    silver = spike_silver(spark)
    assert silver.count() == 1124
    cells = D.dense_cells(silver, JAN, DENSE_DEFAULT)
    assert cells.count() == 1488
    alerts = A.dense_alerts(cells, DENSE_DEFAULT).collect()
    assert len(alerts) == 1
    a = alerts[0]
    assert (a.metric_name, a.service_date, a.hour_of_day, a.PULocationID) == ("trip_volume", dt.date(2026, 1, 29), 10, 1)
    assert a.alert_id == "a_463c98b0e8314edb"
    assert a.baseline_value == 100.5 and a.baseline_mad == 1.0 and a.baseline_periods == 4
    assert math.isclose(a.robust_z, 80.601646, rel_tol=1e-6)
    assert math.isclose(a.relative_deviation, 1.189055, rel_tol=1e-6)
    assert a.direction == "high" and a.review_priority == "high"


def test_volume_drop_to_zero_alerts_low_and_to_one_does_not(spark):
    silver = spike_silver(spark, zone1_spike=1)
    assert A.dense_alerts(D.dense_cells(silver, JAN, DENSE_DEFAULT), DENSE_DEFAULT).count() == 0
    rows = spike_silver(spark).where(~((F.col("PULocationID") == 1) & (F.col("pickup_date") == dt.date(2026, 1, 29))))
    alerts = A.dense_alerts(D.dense_cells(rows, JAN, DENSE_DEFAULT), DENSE_DEFAULT).collect()
    assert [(a.metric_name, a.direction, a.observed_value) for a in alerts] == [("trip_volume", "low", 0.0)]


def test_payment_mix_laws(spark):
    silver = spike_silver(spark).withColumn(
        "payment_type", F.when((F.col("PULocationID") == 2) & (F.col("pickup_date") == dt.date(2026, 1, 29)), 2).otherwise(1)
    )
    cells = D.dense_cells(silver, JAN, DENSE_DEFAULT)
    shifts = D.payment_shifts(cells)
    bad = shifts.where((F.col("jensen_shannon_divergence") < -1e-12) | (F.col("jensen_shannon_divergence") > math.log(2) + 1e-12))
    assert bad.count() == 0
    row = shifts.where((F.col("PULocationID") == 2) & (F.col("service_date") == dt.date(2026, 1, 29)) & (F.col("hour_of_day") == 10)).collect()[0]
    assert math.isclose(row.jensen_shannon_divergence, math.log(2)) and math.isclose(row.total_variation_distance, 1.0)
    assert row.current_distribution == "1:0.000000,2:1.000000"
    assert row.baseline_distribution == "1:1.000000,2:0.000000"
    empty = shifts.where((F.col("trip_count") == 0) & (F.col("baseline_trip_count") > 0)).limit(1).collect()
    alerts = A.dense_alerts(cells, DENSE_DEFAULT).where("metric_name = 'payment_method_distribution'").collect()
    assert [(a.PULocationID, a.review_priority, a.direction) for a in alerts] == [(2, "high", "changed")]
    shares = D.payment_shares(cells).groupBy("service_date", "hour_of_day", "PULocationID").agg(
        F.sum("payment_share").alias("s"), F.sum("baseline_payment_share").alias("b")
    )
    assert shares.where(~(F.abs(F.col("s") - 1) < 1e-9) & ~(F.col("s") == 0)).count() == 0
    assert shares.where(~(F.abs(F.col("b") - 1) < 1e-9) & ~(F.col("b") == 0)).count() == 0
    assert empty == [] or math.isclose(empty[0].total_variation_distance, 0.5)


def cases_frame(spark):
    numeric = [
        (1, "demand spike", "numeric", 180.0, 100.0, 2.0, 0.25, None, None, True),
        (2, "fare spike", "numeric", 18.0, 12.0, 0.5, 0.20, None, None, True),
        (3, "duration spike", "numeric", 1500.0, 900.0, 50.0, 0.25, None, None, True),
        (4, "fare per mile spike", "numeric", 6.0, 4.0, 0.2, 0.25, None, None, True),
        (5, "normal variation", "numeric", 104.0, 100.0, 2.0, 0.25, None, None, False),
        (6, "zero mad", "numeric", 150.0, 100.0, 0.0, 0.25, None, None, False),
        (7, "high z small shift", "numeric", 108.0, 100.0, 1.0, 0.25, None, None, False),
        (8, "shift", "distribution", None, None, None, None, [0.45, 0.55], [0.75, 0.25], True),
        (9, "steady", "distribution", None, None, None, None, [0.72, 0.28], [0.75, 0.25], False),
    ]
    schema = (
        "case_id bigint, case_name string, case_kind string, observed double, median double, mad double, "
        "relative_threshold double, observed_shares array<double>, baseline_shares array<double>, expected_alert boolean"
    )
    return spark.createDataFrame(numeric, schema)


def test_scoring_cases(spark):
    cases = cases_frame(spark)
    scored = {r.case_id: r for r in E.score_cases(cases).collect()}
    assert [scored[i].is_alert for i in range(1, 8)] == [True, True, True, True, False, False, False]
    assert scored[6].robust_z is None
    dist = {r.case_id: r for r in E.share_case_distance(cases).collect()}
    assert math.isclose(dist[8].total_variation, 0.30) and dist[8].is_alert
    assert math.isclose(dist[9].total_variation, 0.03) and not dist[9].is_alert
    summary = E.case_sensitivity_specificity(cases).collect()[0]
    assert (summary.true_positives, summary.true_negatives) == (5, 4)
    assert summary.sensitivity == 1.0 and summary.specificity == 1.0


def test_unequal_share_arrays_stop_the_job(spark):
    bad = spark.createDataFrame(
        [(1, "bad", "distribution", [1.0], [0.5, 0.5])],
        "case_id bigint, case_name string, case_kind string, observed_shares array<double>, baseline_shares array<double>",
    )
    with pytest.raises(Exception, match="case_id 1"):
        E.share_case_distance(bad).collect()


def test_case_threshold_fit_matches_brute_force(spark):
    cases = cases_frame(spark)
    fit = E.case_threshold_fit(cases).collect()[0]
    scored = E.numeric_case_scores(cases.where("expected_alert IS NOT NULL")).collect()
    candidates = {abs(r.robust_z) for r in scored if r.robust_z is not None} | {float("inf")}

    def correct(t):
        total = 0
        for r in scored:
            ok = r.robust_z is not None and r.relative_change is not None
            pred = ok and abs(r.robust_z) >= t and abs(r.relative_change) >= r.relative_threshold
            total += pred == r.expected_alert
        return total

    best = max(candidates, key=lambda t: (correct(t), t))
    assert fit.z_threshold == best and fit.correct == correct(best) and fit.cases == len(scored)


def test_review_merge_is_idempotent_and_order_free(spark, scratch):
    from peerwatch.operators import review as R
    from peerwatch.plans.review_job import apply_review_updates

    queue = spark.createDataFrame([("a_1", "high"), ("a_2", "medium")], "alert_id string, review_priority string")
    queue.write.parquet(f"{scratch}/queue")
    # Made-up reviewer actions for the test, including a redelivered copy and an unknown alert.
    updates = spark.createDataFrame(
        [
            (1, "a_1", " In Review ", "rv1", None, None, dt.datetime(2025, 4, 1, 10)),
            (2, "a_1", "Confirmed", "rv2", "data_issue", "note", dt.datetime(2025, 4, 2, 10)),
            (2, "a_1", "Confirmed", "rv2", "data_issue", "note", dt.datetime(2025, 4, 2, 10)),
            (3, "a_1", None, "rv3", None, None, dt.datetime(2025, 4, 3, 10)),
            (4, "a_9", "dismissed", "rv1", None, None, dt.datetime(2025, 4, 1, 10)),
        ],
        "update_id bigint, alert_id string, review_status string, reviewer string, disposition string, "
        "review_notes string, updated_at timestamp_ntz",
    ).withColumns({"metric_name": F.lit("trip_volume"), "service_date": F.lit(dt.date(2025, 3, 1)),
                   "hour_of_day": F.lit(1), "zone_id": F.lit(1)})
    first = apply_review_updates(spark, f"{scratch}/queue", updates, f"{scratch}/state")
    again = apply_review_updates(spark, f"{scratch}/queue", updates.orderBy(F.desc("update_id")), f"{scratch}/state")
    a = spark.read.parquet(first["review_state"])
    b = spark.read.parquet(again["review_state"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = {r.alert_id: r for r in a.collect()}
    assert rows["a_1"].review_status == "confirmed" and rows["a_1"].last_update_id == 2
    assert rows["a_2"].review_status == "pending" and rows["a_2"].reviewer is None
    assert [r.update_id for r in spark.read.parquet(first["unknown_alert_updates"]).collect()] == [4]
    backlog = {(r.review_priority, r.review_status): r.alerts for r in R.review_backlog(queue, a).collect()}
    assert backlog == {("high", "confirmed"): 1, ("medium", "pending"): 1}


def test_own_value_never_moves_own_baseline_and_partitioning_changes_nothing(spark):
    cols = ["service_date", "hour_of_day", "PULocationID", "baseline_trip_count", "baseline_trip_count_mad"]
    key = (F.col("PULocationID") == 1) & (F.col("service_date") == dt.date(2026, 1, 29)) & (F.col("hour_of_day") == 10)
    spiky = D.scored_cells(D.dense_cells(spike_silver(spark, 220), JAN, DENSE_DEFAULT, with_payments=False))
    calm = D.scored_cells(D.dense_cells(spike_silver(spark, 5), JAN, DENSE_DEFAULT, with_payments=False))
    assert spiky.where(key).select(cols).collect() == calm.where(key).select(cols).collect()
    shuffled = spike_silver(spark).repartition(7, "record_id")
    again = D.scored_cells(D.dense_cells(shuffled, JAN, DENSE_DEFAULT, with_payments=False))
    assert again.exceptAll(spiky).count() == 0 and spiky.exceptAll(again).count() == 0


def test_sparse_share_laws_on_the_tables(spark, data_root):
    from peerwatch.plans import catalog

    folder = f"{data_root}/sf0.001"
    cell = ["pickup_date", "pickup_hour", "pickup_location_id"]
    dist = catalog.sparse_payment_distribution(spark, folder).groupBy(*cell).agg(F.sum("payment_share").alias("s"))
    assert dist.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    base = catalog.sparse_payment_baselines(spark, folder).groupBy(*cell).agg(F.sum("baseline_share").alias("s"))
    assert base.count() > 0 and base.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    shifts = catalog.dense_payment_shifts(spark, folder)
    js, tv = F.col("jensen_shannon_divergence"), F.col("total_variation_distance")
    assert shifts.where((js < -1e-12) | (js > math.log(2) + 1e-12) | (tv < -1e-12) | (tv > 1 + 1e-12)).count() == 0
