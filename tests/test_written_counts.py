"""Rule counts taken from written tables."""

import datetime as dt

from peerwatch.operators import quality as Q
from peerwatch.presets import RAW_COLUMNS, TRIP_CONTRACT


def test_counts_from_silver_and_quarantine_are_those_of_all_rows(spark):
    zones = spark.createDataFrame([(1, "Queens", "Astoria", "Boro")], "LocationID long, Borough string, Zone string, service_zone string")
    start = dt.datetime(2025, 3, 5, 8)
    plain = dict.fromkeys(RAW_COLUMNS) | {
        "VendorID": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + dt.timedelta(minutes=9),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "PULocationID": 1,
        "DOLocationID": 1,
        "payment_type": 1,
        "fare_amount": 9.0,
        "total_amount": 12.0,
    }
    changes = [
        {},
        {},
        {"passenger_count": None, "trip_distance": 0.0},
        {"tpep_dropoff_datetime": start, "fare_amount": -1.0, "total_amount": -2.0},
        {"trip_distance": 300.0, "PULocationID": 7},
        {"trip_distance": -1.0, "passenger_count": None},
        {"VendorID": None, "total_amount": None},
    ]
    rows = [(*(plain | c).values(), i + 1) for i, c in enumerate(changes)]
    numbered = spark.createDataFrame(rows, TRIP_CONTRACT.simpleString()[7:-1].replace(":", " ") + ", source_row_number long")
    judged = Q.evaluate_trips(numbered, zones)
    found = Q.written_rule_counts(Q.silver_rows(judged), Q.quarantine_rows(judged))
    assert sorted(found.collect()) == sorted(Q.rule_counts(judged).collect())
    assert {r.rule: r.rows for r in found.collect()}["passenger_count_missing"] == 2
