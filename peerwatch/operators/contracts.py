"""Contract checks that gate the jobs: schemas, the zone lookup and the period of the clean table.

Each check returns rows describing what is wrong (or one summary row), so a job can both stop on
failure and keep the evidence; ``require`` turns a failed check into an exception.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerwatch.presets import DETECTOR_INPUT_COLUMNS, TRIP_CONTRACT, ZONE_COLUMNS, ZONE_LOOKUP_SIZE, Period


class ContractError(RuntimeError):
    """Raised when an input breaks its contract; the job writes nothing after it."""


SCHEMA_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("expected_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_name", T.StringType()),
        T.StructField("actual_type", T.StringType()),
    ]
)


def schema_differences(actual: T.StructType, expected: T.StructType = TRIP_CONTRACT) -> list[tuple]:
    """Positions where name or type differ, nullability ignored; empty when the schema matches."""
    rows = []
    for i in range(max(len(expected.fields), len(actual.fields))):
        e = expected.fields[i] if i < len(expected.fields) else None
        a = actual.fields[i] if i < len(actual.fields) else None
        e_name, e_type = (e.name, e.dataType.simpleString()) if e else (None, None)
        a_name, a_type = (a.name, a.dataType.simpleString()) if a else (None, None)
        if (e_name, e_type) != (a_name, a_type):
            rows.append((i + 1, e_name, e_type, a_name, a_type))
    return rows


def trip_schema_check(spark: SparkSession, raw: DataFrame, expected: T.StructType = TRIP_CONTRACT) -> DataFrame:
    """Exact comparison of a table's schema with the trip contract: names, types and order."""
    return spark.createDataFrame(schema_differences(raw.schema, expected), SCHEMA_DIFF_SCHEMA)


REQUIRED_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
    ]
)


def required_column_differences(actual: T.StructType, required=DETECTOR_INPUT_COLUMNS) -> list[tuple]:
    by_name = {f.name: f.dataType for f in actual.fields}
    rows = []
    for name, dtype in required:
        found = by_name.get(name)
        if found is None or found != dtype:
            rows.append((name, dtype.simpleString(), found.simpleString() if found is not None else None))
    return rows


def silver_schema_check(spark: SparkSession, silver: DataFrame, required=DETECTOR_INPUT_COLUMNS) -> DataFrame:
    """Columns the detectors need that are missing or mistyped; order and extras do not matter."""
    return spark.createDataFrame(required_column_differences(silver.schema, required), REQUIRED_DIFF_SCHEMA)


def zone_lookup_check(zones: DataFrame, expected_rows: int = ZONE_LOOKUP_SIZE) -> DataFrame:
    """Row count, distinct ids and incomplete rows of the lookup against the expected size."""
    incomplete = F.count_if(F.greatest(*[F.col(c).isNull() for c in ZONE_COLUMNS]))
    return zones.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("LocationID").alias("unique_location_ids"),
        incomplete.alias("incomplete_rows"),
    ).select(
        "row_count",
        "unique_location_ids",
        "incomplete_rows",
        F.lit(expected_rows).cast("long").alias("expected_rows"),
        (
            (F.col("row_count") == expected_rows)
            & (F.col("unique_location_ids") == expected_rows)
            & (F.col("incomplete_rows") == 0)
        ).alias("passed"),
    )


def period_check(silver: DataFrame, period: Period) -> DataFrame:
    """Profile of the clean table; passes when it is non-empty and every date is in the period."""
    start, end = F.lit(period.start), F.lit(period.end)
    return silver.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("pickup_date").alias("min_date"),
        F.max("pickup_date").alias("max_date"),
        F.countDistinct("PULocationID").alias("pickup_zone_count"),
    ).withColumn(
        "passed",
        F.coalesce(
            (F.col("row_count") > 0) & (F.col("min_date") >= start) & (F.col("max_date") < end),
            F.lit(False),
        ),
    )


def require(ok: bool, message: str) -> None:
    if not ok:
        raise ContractError(message)


def require_no_rows(check: DataFrame, message: str) -> None:
    """Stop when a difference-style check returned any row."""
    rows = check.limit(5).collect()
    require(not rows, f"{message}: {[r.asDict() for r in rows]}")


def require_passed(check: DataFrame, message: str) -> dict:
    """Stop when a one-row summary check did not pass; returns the summary row."""
    row = check.collect()[0].asDict()
    require(bool(row["passed"]), f"{message}: {row}")
    return row


__all__ = [
    "ContractError",
    "period_check",
    "require",
    "require_no_rows",
    "require_passed",
    "silver_schema_check",
    "trip_schema_check",
    "zone_lookup_check",
]
