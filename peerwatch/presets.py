"""Contracts, rule codes and detector settings.

The trip contract, the rule order and the two detector profiles are presets over the generic
operators; the operators themselves take these values as parameters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# The 20 raw trip columns, in contract order, with their Spark types.
TRIP_CONTRACT = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in TRIP_CONTRACT.fields]

# Columns whose NULL rejects a row.
REQUIRED_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "total_amount",
    "cbd_congestion_fee",
]

# The ten money columns; NaN or infinity in any of them rejects a row.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# Reject rule codes, in the order their codes are joined.
REJECT_RULES = [
    "required_field_missing",
    "pickup_outside_month",
    "dropoff_before_pickup",
    "unknown_pickup_zone",
    "unknown_dropoff_zone",
    "invalid_trip_distance",
    "invalid_passenger_count",
    "nonfinite_monetary_value",
    "exact_duplicate",
]

# Warning rule codes, in the order their codes are joined.
WARNING_RULES = [
    "passenger_count_missing",
    "zero_duration",
    "duration_over_24h",
    "zero_trip_distance",
    "trip_distance_over_200",
    "negative_fare_amount",
    "negative_total_amount",
]

# Quality-report family of each rule.
RULE_FAMILIES = {
    "pickup_outside_month": "temporal",
    "dropoff_before_pickup": "temporal",
    "zero_duration": "temporal",
    "duration_over_24h": "temporal",
    "unknown_pickup_zone": "geographic",
    "unknown_dropoff_zone": "geographic",
    "exact_duplicate": "duplication",
    "required_field_missing": "completeness",
    "passenger_count_missing": "completeness",
    "invalid_trip_distance": "numeric",
    "invalid_passenger_count": "numeric",
    "nonfinite_monetary_value": "numeric",
    "zero_trip_distance": "numeric",
    "trip_distance_over_200": "numeric",
    "negative_fare_amount": "numeric",
    "negative_total_amount": "numeric",
}

# The zone lookup: four columns, expected size.
ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]
ZONE_LOOKUP_SIZE = 265

# Silver columns that both detectors read, with their types; extra columns are allowed.
DETECTOR_INPUT_COLUMNS = [
    ("record_id", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("pickup_date", T.DateType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("total_amount", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("trip_duration_seconds", T.LongType()),
    ("payment_type", T.LongType()),
    ("pickup_borough", T.StringType()),
    ("pickup_zone", T.StringType()),
    ("pickup_service_zone", T.StringType()),
]

DEFAULT_RECORD_PREFIX = "trips-2025-03:"


@dataclass(frozen=True)
class Period:
    """A half-open period [start, end) of pickup dates."""

    start: dt.date
    end: dt.date

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        start = dt.date(year, month, 1)
        end = dt.date(year + (month == 12), month % 12 + 1, 1)
        return cls(start, end)

    @property
    def start_text(self) -> str:
        return self.start.isoformat() + " 00:00:00"

    @property
    def end_text(self) -> str:
        return self.end.isoformat() + " 00:00:00"


DEFAULT_PERIOD = Period.month(2025, 3)


@dataclass(frozen=True)
class ScaleFloors:
    """Lower bounds of the robust-z denominator, per numeric metric."""

    trip_volume: float = 1.0
    gross_fare_per_trip: float = 1.0
    median_duration_seconds: float = 60.0
    median_fare_per_mile: float = 0.25


@dataclass(frozen=True)
class DenseProfile:
    """Settings of the dense detector (zero-filled grid, MAD-scaled robust z)."""

    name: str = "dense_default"
    robust_z_threshold: float = 6.0
    minimum_baseline_periods: int = 3
    minimum_zone_hour_trips: int = 75
    minimum_fare_per_mile_trips: int = 45
    volume_relative_threshold: float = 1.0
    gross_fare_relative_threshold: float = 0.75
    duration_relative_threshold: float = 0.75
    fare_per_mile_relative_threshold: float = 0.75
    payment_js_threshold: float = 0.20
    payment_tv_threshold: float = 0.35
    # Divergences within this distance of a threshold count as reaching it, so that a tie that is
    # exact in arithmetic (e.g. TV = 0.7 from shares in sixths) does not depend on summation order.
    payment_tolerance: float = 1e-9
    fare_per_mile_minimum_distance: float = 0.25
    scale_floors: ScaleFloors = field(default_factory=ScaleFloors)

    def with_changes(self, **changes) -> "DenseProfile":
        return replace(self, **changes)


@dataclass(frozen=True)
class SparseProfile:
    """Settings of the sparse detector (observed cells only, modified z-score)."""

    name: str = "sparse_default"
    robust_z_threshold: float = 3.5
    minimum_baseline_periods: int = 3
    minimum_zone_hour_trips: int = 25
    minimum_baseline_median_trips: int = 25
    minimum_fare_per_mile_trips: int = 25
    minimum_payment_trips: int = 40
    volume_relative_threshold: float = 0.25
    gross_fare_relative_threshold: float = 0.20
    duration_relative_threshold: float = 0.25
    fare_per_mile_relative_threshold: float = 0.25
    payment_tv_threshold: float = 0.20
    payment_tv_tolerance: float = 1e-9

    def with_changes(self, **changes) -> "SparseProfile":
        return replace(self, **changes)


DENSE_DEFAULT = DenseProfile()
SPARSE_DEFAULT = SparseProfile()

# Dense settings for small tables, where no cell reaches the production support gates.
DENSE_SCALED = DENSE_DEFAULT.with_changes(
    name="dense_scaled", minimum_zone_hour_trips=3, minimum_fare_per_mile_trips=2, robust_z_threshold=3.0
)

# The five dense alert metrics, in report order.
DENSE_METRICS = [
    "trip_volume",
    "gross_fare_per_trip",
    "median_trip_duration",
    "median_fare_per_mile",
    "payment_method_distribution",
]

# Consistency constants: 1.4826 scales a MAD to a normal standard deviation; 0.6744897501960817
# is the normal quantile at 0.75, used by the modified z-score.
MAD_NORMAL_SCALE = 1.4826
MODIFIED_Z_SCALE = 0.6744897501960817
