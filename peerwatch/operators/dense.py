"""The dense detector's cell table: zero-filled grid, peer baselines, robust scores and payment mix.

All four dense Gold tables are projections of one wide cell table built here, so the trips are
aggregated once and the peer window runs once for the numeric and the payment baselines together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.columns import array_sum, median_of_sorted, six_decimals
from peerwatch.operators.baselines import PEERS, peer_count, with_peer_median_and_mad, with_peers
from peerwatch.operators.metrics import dense_zone_hour_grid
from peerwatch.presets import DEFAULT_PERIOD, DENSE_DEFAULT, MAD_NORMAL_SCALE, DenseProfile, Period

GRID_COLUMNS = [
    "service_date",
    "iso_weekday",
    "hour_of_day",
    "PULocationID",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "trip_count",
    "gross_fare_total",
    "gross_fare_per_trip",
    "median_trip_duration_seconds",
    "fare_per_mile_trip_count",
    "median_fare_per_mile",
]
PEER_GROUP = ["PULocationID", "iso_weekday", "hour_of_day"]

# (metric value column, baseline prefix, score prefix, floor attribute)
NUMERIC_METRICS = [
    ("trip_count", "baseline_trip_count", "trip_volume", "trip_volume"),
    ("gross_fare_per_trip", "baseline_gross_fare_per_trip", "gross_fare_per_trip", "gross_fare_per_trip"),
    (
        "median_trip_duration_seconds",
        "baseline_median_trip_duration_seconds",
        "median_duration",
        "median_duration_seconds",
    ),
    ("median_fare_per_mile", "baseline_median_fare_per_mile", "fare_per_mile", "median_fare_per_mile"),
]

SCORED_COLUMNS = GRID_COLUMNS + [
    "baseline_periods",
    "baseline_trip_count",
    "baseline_trip_count_mad",
    "baseline_gross_fare_per_trip",
    "baseline_gross_fare_per_trip_mad",
    "baseline_median_trip_duration_seconds",
    "baseline_median_trip_duration_seconds_mad",
    "baseline_median_fare_per_mile",
    "baseline_median_fare_per_mile_mad",
    "trip_volume_robust_z",
    "trip_volume_relative_deviation",
    "gross_fare_per_trip_robust_z",
    "gross_fare_per_trip_relative_deviation",
    "median_duration_robust_z",
    "median_duration_relative_deviation",
    "fare_per_mile_robust_z",
    "fare_per_mile_relative_deviation",
]


def robust_z(x: Column, baseline: Column, mad: Column, floor: float) -> Column:
    """(x - baseline) / max(floor, 1.4826 * MAD), a NULL MAD taken as 0."""
    scale = F.greatest(F.lit(floor), F.lit(MAD_NORMAL_SCALE) * F.coalesce(mad, F.lit(0.0)))
    return F.when(x.isNotNull() & baseline.isNotNull(), F.try_divide(x - baseline, scale))


def relative_deviation(x: Column, baseline: Column) -> Column:
    """(x - baseline) / |baseline|; NULL when the baseline is 0 or either side is NULL."""
    return F.when(baseline != 0, F.try_divide(x - baseline, F.abs(baseline)))


def payment_types(silver: DataFrame) -> Column:
    """The ascending set of payment types over all clean trips, as a scalar subquery."""
    return silver.select(F.sort_array(F.collect_set("payment_type"))).scalar()


def dense_cells(
    silver: DataFrame,
    period: Period = DEFAULT_PERIOD,
    profile: DenseProfile = DENSE_DEFAULT,
    with_payments: bool = True,
    grid: DataFrame | None = None,
) -> DataFrame:
    """One row per grid cell with a peer: measures, baselines, scores and, optionally, payment mix.

    ``grid`` is the zero-filled grid (with payment counts, if they are wanted) where it has been written before.
    """
    if grid is None:
        grid = dense_zone_hour_grid(silver, period, profile.fare_per_mile_minimum_distance, with_payment_counts=with_payments)
    fields = [value for value, *_ in NUMERIC_METRICS]
    if with_payments:
        counts = F.transform(
            "payment_types", lambda t: F.coalesce(F.col("payment_counts_by_type")[t], F.lit(0)).cast("long")
        )
        grid = grid.withColumn("payment_types", payment_types(silver)).withColumn("payment_counts", counts)
        grid = grid.withColumn(
            "payment_shares",
            F.transform(
                "payment_counts",
                lambda c: F.when(F.col("trip_count") > 0, c / F.col("trip_count")).otherwise(F.lit(0.0)),
            ),
        )
        fields.append("payment_shares")
    cells = with_peers(grid, PEER_GROUP, "service_date", fields).where(F.size(PEERS) > 0)
    scored = score_against_peers(cells, profile)
    if with_payments:
        scored = _with_payment_baselines(scored)
    return scored.drop(PEERS, "payment_counts_by_type")


def score_against_peers(cells: DataFrame, profile: DenseProfile) -> DataFrame:
    """Add the number of peers and, for each measure, the peers' median and MAD and the cell's scores."""
    scored = cells.withColumn("baseline_periods", peer_count())
    floors = profile.scale_floors
    for value, base, score, floor_name in NUMERIC_METRICS:
        scored = with_peer_median_and_mad(scored, value, base, f"{base}_mad")
        x = F.col(value).cast("double")
        scored = scored.withColumns(
            {
                f"{score}_robust_z": robust_z(x, F.col(base), F.col(f"{base}_mad"), getattr(floors, floor_name)),
                f"{score}_relative_deviation": relative_deviation(x, F.col(base)),
            }
        )
    return scored


def _with_payment_baselines(cells: DataFrame) -> DataFrame:
    """Peer median share per type (empty peers count 0), renormalized, then JS and TV per cell."""
    n_types = F.size("payment_types")
    # Peers' shares per type, each sorted once, then the medians read from those sorted arrays.
    by_type = F.transform(
        F.sequence(F.lit(0), F.greatest(n_types - 1, F.lit(0))),
        lambda i: F.sort_array(F.transform(F.col(PEERS), lambda p: F.get(p["payment_shares"], i))),
    )
    cells = cells.withColumn("_peer_shares_by_type", F.when(n_types > 0, by_type))
    raw = F.transform("_peer_shares_by_type", lambda a: median_of_sorted(a))
    cells = cells.withColumn(
        "baseline_raw_median_shares", F.coalesce(raw, F.array().cast("array<double>"))
    ).drop("_peer_shares_by_type")
    total = array_sum(F.col("baseline_raw_median_shares"))
    cells = cells.withColumn(
        "baseline_payment_shares",
        F.transform(
            "baseline_raw_median_shares", lambda s: F.when(total > 0, s / total).otherwise(F.lit(0.0))
        ),
    )

    def js_term(p: Column, q: Column) -> Column:
        m = (p + q) / 2
        left = F.when(p > 0, 0.5 * p * F.log(p / m)).otherwise(F.lit(0.0))
        right = F.when(q > 0, 0.5 * q * F.log(q / m)).otherwise(F.lit(0.0))
        return left + right

    js = array_sum(F.zip_with("payment_shares", "baseline_payment_shares", js_term))
    tv = 0.5 * array_sum(F.zip_with("payment_shares", "baseline_payment_shares", lambda p, q: F.abs(p - q)))

    def label(shares: str) -> Column:
        items = F.zip_with(
            "payment_types", shares, lambda t, s: F.concat(t.cast("string"), F.lit(":"), six_decimals(s))
        )
        return F.array_join(items, ",")

    return cells.withColumns(
        {
            "jensen_shannon_divergence": js,
            "total_variation_distance": tv,
            "current_distribution": label("payment_shares"),
            "baseline_distribution": label("baseline_payment_shares"),
        }
    )


def dense_grid(silver: DataFrame, period: Period = DEFAULT_PERIOD, minimum_distance: float = 0.25) -> DataFrame:
    """The zero-filled zone-hour grid as stored."""
    return dense_zone_hour_grid(silver, period, minimum_distance).select(*GRID_COLUMNS)


def scored_cells(cells: DataFrame) -> DataFrame:
    return cells.select(*SCORED_COLUMNS)


def payment_shares(cells: DataFrame) -> DataFrame:
    """One row per cell and payment type: counts, shares and the peer baseline shares."""
    exploded = cells.select(
        "service_date",
        "iso_weekday",
        "hour_of_day",
        "PULocationID",
        "pickup_borough",
        "pickup_zone",
        "trip_count",
        "baseline_periods",
        "baseline_trip_count",
        F.explode(
            F.arrays_zip(
                F.col("payment_types").alias("payment_type"),
                F.col("payment_counts").alias("payment_count"),
                F.col("payment_shares").alias("payment_share"),
                F.col("baseline_raw_median_shares").alias("baseline_raw_median_share"),
                F.col("baseline_payment_shares").alias("baseline_payment_share"),
            )
        ).alias("_t"),
    )
    return exploded.select(
        "service_date",
        "iso_weekday",
        "hour_of_day",
        "PULocationID",
        "pickup_borough",
        "pickup_zone",
        "trip_count",
        F.col("_t.payment_type").alias("payment_type"),
        F.col("_t.payment_count").alias("payment_count"),
        F.col("_t.payment_share").alias("payment_share"),
        "baseline_periods",
        F.col("_t.baseline_raw_median_share").alias("baseline_raw_median_share"),
        "baseline_trip_count",
        F.col("_t.baseline_payment_share").alias("baseline_payment_share"),
    )


def payment_shifts(cells: DataFrame) -> DataFrame:
    return cells.select(
        "service_date",
        "iso_weekday",
        "hour_of_day",
        "PULocationID",
        "pickup_borough",
        "pickup_zone",
        "trip_count",
        "baseline_periods",
        "baseline_trip_count",
        "jensen_shannon_divergence",
        "total_variation_distance",
        "current_distribution",
        "baseline_distribution",
    )

