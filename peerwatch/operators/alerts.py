"""Alert rules of both detectors, review queues and alert summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.operators.ranking import ranked
from peerwatch.presets import DENSE_DEFAULT, MODIFIED_Z_SCALE, SPARSE_DEFAULT, DenseProfile, SparseProfile

NUMERIC_EVIDENCE = "zone_hour_scored_metrics"
PAYMENT_EVIDENCE = "payment_distribution_metrics"

NUMERIC_PROMPT = (
    "Compare this zone-hour with its source trips and with what was happening in the zone at the time "
    "before deciding whether the deviation is a data problem or a real event."
)
PAYMENT_PROMPT = (
    "Compare the payment-type mix of this zone-hour with its source trips and look for a feed, meter or "
    "policy change that could explain the shift."
)
BOUNDARY = (
    "This alert only says the zone-hour departs from its peer baseline. It is a prompt to investigate and "
    "does not establish a cause, a fault, fraud or any action to take."
)

ALERT_COLUMNS = [
    "alert_id",
    "metric_name",
    "service_date",
    "iso_weekday",
    "hour_of_day",
    "PULocationID",
    "pickup_borough",
    "pickup_zone",
    "current_trip_count",
    "observed_value",
    "baseline_value",
    "baseline_mad",
    "robust_z",
    "relative_deviation",
    "score_threshold",
    "relative_threshold",
    "baseline_periods",
    "direction",
    "review_priority",
    "evidence_table",
    "investigation_prompt",
    "interpretation_boundary",
]


def dense_alert_id(metric: Column, date: Column, zone: Column, hour: Column) -> Column:
    """'a_' + first 16 hex digits of MD5 of 'metric|yyyy-mm-dd|zone|hour'."""
    key = F.concat_ws("|", metric, date.cast("string"), zone.cast("string"), hour.cast("string"))
    return F.concat(F.lit("a_"), F.substring(F.md5(key), 1, 16))


def _passes(value: Column, threshold: float) -> Column:
    return F.coalesce(F.abs(value) >= threshold, F.lit(False))


def _number(setting: Column | float) -> Column:
    """A setting as a double, given as a number or as a column."""
    return F.lit(setting).cast("double")


def dense_numeric_candidates(cells: DataFrame, profile: DenseProfile = DENSE_DEFAULT) -> DataFrame:
    """The four numeric signals unpivoted in one pass, with their support gates evaluated."""
    p = profile
    periods_ok = F.col("baseline_periods") >= p.minimum_baseline_periods
    busy = F.col("trip_count") >= p.minimum_zone_hour_trips

    def arm(metric, observed, base, score, rel_threshold, eligible):
        return F.struct(
            F.lit(metric).alias("metric_name"),
            F.col(observed).cast("double").alias("observed_value"),
            F.col(base).alias("baseline_value"),
            F.col(f"{base}_mad").alias("baseline_mad"),
            F.col(f"{score}_robust_z").alias("robust_z"),
            F.col(f"{score}_relative_deviation").alias("relative_deviation"),
            F.lit(float(rel_threshold)).alias("relative_threshold"),
            (periods_ok & eligible).alias("_eligible"),
        )

    arms = F.array(
        arm(
            "trip_volume",
            "trip_count",
            "baseline_trip_count",
            "trip_volume",
            p.volume_relative_threshold,
            busy | (F.col("baseline_trip_count") >= p.minimum_zone_hour_trips),
        ),
        arm(
            "gross_fare_per_trip",
            "gross_fare_per_trip",
            "baseline_gross_fare_per_trip",
            "gross_fare_per_trip",
            p.gross_fare_relative_threshold,
            busy,
        ),
        arm(
            "median_trip_duration",
            "median_trip_duration_seconds",
            "baseline_median_trip_duration_seconds",
            "median_duration",
            p.duration_relative_threshold,
            busy,
        ),
        arm(
            "median_fare_per_mile",
            "median_fare_per_mile",
            "baseline_median_fare_per_mile",
            "fare_per_mile",
            p.fare_per_mile_relative_threshold,
            busy & (F.col("fare_per_mile_trip_count") >= p.minimum_fare_per_mile_trips),
        ),
    )
    return cells.select(
        "service_date",
        "iso_weekday",
        "hour_of_day",
        "PULocationID",
        "pickup_borough",
        "pickup_zone",
        "trip_count",
        "baseline_periods",
        F.inline(arms),
    ).where(F.coalesce(F.col("_eligible"), F.lit(False)))


def dense_alerts(cells: DataFrame, profile: DenseProfile = DENSE_DEFAULT, carried: list[str] | None = None) -> DataFrame:
    """All five dense signals, one row per (cell, metric), from a single pass over the cells.

    The settings of the profile may also be columns of the cells; ``carried`` names columns to return besides those of an alert.

    The four numeric arms and the payment arm are unpivoted together with ``inline``, so the cell
    table is read once (a union of two branches would compute it twice).
    """
    p = profile
    periods_ok = F.col("baseline_periods") >= p.minimum_baseline_periods
    busy = F.col("trip_count") >= p.minimum_zone_hour_trips

    def numeric_arm(metric, observed, base, score, rel_threshold, eligible):
        z, rel = F.col(f"{score}_robust_z"), F.col(f"{score}_relative_deviation")
        x, b = F.col(observed).cast("double"), F.col(base)
        hit = periods_ok & eligible & (F.abs(z) >= p.robust_z_threshold) & (F.abs(rel) >= rel_threshold)
        return F.struct(
            F.lit(metric).alias("metric_name"),
            x.alias("observed_value"),
            b.alias("baseline_value"),
            F.col(f"{base}_mad").alias("baseline_mad"),
            z.alias("robust_z"),
            rel.alias("relative_deviation"),
            _number(p.robust_z_threshold).alias("score_threshold"),
            _number(rel_threshold).alias("relative_threshold"),
            F.when(x > b, "high").otherwise("low").alias("direction"),
            F.when((F.abs(z) >= 10) | (F.abs(rel) >= 2), "high").otherwise("medium").alias("review_priority"),
            F.lit(NUMERIC_EVIDENCE).alias("evidence_table"),
            F.lit(NUMERIC_PROMPT).alias("investigation_prompt"),
            F.coalesce(hit, F.lit(False)).alias("_hit"),
        )

    js, tv = F.col("jensen_shannon_divergence"), F.col("total_variation_distance")
    eps = p.payment_tolerance
    payment_hit = (
        periods_ok
        & busy
        & (F.col("baseline_trip_count") >= p.minimum_zone_hour_trips)
        & (js >= p.payment_js_threshold - eps)
        & (tv >= p.payment_tv_threshold - eps)
    )
    payment_high = (js >= 2 * p.payment_js_threshold - eps) | (tv >= F.least(F.lit(0.70), _number(2 * p.payment_tv_threshold)) - eps)
    payment_arm = F.struct(
        F.lit("payment_method_distribution").alias("metric_name"),
        js.alias("observed_value"),
        F.lit(0.0).alias("baseline_value"),
        F.lit(None).cast("double").alias("baseline_mad"),
        F.lit(None).cast("double").alias("robust_z"),
        tv.alias("relative_deviation"),
        _number(p.payment_js_threshold).alias("score_threshold"),
        _number(p.payment_tv_threshold).alias("relative_threshold"),
        F.lit("changed").alias("direction"),
        F.when(payment_high, "high").otherwise("medium").alias("review_priority"),
        F.lit(PAYMENT_EVIDENCE).alias("evidence_table"),
        F.lit(PAYMENT_PROMPT).alias("investigation_prompt"),
        F.coalesce(payment_hit, F.lit(False)).alias("_hit"),
    )
    arms = F.array(
        numeric_arm(
            "trip_volume",
            "trip_count",
            "baseline_trip_count",
            "trip_volume",
            p.volume_relative_threshold,
            busy | (F.col("baseline_trip_count") >= p.minimum_zone_hour_trips),
        ),
        numeric_arm(
            "gross_fare_per_trip",
            "gross_fare_per_trip",
            "baseline_gross_fare_per_trip",
            "gross_fare_per_trip",
            p.gross_fare_relative_threshold,
            busy,
        ),
        numeric_arm(
            "median_trip_duration",
            "median_trip_duration_seconds",
            "baseline_median_trip_duration_seconds",
            "median_duration",
            p.duration_relative_threshold,
            busy,
        ),
        numeric_arm(
            "median_fare_per_mile",
            "median_fare_per_mile",
            "baseline_median_fare_per_mile",
            "fare_per_mile",
            p.fare_per_mile_relative_threshold,
            busy & (F.col("fare_per_mile_trip_count") >= p.minimum_fare_per_mile_trips),
        ),
        payment_arm,
    )
    unpivoted = cells.select(
        "service_date",
        "iso_weekday",
        "hour_of_day",
        "PULocationID",
        "pickup_borough",
        "pickup_zone",
        F.col("trip_count").alias("current_trip_count"),
        "baseline_periods",
        *(carried or []),
        F.inline(arms),
    ).where(F.col("_hit"))
    return unpivoted.select(
        dense_alert_id(F.col("metric_name"), F.col("service_date"), F.col("PULocationID"), F.col("hour_of_day")).alias(
            "alert_id"
        ),
        *[c for c in ALERT_COLUMNS if c not in ("alert_id", "interpretation_boundary")],
        F.lit(BOUNDARY).alias("interpretation_boundary"),
        *(carried or []),
    )


DENSE_QUEUE_COLUMNS = [
    "queue_rank",
    "alert_id",
    "metric_name",
    "service_date",
    "hour_of_day",
    "PULocationID",
    "pickup_borough",
    "pickup_zone",
    "current_trip_count",
    "observed_value",
    "baseline_value",
    "robust_z",
    "relative_deviation",
    "direction",
    "review_priority",
    "evidence_table",
    "investigation_prompt",
    "review_status",
    "reviewer",
    "review_notes",
    "disposition",
]


def dense_review_queue(alerts: DataFrame) -> DataFrame:
    """Alerts with empty reviewer fields, ranked high before medium, then date, zone, hour, metric."""
    priority = F.when(F.col("review_priority") == "high", 1).otherwise(2)
    queue = alerts.withColumns(
        {
            "review_status": F.lit("pending"),
            "reviewer": F.lit(None).cast("string"),
            "review_notes": F.lit(None).cast("string"),
            "disposition": F.lit(None).cast("string"),
        }
    )
    order = [priority, F.col("service_date"), F.col("PULocationID"), F.col("hour_of_day"), F.col("metric_name")]
    block = F.concat(priority.cast("string"), F.lit("|"), F.col("service_date").cast("string"))
    return ranked(queue, "queue_rank", block, order).select(*DENSE_QUEUE_COLUMNS)


def dense_alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("metric_name", "review_priority", "direction").agg(F.count(F.lit(1)).alias("alerts"))


def dense_eligibility(cells: DataFrame, profile: DenseProfile = DENSE_DEFAULT) -> DataFrame:
    p = profile
    periods_ok = F.col("baseline_periods") >= p.minimum_baseline_periods
    per_trip = periods_ok & (F.col("trip_count") >= p.minimum_zone_hour_trips)
    volume = periods_ok & (
        (F.col("trip_count") >= p.minimum_zone_hour_trips) | (F.col("baseline_trip_count") >= p.minimum_zone_hour_trips)
    )
    return cells.agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.coalesce(volume, F.lit(False))).alias("volume_eligible_cells"),
        F.count_if(F.coalesce(per_trip, F.lit(False))).alias("per_trip_eligible_cells"),
        F.count_if(
            F.coalesce(per_trip & (F.col("fare_per_mile_trip_count") >= p.minimum_fare_per_mile_trips), F.lit(False))
        ).alias("fare_per_mile_eligible_cells"),
    )


# ---------------------------------------------------------------- sparse detector

SPARSE_ALERT_COLUMNS = [
    "pickup_date",
    "pickup_hour",
    "weekday_number",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "trip_count",
    "baseline_periods",
    "metric_name",
    "observed_value",
    "baseline_median",
    "baseline_mad",
    "robust_z",
    "relative_change",
]


def modified_z(observed: Column, median: Column, mad: Column) -> Column:
    """0.6745 * (x - median) / MAD, defined only when MAD > 0."""
    return F.when(mad > 0, F.try_divide(F.lit(MODIFIED_Z_SCALE) * (observed - median), mad))


def relative_change(observed: Column, median: Column) -> Column:
    return F.when(median != 0, F.try_divide(observed - median, F.abs(median)))


def sparse_numeric_alerts(baselines: DataFrame, profile: SparseProfile = SPARSE_DEFAULT, carried: list[str] | None = None) -> DataFrame:
    """Numeric sparse alerts over peer baselines; cells need enough peers and baseline volume.

    As in ``dense_alerts``, settings may be columns, and ``carried`` names further columns to return.
    """
    p = profile
    considered = baselines.where(
        (F.col("baseline_periods") >= p.minimum_baseline_periods)
        & (F.col("trip_count_baseline_median") >= p.minimum_baseline_median_trips)
    )

    def arm(metric, observed, prefix, support, minimum, rel_threshold):
        return F.struct(
            F.lit(metric).alias("metric_name"),
            F.col(observed).cast("double").alias("observed_value"),
            F.col(f"{prefix}_baseline_median").alias("baseline_median"),
            F.col(f"{prefix}_baseline_mad").alias("baseline_mad"),
            (F.col(support) >= minimum).alias("_eligible"),
            _number(rel_threshold).alias("_rel_threshold"),
            _number(p.robust_z_threshold).alias("_z_threshold"),
        )

    trips = p.minimum_zone_hour_trips
    arms = F.array(
        arm("trip_volume", "trip_count", "trip_count", "trip_count", trips, p.volume_relative_threshold),
        arm(
            "gross_fare_per_trip",
            "gross_fare_per_trip",
            "gross_fare_per_trip",
            "trip_count",
            trips,
            p.gross_fare_relative_threshold,
        ),
        arm(
            "median_trip_duration",
            "median_trip_duration_seconds",
            "duration",
            "duration_eligible_trips",
            trips,
            p.duration_relative_threshold,
        ),
        arm(
            "fare_per_mile",
            "median_fare_per_mile",
            "fare_per_mile",
            "fare_per_mile_eligible_trips",
            p.minimum_fare_per_mile_trips,
            p.fare_per_mile_relative_threshold,
        ),
    )
    unpivoted = considered.select(
        "pickup_date",
        "pickup_hour",
        "weekday_number",
        "pickup_location_id",
        "pickup_borough",
        "pickup_zone",
        "trip_count",
        "baseline_periods",
        *(carried or []),
        F.inline(arms),
    ).where(F.coalesce(F.col("_eligible"), F.lit(False)))
    scored = unpivoted.withColumns(
        {
            "robust_z": modified_z(F.col("observed_value"), F.col("baseline_median"), F.col("baseline_mad")),
            "relative_change": relative_change(F.col("observed_value"), F.col("baseline_median")),
        }
    )
    hits = scored.where(
        (F.col("baseline_mad") > 0)
        & (F.col("baseline_median") != 0)
        & F.coalesce(F.abs("robust_z") >= F.col("_z_threshold"), F.lit(False))
        & F.coalesce(F.abs("relative_change") >= F.col("_rel_threshold"), F.lit(False))
    )
    return hits.select(*SPARSE_ALERT_COLUMNS, *(carried or []))


def sparse_payment_alerts(
    payment_baselines_wide: DataFrame, zone_hours: DataFrame, profile: SparseProfile = SPARSE_DEFAULT, carried: list[str] | None = None
) -> DataFrame:
    """Payment-mix alerts: total variation against the peers' mean shares, with the cell labels."""
    p = profile
    hits = payment_baselines_wide.where(
        (F.col("trip_count") >= p.minimum_payment_trips)
        & (F.col("baseline_periods") >= p.minimum_baseline_periods)
        & (F.col("total_variation_distance") >= p.payment_tv_threshold - p.payment_tv_tolerance)
    )
    labels = zone_hours.select("pickup_date", "pickup_hour", "pickup_location_id", "pickup_borough", "pickup_zone")
    joined = hits.join(labels, ["pickup_date", "pickup_hour", "pickup_location_id"], "inner")
    return joined.select(
        "pickup_date",
        "pickup_hour",
        "weekday_number",
        "pickup_location_id",
        "pickup_borough",
        "pickup_zone",
        "trip_count",
        "baseline_periods",
        F.lit("payment_method_distribution").alias("metric_name"),
        F.col("total_variation_distance").alias("observed_value"),
        F.lit(0.0).alias("baseline_median"),
        F.lit(None).cast("double").alias("baseline_mad"),
        F.lit(None).cast("double").alias("robust_z"),
        F.col("total_variation_distance").alias("relative_change"),
        *(carried or []),
    )


SPARSE_NUMERIC_EVIDENCE = "zone_hour_peer_baselines"
SPARSE_PAYMENT_EVIDENCE = "payment_method_distribution"
SPARSE_PROMPT = (
    "Check this zone-hour against its source trips and its peer dates; the score measures distance from "
    "the peers and says nothing about why."
)

SPARSE_QUEUE_COLUMNS = [
    "queue_rank",
    "alert_id",
    "pickup_date",
    "pickup_hour",
    "weekday_number",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "trip_count",
    "baseline_periods",
    "metric_name",
    "observed_value",
    "baseline_median",
    "baseline_mad",
    "robust_z",
    "relative_change",
    "direction",
    "investigation_prompt",
    "review_status",
    "evidence_table",
]


def sparse_alert_id() -> Column:
    """'P3-yyyyMMdd-HH-zone-metric'."""
    return F.concat_ws(
        "-",
        F.lit("P3"),
        F.date_format("pickup_date", "yyyyMMdd"),
        F.lpad(F.col("pickup_hour").cast("string"), 2, "0"),
        F.col("pickup_location_id").cast("string"),
        F.col("metric_name"),
    )


def sparse_review_queue(numeric: DataFrame, payment: DataFrame) -> DataFrame:
    """Both sparse alert kinds ranked by |score| descending, then date, hour, zone, metric."""
    alerts = numeric.unionByName(payment)
    # A payment alert's score is a total variation, at most 1. Many share a value such as 1/3, and rounding to
    # nine decimals leaves such ties to the listed keys, not to the last bits of a floating-point sum.
    raw_score = F.abs(F.coalesce("robust_z", "relative_change"))
    score = F.when(F.col("metric_name") == "payment_method_distribution", F.round(raw_score, 9)).otherwise(raw_score)
    queue = alerts.withColumns(
        {
            "alert_id": sparse_alert_id(),
            "direction": F.when(F.col("relative_change") >= 0, "above_peer_baseline").otherwise("below_peer_baseline"),
            "investigation_prompt": F.lit(SPARSE_PROMPT),
            "review_status": F.lit("unreviewed"),
            "evidence_table": F.when(
                F.col("metric_name") == "payment_method_distribution", SPARSE_PAYMENT_EVIDENCE
            ).otherwise(SPARSE_NUMERIC_EVIDENCE),
        }
    )
    order = [score.desc(), F.col("pickup_date"), F.col("pickup_hour"), F.col("pickup_location_id"), F.col("metric_name")]
    # Blocks by the logarithm of the score, largest first, keep the order and spread small and large scores alike.
    block = -F.floor(F.log1p(score) * 1024)
    return ranked(queue, "queue_rank", block, order).select(*SPARSE_QUEUE_COLUMNS)


def sparse_alert_counts(queue: DataFrame) -> DataFrame:
    return queue.groupBy("metric_name").agg(F.count(F.lit(1)).alias("alerts"))


def sparse_eligibility(baselines: DataFrame, profile: SparseProfile = SPARSE_DEFAULT) -> DataFrame:
    p = profile
    return baselines.agg(
        F.count(F.lit(1)).alias("observed_zone_hours"),
        F.count_if(F.col("baseline_periods") >= p.minimum_baseline_periods).alias("cells_with_min_peers"),
        F.count_if(
            F.coalesce(
                (F.col("trip_count") >= p.minimum_zone_hour_trips)
                & (F.col("trip_count_baseline_median") >= p.minimum_baseline_median_trips),
                F.lit(False),
            )
        ).alias("volume_eligible_zone_hours"),
        F.count_if(F.coalesce(F.col("trip_count_baseline_mad") == 0, F.lit(False))).alias("zero_volume_mad_zone_hours"),
    )
