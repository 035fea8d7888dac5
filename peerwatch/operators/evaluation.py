"""Evaluation of the scoring rules and the detectors: labeled cases, incidents, thresholds, windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerwatch.functions.columns import array_sum, epoch_micros
from peerwatch.operators.alerts import modified_z, relative_change
from peerwatch.operators.ranking import running_totals
from peerwatch.presets import DENSE_METRICS

KEY = ["metric_name", "service_date", "hour_of_day", "zone"]


def _finite_or_null(c: Column) -> Column:
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def numeric_case_scores(cases: DataFrame) -> DataFrame:
    """Numeric cases with the modified z-score and relative change; NULL/NaN inputs give NULL scores."""
    numeric = cases.where(F.col("case_kind") == "numeric")
    inputs_ok = F.lit(True)
    for c in ["observed", "median", "mad", "relative_threshold"]:
        inputs_ok = inputs_ok & _finite_or_null(F.col(c)).isNotNull()
    z = F.when(inputs_ok, modified_z(F.col("observed"), F.col("median"), F.col("mad")))
    rel = F.when(inputs_ok, relative_change(F.col("observed"), F.col("median")))
    return numeric.withColumns({"robust_z": z, "relative_change": rel})


def case_alert(z_threshold: Column | float) -> Column:
    thr = z_threshold if isinstance(z_threshold, Column) else F.lit(float(z_threshold))
    return F.coalesce(
        F.col("robust_z").isNotNull()
        & F.col("relative_change").isNotNull()
        & (F.abs("robust_z") >= thr)
        & (F.abs("relative_change") >= F.col("relative_threshold")),
        F.lit(False),
    )


def score_cases(cases: DataFrame, z_threshold: float = 3.5) -> DataFrame:
    scored = numeric_case_scores(cases)
    return scored.select("case_id", "robust_z", "relative_change", case_alert(z_threshold).alias("is_alert"))


def vector_total_variation(observed: Column, baseline: Column) -> Column:
    """0.5 * sum |o - b| over positions; NULL when an array or an element is NULL."""
    return 0.5 * array_sum(F.zip_with(observed, baseline, lambda o, b: F.abs(o - b)))


def share_case_distance(cases: DataFrame, threshold: float = 0.20) -> DataFrame:
    """Total variation per distribution case; stops with an error on arrays of unequal length."""
    dist = cases.where(F.col("case_kind") == "distribution")
    o, b = F.col("observed_shares"), F.col("baseline_shares")
    mismatch = o.isNotNull() & b.isNotNull() & (F.size(o) != F.size(b))
    message = F.concat(F.lit("share arrays of unequal length in case_id "), F.col("case_id").cast("string"))
    # As a filter, the check runs whichever columns are read.
    checked = dist.where(F.when(mismatch, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    tv = vector_total_variation(o, b)
    return checked.select(
        "case_id",
        tv.alias("total_variation"),
        F.coalesce(tv >= threshold, F.lit(False)).alias("is_alert"),
    )


def case_sensitivity_specificity(cases: DataFrame, z_threshold: float = 3.5, tv_threshold: float = 0.20) -> DataFrame:
    labeled = cases.where(F.col("expected_alert").isNotNull())
    scored = numeric_case_scores(labeled).select("case_id", "expected_alert", case_alert(z_threshold).alias("actual"))
    dist = labeled.where(F.col("case_kind") == "distribution")
    o, b = F.col("observed_shares"), F.col("baseline_shares")
    usable = o.isNotNull() & b.isNotNull() & (F.size(o) == F.size(b))
    dist_actual = dist.where(~F.coalesce(o.isNotNull() & b.isNotNull() & (F.size(o) != F.size(b)), F.lit(False))).select(
        "case_id",
        "expected_alert",
        F.coalesce(F.when(usable, vector_total_variation(o, b) >= tv_threshold), F.lit(False)).alias("actual"),
    )
    both = scored.unionByName(dist_actual)
    exp, act = F.col("expected_alert"), F.col("actual")
    counts = both.agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(exp & act).alias("true_positives"),
        F.count_if(~exp & ~act).alias("true_negatives"),
        F.count_if(~exp & act).alias("false_positives"),
        F.count_if(exp & ~act).alias("false_negatives"),
    )
    tp, tn, fp, fn = (F.col(c) for c in ["true_positives", "true_negatives", "false_positives", "false_negatives"])
    return counts.withColumns(
        {
            "sensitivity": F.try_divide(tp.cast("double"), F.nullif(tp + fn, F.lit(0))),
            "specificity": F.try_divide(tn.cast("double"), F.nullif(tn + fp, F.lit(0))),
        }
    )


def case_threshold_fit(cases: DataFrame) -> DataFrame:
    """The robust-z threshold that best reproduces the analysts' verdicts on numeric cases.

    correct(T) = (verdict-false cases that can never alert) + (alerting-eligible verdict-true cases
    with |z| >= T) + (alerting-eligible verdict-false cases with |z| < T), read off running totals
    over the distinct |z| values, so no case is compared with every candidate.
    """
    labeled = numeric_case_scores(cases.where(F.col("expected_alert").isNotNull()))
    rel_ok = F.coalesce(
        F.col("robust_z").isNotNull()
        & F.col("relative_change").isNotNull()
        & (F.abs("relative_change") >= F.col("relative_threshold")),
        F.lit(False),
    )
    flagged = labeled.select(F.abs("robust_z").alias("abs_z"), rel_ok.alias("rel_ok"), F.col("expected_alert").alias("exp"))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(~F.col("rel_ok") & ~F.col("exp")).alias("c0"),
        F.count_if(F.col("rel_ok") & ~F.col("exp")).alias("neg_all"),
        F.count_if(F.col("rel_ok") & F.col("exp")).alias("pos_all"),
        F.count_if(F.col("rel_ok")).alias("eligible_all"),
    )
    per_value = flagged.where(F.col("abs_z").isNotNull()).groupBy("abs_z").agg(
        F.count_if(F.col("rel_ok") & F.col("exp")).alias("pos"),
        F.count_if(F.col("rel_ok") & ~F.col("exp")).alias("neg"),
        F.count_if(F.col("rel_ok")).alias("eligible"),
    )
    running = running_totals(
        per_value,
        F.floor(F.least(F.col("abs_z"), F.lit(1e15))),
        [F.col("abs_z")],
        {"pos_le": F.col("pos"), "neg_le": F.col("neg"), "elig_le": F.col("eligible")},
    )
    total = {c: totals.select(c).scalar() for c in ["cases", "c0", "neg_all", "pos_all", "eligible_all"]}
    # At T = v a case alerts when |z| >= v, so the cases below T are the running totals before v.
    candidates = running.select(
        F.col("abs_z").alias("z_threshold"),
        (total["c0"] + (total["pos_all"] - (F.col("pos_le") - F.col("pos"))) + (F.col("neg_le") - F.col("neg"))).alias(
            "correct"
        ),
        (total["eligible_all"] - (F.col("elig_le") - F.col("eligible"))).alias("alerts"),
    )
    never = totals.select(
        F.lit(float("inf")).alias("z_threshold"),
        (F.col("c0") + F.col("neg_all")).alias("correct"),
        F.lit(0).cast("long").alias("alerts"),
    )
    best = candidates.unionByName(never).agg(F.max(F.struct("correct", "z_threshold", "alerts")).alias("b"))
    return best.select(
        F.col("b.z_threshold").alias("z_threshold"),
        total["cases"].alias("cases"),
        F.col("b.correct").cast("long").alias("correct"),
        F.try_divide(F.col("b.correct").cast("double"), F.nullif(total["cases"], F.lit(0))).alias("accuracy"),
        F.col("b.alerts").cast("long").alias("alerts"),
    )


def labeled_incident_keys(labels: DataFrame) -> DataFrame:
    """Distinct (metric, date, hour, zone) with any 'incident' label, names trimmed and lower-cased."""
    norm = labels.select(
        F.lower(F.trim("metric_name")).alias("metric_name"),
        "service_date",
        "hour_of_day",
        F.col("zone_id").alias("zone"),
        F.lower(F.trim("label")).alias("label"),
    )
    complete = norm.dropna(subset=KEY)
    return complete.where(F.col("label") == "incident").select(*KEY).distinct()


def incident_precision_recall(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    expected = labeled_incident_keys(labels).withColumn("_e", F.lit(True))
    detected = alerts.select("metric_name", "service_date", "hour_of_day", F.col("PULocationID").alias("zone")).distinct()
    detected = detected.withColumn("_d", F.lit(True))
    both = expected.join(detected, KEY, "full")
    counts = both.agg(
        F.count_if(F.col("_e") & F.col("_d")).alias("true_positives"),
        F.count_if(F.col("_d") & F.col("_e").isNull()).alias("false_positives"),
        F.count_if(F.col("_e") & F.col("_d").isNull()).alias("false_negatives"),
    )
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return counts.withColumns(
        {
            "precision": F.when(tp + fp == 0, F.lit(0.0)).otherwise(tp / (tp + fp)),
            "recall": F.try_divide(tp.cast("double"), F.nullif(tp + fn, F.lit(0))),
        }
    )


HOUR_MICROS = 3_600_000_000


def _hour_index_of_alert() -> Column:
    return F.unix_date("service_date").cast("long") * 24 + F.col("hour_of_day")


def window_hours(windows: DataFrame) -> DataFrame:
    """Each window expanded to the whole hours h with starts_at <= h < ends_at (bucketed range join)."""
    lo = F.ceil(epoch_micros(F.col("starts_at")) / F.lit(HOUR_MICROS)).cast("long")
    hi = F.ceil(epoch_micros(F.col("ends_at")) / F.lit(HOUR_MICROS)).cast("long") - 1
    hours = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    return windows.select("window_id", "borough", F.explode(hours).alias("_hour"))


def alerts_in_windows(alerts: DataFrame, windows: DataFrame) -> DataFrame:
    """(window_id, alert) pairs for alerts whose hour start lies in the window (and its borough)."""
    keyed = alerts.withColumn("_hour", _hour_index_of_alert())
    joined = window_hours(windows).join(keyed.withColumnRenamed("pickup_borough", "_alert_borough"), "_hour")
    return joined.where(F.col("borough").isNull() | (F.col("borough") == F.col("_alert_borough")))


def incident_window_summary(alerts: DataFrame, windows: DataFrame) -> DataFrame:
    inside = alerts_in_windows(alerts, windows)
    per_window = inside.groupBy("window_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("PULocationID").alias("zones"),
        *[F.count_if(F.col("metric_name") == m).alias(f"_n_{m}") for m in DENSE_METRICS],
    )
    named = windows.select("window_id", "window_name").join(per_window, "window_id", "left")
    alerts_col = F.coalesce(F.col("alerts"), F.lit(0)).cast("long")
    return named.select(
        "window_id",
        "window_name",
        alerts_col.alias("alerts"),
        F.coalesce(F.col("zones"), F.lit(0)).cast("long").alias("zones"),
        *[F.try_divide(F.col(f"_n_{m}").cast("double"), F.nullif(alerts_col, F.lit(0))).alias(f"share_{m}") for m in DENSE_METRICS],
    )


def incident_top_zones(alerts: DataFrame, windows: DataFrame, k: int = 10) -> DataFrame:
    inside = alerts_in_windows(alerts, windows)
    per_zone = inside.groupBy("window_id", "PULocationID").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("pickup_zone").alias("pickup_zone")
    )
    order = Window.partitionBy("window_id").orderBy(F.desc("alerts"), F.asc("PULocationID"))
    ranked = per_zone.withColumn("zone_rank", F.row_number().over(order))
    return ranked.where(F.col("zone_rank") <= k).select("window_id", "zone_rank", "PULocationID", "pickup_zone", "alerts")


def profile_agreement(spark: SparkSession, dense: DataFrame, sparse_queue: DataFrame) -> DataFrame:
    """Per dense metric: zone-hours flagged by both detectors, or by only one."""
    d = dense.select("metric_name", "service_date", "hour_of_day", F.col("PULocationID").alias("zone")).distinct()
    s = sparse_queue.select(
        F.when(F.col("metric_name") == "fare_per_mile", "median_fare_per_mile").otherwise(F.col("metric_name")).alias(
            "metric_name"
        ),
        F.col("pickup_date").alias("service_date"),
        F.col("pickup_hour").alias("hour_of_day"),
        F.col("pickup_location_id").alias("zone"),
    ).distinct()
    both = d.withColumn("_d", F.lit(True)).join(s.withColumn("_s", F.lit(True)), KEY, "full")
    counts = both.groupBy("metric_name").agg(
        F.count_if(F.col("_d") & F.col("_s")).alias("both"),
        F.count_if(F.col("_d") & F.col("_s").isNull()).alias("dense_only"),
        F.count_if(F.col("_s") & F.col("_d").isNull()).alias("sparse_only"),
    )
    metrics = spark.createDataFrame([(m,) for m in DENSE_METRICS], "metric_name string")
    joined = metrics.join(counts, "metric_name", "left")
    return joined.select("metric_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["both", "dense_only", "sparse_only"]])


BUDGET_GRID = [3.0 + 0.5 * i for i in range(35)]


def alert_budget_search(cells: DataFrame, profile, budget: int = 50, grid: list[float] = BUDGET_GRID) -> DataFrame:
    """Smallest z threshold on the grid whose numeric dense alert count fits the budget.

    The support and relative gates do not depend on the threshold, so candidates are gated once and
    every grid value is counted in a single aggregation.
    """
    from peerwatch.operators.alerts import dense_numeric_candidates

    candidates = dense_numeric_candidates(cells, profile).where(
        F.col("robust_z").isNotNull()
        & F.coalesce(F.abs("relative_deviation") >= F.col("relative_threshold"), F.lit(False))
    )
    counts = candidates.agg(*[F.count_if(F.abs("robust_z") >= t).alias(f"_c{i}") for i, t in enumerate(grid)])
    tried = F.array(
        *[F.struct(F.lit(t).alias("t"), F.col(f"_c{i}").alias("n"), F.lit(i + 1).alias("k")) for i, t in enumerate(grid)]
    )
    hit = F.get(F.filter(tried, lambda x: x["n"] <= budget), 0)
    return counts.select(
        hit["t"].alias("z_threshold"),
        hit["n"].cast("long").alias("alerts"),
        F.coalesce(hit["k"], F.lit(len(grid))).cast("int").alias("evaluated_thresholds"),
    )
