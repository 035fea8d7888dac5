"""Reviewer actions on alerts: latest state, merge into the queue, backlog, orphans and workload.

Redelivered copies share an update_id, so counts use distinct update ids and the winning update is
a max over (updated_at, update_id); neither needs the copies removed first, and both aggregate
partially before the shuffle, which keeps a very busy alert id cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.columns import normalized_status


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per alert_id: the latest update with a status (ties by larger update_id) and the update count."""
    status = normalized_status(F.col("review_status"))
    winner = F.struct(
        F.col("updated_at").alias("updated_at"),
        F.col("update_id").alias("update_id"),
        status.alias("review_status"),
        F.col("reviewer").alias("reviewer"),
        F.col("disposition").alias("disposition"),
        F.col("review_notes").alias("review_notes"),
    )
    return updates.groupBy("alert_id").agg(
        F.min("metric_name").alias("metric_name"),
        F.min("service_date").alias("service_date"),
        F.min("hour_of_day").alias("hour_of_day"),
        F.min("zone_id").alias("zone_id"),
        F.countDistinct("update_id").alias("update_count"),
        F.max(F.when(status.isNotNull(), winner)).alias("_win"),
    )


def latest_review_state(updates: DataFrame) -> DataFrame:
    return winning_updates(updates).select(
        "alert_id",
        "metric_name",
        "service_date",
        "hour_of_day",
        "zone_id",
        "update_count",
        F.col("_win.review_status").alias("review_status"),
        F.col("_win.reviewer").alias("reviewer"),
        F.col("_win.disposition").alias("disposition"),
        F.col("_win.updated_at").alias("updated_at"),
    )


def review_status_upsert(queue: DataFrame, updates: DataFrame) -> DataFrame:
    """The queue with each alert's winning update applied; updates for unknown alerts are ignored."""
    wins = winning_updates(updates).select("alert_id", "_win")
    merged = queue.select("alert_id").join(wins, "alert_id", "left")
    has = F.col("_win").isNotNull()
    return merged.select(
        "alert_id",
        F.when(has, F.col("_win.review_status")).otherwise(F.lit("pending")).alias("review_status"),
        F.col("_win.reviewer").alias("reviewer"),
        F.col("_win.disposition").alias("disposition"),
        F.col("_win.review_notes").alias("review_notes"),
        F.col("_win.update_id").alias("last_update_id"),
        F.col("_win.updated_at").alias("last_updated_at"),
    )


def review_backlog(queue: DataFrame, merged: DataFrame) -> DataFrame:
    joined = queue.select("alert_id", "review_priority").join(merged.select("alert_id", "review_status"), "alert_id")
    return joined.groupBy("review_priority", "review_status").agg(F.count(F.lit(1)).alias("alerts"))


def orphan_review_updates(updates: DataFrame, alerts: DataFrame) -> DataFrame:
    orphans = updates.join(alerts.select("alert_id"), "alert_id", "left_anti")
    return orphans.groupBy("update_id").agg(
        F.min("alert_id").alias("alert_id"),
        F.min("metric_name").alias("metric_name"),
        F.min("service_date").alias("service_date"),
        F.min("hour_of_day").alias("hour_of_day"),
        F.min("zone_id").alias("zone_id"),
        F.min("updated_at").alias("updated_at"),
    )


def reviewer_activity(updates: DataFrame) -> DataFrame:
    status = normalized_status(F.col("review_status"))
    with_reviewer = updates.where(F.col("reviewer").isNotNull())
    return with_reviewer.groupBy("reviewer").agg(
        F.countDistinct("update_id").alias("actions"),
        F.countDistinct("alert_id").alias("alerts"),
        *[F.countDistinct(F.when(status == s, F.col("update_id"))).alias(s) for s in ["confirmed", "dismissed", "escalated"]],
        F.min("updated_at").alias("first_action_at"),
        F.max("updated_at").alias("last_action_at"),
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    norm = labels.where(F.col("hour_of_day").isNotNull()).select(
        F.lower(F.trim("metric_name")).alias("metric_name"),
        "service_date",
        "hour_of_day",
        "zone_id",
        F.lower(F.trim("label")).alias("label"),
        "labeled_by",
    )
    grouped = norm.groupBy("metric_name", "service_date", "hour_of_day", "zone_id").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_if(F.col("label") == "incident").alias("incident_votes"),
        F.count_if(F.col("label") == "no_incident").alias("no_incident_votes"),
        F.countDistinct("labeled_by").alias("analysts"),
    )
    return grouped.where(F.col("label_rows") >= 2).withColumn(
        "conflicting", (F.col("incident_votes") > 0) & (F.col("no_incident_votes") > 0)
    )


def alert_dismissal_rates(updates: DataFrame) -> DataFrame:
    """Per metric, how reviewers decided the alerts they saw; an alert filed under several metrics counts under each."""
    seen = updates.select("metric_name", "alert_id").distinct()
    current = winning_updates(updates).select("alert_id", F.col("_win.review_status").alias("status"))
    dismissed, confirmed = (F.count_if(F.col("status") == s) for s in ("dismissed", "confirmed"))
    counted = seen.join(current, "alert_id").groupBy("metric_name").agg(
        F.count(F.lit(1)).alias("reviewed_alerts"), confirmed.alias("confirmed"), dismissed.alias("dismissed")
    )
    decided = F.col("confirmed") + F.col("dismissed")
    return counted.select(
        "metric_name",
        "reviewed_alerts",
        "confirmed",
        "dismissed",
        (F.col("reviewed_alerts") - decided).alias("undecided"),
        F.try_divide(F.col("dismissed").cast("double"), decided).alias("dismissal_rate"),
    )
