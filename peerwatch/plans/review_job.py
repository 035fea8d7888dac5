"""Merging reviewer actions into a written review queue.

Every application takes the state before it into account and keeps the later decision of each alert, so applying the same actions again, in any order or in several batches, writes the
same table. Each application writes a new version next to the queue and moves the pointer;
actions for alert ids that are not in the queue are written aside for follow-up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from peerwatch.operators import review as R
from peerwatch.sources import storage


def apply_review_updates(spark: SparkSession, queue_path: str, updates: DataFrame, state_root: str) -> dict:
    queue = spark.read.parquet(queue_path)
    before = storage.read_pointer(spark, state_root)
    if before:
        folder = f"{state_root}/versions/{before}"
        decided = spark.read.parquet(f"{folder}/review_state").where("last_update_id is not null")
        decided = decided.withColumnsRenamed({"last_update_id": "update_id", "last_updated_at": "updated_at"})
        unknown = spark.read.parquet(f"{folder}/unknown_alert_updates")
        for earlier in (decided, unknown):
            updates = updates.unionByName(earlier, allowMissingColumns=True)
    version = uuid.uuid4().hex[:12]
    merged_path = f"{state_root}/versions/{version}/review_state"
    orphans_path = f"{state_root}/versions/{version}/unknown_alert_updates"
    R.review_status_upsert(queue, updates).write.mode("errorifexists").parquet(merged_path)
    R.orphan_review_updates(updates, queue).write.mode("errorifexists").parquet(orphans_path)
    storage.write_pointer(spark, state_root, version)
    return {"version": version, "review_state": merged_path, "unknown_alert_updates": orphans_path}


def current_review_state(spark: SparkSession, state_root: str) -> DataFrame | None:
    version = storage.read_pointer(spark, state_root)
    if not version:
        return None
    return spark.read.parquet(f"{state_root}/versions/{version}/review_state")
