"""Dense alerts kept current while the validated stream appends to Silver.

A new batch changes only the peer groups (zone, ISO weekday, hour) that received trips, so after
each committed batch the detector is re-run for exactly those groups over all committed Silver
rows of the groups, and their alerts replace the previous ones. Other groups keep their alerts.
The state is a new table version per batch, published by a pointer, so a reader never sees a
half-written version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.columns import iso_weekday
from peerwatch.operators.alerts import ALERT_COLUMNS, dense_alerts
from peerwatch.operators.dense import dense_cells
from peerwatch.presets import DEFAULT_PERIOD, DENSE_DEFAULT, DenseProfile, Period
from peerwatch.sources import storage
from peerwatch.streaming.validation import StreamLayout, read_committed

GROUP = ["PULocationID", "iso_weekday", "hour_of_day"]


def _groups(silver: DataFrame) -> DataFrame:
    return silver.select(
        "PULocationID",
        iso_weekday(F.col("pickup_date")).alias("iso_weekday"),
        F.hour("tpep_pickup_datetime").alias("hour_of_day"),
    ).distinct()


def refresh_dense_alerts(
    spark: SparkSession,
    layout: StreamLayout,
    batch_id: int,
    period: Period = DEFAULT_PERIOD,
    profile: DenseProfile = DENSE_DEFAULT,
) -> None:
    """Recompute alerts of the peer groups touched by one committed batch and publish a new version."""
    touched = _groups(spark.read.parquet(layout.batch_dir("silver", batch_id)))
    silver = read_committed(spark, layout, "silver").drop("batch_id")
    keyed = silver.withColumns(
        {"iso_weekday": iso_weekday(F.col("pickup_date")), "hour_of_day": F.hour("tpep_pickup_datetime")}
    )
    relevant = keyed.join(touched, GROUP, "left_semi").drop("iso_weekday", "hour_of_day")
    fresh = dense_alerts(dense_cells(relevant, period, profile), profile).join(touched, GROUP, "left_semi")
    previous = current_alerts(spark, layout)
    kept = None if previous is None else previous.join(touched, GROUP, "left_anti")
    state = (fresh if kept is None else kept.unionByName(fresh)).select(*ALERT_COLUMNS)
    path = f"{layout.root}/dense_alerts/version={batch_id}"
    state.write.mode("overwrite").parquet(path)
    storage.write_pointer(spark, f"{layout.root}/dense_alerts", str(batch_id))


def current_alerts(spark: SparkSession, layout: StreamLayout) -> DataFrame | None:
    version = storage.read_pointer(spark, f"{layout.root}/dense_alerts")
    if not version:
        return None
    return spark.read.parquet(f"{layout.root}/dense_alerts/version={version}").select(*ALERT_COLUMNS)
