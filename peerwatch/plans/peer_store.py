"""Peer values that are kept between runs, so that new dates cost no more than the groups they belong to.

The cells of a zone, weekday and hour are each other's peers. A store keeps each such group as one row, in a folder for each weekday. New or
changed cells are put into their groups, and only the weekdays that they fall on are written and scored again. The state of a store
names the folders that hold now; it is written last, so a stopped run leaves everything as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators.baselines import PEERS
from peerwatch.operators.dense import GRID_COLUMNS, NUMERIC_METRICS, PEER_GROUP, score_against_peers
from peerwatch.presets import DENSE_DEFAULT, DenseProfile
from peerwatch.sources import storage

_STATE = "PEERS"
_CELL_COLUMNS = ["service_date", *(c for c in GRID_COLUMNS if c not in (*PEER_GROUP, "service_date"))]


def current_folders(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """For each weekday that the store has (1 to 7, as text), its folders of groups and of scores."""
    text = storage.read_pointer(spark, root, _STATE)
    return json.loads(text) if text else {}


def merge_cells(groups: DataFrame | None, cells: DataFrame) -> DataFrame:
    """Groups with further cells: a cell replaces the one that its group has for the same date. Of repeated new cells, one counts."""
    once = cells.dropDuplicates([*PEER_GROUP, "service_date"])
    fresh = once.groupBy(*PEER_GROUP).agg(F.sort_array(F.collect_list(F.struct(*_CELL_COLUMNS))).alias("cells"))
    if groups is None:
        return fresh
    both = groups.join(fresh.withColumnRenamed("cells", "fresh"), PEER_GROUP, "full")
    replaced = F.transform("fresh", lambda c: c["service_date"])
    kept = F.filter("cells", lambda c: ~F.array_contains(replaced, c["service_date"]))
    merged = F.when(F.col("fresh").isNull(), F.col("cells")).when(F.col("cells").isNull(), F.col("fresh")).otherwise(F.sort_array(F.concat(kept, "fresh")))
    return both.select(*PEER_GROUP, merged.alias("cells"))


def score_groups(groups: DataFrame, profile: DenseProfile = DENSE_DEFAULT) -> DataFrame:
    """The scored cells of stored groups; one without a peer has no baselines."""
    fields = [value for value, *_ in NUMERIC_METRICS]
    each = groups.select(*PEER_GROUP, "cells", F.explode("cells").alias("own"))
    others = F.filter("cells", lambda c: c["service_date"] != F.col("own.service_date"))
    peers = F.transform(others, lambda c: F.struct(*(c[f].alias(f) for f in fields)))
    cells = each.select(*PEER_GROUP, "own.*", peers.alias(PEERS))
    return score_against_peers(cells, profile).drop(PEERS)


def add_cells(spark: SparkSession, root: str, cells: DataFrame, profile: DenseProfile = DENSE_DEFAULT) -> dict[str, dict[str, str]]:
    """Bring the store under ``root`` up to date with grid cells of new or changed dates; returns its folders.

    ``cells`` has the columns of the zone-hour grid. Without rows, nothing changes.
    """
    folders = current_folders(spark, root)
    days = [str(r[0]) for r in cells.select("iso_weekday").distinct().collect()]
    if not days:
        return folders
    run = f"{root}/runs/{uuid.uuid4().hex}"
    known = [folders[d]["groups"] for d in days if d in folders]
    merged = merge_cells(spark.read.parquet(*known) if known else None, cells)
    # The weekday is also the name of the folder, and stays a column of the files.
    merged.withColumn("_day", F.col("iso_weekday")).write.partitionBy("_day").parquet(f"{run}/groups")
    scored = score_groups(spark.read.parquet(f"{run}/groups").drop("_day"), profile)
    scored.withColumn("_day", F.col("iso_weekday")).write.partitionBy("_day").parquet(f"{run}/scores")
    for day in days:
        folders[day] = {"groups": f"{run}/groups/_day={day}", "scores": f"{run}/scores/_day={day}"}
    storage.write_pointer(spark, root, json.dumps(folders), _STATE)
    return folders


def read_scores(spark: SparkSession, folders: dict[str, dict[str, str]]) -> DataFrame:
    """All scored cells of a store that have a peer. The store must have been given cells before."""
    return spark.read.parquet(*(f["scores"] for _, f in sorted(folders.items()))).where("baseline_periods > 0")
