"""Positions of rows within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerwatch.llm.stored import partitions, stored


def with_positions(rows: DataFrame, group: str, order: list[str], name: str = "position") -> DataFrame:
    """Add each row's place, from 0 and without gaps, within its group when sorted by `order`.

    `group` is a column without nulls. The rows are range-sorted by group and order and written; a small table with one
    row for each stretch of a group in a partition then says how many rows of the group lie before the stretch. Nulls
    in `order` come first. Rows that are equal in `order` get different places.
    """
    ordered = rows.repartitionByRange(partitions(rows), group, *order).sortWithinPartitions(group, *order)
    kept = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)
    stretches = kept.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")
    shifts = stored(stretches.select(group, "_part", shift.alias("_shift")), "stretches")
    placed = kept.withColumn("_part", part).join(shifts, [group, "_part"])
    return placed.withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
