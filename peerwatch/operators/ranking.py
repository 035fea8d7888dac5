"""Distributed 1-based ranks in a total order, without moving every row into one task.

Rows are numbered inside blocks of a coarse leading key (a window partitioned by the block), and
each block's offset is the running total of the smaller blocks' sizes. Only the per-block counts,
one row per block, pass through an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, rank_col: str, block: Column, order: list[Column]) -> DataFrame:
    """Add ``rank_col`` = position of each row when sorted by ``order``.

    ``block`` must be non-decreasing along ``order`` (it is a coarsening of the leading key), and
    ``order`` must be total, so the ranks are 1..n without gaps or ties.
    """
    with_block = df.withColumn("_block", block)
    sizes = with_block.groupBy("_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_block").orderBy(*order)
    numbered = with_block.withColumn("_inside", F.row_number().over(inside))
    return (
        numbered.join(offsets, "_block")
        .withColumn(rank_col, (F.col("_offset") + F.col("_inside")).cast("int"))
        .drop("_block", "_offset", "_inside")
    )


def running_totals(df: DataFrame, block: Column, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums of ``values`` along ``order``, computed block by block.

    As in ``ranked``, ``block`` is a coarsening of the leading order key; only one row per block
    passes through the unpartitioned window that adds up earlier blocks.
    """
    with_block = df.withColumn("_block", block)
    sizes = with_block.groupBy("_block").agg(*[F.sum(v).alias(f"_blk_{k}") for k, v in values.items()])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_block", *[F.coalesce(F.sum(f"_blk_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in values]
    )
    inside = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = with_block.withColumns({f"_in_{k}": F.sum(v).over(inside) for k, v in values.items()})
    joined = numbered.join(offsets, "_block")
    return joined.withColumns({k: F.col(f"_off_{k}") + F.col(f"_in_{k}") for k in values}).drop(
        "_block", *[f"_off_{k}" for k in values], *[f"_in_{k}" for k in values]
    )


def previous_max(df: DataFrame, block: Column, order: Column, value: Column, out: str) -> DataFrame:
    """Add ``out`` = largest ``value`` over all rows strictly earlier along ``order`` (NULL if none).

    ``block`` must be non-decreasing along ``order``. Each block takes its own running maximum, and
    the maxima of earlier blocks come from a table with one row per block.
    """
    with_block = df.withColumns({"_block": block, "_value": value})
    per_block = with_block.groupBy("_block").agg(F.max("_value").alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_block", F.max("_block_max").over(earlier).alias("_carried"))
    inside = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("_local", F.max("_value").over(inside))
    joined = local.join(carried, "_block")
    return joined.withColumn(out, F.greatest("_carried", "_local")).drop("_block", "_value", "_carried", "_local")
