"""Leave-one-date-out peer baselines.

Peers of a cell are the cells of the same zone, weekday and hour on other dates, earlier or later.
One unordered window over (zone, weekday, hour) collects each group's cells once; each row then
drops its own date from that list and takes exact medians and MADs of what remains. A group holds
one cell per week of the period, so the per-row work is bounded by the period length, not by the
data volume, and the whole step costs a single shuffle of the cell table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerwatch.functions.columns import median_of_sorted, sorted_values

PEERS = "_peers"


def with_peers(cells: DataFrame, group_keys: list[str], date_col: str, fields: list[str]) -> DataFrame:
    """Add ``_peers``: structs of the group's other dates with the given fields (NULL values kept)."""
    window = Window.partitionBy(*group_keys)
    collected = F.collect_list(F.struct(F.col(date_col).alias("_date"), *[F.col(f) for f in fields])).over(window)
    return cells.withColumn(PEERS, F.filter(collected, lambda p: p["_date"] != F.col(date_col)))


def peer_count() -> Column:
    return F.size(F.col(PEERS)).cast("int")




def with_peer_median_and_mad(cells: DataFrame, field: str, median_col: str, mad_col: str) -> DataFrame:
    """Add the peers' exact median and MAD of one field as columns, one projection per step.

    Each step reads the previous step's column, so the sorted values are built once per row and
    the median is not re-evaluated inside the deviation lambda.
    """
    values = f"_values_{field}"
    cells = cells.withColumn(values, sorted_values(F.transform(F.col(PEERS), lambda p: p[field].cast("double"))))
    cells = cells.withColumn(median_col, median_of_sorted(F.col(values)))
    deviations = F.sort_array(F.transform(F.col(values), lambda v: F.abs(v - F.col(median_col))))
    return cells.withColumn(mad_col, median_of_sorted(deviations)).drop(values)

