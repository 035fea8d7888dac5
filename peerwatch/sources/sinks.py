"""Writers for tables, review queues and receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


#: Bytes of a row group in tables that are searched for single rows.
SEARCHED_ROW_GROUP = 16 * 2**20


def write_table(df: DataFrame, path: str, sort_within: list[str | Column] | None = None) -> str:
    """Write a ZSTD Parquet table into a fresh folder; an existing folder is never overwritten."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def write_searchable(df: DataFrame, path: str, keys: list[str], ids: tuple[str, ...] = (), row_group_bytes: int = SEARCHED_ROW_GROUP) -> str:
    """Write a Parquet table from which a few rows can be fetched without reading the rest.

    Rows are range-sorted by ``keys``, so that few row groups can hold a given key; columns in ``ids``, whose values lie all over the table,
    get Bloom filters. Readers use both by themselves wherever a query compares these columns with constants.
    """
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists")
    for name in ids:
        out = out.option(f"parquet.bloom.filter.enabled#{name}", "true")
    out.option("compression", "zstd").option("parquet.block.size", row_group_bytes).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, order: list[str | Column]) -> str:
    """Write an ordered table (a review queue) as CSV parts with a header, numbered so that they hold its rows in order.

    The rows are range-sorted, so no task gets them all; Spark puts a small table into one part. An empty table has a part with the header alone.
    """
    (
        df.orderBy(*order)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .csv(path)
    )
    return path


def write_jsonl(df: DataFrame, path: str, order: list[str | Column] | None = None) -> str:
    """Write JSON lines with NULL fields kept; keys follow the column (and struct field) order."""
    out = df.orderBy(*order) if order else df
    out.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path
