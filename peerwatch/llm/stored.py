"""Intermediate tables written to the cluster's shared folder, so that a lost executor never costs a whole job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from peerwatch.session import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the folder named by ``spark.checkpoint.dir`` and read it back, without its lineage."""
    path = f"{work_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
