"""Intermediate tables that several steps read, written once to the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from peerwatch.session import work_root


def _new_path(df: DataFrame, name: str) -> str:
    return f"{work_root(df.sparkSession)}/peerwatch/staged/{name}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the folder named by ``spark.checkpoint.dir`` and read it back.

    What follows neither computes it again nor depends on the executors that did, and Spark knows its size, so it can
    broadcast a small one.
    """
    return _write(df, _new_path(df, name))


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``written`` for jobs that are done with the table when the block ends: it is removed then, whether or not the job went well."""
    spark, path = df.sparkSession, _new_path(df, name)
    try:
        yield _write(df, path)
    finally:
        own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)
