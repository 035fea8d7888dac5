"""Small file-system operations through Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs as stores
from pyspark.sql import SparkSession

#: Hadoop's names of stores that other libraries know by another one.
_SAME_STORE = {"s3a": "s3", "s3n": "s3", "gcs": "gs"}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty if it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file by writing a sibling and renaming it into place."""
    fs, jpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    staging = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(staging, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    fs.rename(staging, jpath)


def _pointers(spark: SparkSession, folder: str, name: str) -> list[str]:
    """The versions of a pointer that were written to their end, oldest first."""
    return [n for n in list_names(spark, folder) if n.startswith(f"{name}-") and n.rpartition("-")[2].isdigit()]


def write_pointer(spark: SparkSession, folder: str, text: str, name: str = "CURRENT") -> None:
    """Point to something new. Each version is a file of its own, so a stop at any moment leaves the old one or the new one."""
    versions = _pointers(spark, folder, name)
    after = int(versions[-1].rpartition("-")[2]) + 1 if versions else 0
    write_text(spark, f"{folder}/{name}-{after:012d}", text)


def read_pointer(spark: SparkSession, folder: str, name: str = "CURRENT") -> str | None:
    """What the newest version of a pointer says; None if there is none."""
    versions = _pointers(spark, folder, name)
    return (read_text(spark, f"{folder}/{versions[-1]}") or "").strip() or None if versions else None


def open_in_task(path: str) -> tuple[stores.FileSystem, str]:
    """The store of a path and the path inside it, for code that runs in a task and cannot ask Hadoop."""
    address = re.match(r"^([a-z][a-z0-9+.-]*):/*(.*)$", path)
    if address is None:
        return stores.LocalFileSystem(), path
    scheme, rest = address.groups()
    if scheme == "file":
        return stores.LocalFileSystem(), "/" + rest
    return stores.FileSystem.from_uri(f"{_SAME_STORE.get(scheme, scheme)}://{rest}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included), as Spark's file listing reports it."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString())
