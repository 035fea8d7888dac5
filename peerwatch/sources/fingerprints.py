"""Content fingerprints of datasets and the pinned input manifest.

A dataset is a file or a folder of files, hashed with SHA-256 on the executors. Spark's ``binaryFile`` source lists the files and reads the
smaller ones whole. Larger ones, of any size, are opened by their task and hashed piece by piece, in constant memory. Hidden and
marker files (names starting with '.' or '_') and empty ones are skipped by the source, as they are not data.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerwatch.sources import storage

FINGERPRINT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)


#: Files of up to so many bytes are read whole.
WHOLE_FILE_BYTES = 256 << 20
_PIECE_BYTES = 8 << 20


def _digest_in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, length in zip(*(c.to_pylist() for c in batch.columns)):
            store, inside = storage.open_in_task(path)
            digest = hashlib.sha256()
            with store.open_input_stream(inside) as data:
                while piece := data.read(_PIECE_BYTES):
                    digest.update(piece)
            yield pa.RecordBatch.from_pylist([{"path": path, "length": length, "sha256": digest.hexdigest()}])


def file_fingerprints(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """One row per data file of each named dataset: path, exact size and SHA-256 of its bytes."""
    parts = []
    for name, path in datasets.items():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        whole = files.where(F.col("length") <= WHOLE_FILE_BYTES).select("path", "length", F.sha2("content", 256).alias("sha256"))
        large = files.where(F.col("length") > WHOLE_FILE_BYTES).select("path", "length")
        hashed = whole.unionByName(large.mapInArrow(_digest_in_pieces, "path string, length long, sha256 string"))
        parts.append(
            hashed.select(F.lit(name).alias("dataset"), F.col("path").alias("file_path"), F.col("length").alias("byte_size"), "sha256")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def combined_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """One row: SHA-256 over the files' hashes taken in path order (empty string for no files)."""
    ordered = F.array_sort(F.collect_list(F.struct("file_path", "sha256")))
    joined = F.array_join(F.transform(ordered, lambda s: s["sha256"]), "\n")
    return fingerprints.agg(F.sha2(joined, 256).alias("fingerprint"), F.count(F.lit(1)).alias("files"))


def dataset_fingerprint(spark: SparkSession, path: str) -> str:
    """The combined fingerprint of one dataset, as a string."""
    return combined_fingerprint(file_fingerprints(spark, {"dataset": path})).collect()[0]["fingerprint"]


def manifest_key(*parts: str) -> str:
    """A short stable id for a set of input locations and settings."""
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame | None:
    """The pinned manifest, or None; one that was not written to its end does not count."""
    version = storage.read_pointer(spark, manifest_path)
    return spark.read.parquet(f"{manifest_path}/{version}") if version else None


def pin_manifest(spark: SparkSession, manifest_path: str, current: DataFrame) -> None:
    """Write the first manifest beside any unfinished one, then point to it; later runs only read it."""
    version = uuid.uuid4().hex
    current.coalesce(1).write.mode("errorifexists").parquet(f"{manifest_path}/{version}")
    storage.write_pointer(spark, manifest_path, version)


def manifest_drift(current: DataFrame, pinned: DataFrame | None) -> DataFrame:
    """Per file: pinned and current hash and a status (created, preserved, changed, missing, added)."""
    if pinned is None:
        return current.select(
            "dataset",
            "file_path",
            F.col("sha256").alias("pinned_sha256"),
            F.col("sha256").alias("current_sha256"),
            F.lit("created").alias("status"),
        )
    p = pinned.select(
        F.col("dataset").alias("_p_dataset"), "file_path", F.col("sha256").alias("pinned_sha256")
    )
    c = current.select(F.col("dataset").alias("_c_dataset"), "file_path", F.col("sha256").alias("current_sha256"))
    both = p.join(c, "file_path", "full")
    status = (
        F.when(F.col("pinned_sha256").isNull(), "added")
        .when(F.col("current_sha256").isNull(), "missing")
        .when(F.col("pinned_sha256") == F.col("current_sha256"), "preserved")
        .otherwise("changed")
    )
    return both.select(
        F.coalesce("_c_dataset", "_p_dataset").alias("dataset"),
        "file_path",
        "pinned_sha256",
        "current_sha256",
        status.alias("status"),
    )


def artifact_record(spark: SparkSession, artifact: str, path: str, fmt: str = "parquet") -> DataFrame:
    """One row describing a written output: files, bytes, rows read back, fingerprint and schema."""
    fps = file_fingerprints(spark, {artifact: path})
    if fmt == "csv":
        data = spark.read.option("header", True).csv(path)
    elif fmt == "json":
        data = spark.read.json(path)
    else:
        data = spark.read.parquet(path)
    schema_text = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in data.schema.fields)
    rows = data.select(F.count(F.lit(1))).scalar()
    summary = combined_fingerprint(fps)
    sizes = fps.agg(F.count(F.lit(1)).alias("file_count"), F.coalesce(F.sum("byte_size"), F.lit(0)).alias("bytes"))
    return sizes.select(
        F.lit(artifact).alias("artifact"),
        F.lit(path).alias("path"),
        F.col("file_count").cast("long").alias("file_count"),
        F.col("bytes").cast("long").alias("bytes"),
        rows.cast("long").alias("rows"),
        summary.select("fingerprint").scalar().alias("content_sha256"),
        F.lit(schema_text).alias("schema_text"),
    )
