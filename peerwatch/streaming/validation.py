"""Validate raw trips read as a stream, with exactly-once appends to Silver and quarantine.

The stream itself carries only row keys and file names. Spark's state store remembers every key it has let through, on disk and
spread over the cluster, so the cost of a batch follows the batch and not what came before. Each micro-batch is handled by ``foreachBatch``:

1. the keys that are new to the stream and the files of the batch are written;
2. the rows of these files are numbered after all earlier rows, the files of a batch in path order;
3. a row is an exact copy if its key came in an earlier batch or with a lower number in this one;
4. the rows are evaluated with the same rules as in the batch job, and accepted rows, rejected rows, rule counts and zone-hour counts are
   written into folders named by the batch id, replacing any partial attempt of that batch;
5. a commit marker with the last row number is written last. Readers only see committed batches.

Spark's checkpoint re-runs an uncommitted batch after a restart with the same files and the same state, and step 4 makes that re-run
replace, never duplicate, its rows. Rows are judged by their own pickup time, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators import quality as Q
from peerwatch.presets import DEFAULT_PERIOD, DEFAULT_RECORD_PREFIX, TRIP_CONTRACT, Period
from peerwatch.sources import storage
from peerwatch.sources.tables import with_source_row_number

OUTPUTS = ["arrived", "copied", "silver", "quarantine", "rule_counts", "zone_hour_counts"]
KEYS = ["_key_1", "_key_2"]


class StopStream(RuntimeError):
    """Raised inside a batch to stop the stream part way (for restart drills)."""


@dataclass(frozen=True)
class StreamLayout:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_dir(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"

    def marker(self, batch_id: int) -> str:
        return f"{self.root}/commits/{batch_id:012d}"


def committed_batches(spark: SparkSession, layout: StreamLayout) -> list[int]:
    return sorted(int(n) for n in storage.list_names(spark, f"{layout.root}/commits") if n.isdigit())


def read_committed(spark: SparkSession, layout: StreamLayout, name: str, before: int | None = None) -> DataFrame | None:
    """Union of an output's committed batch folders (optionally only those before a batch id)."""
    ids = [b for b in committed_batches(spark, layout) if before is None or b < before]
    if not ids:
        return None
    paths = [layout.batch_dir(name, b) for b in ids]
    return spark.read.option("basePath", layout.output(name)).parquet(*paths)


def _arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    """A stream of the row keys that no earlier row had, and of a row for each file, which its first row brings along."""
    reader = spark.readStream.schema(TRIP_CONTRACT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = F.col("_metadata.file_path")
    keys = Q.copy_keys()
    row = F.struct(*[k.alias(n) for n, k in keys.items()], F.lit(None).cast("string").alias("file_path"))
    file = F.struct(F.xxhash64(path).alias(KEYS[0]), F.xxhash64(F.lit(3), path).alias(KEYS[1]), path.alias("file_path"))
    rows = F.when(F.col("_metadata.row_index") == 0, F.array(row, file)).otherwise(F.array(row))
    return reader.parquet(landing_dir).select(F.inline(rows)).dropDuplicates(KEYS)


def _numbered(spark: SparkSession, layout: StreamLayout, files: list[str], batch_id: int) -> DataFrame:
    """The rows of the batch's files, numbered on from the last row of the batch before."""
    if not files:
        return spark.createDataFrame([], TRIP_CONTRACT).withColumn("source_row_number", F.lit(0).cast("long"))
    earlier = int(storage.read_text(spark, layout.marker(batch_id - 1)) or 0) if batch_id else 0
    rows = with_source_row_number(spark.read.schema(TRIP_CONTRACT).parquet(*files))
    return rows.withColumn("source_row_number", F.col("source_row_number") + earlier)


def _copied(numbered: DataFrame, new_keys: DataFrame) -> DataFrame:
    """For keys that several rows have or had: the first row that has it, or 0 if that came in an earlier batch."""
    keyed = numbered.select("source_row_number", *[k.alias(n) for n, k in Q.copy_keys().items()])
    counted = keyed.groupBy(*KEYS).agg(F.min("source_row_number").alias("_first_row"), F.count(F.lit(1)).alias("_copies"))
    joined = counted.join(new_keys.select(*KEYS, F.lit(True).alias("_new")), KEYS, "left")
    first = F.when(F.col("_new"), F.col("_first_row")).otherwise(F.lit(0)).cast("long")
    return joined.where("_copies > 1 or _new is null").select(*KEYS, first.alias("_first_row"))


def process_batch(
    spark: SparkSession,
    layout: StreamLayout,
    batch: DataFrame,
    batch_id: int,
    zones: DataFrame,
    period: Period,
    prefix: str,
    stop_at: tuple[int, str] | None = None,
    on_commit=None,
) -> None:
    def write(df: DataFrame, name: str) -> DataFrame:
        path = layout.batch_dir(name, batch_id)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # The batch is read exactly once, as that is what moves the state store on.
    arrived = write(batch, "arrived")
    if storage.exists(spark, layout.marker(batch_id)):
        # Committed, but the run may have stopped before what follows a commit was done.
        if on_commit is not None:
            on_commit(batch_id)
        return
    files = sorted(r.file_path for r in arrived.where("file_path is not null").select("file_path").collect())
    numbered = _numbered(spark, layout, files, batch_id)
    copied = write(_copied(numbered, arrived.where("file_path is null")), "copied")
    evaluated = Q.evaluate_trips(numbered, zones, period, prefix, copied)
    silver = write(Q.silver_rows(evaluated), "silver")
    if stop_at == (batch_id, "silver"):
        raise StopStream(f"stopped in batch {batch_id} after writing Silver")
    quarantine = write(Q.quarantine_rows(evaluated), "quarantine")
    write(Q.written_rule_counts(silver, quarantine), "rule_counts")
    counts = silver.groupBy(
        "pickup_date",
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.col("PULocationID").alias("pickup_location_id"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    write(counts, "zone_hour_counts")
    last = numbered.agg(F.max("source_row_number")).first()[0] if files else storage.read_text(spark, layout.marker(batch_id - 1))
    storage.write_text(spark, layout.marker(batch_id), str(last or 0))
    if on_commit is not None:
        on_commit(batch_id)
    if stop_at == (batch_id, "commit"):
        raise StopStream(f"stopped after committing batch {batch_id}")


#: Keys are kept on the executors' disks, with only the changes of a batch sent to the checkpoint. They are not counted, which would take
#: another lookup for each.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def run_validation_stream(
    spark: SparkSession,
    landing_dir: str,
    zones: DataFrame,
    layout: StreamLayout,
    files_per_batch: int | None = None,
    period: Period = DEFAULT_PERIOD,
    prefix: str = DEFAULT_RECORD_PREFIX,
    stop_at: tuple[int, str] | None = None,
    on_commit=None,
) -> bool:
    """Consume everything in the landing folder; returns False when the run was stopped on purpose.

    Unless ``files_per_batch`` limits it, a batch takes all files that have arrived, and numbers their rows in path order whatever the
    order of arrival. Files that arrive later get later numbers.
    """
    stopped = {"on_purpose": False}

    def handle(batch: DataFrame, batch_id: int) -> None:
        try:
            process_batch(spark, layout, batch, batch_id, zones, period, prefix, stop_at, on_commit)
        except StopStream:
            stopped["on_purpose"] = True
            raise

    with _settings(spark, STATE_SETTINGS):
        query = (
            _arrivals(spark, landing_dir, files_per_batch)
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", layout.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    except Exception:
        if stopped["on_purpose"]:
            return False
        raise
    return not stopped["on_purpose"]


def streamed_silver(spark: SparkSession, layout: StreamLayout) -> DataFrame | None:
    df = read_committed(spark, layout, "silver")
    return None if df is None else df.drop("batch_id")


def streamed_quarantine(spark: SparkSession, layout: StreamLayout) -> DataFrame | None:
    df = read_committed(spark, layout, "quarantine")
    return None if df is None else df.drop("batch_id")


def streamed_rule_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Running rule counts: the sum of every committed batch's counts."""
    parts = read_committed(spark, layout, "rule_counts")
    return parts.groupBy("rule", "severity", "position").agg(F.sum("rows").cast("long").alias("rows"))


def streamed_zone_hour_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Zone-hour trip counts over committed batches; a late row adds to its own pickup hour."""
    parts = read_committed(spark, layout, "zone_hour_counts")
    return parts.groupBy("pickup_date", "pickup_hour", "pickup_location_id").agg(
        F.sum("trip_count").cast("long").alias("trip_count")
    )
