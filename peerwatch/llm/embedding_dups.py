"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated by random signs and fast Hadamard transforms; the hash of a rotated vector is its largest coordinate and that
one's sign. Two rotations make a bucket, and several such tables, with the next best buckets of each vector probed too, bring
nearly all close pairs together. The pairs in a bucket are verified by their cosine in double precision. A pair is counted in
only one of the buckets that it shares, and no list of pairs is ever written: a bucket gives each vector's number of
links and the root of its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.components import connected_components
from peerwatch.llm.stored import stored

LEAST_COSINE = 0.98
TABLES = 8
PROBES = 3
#: Buckets above this size are compared block by block, each pair of blocks by itself.
BLOCK = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(-1, n // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(-1, n)
        half *= 2
    return x


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The bucket numbers of each vector: for every table its best bucket and the next best ones."""
    rows, n = vectors.shape
    width = 1 << max(1, (n - 1).bit_length())
    padded = np.zeros((rows, width))
    padded[:, :n] = vectors
    signs = np.random.default_rng(5).choice([-1.0, 1.0], (tables, 2, 3, width))
    found = np.empty((rows, tables, probes), np.int64)
    each = np.arange(rows)
    for t in range(tables):
        best, codes = [], []
        for turn in signs[t]:
            x = padded
            for sign in turn:
                x = hadamard(x * sign)
            order = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
            sizes = np.take_along_axis(np.abs(x), order, 1)
            codes.append(2 * order + (np.take_along_axis(x, order, 1) < 0))
            best.append((sizes[:, 0] - sizes[:, 1]) / np.maximum(sizes[:, 0], 1e-300))
        pairs = [(codes[0][:, i], codes[1][:, j]) for i, j in ((0, 0), (0, 1), (1, 0), (1, 1))]
        costs = np.stack([np.zeros(rows), best[1], best[0], best[0] + best[1]], 1)
        ranked = np.argsort(costs, axis=1, kind="stable")
        numbers = np.stack([(t * 2 * width + a) * 2 * width + b for a, b in pairs], 1)
        for p in range(probes):
            found[:, t, p] = numbers[each, ranked[:, p]]
    return found.reshape(rows, -1)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            rows = batch.slice(at, 2000)
            lists = rows.column(1)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = np.diff(np.append(lists.offsets.to_numpy() - lists.offsets[0].as_py(), len(values))[: len(lists) + 1])
            found: list = [None] * len(lists)
            starts = np.cumsum(sizes) - sizes
            for n in np.unique(sizes):
                own = np.flatnonzero(sizes == n)
                table = buckets(values[starts[own, None] + np.arange(n)])
                for i, numbers in zip(own, table):
                    found[i] = numbers
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(pa.int64()))], ["row", "buckets"])


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(kind).reshape(len(column), -1)


def _verify(least: float):
    """Count and link the close pairs of one bucket, or of one pair of its blocks."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        rows = table["row"].to_numpy()
        vectors, numbers = _matrix(table["embedding"], np.float64), _matrix(table["buckets"], np.int64)
        vectors = vectors / np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        first, second = table["block"][0].as_py(), table["other"][0].as_py()
        side, bucket = table["side"].to_numpy(), table["bucket"][0].as_py()
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
        if first != second:
            across = side[a] != side[b]
            a, b = a[across], b[across]
        fresh = np.empty(len(a), bool)
        for at in range(0, len(a), 4096):
            left, right = numbers[a[at : at + 4096]], numbers[b[at : at + 4096]]
            shared = (left[:, :, None] == right[:, None, :]).any(2)
            fresh[at : at + 4096] = np.where(shared, left, np.iinfo(np.int64).max).min(1) == bucket
        a, b = a[fresh], b[fresh]
        links = np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
        root = np.arange(len(rows))
        while len(a):
            before = root.copy()
            np.minimum.at(root, b, root[a])
            np.minimum.at(root, a, root[b])
            root = root[root]
            if (before == root).all():
                break
        some = links > 0
        return pa.table({"row": rows[some], "links": links[some].astype(np.int64), "root": rows[root[some]]})

    return run


def link_embeddings(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least `least`.

    `embeddings` needs vec_id, embedding and label; other columns are ignored. Returns one row per input row: vec_id, n_links (other
    rows found to be linked directly), component_id (the smallest vec_id reachable by links) and kept (whether that is its own). A
    null label, and a vector that is null, empty, zero or holds a null or non-finite number, links with nothing; so do
    vectors of different lengths. An empty table gives an empty result.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "embeddings")
    usable = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    vectors = rows.where(usable)
    hashed = vectors.select("row", "embedding").mapInArrow(_hash, "row long, buckets array<long>")
    hashed = stored(hashed, "buckets")
    group = ["label", "length", "bucket"]
    entries = (
        vectors.select("row", "label", F.size("embedding").alias("length"))
        .join(hashed, "row")
        .select("row", "label", "length", F.explode("buckets").alias("bucket"))
    )
    sizes = entries.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = (
        entries.join(sizes, group)
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("row", "bucket"), F.col("blocks")).cast("int"))
        .select("row", *group, "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .select(
            "row", *group, F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"),
            (F.col("own") > F.col("with")).cast("int").alias("side"),
        )
    )
    full = dealt.join(hashed, "row").join(vectors.select("row", "embedding"), "row")
    found = stored(
        full.groupBy(*group, "block", "other").applyInArrow(_verify(least), "row long, links long, root long"), "linked"
    )
    counts = found.groupBy("row").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    ids = stored(rows.select("row", "vec_id").join(roots.withColumnRenamed("id", "row"), "row", "left").join(counts, "row", "left"), "groups")
    firsts = ids.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("first_id"))
    component = F.coalesce("first_id", "vec_id")
    return ids.join(firsts, "root", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
