"""Documents whose word-shingle sets have a Jaccard similarity of at least a threshold, and their groups.

The join is exact and follows the set-relation method: an inverted index whose lists are skipped by
position, and answers derived from those of a very similar set.

1. Texts with equal shingle sets form one class; only one set of each class is joined.
2. Shingles that no other text has cannot be shared. A set that is left with less than the threshold
   share of its shingles has no partner at all, and most texts end here.
3. The remaining sets are ordered from rare to frequent shingles and only their first positions are
   indexed. Of a list, the entries whose positions and sizes rule the threshold out are skipped.
4. Every set is first compared with one leading set of its lists. All sets similar to a leader
   share its answers, so that lists which hold one group are done. Only sets of different groups that
   meet in a list, and whose bit parities do not rule the threshold out, are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peerwatch.llm.components import connected_components
from peerwatch.llm.stored import partitions, stored
from peerwatch.llm.words import SHINGLE_WORDS, mix, shingle_sets

THRESHOLD_PERCENT = 80
#: A shingle of at least this many texts of one Arrow batch is reported as locally frequent ...
BATCH_FREQUENT = 16
#: ... and is frequent if those reports add up to one text in so many. A text of n shingles adds n, so there
#: are at most as many frequent shingles as the mean set size times this number.
FREQUENT_SHARE = 1000
#: So many texts of an Arrow batch are worked on at a time.
TEXTS = 2500
#: The rank of frequent shingles in the order from rare to frequent; other ranks are counts up to here.
LAST_RANK = 65535
#: So many 64-bit words hold the parities of a set's shingles by bit. Sets that differ in n shingles differ in n bits at most.
PARITY_WORDS = 8


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def _summaries(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = list(shingle_sets(batch.column(1), width))
            keys = [_set_key(s) for s in sets]
            distinct = dict(zip(keys, sets))
            shingles, texts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
            often = texts >= BATCH_FREQUENT
            frequent = [list(zip(shingles[often].view(np.int64).tolist(), texts[often].tolist()))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(
                        [[{"shingle": s, "texts": n} for s, n in frequent[0]]] + [None] * (len(sets) - 1),
                        pa.list_(pa.struct([("shingle", pa.int64()), ("texts", pa.int64())])),
                    ),
                ],
                ["doc_id", "n_shingles", "set_key", "frequent"],
            )

    return run


_PARTS = "bucket long, batch long, kind int, texts binary, shingles binary, ranks binary"


def _part(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = ["bucket", "batch", "kind", "texts", "shingles", "ranks"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _steps(texts: np.ndarray) -> bytes:
    """Ascending text numbers as differences, which shuffle compression shrinks to little."""
    return np.diff(texts, prepend=0).astype(np.uint16).tobytes()


def _numbers(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.uint16), dtype=np.int64)


def _deal(width: int, buckets: int, frequent: Broadcast):
    """Send each Arrow batch's shingles to buckets by value, and its frequent ones with a list of its sets.

    A batch is named by its partition and its number there: batches of different partitions may hold the same sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, seen = frequent.value, set()
        partition, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                name, home = (partition << 32) + number, (partition + number) % buckets
                number += 1
                fresh = {}
                for s in shingle_sets(batch.column(0).slice(at, TEXTS), width):
                    if len(s) and (key := _set_key(s)) not in seen:
                        seen.add(key)
                        fresh[key] = s
                if not fresh:
                    continue
                keys, sizes = np.array(list(fresh), np.int64), np.array([len(s) for s in fresh.values()])
                shingles, texts = np.concatenate(list(fresh.values())), np.repeat(np.arange(len(keys)), sizes)
                often = np.isin(shingles, hot)
                rows = [(home, name, 0, keys.tobytes(), sizes.astype(np.int64).tobytes(), None)]
                rows.append((home, name, 1, _steps(texts[often]), shingles[often].tobytes(), None))
                shingles, texts = shingles[~often], texts[~often]
                bucket = (shingles >> np.uint64(20)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint32), kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                for k in range(buckets):
                    own = order[ends[k] : ends[k + 1]]
                    if len(own):
                        rows.append((k, name, 2, _steps(texts[own]), shingles[own].tobytes(), None))
                yield _part(rows)

    return run


def _count(table: pa.Table) -> pa.Table:
    """Of one bucket: send shingles that several texts have back to their batches, with the number of texts."""
    rows, back = table.to_pylist(), []
    own = [r for r in rows if r["kind"] == 2]
    for r in rows:
        if r["kind"] < 2:
            ranks = None if r["kind"] == 0 else np.full(len(r["shingles"]) // 8, LAST_RANK, np.uint16).tobytes()
            back.append((r["bucket"], r["batch"], r["kind"], r["texts"], r["shingles"], ranks))
    if own:
        parts = [np.frombuffer(r["shingles"], np.uint64) for r in own]
        _, where, texts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        texts = np.minimum(texts, LAST_RANK - 1).astype(np.uint16)[where]
        first = 0
        for r, part in zip(own, parts):
            ranks = texts[first : first + len(part)]
            first += len(part)
            shared = ranks > 1
            if shared.any():
                numbers = _steps(_numbers(r["texts"])[shared])
                back.append((r["bucket"], r["batch"], 2, numbers, part[shared].tobytes(), ranks[shared].tobytes()))
    return pa.Table.from_batches([_part(back)]) if back else pa.table(_part([(0, 0, 0, b"", b"", b"")])).slice(1)


def _keep(percent: int):
    """Of one batch: the sets that share enough shingles with others, these ordered from rare to frequent."""

    def run(table: pa.Table) -> pa.Table:
        keys = sizes = np.zeros(0, np.int64)
        texts, shingles, ranks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)]
        for r in table.to_pylist():
            if r["kind"] == 0:
                keys, sizes = np.frombuffer(r["texts"], np.int64), np.frombuffer(r["shingles"], np.int64)
            else:
                texts.append(_numbers(r["texts"]))
                shingles.append(np.frombuffer(r["shingles"], np.uint64))
                ranks.append(np.frombuffer(r["ranks"], np.uint16))
        text, shingle, rank = np.concatenate(texts), np.concatenate(shingles), np.concatenate(ranks)
        shared = np.bincount(text, minlength=len(keys))
        kept = 100 * shared >= percent * sizes
        use = kept[text]
        text, shingle, rank = text[use], shingle[use], rank[use]
        bits = 64 * PARITY_WORDS
        place = (np.cumsum(kept) - 1)[text] * bits + (shingle % np.uint64(bits)).astype(np.int64)
        parities = np.packbits(np.bincount(place, minlength=bits * int(kept.sum())) & 1).view(np.int64)
        order = np.lexsort((shingle, rank, text))
        ends = np.cumsum(np.where(kept, shared, 0)[kept])
        values = pa.array(shingle[order].view(np.int64))
        return pa.table(
            {
                "set_key": keys[kept],
                "size": sizes[kept],
                "shingles": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values),
                "parities": pa.ListArray.from_arrays(np.arange(0, len(parities) + 1, PARITY_WORDS, dtype=np.int32), parities),
            }
        )

    return run


def _similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return shared * 100 >= (a + b - shared) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those that are similar by their whole sets."""
    left = sets.select(F.col("set_key").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b").where(_similar(shared, F.col("size_a"), F.col("size_b"), percent)).select("a", "b")
    )


def _frequent(summaries: DataFrame) -> np.ndarray:
    """The shingles that at least one text in FREQUENT_SHARE has; their number is bounded (see there)."""
    texts = summaries.count()
    found = summaries.where("frequent is not null").select(F.inline("frequent")).groupBy("shingle").agg(F.sum("texts").alias("texts"))
    rows = found.where(F.col("texts") * FREQUENT_SHARE >= texts).select("shingle").toArrow()
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def shared_sets(documents: DataFrame, summaries: DataFrame, percent: int, width: int) -> DataFrame:
    """The distinct sets that may have a partner: set_key, size, the shingles that other texts have too, and their parities."""
    buckets = 4 * partitions(documents)
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent(summaries))
    dealt = documents.select("text").mapInArrow(_deal(width, buckets, frequent), _PARTS)
    counted = dealt.groupBy("bucket").applyInArrow(_count, _PARTS)
    kept = counted.groupBy("batch").applyInArrow(_keep(percent), "set_key long, size long, shingles array<long>, parities array<long>")
    return kept.groupBy("set_key").agg(*(F.first(c).alias(c) for c in ("size", "shingles", "parities")))


def index_lists(sets: DataFrame, percent: int) -> DataFrame:
    """The entries of the inverted index: shingle, set_key, size and position in the order from rare to frequent.

    Two similar sets of sizes n and m share one of the first n - ceil(percent n / 100) + 1 shingles of either.
    Shingles of a single text come first in the order; they take positions but need no entry.
    """
    alone = F.col("size") - F.size("shingles")
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    entries = sets.select("set_key", "size", alone.alias("alone"), F.slice("shingles", F.lit(1), F.greatest(first - alone, F.lit(0)).cast("int")).alias("own"))
    return entries.select("set_key", "size", "alone", F.posexplode("own").alias("at", "shingle")).select(
        "shingle", "set_key", "size", (F.col("alone") + F.col("at")).alias("position")
    )


def _with_groups(entries: DataFrame, links: DataFrame | None) -> DataFrame:
    """The entries of lists in which several groups meet, each with its group's root."""
    if links is None:
        grouped = entries.withColumn("root", F.col("set_key"))
    else:
        roots = connected_components(links).withColumnRenamed("id", "set_key")
        grouped = entries.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    grouped = stored(grouped, "lists")
    central = F.struct("position", "set_key")
    lists = grouped.groupBy("shingle").agg(
        F.min_by("set_key", central).alias("lead"), F.min_by("root", central).alias("lead_root"),
        F.min("root").alias("first_root"), F.max("root").alias("last_root"),
    )
    return grouped.join(lists.where("first_root <> last_root").drop("first_root", "last_root"), "shingle")


def _leader_pairs(met: DataFrame, tried: DataFrame | None) -> DataFrame:
    """Each set with the leading set of another group that it meets in most lists, but no pair of `tried` again.

    A list is led by the set that has the shingle in the lowest position, which is the one with the fewest shingles of
    its own: of a text and its altered copies, that is the text, and all of them are similar to it.
    """
    votes = met.where("root <> lead_root").groupBy("set_key", "lead").agg(F.count(F.lit(1)).alias("votes"))
    if tried is not None:
        votes = votes.join(tried.select(F.col("a").alias("set_key"), F.col("b").alias("lead")), ["set_key", "lead"], "left_anti")
    best = votes.groupBy("set_key").agg(F.max_by("lead", F.struct("votes", "lead")).alias("b"))
    return best.select(F.col("set_key").alias("a"), "b")


def _other_pairs(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets of different groups that can still be similar by the lists in which they meet.

    Sets of sizes n and m are similar if (100 + percent) d <= (100 - percent) (n + m), where d is the number of shingles that only
    one of them has. The shingles of a single text and the parities that differ give a lower bound of d.
    """
    met = met.join(sets.select("set_key", (F.col("size") - F.size("shingles")).alias("alone"), "parities"), "set_key")
    left, right = (
        met.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("set_key", "size", "position", "root", "alone", "parities")))
        for side in "ab"
    )
    differ = F.col("alone_a") + F.col("alone_b")
    for k in range(PARITY_WORDS):
        differ += F.bit_count(F.get("parities_a", F.lit(k)).bitwiseXOR(F.get("parities_b", F.lit(k))))
    a, b, i, j = (F.col(c) for c in ("size_a", "size_b", "position_a", "position_b"))
    before, after = F.least(i, j) + 1, F.least(a - i, b - j) - 1
    possible = (F.col("root_a") < F.col("root_b")) & ((before + after) * (100 + percent) >= (a + b) * percent)
    possible &= differ * (100 + percent) <= (a + b) * (100 - percent)
    pairs = left.join(right, (left["shingle"] == right["shingle"]) & possible)
    counted = pairs.groupBy(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b")).agg(
        F.count(F.lit(1)).alias("met"), F.first("size_a").alias("size_a"), F.first("size_b").alias("size_b")
    )
    beyond = F.greatest(*(F.ceil(F.col(c) * percent / 100) - 1 for c in ("size_a", "size_b")))
    most = F.col("met") + beyond
    return counted.where(most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent).select("a", "b")


def similar_sets(sets: DataFrame, percent: int = THRESHOLD_PERCENT, leader_rounds: int = 2) -> DataFrame:
    """Links (a, b) between set keys whose components are those of all similar pairs."""
    entries = stored(index_lists(sets, percent), "entries")
    links = tried = None
    for _ in range(leader_rounds):
        pairs = stored(_leader_pairs(_with_groups(entries, links), tried), "leader-pairs")
        tried = pairs if tried is None else tried.union(pairs)
        found = _verified(pairs, sets, percent)
        links = stored(found if links is None else links.union(found), "links")
    return links.union(_verified(_other_pairs(_with_groups(entries, links), sets, percent), sets, percent))


def group_similar_texts(
    documents: DataFrame, percent: int = THRESHOLD_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least `percent` of their shingle sets.

    `documents` needs doc_id (long) and text; other columns are ignored. Returns one row per input row:
    doc_id, n_shingles (size of the set) and component_id (the smallest doc_id reachable by links).
    A null or empty text, or one of white space only, has no shingles and is alone. Rows that repeat a doc_id are
    kept as rows. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    summary = "doc_id long, n_shingles long, set_key long, frequent array<struct<shingle:long,texts:long>>"
    summaries = stored(texts.mapInArrow(_summaries(width), summary), "shingle-sets")
    sets = stored(shared_sets(texts, summaries, percent, width), "shared-sets")
    roots = connected_components(similar_sets(sets, percent)).withColumnRenamed("id", "set_key")
    classes = summaries.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    rooted = stored(classes.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key")), "classes")
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(firsts, "root").select("set_key", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("set_key"))
    return (
        summaries.select("doc_id", "n_shingles", alone.alias("set_key"))
        .join(members, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def first_of_groups(documents: DataFrame) -> DataFrame:
    """One document of each group, with its own columns: the one with the smallest doc_id, once if its text is repeated.

    Documents without shingles are no duplicates of each other and all stay, as do rows without doc_id. Different texts under one
    doc_id all stay if one of them does.
    """
    groups = group_similar_texts(documents)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    own = F.col("doc_id").cast("long")
    kept = documents.join(first, own == first["_first"], "left_semi")
    once = kept.withColumn("_once", F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))).where("_once = 1")
    return once.select(*documents.columns).unionByName(documents.where(own.isNull()))
