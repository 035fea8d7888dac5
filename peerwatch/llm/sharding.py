"""Shards of near equal size in which copies of a text stay together, by best-fit-decreasing bin packing.

All documents with equal texts form a group that is never split. The groups go, largest first, into the shard with the least
room that still takes them. A balanced search tree finds that shard, so any number of shards may be open. Groups far smaller than a shard are first
put together by their hash, so what is packed has a bounded number of pieces, however many documents there are.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.positions import with_positions
from peerwatch.llm.stored import stored

#: Groups of less than this part of a shard are put together before they are packed.
PIECES_PER_SHARD = 1024


@dataclass
class _Node:
    key: tuple[int, int]
    weight: float
    left: _Node | None = None
    right: _Node | None = None


class RoomTree:
    """Shards ordered by the room they have left, as a randomly balanced search tree."""

    def __init__(self) -> None:
        self.top: _Node | None = None
        self.weights = random.Random(1)

    def _split(self, node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
        if node is None:
            return None, None
        if node.key < key:
            node.right, after = self._split(node.right, key)
            return node, after
        before, node.left = self._split(node.left, key)
        return before, node

    def _merge(self, a: _Node | None, b: _Node | None) -> _Node | None:
        if a is None or b is None:
            return a or b
        if a.weight > b.weight:
            a.right = self._merge(a.right, b)
            return a
        b.left = self._merge(a, b.left)
        return b

    def add(self, room: int, shard: int) -> None:
        before, after = self._split(self.top, (room, shard))
        self.top = self._merge(self._merge(before, _Node((room, shard), self.weights.random())), after)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least `size`; None if there is none."""
        before, after = self._split(self.top, (size, -1))
        if after is None:
            self.top = before
            return None
        first = after
        while first.left:
            first = first.left
        _, rest = self._split(after, (first.key[0], first.key[1] + 1))
        self.top = self._merge(before, rest)
        return first.key


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """A shard for each size, from 0; as few shards of the given capacity as the rule needs. What is larger has a shard alone."""
    rooms, shards, opened = RoomTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = rooms.take(sizes[i])
        if found is None:
            found, opened = (max(capacity, sizes[i]), opened), opened + 1
        room, shards[i] = found
        rooms.add(room - sizes[i], shards[i])
    return shards


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """A shard below `shards` for each size, with nearly the smallest capacity at which best-fit-decreasing needs no more of them.

    What is larger than an even share of the rest has a shard alone, and the others share what is left.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    alone, rest = 0, sum(sizes)
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > rest:
        rest -= sizes[order[alone]]
        alone += 1
    found = {i: shard for shard, i in enumerate(order[:alone])}
    others, left = order[alone:], shards - alone
    if others:
        own = [sizes[i] for i in others]
        even = -(-rest // left)
        # With this much room any two shards hold more than two even shares, so there cannot be too many of them.
        low, high = max(own[0], even), 2 * even + own[0]
        while high - low > even // 10_000:
            capacity = (low + high) // 2
            low, high = (low, capacity) if max(best_fit_decreasing(own, capacity)) < left else (capacity + 1, high)
        found |= {i: alone + s for i, s in zip(others, best_fit_decreasing(own, high))}
    return [found[i] for i in range(len(sizes))]


def shard_documents(documents: DataFrame, shards: int, pieces_per_shard: int = PIECES_PER_SHARD) -> DataFrame:
    """Put all documents into shards of near equal bytes, equal texts always into the same one.

    Returns a row for each document: doc_id, size (UTF-8 bytes of the text and one more), text_crc32, shard, slot (its place in
    the shard, from 0, in order of doc_id). A null text counts as an empty one. If one text's copies are larger than an even
    share, they have a shard alone. Repeated rows each have a slot. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = stored(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.xxhash64(F.lit(1), text).alias("key2"),
        ),
        "texts",
    )
    groups = stored(keyed.groupBy("key", "key2").agg(F.sum("size").alias("bytes")), "text-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    pieces = shards * pieces_per_shard
    large = F.col("bytes") * pieces >= total
    bundle = F.pmod("key", F.lit(pieces))
    # At most `pieces` groups are large, and at most as many bundles hold the others.
    found = groups.where(large).select("key", "key2", "bytes").union(
        groups.where(~large).groupBy(bundle.alias("key")).agg(F.sum("bytes").alias("bytes")).select("key", F.lit(None).cast("long"), "bytes")
    )
    packed = sorted(found.collect(), key=lambda r: (r["key2"] is None, r["key"], r["key2"] or 0))
    placed = list(zip(packed, even_shards([r["bytes"] for r in packed], shards)))
    spark = documents.sparkSession
    by_text = spark.createDataFrame([(r["key"], r["key2"], s) for r, s in placed if r["key2"] is not None], "key long, key2 long, text_shard int")
    by_bundle = spark.createDataFrame([(r["key"], s) for r, s in placed if r["key2"] is None], "bundle long, bundle_shard int")
    dealt = keyed.join(F.broadcast(by_text), ["key", "key2"], "left").withColumn("bundle", bundle).join(F.broadcast(by_bundle), "bundle", "left")
    return with_positions(
        dealt.select("doc_id", "size", "text_crc32", F.coalesce("text_shard", "bundle_shard").alias("shard")), "shard", ["doc_id", "text_crc32", "size"], "slot"
    )
