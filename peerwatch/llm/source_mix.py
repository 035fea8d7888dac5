"""Mix the documents of several sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled but repeatable order, served as often as the
budget asks for. A document's virtual finish time is the number of words its source has served by its end,
divided by the source's target. All sources' documents are ranged by finish time, and the mix is what comes before
the total budget is used up. Long documents are served in packets, as in a network, so that one of
them cannot hold up its source; only the last document of a source may be taken in part, from its start.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peerwatch.llm.stored import stored
from peerwatch.llm.words import word_counts

WEIGHTS = (3, 1, 2)
BUDGET_PERCENT = 150
MOST_REPEATS = 2
PACKET_WORDS = 500
#: Running totals are taken over blocks of the shuffled order and of time, which keeps every group small.
ORDER_BLOCKS_LOG2 = 12
TIME_BLOCKS = 4096


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(word_counts(batch.column(2)), pa.int64())],
            ["doc_id", "source", "size"],
        )


def share_out(sizes: Sequence[int], weights: Sequence[float], budget: float, most_repeats: float) -> list[float]:
    """Split a budget by weight, no share above `most_repeats` times its size; what is over goes to the others."""
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    while open_ and budget > 0:
        unit = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(most_repeats * sizes[i]) if full else unit * weights[i]
            budget -= targets[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def source_targets(sized: DataFrame, weights: Sequence[float], budget_percent: float, most_repeats: float) -> DataFrame:
    """One row per source: its size and target. Sources by code point, null last, take the weights in turn."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = sizes.orderBy(F.asc_nulls_last("source")).collect()
    own = [weights[i % len(weights)] for i in range(len(rows))]
    total = sum(r.source_size for r in rows)
    targets = share_out([r.source_size for r in rows], own, total * budget_percent / 100, most_repeats)
    return sized.sparkSession.createDataFrame(
        [(r.source, r.source_size, t) for r, t in zip(rows, targets)], "source string, source_size long, target double"
    )


def _same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    condition = F.lit(True)
    for name in names:
        condition &= left[name].eqNullSafe(right[name])
    return condition


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_percent: float = BUDGET_PERCENT,
    most_repeats: int = MOST_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document a mix takes: doc_id, size, source_size, target, taken.

    `documents` needs doc_id, source and text; other columns are ignored. The result has one row per input row. A
    null or empty text has size 0 and gives nothing; a null source is a source of its own. Of equal rows, either may
    be the one that is taken. Reruns give the same mix. An empty table gives an empty result.
    """
    sized = stored(
        documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
            _count_words, "doc_id long, source string, size long"
        ),
        "word-counts",
    )
    targets = source_targets(sized, weights, budget_percent, most_repeats)
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = sized.withColumn("place", order).withColumn("block", F.shiftrightunsigned("place", 64 - ORDER_BLOCKS_LOG2))
    so_far = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("source", "block").agg(F.sum("size").alias("words"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))).drop("words")
    blocks = blocks.join(targets, _same(blocks, targets, "source")).drop(targets["source"])
    inside = Window.partitionBy("source", "block").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = placed.withColumn("inside", F.sum("size").over(inside)).withColumn(
        "row", F.row_number().over(Window.partitionBy("source", "block").orderBy("place", "doc_id", "size"))
    )
    queued = queued.join(blocks, _same(queued, blocks, "source", "block")).drop(blocks["source"]).drop(blocks["block"])
    queued = stored(queued.withColumn("start", F.col("before") + F.col("inside") - F.col("size")), "queues")

    packet = F.least(F.lit(PACKET_WORDS), F.col("size") - F.col("packet") * PACKET_WORDS)
    end = F.col("start") + F.col("packet") * PACKET_WORDS + packet + F.col("pass") * F.col("source_size")
    packets = (
        queued.where("size > 0 and target > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / PACKET_WORDS).cast("int"))).alias("packet"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("pass"))
        .select("source", "block", "row", "doc_id", packet.alias("words"), (end / F.col("target")).alias("finish"))
        .withColumn("time", F.least(F.floor(F.col("finish") * TIME_BLOCKS), F.lit(2 * TIME_BLOCKS)))
    )
    budget = targets.agg(F.round(F.sum("target"))).first()[0] or 0
    last, room = 2 * TIME_BLOCKS + 1, 0
    for r in packets.groupBy("time").agg(F.sum("words").alias("words")).orderBy("time").collect():
        if r.words > budget:
            last, room = r.time, budget
            break
        budget -= r.words
    ranged = Window.orderBy("finish", "source", "block", "row").rowsBetween(Window.unboundedPreceding, 0)
    edge = packets.where(F.col("time") == last).withColumn("used", F.sum("words").over(ranged))
    edge = edge.withColumn("words", F.greatest(F.lit(0), F.least("words", F.lit(room) - F.col("used") + F.col("words"))).cast("long"))
    served = packets.where(F.col("time") < last).unionByName(edge.drop("used"))
    taken = served.groupBy("source", "block", "row").agg(F.sum("words").alias("taken"))
    return (
        queued.join(taken, _same(queued, taken, "source", "block", "row"), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(documents: DataFrame, taken: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with their own columns: a row for each time, always with the whole text.

    The document at which the mix of a source ends is taken whole, so that a source exceeds its share by less than one document.
    `documents` should hold each doc_id once; `taken` is the result of mix_sources over them. Rows without doc_id cannot be told apart in it,
    so they are taken once each.
    """
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    takes = taken.where("taken > 0").select(F.col("doc_id").alias("_id"), F.explode(F.sequence(F.lit(1), times)).alias("_time"))
    mixed = documents.join(takes, documents["doc_id"] == takes["_id"]).select(*(documents[c] for c in documents.columns))
    return mixed.union(documents.where("doc_id is null"))
