"""Documents that hold benchmark items, found by fingerprints of item-sized windows.

Everything here is Spark SQL. A window is as many words of a document as an item has, and starts where a shingle that both have in
common puts it; windows without a common shingle cannot be similar. Each window and each item has a 64-bit SimHash of its word
shingles. The fingerprints are cut into one block more than bits may differ, so two of them within that radius agree
in at least one block; a join on blocks finds them all. The blocks are short, so the join also asks for the item whose shingle the
window holds; no window meets other items. What the join finds is verified by the exact weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.stored import stored

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Of 64 bits, fingerprints of sets with this similarity differ in 13 on average, and in more than 25 for about one pair in 7500.
RADIUS = 25
#: Up to so many rows of 24 bytes or less are sent to all executors; larger tables are joined by a shuffle.
MOST_BROADCAST_ROWS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


_GAP = r"[ \x09-\x0D]+"


def _shingles(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The hashes of all runs of `width` words of a text, in order; none for fewer words.

    The words are bound to a lambda variable, so that a text is split once and not for each of its shingles.
    """
    words = F.split(F.regexp_replace(F.translate(text, _UPPER, _LOWER), f"^{_GAP}", ""), _GAP)

    def runs(w: Column) -> Column:
        last = F.size(w) - F.when(F.element_at(w, -1) == "", 1).otherwise(0) - width
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))
        return F.when(last >= 0, hashes)

    return F.element_at(F.transform(F.array(words), runs), 1)


def _fingerprint(shingles: Column) -> Column:
    """The 64-bit SimHash of shingle hashes: each bit is what most of them have there; repeated shingles count again."""

    def bit(b: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda x: F.getbit(x, b) == 1))
        return F.when(2 * ones > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(b)))


def _blocks(fingerprint: Column) -> Column:
    """The numbers of a fingerprint's RADIUS + 1 blocks of two bits (the last has what is left)."""
    width, count = 64 // (RADIUS + 1), RADIUS + 1
    cut = [
        F.shiftrightunsigned(fingerprint, k * width).bitwiseAND(F.lit((1 << (width if k < count - 1 else 64 - width * k)) - 1))
        for k in range(count)
    ]
    return F.array(*(F.lit(k * 1024).cast("long") + c for k, c in enumerate(cut)))


def _similarity(a: Column, b: Column) -> Column:
    """Twice the shared weight over the whole weight; a shingle weighs as often as it occurs."""

    def times(shingles: Column, x: Column) -> Column:
        return F.size(F.filter(shingles, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return 2 * shared / (F.size(a) + F.size(b))


def _small(df: DataFrame) -> DataFrame:
    """The table, with a broadcast hint if it is known to be small. Only for columns of fixed width: lists can be of any length."""
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def _find_short_items(texts: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Where documents hold items of fewer than five words, word for word. Documents are searched only for lengths that some item has."""
    found = None
    for width in range(1, SHINGLE_WORDS):
        own = _shingles(F.col("text"), width)
        items = benchmark.where(F.size(own) == 1).select(F.col("item_id").cast("long").alias("item_id"), F.element_at(own, 1).alias("shingle")).distinct()
        if items.isEmpty():
            continue
        runs = texts.select("doc_id", F.posexplode(own).alias("start", "shingle"))
        here = runs.join(_small(items), "shingle").groupBy("doc_id", "item_id").agg(F.min("start").cast("long").alias("start"))
        here = here.withColumn("similarity", F.lit(1.0))
        found = here if found is None else found.union(here)
    return found


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, start (word number of the best window) and similarity.

    `documents` needs doc_id and text, `benchmark` item_id and text; other columns are ignored. There is one row for each document
    and item with a window of at least this similarity, and none for other documents. Null and empty texts hold nothing,
    and items of fewer than five words are found only word for word. Rows that repeat a doc_id count as
    one document, with what any of them holds.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _shingles(F.col("text")).alias("of_item"))
    items = stored(items.where("of_item is not null").dropDuplicates(["item_id", "of_item"]), "items")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")

    places = items.select("item_id", F.size("of_item").alias("length"), F.posexplode("of_item").alias("at", "shingle"))
    met = (
        texts.select("doc_id", F.posexplode(_shingles(F.col("text"))).alias("position", "shingle"))
        .join(_small(places), "shingle")
        .select("doc_id", F.greatest(F.lit(0), F.col("position") - F.col("at")).alias("start"), "length", "item_id")
    )
    starts = met.groupBy("doc_id", "start", "length").agg(F.collect_set("item_id").alias("items"))
    starts = starts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "items")).alias("starts"))
    starts = stored(starts, "window-starts")

    cut = F.transform("starts", lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"), s["items"].alias("items"), F.slice(F.col("all"), s["start"] + 1, s["length"]).alias("of_window")))
    held = texts.join(starts, "doc_id").select("doc_id", "starts", F.explode(F.array(_shingles(F.col("text")))).alias("all"))
    windows = held.where("all is not null").select("doc_id", F.explode(cut).alias("w")).select("doc_id", "w.*")
    windows = stored(windows.where("size(of_window) > 0").withColumn("window_print", _fingerprint(F.col("of_window"))), "windows")

    prints = items.withColumn("item_print", _fingerprint(F.col("of_item")))
    item_blocks = prints.select("item_id", F.size("of_item").alias("length"), "item_print", F.explode(_blocks(F.col("item_print"))).alias("block"))
    candidates = windows.select("doc_id", "start", "length", "window_print", F.explode("items").alias("item_id"))
    window_blocks = candidates.withColumn("block", F.explode(_blocks(F.col("window_print"))))
    near = (
        window_blocks.join(_small(stored(item_blocks, "item-blocks")), ["item_id", "length", "block"])
        .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("doc_id", "start", "length", "item_id")
        .distinct()
    )
    found = near.join(windows.drop("items"), ["doc_id", "start", "length"]).join(items, "item_id")
    found = found.withColumn("similarity", _similarity(F.col("of_item"), F.col("of_window"))).where(F.col("similarity") >= least)
    best = F.max(F.struct(F.col("similarity"), -F.col("start"))).alias("best")
    found = found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.col2")).cast("long").alias("start"), F.col("best.similarity").alias("similarity")
    )
    short = _find_short_items(texts, benchmark)
    return found if short is None else found.union(short)


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns; rows without doc_id stay."""
    held = stored(find_benchmark_items(documents, benchmark).select("doc_id").distinct(), "held")
    return documents.join(_small(held), "doc_id", "left_anti").select(*documents.columns)
