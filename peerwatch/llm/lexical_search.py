"""Ranked search of a corpus by the words of given texts, with trees of documents that share frequent terms.

Documents are first reduced to their terms that some item has, in order of falling document frequency. Documents that begin with
the same terms then share a path of a tree, as in an FP-tree. Every subtree knows the most occurrences of each term and the
least length factor among its documents, which gives a bound on their scores for any item. A depth-first walk leaves out each
subtree that cannot reach the item's best ones so far. Documents of similar length share a tree, which keeps these bounds close.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from peerwatch.llm.stored import stored

#: Length factor: 100 less this, and this times the relative length.
LENGTH_SHARE = 75
#: Items are searched for in blocks of about so many bytes of text, so that what tasks know of them stays small.
BLOCK_BYTES = 1 << 22
#: Cells (documents by terms) of one tree, documents that one branch keeps together, and terms that paths are made of.
TREE_CELLS, LEAF_DOCUMENTS, PATH_TERMS = 1 << 22, 16, 64
#: Pairs of a document and a term that a task holds at a time.
HELD_PAIRS = 1 << 22
_PIECE = 1 << 20

#: Bytes of terms stay (digits, letters, all beyond ASCII), A-Z in lower case; any other becomes a space.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text in order, in lists of bounded length."""
    data, at = (text or "").encode().translate(_TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _restrict(known: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count all terms of each document, and the occurrences of each known one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lengths, found, times = [], [], []
                for text in part.column(1):
                    n, counts = 0, np.zeros(len(known) + 1, np.int64)
                    for words in terms(text.as_py()):
                        n += len(words)
                        counts += np.bincount(np.fromiter(map(known.get, words, repeat(len(known))), np.int64, len(words)), minlength=len(known) + 1)
                    own = np.flatnonzero(counts[:-1])
                    lengths.append(n)
                    found.append(own.astype(np.int32))
                    times.append(counts[own])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                    ["doc_id", "n", "terms", "times"],
                )

    return run


def term_score(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much so many occurrences count in a document of this length factor, as a whole number below 1,000,000."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class DocumentTree:
    """Documents as a tree of their terms, most frequent first. Nodes are numbered depth-first; `after` skips a subtree."""

    def __init__(self, vectors: list[np.ndarray], times: np.ndarray, length: np.ndarray) -> None:
        """vectors: the terms of each document, ascending; times: occurrences, a row for each document and a column for each term."""
        width = min(PATH_TERMS, max(map(len, vectors), default=0))
        paths = np.full((len(vectors), width + 1), times.shape[1])
        for i, own in enumerate(vectors):
            paths[i, : min(width, len(own))] = own[:width]
        self.order = np.lexsort(paths.T[::-1])
        self.paths, self.times, self.length = paths[self.order], times[self.order], length[self.order]
        self.first, self.end, self.after, self.leaf = [], [], [], []
        self._grow(0, len(vectors), 0)
        self.most = np.array([self.times[a:b].max(0) for a, b in zip(self.first, self.end)])
        self.least = np.array([self.length[a:b].min() for a, b in zip(self.first, self.end)])

    def _grow(self, first: int, end: int, depth: int) -> None:
        """Add the subtree of documents that share a path so far; short branches side by side become one leaf."""
        node = len(self.first)
        self.first.append(first)
        self.end.append(end)
        self.after.append(0)
        while depth < self.paths.shape[1] and self.paths[first, depth] == self.paths[end - 1, depth]:
            depth += 1
        small = end - first <= LEAF_DOCUMENTS or depth == self.paths.shape[1]
        self.leaf.append(small)
        if not small:
            column = self.paths[first:end, depth]
            cuts = [*(np.flatnonzero(column[1:] != column[:-1]) + 1 + first).tolist(), end]
            start = first
            for cut, following in zip(cuts, [*cuts[1:], None]):
                if following is None or following - start > LEAF_DOCUMENTS:
                    self._grow(start, cut, depth)
                    start = cut
        self.after[node] = len(self.first)

    def search(self, own: np.ndarray, weight: np.ndarray, enough: Callable[[], int], offer: Callable[[np.ndarray, np.ndarray], None]) -> None:
        """Offer the documents (by number, with scores) of every leaf whose bound reaches what is enough at that time."""
        bounds = term_score(self.most[:, own], self.least[:, None]) @ weight
        node = 0
        while node < len(bounds):
            if bounds[node] < enough():
                node = self.after[node]
                continue
            if self.leaf[node]:
                a, b = self.first[node], self.end[node]
                offer(self.order[a:b], term_score(self.times[a:b, own], self.length[a:b, None]) @ weight)
            node += 1


class _Best:
    """The highest-scoring documents of an item so far; of equal scores, those of smaller doc_id."""

    def __init__(self, most: int) -> None:
        self.most, self.heap = most, []

    def enough(self) -> int:
        return self.heap[0][0] if len(self.heap) == self.most else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.enough()
        for entry in zip(scores[good].tolist(), (-ids[good]).tolist()):
            if len(self.heap) < self.most:
                heapq.heappush(self.heap, entry)
            else:
                heapq.heappushpop(self.heap, entry)


def _search(items: list[tuple[np.ndarray, np.ndarray]], n_terms: int, n_documents: int, n_words: int, most: int):
    """items: for each its terms, ascending, and their weights."""
    per_tree = max(LEAF_DOCUMENTS, TREE_CELLS // max(1, n_terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(most) for _ in items]
        held, pairs = [], 0

        def finish() -> None:
            table = pa.Table.from_batches(held)
            ids = table["doc_id"].to_numpy()
            words = table["n"].to_numpy()
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * words * n_documents // max(1, n_words)
            by_length = np.argsort(length, kind="stable")
            vectors, counts = (table[c].combine_chunks() for c in ("terms", "times"))
            starts, flat, times = vectors.offsets.to_numpy(), vectors.values.to_numpy(), counts.values.to_numpy()
            for at in range(0, len(by_length), per_tree):
                chosen = by_length[at : at + per_tree]
                own = [flat[starts[i] : starts[i + 1]] for i in chosen]
                cells = np.zeros((len(chosen), n_terms), np.int64)
                for row, (i, v) in enumerate(zip(chosen, own)):
                    cells[row, v] = times[starts[i] : starts[i + 1]]
                tree = DocumentTree(own, cells, length[chosen])
                here = ids[chosen]
                for (known, weight), top in zip(items, best):
                    tree.search(known, weight, top.enough, lambda found, scores, top=top: top.offer(here[found], scores))

        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                held.append(part)
                pairs += len(part.column("terms").flatten())
                if pairs >= HELD_PAIRS:
                    finish()
                    held, pairs = [], 0
        if held:
            finish()
        found = [(i, -doc, score) for i, top in enumerate(best) for score, doc in top.heap]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["item", "doc_id", "score"])

    return run


def _search_block(documents: DataFrame, block: list[Row], most: int) -> DataFrame:
    """The best documents of the items of one block."""
    texts = [[w for words in terms(r["text"]) for w in words] for r in block]
    names = sorted(set().union(*texts))
    vectors = stored(documents.mapInArrow(_restrict({w: i for i, w in enumerate(names)}), "doc_id long, n long, terms array<int>, times array<long>"), "term-vectors")
    n_documents, n_words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())

    # Terms are numbered anew, the most frequent first, and those that no document has left out.
    ranked = sorted(holding, key=lambda t: (-holding[t], t))
    number = {names[t]: i for i, t in enumerate(ranked)}
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1))) for t in ranked], np.int64)
    items = []
    for words in texts:
        own, times = np.unique([number[w] for w in words if w in number], return_counts=True)
        items.append((own.astype(np.int64), weights[own.astype(np.int64)] * times))
    anew = np.full(len(names), -1, np.int32)
    anew[ranked] = np.arange(len(ranked))

    def renumbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, flat, times = (batch.column(c) for c in ("terms", "terms", "times"))
            flat, times, ends = anew[sizes.flatten().to_numpy()], times.flatten().to_numpy(), np.cumsum(sizes.value_lengths().to_numpy())
            row = np.repeat(np.arange(batch.num_rows), sizes.value_lengths().to_numpy())
            order = np.lexsort((flat, row))
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(flat[order])), pa.ListArray.from_arrays(offsets, pa.array(times[order]))],
                ["doc_id", "n", "terms", "times"],
            )

    search = _search(items, len(ranked), n_documents, n_words, most)
    found = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(lambda b: search(renumbered(b)), "item long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranks = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    ids = documents.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], "item long, item_id long")
    return ranks.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and all characters beyond ASCII, with A-Z in lower case. A document's score adds up, for each term of
    the item, repeats included, the term's rarity times its damped number of occurrences; longer documents need more of them.
    Only scores above 0 count, equal ones go by ascending doc_id. Null and empty texts have no terms: such documents count
    nowhere, and such items have no rows. Documents without doc_id count in the statistics but are never returned. Repeated
    items are taken once, repeated documents each by itself. Other columns do not matter.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [_search_block(documents, asked.where(block == b).collect(), most) for b in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found
