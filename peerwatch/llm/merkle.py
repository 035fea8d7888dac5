"""A Merkle tree over the rows of a corpus, kept as a table of small subtrees in van Emde Boas order.

Every document is a leaf. The leaves of a language, in order of doc_id, form a tree of eight children a node, and the roots of
the languages form one more tree. A tree is cut into aligned subtrees of three levels. One row of the manifest holds one subtree
as an array of digests: the upper half of its levels first, then each subtree below them, each again laid out in this way. Nodes
that a proof needs thus lie close together, and their places are computed, not stored. The roots of the subtrees are the leaves
of the next row of subtrees, until one is left. So no task ever holds more than one subtree, at any size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.positions import with_positions
from peerwatch.llm.stored import stored

CHILDREN = 8
SUBTREE_LEVELS = 3
SUBTREE_LEAVES = CHILDREN**SUBTREE_LEVELS
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
_HEX = 64

#: For each step to the root: hex digests of the siblings before and after.
Path = list[tuple[bytes, bytes]]


def leaf_digest(**replaced: Column) -> Column:
    """SHA-256 of a document: each of its columns as its UTF-8 length, a colon and its text, or '-' if it is null."""
    parts = []
    for name in COLUMNS:
        text = replaced.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def node_count(levels: int) -> int:
    """Nodes of a full tree of so many levels."""
    return (CHILDREN**levels - 1) // (CHILDREN - 1)


def addresses(levels: int, depth: int, nodes: np.ndarray) -> np.ndarray:
    """Where nodes of one depth lie in a tree of `levels` levels that is split at half its height again and again."""
    if levels == 1:
        return np.zeros_like(nodes)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth, nodes)
    lower, width = levels - upper, CHILDREN ** (depth - upper)
    return node_count(upper) + nodes // width * node_count(lower) + addresses(lower, depth - upper, nodes % width)


class Subtree:
    """The digests of one subtree; its root lies first."""

    def __init__(self, height: int, leaves: int, data: bytes | np.ndarray) -> None:
        self.height, self.nodes = height, np.frombuffer(data, np.uint8).reshape(-1, 32)
        self.sizes = [leaves]
        for _ in range(height):
            self.sizes.insert(0, -(-self.sizes[0] // CHILDREN))

    @classmethod
    def build(cls, leaves: np.ndarray, height: int) -> Subtree:
        """The tree over an array of digests; a node is the hash of the hex digests of its children, even of a single one."""
        tree = cls(height, len(leaves), np.zeros((node_count(height + 1), 32), np.uint8))
        tree.nodes = tree.nodes.copy()
        level = leaves
        for depth in range(height, -1, -1):
            tree.nodes[addresses(height + 1, depth, np.arange(len(level)))] = level
            if depth:
                text, run = level.tobytes().hex().encode(), _HEX * CHILDREN
                digests = b"".join(sha256(text[i : i + run]).digest() for i in range(0, len(text), run))
                level = np.frombuffer(digests, np.uint8).reshape(-1, 32)
        return tree

    def level(self, depth: int) -> bytes:
        """All digests of a depth in order, in hex."""
        return self.nodes[addresses(self.height + 1, depth, np.arange(self.sizes[depth]))].tobytes().hex().encode()

    def paths(self, above: Path) -> list[Path]:
        """For each leaf its siblings, level by level, up to the root of this tree and then on through `above`."""
        paths = [above]
        for depth in range(1, self.height + 1):
            text, run, ways = self.level(depth), _HEX * CHILDREN, []
            for i in range(self.sizes[depth]):
                siblings = text[i // CHILDREN * run : (i // CHILDREN + 1) * run]
                own = i % CHILDREN * _HEX
                ways.append([(siblings[:own], siblings[own + _HEX :]), *paths[i // CHILDREN]])
            paths = ways
        return paths


def _packed(path: Path) -> bytes:
    return b"".join(bytes([len(a) // _HEX, len(b) // _HEX]) + bytes.fromhex((a + b).decode()) for a, b in path)


def _unpacked(data: bytes) -> Path:
    path, at = [], 0
    while at < len(data):
        before, after = data[at] * _HEX, data[at + 1] * _HEX
        end = at + 2 + (before + after) // 2
        text = data[at + 2 : end].hex().encode()
        path.append((text[:before], text[before:]))
        at = end
    return path


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _height(block: int, leaves: int) -> int:
    """Levels above the leaves: as few as lead to one root if the tree has no other subtree, else as many as all have."""
    if block or leaves == SUBTREE_LEAVES:
        return SUBTREE_LEVELS
    return next(h for h in range(SUBTREE_LEVELS + 1) if CHILDREN**h >= leaves)


def _build(key: tuple, nodes: pa.Table) -> pa.Table:
    tree, block = (k.as_py() for k in key)
    nodes = nodes.sort_by("position")
    built = Subtree.build(_digests(nodes["digest"]), _height(block, nodes.num_rows))
    row = {"tree": tree, "block": block, "height": built.height, "leaves": nodes.num_rows, "nodes": built.nodes.tobytes(), "root": built.nodes[0].tobytes()}
    return pa.Table.from_pylist([row])


SUBTREES = "tree string, block long, height long, leaves long, nodes binary, root binary"
_BLOCK = f"position div {SUBTREE_LEAVES} as block"


def build_subtrees(nodes: DataFrame) -> list[DataFrame]:
    """The subtrees over nodes (tree, position, digest), row by row from the leaves up, until each tree has one root."""
    rows = []
    while True:
        subtrees = stored(nodes.selectExpr("tree", _BLOCK, "position", "digest").groupBy("tree", "block").applyInArrow(_build, SUBTREES), "subtrees")
        rows.append(subtrees)
        if subtrees.where("block > 0").isEmpty():
            return rows
        nodes = subtrees.select("tree", F.col("block").alias("position"), F.col("root").alias("digest"))


def _leaf_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            paths = Subtree(row["height"], row["leaves"], row["nodes"]).paths(_unpacked(row["path"]))
            first = row["block"] * SUBTREE_LEAVES
            yield pa.RecordBatch.from_pylist(
                [{"tree": row["tree"], "block": first + i, "path": _packed(p), "top": row["top"]} for i, p in enumerate(paths)]
            )


def _paths_down(rows: list[DataFrame], above: DataFrame) -> DataFrame:
    """For the root of each lowest subtree, its siblings up to the top: tree, block, path, top."""
    for subtrees in reversed(rows):
        above = stored(subtrees.join(above, ["tree", "block"]).mapInArrow(_leaf_paths, "tree string, block long, path binary, top binary"), "paths")
    return above


def _prove(leaves: pa.Table, subtrees: pa.Table) -> pa.Table:
    (subtree,) = subtrees.to_pylist()
    paths = Subtree(subtree["height"], subtree["leaves"], subtree["nodes"]).paths(_unpacked(subtree["path"]))
    leaves = leaves.sort_by("position")
    proofs, folded = [], []
    for path, own, presented in zip(paths, leaves["digest"].to_pylist(), leaves["presented"].to_pylist()):
        proofs.append(sha256(b"".join(a + b for a, b in path)).hexdigest())
        digest = (own if presented is None else presented).hex()
        for before, after in path:
            digest = sha256(before + digest.encode() + after).hexdigest()
        folded.append(digest)
    n = len(proofs)
    return pa.table(
        {
            "doc_id": leaves["doc_id"],
            "leaf": [d.hex() for d in leaves["digest"].to_pylist()],
            "subroot": [subtree["subroot"].hex()] * n,
            "root": [subtree["top"].hex()] * n,
            "proof_sha256": proofs,
            "folded_root": folded,
            "verified": [f == subtree["top"].hex() for f in folded],
        }
    )


PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def prove_documents(documents: DataFrame, presented: Column | None = None) -> DataFrame:
    """Build the tree over all documents, then prove each of them against its root.

    `presented` is the digest that someone shows for a row in place of the stored one; where it is null, the row's own digest is
    proved. Returns a row for each document: doc_id, leaf, subroot (of its language), root, proof_sha256 (hash of all siblings
    on the way up), folded_root (what the presented digest and the siblings lead to) and verified (that this is the root).
    Rows of equal doc_id follow one another by digest. Rows without doc_id come first, and rows without lang form a tree of
    their own. Columns other than those of a document do not count. An empty table gives no rows.
    """
    shown = F.lit(None).cast("binary") if presented is None else presented
    # A mark before the language keeps null apart from the empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    digests = documents.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf_digest().alias("digest"), shown.alias("presented"))
    leaves = with_positions(stored(digests, "leaves"), "tree", ["doc_id", "digest"])

    languages = build_subtrees(leaves)
    subroots = languages[-1].select("tree", F.col("root").alias("subroot"))
    placed = stored(with_positions(subroots.withColumn("corpus", F.lit("")), "corpus", ["tree"]), "languages")
    corpus = build_subtrees(placed.select(F.col("corpus").alias("tree"), "position", F.col("subroot").alias("digest")))

    nothing_above = corpus[-1].select("tree", "block", F.lit(b"").alias("path"), F.col("root").alias("top"))
    to_root = _paths_down(corpus, nothing_above).select(F.col("block").alias("position"), "path", "top")
    above = placed.join(to_root, "position").select("tree", F.lit(0).cast("long").alias("block"), "path", "top")
    lowest = languages[0].join(_paths_down(languages[1:], above), ["tree", "block"]).join(subroots, "tree")
    return leaves.selectExpr("*", _BLOCK).groupBy("tree", "block").cogroup(lowest.groupBy("tree", "block")).applyInArrow(_prove, PROOFS)
