"""Merkle proofs, ranked search and shards against brute-force versions, on the given tables and on odd rows."""

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from peerwatch.llm import lexical_search, merkle, queries, sharding

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, position string, tree string"
#: Made up for the test: null columns, an empty and a very long text, repeated rows and ids, and columns that other code uses.
ODD = [
    (None, "No id", "en", "a", 5, "p", "t"),
    (1, None, "en", "a", None, "p", "t"),
    (2, "", "en", None, 0, None, None),
    (3, "The Cat and the cat", None, "b", 19, "p", "t"),
    (3, "The Cat and the cat", None, "b", 19, "p", "t"),
    (4, "Another text with the same id", "", "b", 1, "p", "t"),
    (4, "A cat, a dog", "", "b", 1, "p", "t"),
    (5, "cat " * 300_000 + "end", "de", "c", 7, "p", "t"),
    (6, "Ünïcode Çat\x00\x1f\x7f4 cat_dog", "de", "c", 7, "p", "t"),
]


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_over(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed(*found[-1][i : i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    path = []
    for level in levels[:-1]:
        first = i // 8 * 8
        path.append(("".join(level[first:i]), "".join(level[i + 1 : first + 8])))
        i //= 8
    return path


def expected_proofs(rows) -> Counter:
    trees = defaultdict(list)
    for r in rows:
        trees[r["lang"]].append(r)
    for own in trees.values():
        own.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    low = {n: levels_over([leaf(r, r["text"]) for r in trees[n]]) for n in names}
    top = levels_over([low[n][-1][0] for n in names])
    found = Counter()
    for k, name in enumerate(names):
        for i, r in enumerate(trees[name]):
            path = siblings(low[name], i) + siblings(top, k)
            text = r["text"]
            if text is not None and r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            digest = leaf(r, text)
            for before, after in path:
                digest = hashed(before, digest, after)
            root = top[-1][0]
            found[r["doc_id"], low[name][0][i], low[name][-1][0], root, hashed(*(a + b for a, b in path)), digest, digest == root] += 1
    return found


def check_proofs(spark, folder):
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert Counter(map(tuple, queries.document_proofs(spark, folder).collect())) == expected_proofs(rows)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-documents"))
    spark.createDataFrame(ODD, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_proofs_match_a_plain_tree(spark, data_root):
    check_proofs(spark, f"{data_root}/sf0.01")


def test_proofs_of_odd_rows(spark, odd_folder):
    check_proofs(spark, odd_folder)


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 511, 512])
def test_subtree_paths_lead_to_its_root(leaves):
    digests = np.frombuffer(b"".join(sha256(bytes([i % 256, i // 256])).digest() for i in range(leaves)), np.uint8).reshape(-1, 32)
    tree = merkle.Subtree.build(digests, merkle._height(0, leaves))
    plain = levels_over([d.tobytes().hex() for d in digests])
    assert tree.nodes[0].tobytes().hex() == plain[-1][0]
    assert [[(a.decode(), b.decode()) for a, b in p] for p in tree.paths([])] == [siblings(plain, i) for i in range(leaves)]


def test_every_node_has_its_own_address():
    for levels in range(1, 5):
        found = np.concatenate([merkle.addresses(levels, d, np.arange(8**d)) for d in range(levels)])
        assert sorted(found) == list(range(merkle.node_count(levels)))


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranks(documents, items) -> list[tuple]:
    texts = [(r["doc_id"], Counter(terms_of(r["text"]))) for r in documents]
    n = sum(1 for _, t in texts if t)
    words = sum(sum(t.values()) for _, t in texts)
    holding = Counter(w for _, t in texts for w in t)
    found = []
    for item, text in {(r["item_id"], r["text"]) for r in items}:
        asked = [(w, math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))) for w in terms_of(text)]
        scores = []
        for doc, own in texts:
            m = 25 + 75 * sum(own.values()) * n // max(1, words)
            score = sum(weight * (10**9 * own[w] // (1000 * own[w] + 8 * m)) for w, weight in asked if w in own)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return sorted(found)


def test_search_matches_scoring_every_document(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents, items = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    found = sorted(map(tuple, queries.benchmark_search(spark, folder).collect()))
    assert len(found) == 10 * len(items)
    assert found == expected_ranks(documents, items)


def test_search_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20)
    documents = spark.createDataFrame(ODD, DOCUMENT)
    items = spark.createDataFrame([(1, "cat CAT dog"), (1, "cat CAT dog"), (2, None), (3, "..."), (4, "unseen"), (5, "the çat Çat same")], "item_id long, text string")
    found = lexical_search.search_documents(documents, items)
    assert sorted(map(tuple, found.collect())) == expected_ranks(documents.collect(), items.collect())
    assert lexical_search.search_documents(documents.limit(0), items).count() == 0
    assert lexical_search.search_documents(documents, items.limit(0)).count() == 0


def check_shards(documents, placed):
    assert Counter((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in documents) == Counter(
        (r["doc_id"], r["size"], r["text_crc32"]) for r in placed
    )
    slots, shards = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        shards[r["text_crc32"], r["size"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))
    assert all(len(s) == 1 for s in shards.values())


def test_shards_are_even_and_keep_copies_together(spark, data_root):
    folder = f"{data_root}/sf0.01"
    placed = queries.document_shards(spark, folder).collect()
    check_shards(spark.read.parquet(f"{folder}/documents.parquet").collect(), placed)
    sizes = Counter()
    for r in placed:
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 8 and max(sizes.values()) <= 1.001 * min(sizes.values())


def test_shards_of_odd_rows(spark):
    documents = spark.createDataFrame(ODD, DOCUMENT)
    check_shards(ODD_ROWS := documents.collect(), sharding.shard_documents(documents, 8, pieces_per_shard=1).collect())
    check_shards(ODD_ROWS, sharding.shard_documents(documents, 8).collect())
    assert sharding.shard_documents(documents.limit(0), 8).count() == 0


def test_best_fit_takes_the_tightest_shard():
    # 6 and 5 open two shards of 10; 4 fills the first, 3 goes to the second, and 3 no longer fits anywhere.
    assert sharding.best_fit_decreasing([3, 6, 4, 5, 3], 10) == [1, 0, 0, 1, 2]
    assert sharding.best_fit_decreasing([25, 1], 10) == [0, 1]
    assert sharding.even_shards([100, 1, 1, 1, 1], 3) == [0, 1, 1, 2, 2]
    assert sharding.even_shards([], 8) == [] and sharding.even_shards([5], 1) == [0]
