"""Links between embeddings against a comparison of all pairs."""

import math

import numpy as np

from peerwatch.llm.embedding_dups import link_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 64))
    vectors = np.concatenate([np.repeat(centres, [300, 40, 5, 2, 1, 1], 0) + draw.normal(scale=0.06, size=(349, 64)), draw.normal(size=(150, 64))])
    labels = draw.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(vectors.astype(np.float32), labels))]
    exact = np.array([r[1] for r in rows])
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    close = (exact @ exact.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    found = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= close.sum(1)).all() and links.sum() >= 0.97 * close.sum()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_odd_vectors_link_with_nothing(spark):
    good = [1.0, 2.0, 3.0]
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [1.0, math.nan, 3.0], [math.inf, 2.0, 3.0], [1.0, 2.0]]
    rows = [(1, good, 1, None), (2, [2.0, 4.0, 6.0], 1, None), (3, good, None, None), (4, good, 2, None)]
    rows += [(10 + i, v, 1, None) for i, v in enumerate(odd)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (1, 1), 2: (1, 1)} | {i: (0, i) for i in [3, 4, *range(10, 17)]}
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
