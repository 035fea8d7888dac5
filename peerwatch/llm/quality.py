"""A text quality classifier that needs no labelled rows.

Simple heuristics vote on every text, each on some texts only and none of them always right. Expectation-maximisation over the
counts of vote patterns in the whole corpus estimates how accurate each heuristic is and how likely each pattern is a good text.
These likelihoods are the training labels of a linear scorer over hashed character patterns, which then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.words import mix, slices, text_buffers, word_bounds, word_hashes

#: The scorer is fitted on at most this many texts, chosen by a hash of their doc_id. Votes are counted over all texts.
MOST_TRAINING_TEXTS = 6000
PATTERNS = 1024
LEAST_SCORE = 0.1

_CLASS = np.full(256, 1, np.uint8)
for _name, _chars in enumerate(
    (b" ", b"\t\n\r\x0b\x0c", b"0123456789", bytes(range(97, 123)), bytes(range(65, 91)), b".,;:", b"!?", b"'\"()-", b"*#$%&", b"|", b"<>{}[]=/\\_@+~^`"),
    2,
):
    _CLASS[list(_chars)] = _name
_LOWER, _UPPER, _SYMBOL, _SHOUT, _BAR = 5, 6, 10, 8, 11
_PATTERN = (mix(np.arange(1, 1 + 16**4, dtype=np.uint64)) % np.uint64(PATTERNS)).astype(np.int64)

#: What each heuristic measures, from which value on it calls a text bad, and up to which value it has no complaint. One more
#: heuristic calls a text good if none has a complaint. All abstain otherwise.
HEURISTICS = {
    "symbols per word": (0.5, 0.1),
    "upper case among letters": (0.5, 0.2),
    "words that repeat the one before": (0.3, 0.1),
    "exclamations per word": (0.4, 0.1),
    "bars per word": (0.3, 0.05),
    "words seen before in the text": (0.9, 0.7),
}


def measures(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts: the heuristics' values (a row for each text), and hashed character pattern shares."""
    offsets, data = text_buffers(texts)
    for (a, b), (hashes, counts) in zip(slices(offsets), word_hashes(texts)):
        kinds = _CLASS[data[offsets[a] : offsets[b]]].astype(np.int64)
        starts = offsets[a : b + 1] - offsets[a]
        grams = _PATTERN[kinds[:-3] << 12 | kinds[1:-2] << 8 | kinds[2:-1] << 4 | kinds[3:]] if len(kinds) > 3 else kinds[:0]
        values, patterns = np.zeros((b - a, len(HEURISTICS))), np.zeros((b - a, PATTERNS), np.float32)
        first = 0
        for i, n in enumerate(counts.tolist()):
            words, first = hashes[first : first + n], first + n
            if not n:
                continue
            own = np.bincount(kinds[starts[i] : starts[i + 1]], minlength=16)
            values[i] = (
                own[_SYMBOL] / n,
                own[_UPPER] / max(1, own[_UPPER] + own[_LOWER]),
                np.count_nonzero(words[1:] == words[:-1]) / n,
                own[_SHOUT] / n,
                own[_BAR] / n,
                1 - len(np.unique(words)) / n,
            )
            share = np.bincount(grams[starts[i] : max(starts[i], starts[i + 1] - 3)], minlength=PATTERNS)
            patterns[i] = np.sqrt(share / max(1, share.sum()))
        repeats = (values[:, 2] * 4).astype(int) + 4 * (values[:, 5] * 4).astype(int)
        patterns[np.arange(b - a), repeats] += 1
        yield values, patterns


def votes(values: np.ndarray) -> np.ndarray:
    """One number for each text that holds all votes: a bit for each heuristic, the last for the one that votes good."""
    bad, fine = np.array(list(HEURISTICS.values())).T
    cast = np.hstack([values >= bad, (values <= fine).all(1, keepdims=True)])
    return (cast << np.arange(cast.shape[1])).sum(1)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 << len(HEURISTICS), np.int64)
    for batch in batches:
        for values, _ in measures(batch.column(0)):
            np.add.at(counts, votes(values), 1)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["votes", "texts"])


def fit_labels(patterns: np.ndarray, texts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely a good text is for every vote pattern, by expectation-maximisation over the patterns' counts.

    Of each heuristic it estimates how often it votes on good and on bad texts. It starts from texts that any heuristic calls
    bad against all others.
    """
    cast = patterns[:, None] >> np.arange(len(HEURISTICS) + 1) & 1
    likely = np.where(cast[:, :-1].any(1), 0.1, 0.9)
    for _ in range(rounds):
        score = np.zeros(len(patterns))
        for share, sign in ((likely, 1), (1 - likely, -1)):
            weight = share * texts
            often = (weight @ cast + 0.5) / (weight.sum() + 1)
            score += sign * (np.log((weight.sum() + 1) / (texts.sum() + 2)) + cast @ np.log(often) + (1 - cast) @ np.log(1 - often))
        likely = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return likely


def _training(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for values, patterns in measures(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(votes(values)), pa.array([p.tobytes() for p in patterns])], ["votes", "patterns"])


def fit_scorer(patterns: np.ndarray, likely: np.ndarray, rounds: int = 400, rate: float = 4.0) -> np.ndarray:
    """Weights of a logistic scorer (the last is the constant), both classes with the same total weight."""
    x = np.hstack([patterns, np.ones((len(patterns), 1), np.float32)])
    share = np.clip(likely.mean() if len(likely) else 0.5, 0.01, 0.99)
    weight = likely / share + (1 - likely) / (1 - share)
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds if len(x) else 0):
        slope = x.T @ (weight * (1 / (1 + np.exp(-(x @ w))) - likely)) / len(x) + 1e-5 * w
        speed = 0.9 * speed - rate * 0.1 * slope
        w = w + speed
    return w


def _score(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [1 / (1 + np.exp(-np.clip(p @ weights[:-1] + weights[-1], -30, 30))) for _, p in measures(batch.column(batch.num_columns - 1))]
            values = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "quality_score"])

    return run


def sample_bound(texts: float, most: int = MOST_TRAINING_TEXTS) -> int:
    """Of so many texts, those with a 63-bit hash up to this number are about `most`, or all if there are no more."""
    return min(2**63 - 1, int(min(1.0, most / max(1.0, texts)) * 2**63))


def score_quality(documents: DataFrame) -> DataFrame:
    """The documents with a column quality_score from 0 (junk) to 1 (good text); it replaces one of that name.

    `documents` needs doc_id and text. A null or empty text is scored like any other, by what short texts are like. Every input row
    gives one row; an empty table gives an empty result.
    """
    counts = documents.select("text").mapInArrow(_vote, "votes long, texts long").groupBy("votes").agg(F.sum("texts").alias("texts"))
    rows = counts.collect()
    patterns, texts = np.array([r.votes for r in rows], int), np.array([r.texts for r in rows], float)
    likely = dict(zip(patterns.tolist(), fit_labels(patterns, texts).tolist())) if rows else {}
    chosen = documents.select("text", F.xxhash64(F.col("doc_id").cast("long"), F.lit(3)).alias("_place"))
    chosen = chosen.where(F.shiftrightunsigned("_place", 1) <= sample_bound(float(texts.sum()))).select("text")
    sample = chosen.mapInArrow(_training, "votes long, patterns binary").toArrow()
    found = np.frombuffer(b"".join(sample["patterns"].to_pylist()), np.float32).reshape(-1, PATTERNS)
    weights = fit_scorer(found, np.array([likely.get(v, 0.5) for v in sample["votes"].to_pylist()]))
    rest = [c for c in documents.columns if c not in ("text", "quality_score")]
    rows = documents.select(*(documents[c] for c in rest), documents["text"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    scored = rows.mapInArrow(_score(weights), f"{fields}, quality_score double")
    return scored.select(*(c for c in documents.columns if c != "quality_score"), "quality_score")


def good_documents(documents: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents that the classifier keeps, with their own columns and quality_score."""
    return score_quality(documents).where(F.col("quality_score") >= least)


def without_junk(documents: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents that the classifier keeps, with their own columns alone, also if one of them is named quality_score."""
    unnamed = documents.withColumnRenamed("quality_score", "_own_quality_score")
    kept = good_documents(unnamed, least).select(*unnamed.columns)
    return kept.withColumnRenamed("_own_quality_score", "quality_score")
