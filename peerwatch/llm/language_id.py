"""Languages of texts by hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. The vectors of three letters in a row, each shifted by its place, are
multiplied into the vector of that letter triple. The sum over all triples of a text is its profile, the sum over all texts of a
language is the language's prototype, and a text gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 256
UNKNOWN = "und"
#: Letters share this many random vectors; number 0 is whatever is no letter.
LETTERS = 63
_BITS = 6


@lru_cache(1)
def _letter_numbers() -> np.ndarray:
    """For each code point: 0, or the number of its letter's vector, the same for either case."""
    numbers = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            numbers[code] = 1 + ord(letter.lower()[0]) % LETTERS
    return numbers


@lru_cache(1)
def _triple_vectors() -> np.ndarray:
    """The vector of every letter triple: its letters' vectors, shifted by two, one and no places, multiplied."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (LETTERS + 1, DIMENSIONS))
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    return (first[:, None, None] * second[None, :, None] * letters).reshape(-1, DIMENSIONS)


def letter_triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter triples of a text and how often each occurs; runs of other characters count as one."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.zeros(len(codes) + 2, np.int32)
    letters[1:-1] = _letter_numbers()[codes]
    triples = letters[:-2] << 2 * _BITS | letters[1:-1] << _BITS | letters[2:]
    return np.unique(triples[letters[1:-1] > 0], return_counts=True)


def bundle(triples: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The sum of the triples' vectors, each as often as it occurs."""
    return times.astype(np.float32) @ _triple_vectors()[triples].astype(np.float32)


def profile(text: str | None) -> np.ndarray | None:
    """The text's profile, with length 1; None if it has no letter."""
    triples, times = letter_triples(text)
    if not len(triples):
        return None
    total = bundle(triples, times)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                triples, times = letter_triples(text)
                counts.setdefault(lang, np.zeros((LETTERS + 1) ** 3, np.int64))[triples] += times
    for lang, times in counts.items():
        triples = np.flatnonzero(times)
        total = times[triples].astype(np.float64) @ _triple_vectors()[triples]
        yield pa.RecordBatch.from_pylist([{"lang": lang, "total": total.tolist()}])


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A prototype of length 1 for each value of `lang`, from all rows with text and lang.

    The result holds DIMENSIONS numbers a language.
    """
    sums = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(_sums, "lang string, total array<double>")
    parts = sums.select("lang", F.posexplode("total").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    found: dict[str, np.ndarray] = {}
    for r in parts.collect():
        found.setdefault(r.lang, np.zeros(DIMENSIONS))[r.at] = r.x
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in sorted(found.items())}


def _predict(prototypes: dict[str, np.ndarray]):
    names, table = list(prototypes), np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                langs, scores = [], []
                for text in rows.column(rows.num_columns - 1).to_pylist():
                    own = profile(text) if names else None
                    cosines = table @ own if own is not None else None
                    best = int(cosines.argmax()) if cosines is not None else -1
                    langs.append(names[best] if best >= 0 else UNKNOWN)
                    scores.append(min(1.0, max(0.0, float(cosines[best]))) if best >= 0 else 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    [*rows.schema.names[:-1], "lang_pred", "score"],
                )

    return run


def identify_languages(documents: DataFrame, training: Column, **kept: Column) -> DataFrame:
    """The language of every text: doc_id, the `kept` columns, lang_pred and score (the cosine, 0 to 1).

    Prototypes are learned from `lang` and `text` of the rows where `training` is true; a prediction uses the text alone. A text
    that is null or has no letter gets `und` and 0, and so does every text if there is nothing to learn from. Every input row gives
    one row; other columns are ignored.
    """
    prototypes = learn_prototypes(documents.where(training))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *(c.alias(n) for n, c in kept.items()), F.col("text"))
    types = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in ("doc_id", *kept))
    return rows.mapInArrow(_predict(prototypes), f"{types}, lang_pred string, score double")
