"""Words and word shingles of whole Arrow batches of texts, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space and the five ASCII control spaces (tab to carriage return);
only A-Z are lower-cased. Every byte of a text is used, and a batch is worked on in small slices of whole
texts, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest slice so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)
                for base in (_BASE, inverse)
            )
        return self.up, self.down


_POWERS = _Powers()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than there are texts) and UTF-8 bytes of a string array; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    return where, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about `most` bytes each; a longer text makes a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words of each text; `starts` has the texts' first bytes."""
    space = _SPACE[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = before[-1] = True
    before[1:-1] = space[:-1]
    before[starts] = True
    after = before[1:].copy()
    after[:-1] |= space[1:]
    after[-1:] = True
    begin = np.flatnonzero(~space & before[:-1])
    end = np.flatnonzero(~space & after) + 1
    count = np.diff(np.append(np.searchsorted(begin, starts), len(begin)))
    return begin, end, count


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text; 0 for a null."""
    offsets, data = text_buffers(texts)
    found = [
        word_bounds(data[offsets[a] : offsets[b]], offsets[a:b] - offsets[a])[2] for a, b in slices(offsets)
    ]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts: the hash of every word in order, and the number of words of each text."""
    offsets, data = text_buffers(texts)
    for a, b in slices(offsets):
        part = data[offsets[a] : offsets[b]]
        begin, end, count = word_bounds(part, offsets[a:b] - offsets[a])
        up, down = _POWERS.get(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[: len(part)], out=total[1:])
        yield mix((total[end] - total[begin]) * down[begin]), count


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order of the texts.

    A text of fewer words than `width` has its whole word sequence as its only shingle; one without words
    has none.
    """
    scale = [np.uint64(pow(_BASE, k, 1 << 64)) for k in range(width + 1)]
    for words, count in word_hashes(texts):
        n = len(words)
        grams = np.zeros(max(0, n - width + 1), np.uint64)
        for k in range(width):
            grams += words[k : k + len(grams)] * scale[k]
        grams = mix(grams)
        first = 0
        for c in count.tolist():
            if c >= width:
                own = np.sort(grams[first : first + c - width + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif c:
                yield mix((words[first : first + c] * np.array(scale[:c])).sum(keepdims=True) + np.uint64(c))
            else:
                yield np.zeros(0, np.uint64)
            first += c
