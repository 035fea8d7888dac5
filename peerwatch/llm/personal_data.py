"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

E-mail and IP addresses, card and phone numbers in their full form are found by pattern. Shortened or oddly written ones are not;
but where a text repeats a number, both places should have the same label. Every address-like or number-like mention is a
node of a conditional random field. Its own potential comes from how often mentions of its shape have each label in the whole
corpus, where a phone number also counts without its country code; neighbours share a weak potential, and distant mentions with the same characters a strong one. Loopy message passing then
settles the labels of a text together.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.spans import overlap_test

KINDS = ("email", "ip", "card", "phone")
#: The label of phone numbers; label 0 is for no personal data.
PHONE = KINDS.index("phone") + 1
Span = tuple[int, int, int]

_NAME_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MENTION = re.compile(r"(?<![^\s@])[^\s@]+@[^\s@]+|\+?\(?[0-9][0-9().\x20-]{5,}[0-9]")
_DIGIT = re.compile(r"[0-9]")
_COUNTRY_CODE = re.compile(r"^\+[0-9]{1,3}[\x20.-]+")
_MARKS = "+(. -@"

#: Two mentions whose last so many digits are equal are the same number.
SAME_DIGITS = 7
NEIGHBOUR_WEIGHT = 0.2
SAME_WEIGHT = 5.0
#: By its shape alone, no mention is more likely data than not; neighbours cannot make up for this much.
SHAPE_DOUBT = 0.5
#: No shape makes a label less likely than this.
LEAST_SHARE = 0.02
ROUNDS = 10
#: The potential of a label that a mention cannot have.
IMPOSSIBLE = -50.0


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each e-mail address. Each is found from its @ on, so that long words without one cost no more than others."""
    done = 0
    for m in _DOMAIN.finditer(text):
        since = max(done, text.rfind("@", done, m.start()) + 1)
        start = since + len(text[since : m.start()].rstrip(_NAME_CHARACTERS))
        if start < m.start():
            done = m.end()
            yield start, done


def known_data(text: str) -> list[Span]:
    """Kind number, start and end of personal data in full form, by kind and start."""
    found = [(0, start, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        found += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, m.start(), m.end()))
        if "+" in text:
            found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _shape(mention: str) -> int:
    """The number of digits and the marks in a mention, as a number below 2048."""
    digits = min(31, len(_DIGIT.findall(mention)))
    return digits << len(_MARKS) | sum(1 << i for i, c in enumerate(_MARKS) if c in mention)


def _possible(mention: str) -> list[bool]:
    """Which labels a mention can have: only one with an @ is an address, and a number as long as a card's needs its check digit."""
    if "@" in mention:
        return [True, True, False, False, False]
    digits = "".join(_DIGIT.findall(mention))
    return [True, False, mention.count(".") == 3, len(digits) < 16 or _luhn(digits), len(digits) <= 15]


def _mentions(text: str, known: list[Span]) -> list[tuple[int, int, int]]:
    """Start, end and label of each mention: 0 for none, else one more than its kind. Known data are mentions."""
    found = [(s, e, k + 1) for k, s, e in known]
    taken = overlap_test((s, e) for _, s, e in known)
    for m in _MENTION.finditer(text) if "@" in text or _DIGIT.search(text) else ():
        if not taken(m.start(), m.end()):
            found.append((m.start(), m.end(), 0))
    return sorted(found)


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[int, int]] = Counter()
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            for text in batch.column(0).slice(at, 1000).to_pylist():
                for s, e, label in _mentions(text or "", known_data(text or "")):
                    counts[_shape(text[s:e]), label] += 1
                    if label == PHONE and (national := _COUNTRY_CODE.sub("", text[s:e])) != text[s:e]:
                        counts[_shape(national), label] += 1
    if counts:
        yield pa.RecordBatch.from_pylist([{"shape": s, "label": k, "n": n} for (s, k), n in counts.items()])


def learn_potentials(documents: DataFrame) -> np.ndarray:
    """The logarithm of each label's share among the corpus' mentions of each shape; a table of fixed size."""
    counts = np.zeros((32 << len(_MARKS), len(KINDS) + 1))
    shapes = documents.select("text").mapInArrow(_shapes, "shape long, label long, n long")
    for r in shapes.groupBy("shape", "label").agg(F.sum("n").alias("n")).collect():
        counts[r["shape"], r["label"]] = r["n"]
    shares = (counts + 1 / counts.shape[1]) / (counts.sum(1, keepdims=True) + 1)
    own = np.log(np.maximum(shares, LEAST_SHARE))
    own[:, 1:] = np.minimum(own[:, 1:], own[:, :1] - SHAPE_DOUBT)
    return own


def _links(texts: list[str]) -> list[tuple[int, int, float]]:
    """Edges between neighbours, and from each mention to the last one with the same characters."""
    edges = [(i, i + 1, NEIGHBOUR_WEIGHT) for i in range(len(texts) - 1)]
    last: dict[str, int] = {}
    for i, text in enumerate(texts):
        digits = "".join(_DIGIT.findall(text))
        keys = [text.lower().strip(".,;:!?()<>[]\"'")] if "@" in text else []
        if len(digits) >= SAME_DIGITS and "@" not in text:
            keys.append(digits[-SAME_DIGITS:])
        for key in keys:
            if key in last:
                edges.append((last[key], i, SAME_WEIGHT))
            last[key] = i
    return edges


def settle_labels(own: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """The most likely label of each node by loopy belief propagation; `own` holds the nodes' log potentials.

    An edge favours equal labels by its weight, but not two nodes without data (label 0).
    """
    if not edges:
        return own.argmax(1)
    a, b, weight = (np.array(x) for x in zip(*edges))
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
    bonus = (np.exp(np.concatenate([weight, weight]))[:, None] - 1) * (np.arange(own.shape[1]) > 0)
    messages = np.zeros((len(source), own.shape[1]))
    belief = own
    for _ in range(ROUNDS):
        without = np.exp((x := belief[source] - messages[back]) - x.max(1, keepdims=True))
        sent = np.log(without.sum(1, keepdims=True) + bonus * without)
        messages = (messages + sent - sent.max(1, keepdims=True)) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
    return belief.argmax(1)


def repeated_data(text: str, known: list[Span], potentials: np.ndarray) -> list[Span]:
    """Further spans that the field labels, given the known ones."""
    found = _mentions(text, known)
    if all(label for _, _, label in found):
        return []
    texts = [text[s:e] for s, e, _ in found]
    own = np.where([_possible(t) for t in texts], potentials[[_shape(t) for t in texts]], IMPOSSIBLE)
    for i, (_, _, label) in enumerate(found):
        if label:
            own[i] = np.where(np.arange(own.shape[1]) == label, 0.0, IMPOSSIBLE)
    labels = settle_labels(own, _links(texts))
    return [(int(k) - 1, s, e) for (s, e, label), k in zip(found, labels) if k and not label]


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())])


def _find(potentials: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows, found = batch.slice(at, 1000), []
                for text in rows.column(1).to_pylist():
                    known = known_data(text or "")
                    spans = [(*s, True) for s in known] + [(*s, False) for s in repeated_data(text or "", known, potentials)]
                    found.append([{"kind": k, "start": s, "end": e, "known": w} for k, s, e, w in sorted(spans)])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(_SPAN))], ["doc_id", "found"])

    return run


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The personal data of each text: doc_id and spans, an array of (kind, start, end, name, known) by kind and start.

    Positions count code points, the end is exclusive; `known` marks data in full form, the others come from the field. A null or
    empty text has no spans. Other columns are ignored; every input row gives one row, repeated ones too.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = rows.mapInArrow(
        _find(learn_potentials(rows)), "doc_id long, found array<struct<kind:int,start:long,end:long,known:boolean>>"
    )
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        "found", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), F.element_at(names, x["kind"] + 1).alias("name"), x["known"].alias("known"))
    )
    return found.select("doc_id", spans.alias("spans"))
