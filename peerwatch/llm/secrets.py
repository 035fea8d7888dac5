"""Secrets in texts: fixed patterns, and random-looking tokens told apart by who has them.

Known forms (assignments, access keys, hexadecimal digests) are found by pattern. Beyond these, any long random-looking
token is a candidate. How many owners hold the same value across the whole corpus tells them apart: a value that several
owners have in texts of their own may be an example from a manual or a template, one that a single owner has looks live. Both
are reported, each under its own name. Copies of a text count as one text, so that copying it hides nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.spans import overlap_test
from peerwatch.llm.stored import stored

KINDS = ("assign", "access", "hex", "token", "shared")
BASE_KINDS = KINDS[:3]
TOKEN, SHARED = 3, 4
#: A token with more owners than this is shared.
MOST_OWNERS = 1

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A
)
_ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_DIGITS, _UPPER, _LOWER = (re.compile(p) for p in ("[0-9]", "[A-Z]", "[a-z]"))


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind number, end and value of the secrets of known forms, by start and kind."""
    found = []
    lower = text.encode("utf-8", "surrogatepass").lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def random_tokens(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Long tokens with at least six digits among letters that no secret of a known form covers."""
    found = []
    covered = overlap_test((s, e) for s, _, e, _ in known)
    for m in _LONG.finditer(text):
        digits, letters = len(_DIGITS.findall(m[0])), len(_UPPER.findall(m[0])) + len(_LOWER.findall(m[0]))
        if digits >= 6 and letters >= 6 and not covered(m.start(), m.end()):
            found.append((m.start(), TOKEN, m.end(), m[0]))
    return found


def _value_hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            found, contents = [], []
            for text in rows.column(3).to_pylist():
                known = known_secrets(text or "")
                spans = sorted(known + random_tokens(text or "", known))
                found.append([{"start": s, "kind": k, "end": e, "value": _value_hash(v)} for s, k, e, v in spans])
                contents.append(_value_hash(text) if spans else 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), rows.column(2), pa.array(contents, pa.int64()), pa.array(found, pa.list_(_SPAN))],
                ["doc_id", "repository", "owner", "content", "found"],
            )


def find_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source", most_owners: int = MOST_OWNERS) -> DataFrame:
    """The secrets of each text: doc_id and spans, an array of (start, end, kind, repositories, owners) by start and kind.

    Positions count code points, the end is exclusive. A token of no known form is named `token` if at most `most_owners` owners
    have its value, else `shared`. `repositories` and `owners` count those that hold the value in the whole corpus; texts that are
    the same count for one owner only, and rows without an owner count as one owner. A null or empty text has no spans. Other
    columns are ignored; every input row gives one row, repeated ones too.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        "text",
    )
    span = "start:long,kind:int,end:long,value:long"
    found = texts.mapInArrow(_scan, f"doc_id long, repository string, owner string, content long, found array<struct<{span}>>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    spans = found.select("row", "repository", "owner", "content", F.inline("found"))
    repositories = spans.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("times"))
    repositories = repositories.groupBy("value").agg(F.count(F.lit(1)).alias("repositories"))
    owners = spans.groupBy("value", "content").agg(F.min("owner").alias("owner"))
    owners = owners.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("texts"))
    owners = owners.groupBy("value").agg(F.count(F.lit(1)).alias("owners"))
    kept = spans.join(repositories.join(owners, "value"), "value")
    shared = (F.col("kind") == TOKEN) & (F.col("owners") > most_owners)
    kept = kept.withColumn("kind", F.when(shared, SHARED).otherwise(F.col("kind")))
    names = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    own = kept.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", names.alias("name"), "repositories", "owners"))).alias("spans")
    )
    return found.select("row", "doc_id").join(own, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(own.schema["spans"].dataType)).alias("spans")
    )
