"""Token ids of documents in binary files: one concatenated array of ids, with Elias-Fano coded document ends.

A file holds, in this order: the ids of all its documents as little-endian integers, of 16 bits if the vocabulary has no more ids
than that and else of 32; the ends of the documents,
counted in ids, as an Elias-Fano sequence; the document ids as 64-bit integers and a byte for each that is 1 where
the document has no id; and the byte lengths of these four parts, the bytes of an id and a mark. Files follow one another in ascending order
of doc_id, so the ids of a corpus are those of its files in order.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peerwatch.llm.elias_fano import EliasFano
from peerwatch.llm.stored import partitions, stored
from peerwatch.session import work_root

END_ID = 2
VOCABULARY_FILE = "byte_bpe_50k.json"
_FOOT = "<QQQQQ8s"
_MARK = b"TOKENSEF"
#: A worker keeps the ids of at most twice so many distinct words.
KEPT_WORDS = 200_000

#: A space before a character that is not white space always begins a token of byte-level BPE, so what lies
#: between such places can be encoded by itself, and once for all its occurrences.
_BREAK = re.compile(r" (?=\S)")
_SPACES = re.compile(r"[^\S ]")
#: Letters that are one run to the library's own splitting.
_LATIN = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u017F]+")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte: itself if it is printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _KnownWords(dict):
    """Ids by word. When there are too many, those not asked for again since the last time go."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find, self.older = find, {}

    def keep(self, word: str, ids: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        return self.find(word) if ids is None else self.keep(word, ids)


def _is_letters(text: str) -> bool:
    return text.isalpha() and (text.isascii() or _LATIN.fullmatch(text) is not None)


class WordEncoder:
    """The ids of whole texts from a byte-level BPE file of the tokenizers library, each distinct word encoded once.

    They are those of the library's own ``encode`` of the whole text, without added special tokens. Where a text spells out a special token, the library
    gives that token's id.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.kept = _KnownWords(self._find)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.code, e.ids).tobytes() for e in found]

    def _tokens(self, text: str) -> bytes:
        """The ids of what the library's own splitting leaves in one piece."""
        written = text.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [t.id for t in self.model.tokenize(written)]).tobytes()

    def _find(self, word: str) -> bytes:
        """The ids of a word that a space precedes.

        No word begins with white space, so ends of words are kept with a space before them, and letters that begin a line with its break.
        """
        if word[0] == " ":
            return self.kept.keep(word, self._tokens(word[1:]))
        if word[0] == "\n":
            return self.kept.keep(word, self._tokens("\n") + self._tokens(word[1:]))
        if _is_letters(word):
            return self.kept.keep(word, self._tokens(" " + word))
        # Letters with punctuation behind them are two pieces, and a single line break is one; all else the library splits.
        lines = word.split("\n")
        stems = [line.rstrip(punctuation) for line in lines]
        if not all(map(_is_letters, stems)):
            return self.kept.keep(word, self._encode([" " + word])[0])
        ids = b""
        for i, (line, stem) in enumerate(zip(lines, stems)):
            ids += self.kept["\n" + stem if i else stem]
            if len(stem) < len(line):
                ids += self.kept[" " + line[len(stem) :]]
        # Two words around a line break seldom meet again.
        return ids if len(lines) > 1 else self.kept.keep(word, ids)

    def _split(self, text: str) -> list[str]:
        if "  " in text or text.endswith(" ") or any(f"{c} " in text or f" {c}" in text for c in set(_SPACES.findall(text))):
            return _BREAK.split(text)
        return text.split(" ")

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of the type that `code` names."""
        # A text with a special token is encoded by the library as a whole.
        split = [[t] if self.added.search(t) else self._split(t) for t in texts]
        firsts = self._encode([words[0] for words in split])
        get = self.kept.__getitem__
        return [first + b"".join(map(get, words[1:])) for first, words in zip(firsts, split)]


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so that its words stay known."""
    return WordEncoder(path)


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"^[a-z][a-z0-9+.-]*:", folder):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))
    return fs.LocalFileSystem(), folder


def _write(folder: str, vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        part, lengths, ids, nulls = TaskContext.get().partitionId(), [], [], []
        store, root = _opened(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
        out = None
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                if out is None:
                    encode = _encoder(vocabulary)
                    end = array(encode.code, [end_id])
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                for data in encode([t or "" for t in rows.column(1).to_pylist()]):
                    out.write(data)
                    out.write(end.tobytes())
                    lengths.append(len(data) // end.itemsize + 1)
                ids.append(rows.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
                nulls.append(np.asarray(rows.column(0).is_null(), np.uint8))
        if out is not None:
            ends = np.cumsum(lengths)
            parts = [EliasFano.encode(ends).to_bytes(), np.concatenate(ids).tobytes(), np.concatenate(nulls).tobytes()]
            for data in parts:
                out.write(data)
            out.write(struct.pack(_FOOT, int(ends[-1]) * end.itemsize, *map(len, parts), end.itemsize, _MARK))
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": len(lengths), "tokens": int(ends[-1])}])

    return run


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text, end each document with `end_id`, and write files to a shared folder in order of doc_id.

    Returns the list of files: part, file, documents, tokens. Only files in the list belong to the corpus: a task that is run
    again writes a file of its own. A null text is an empty one; rows without doc_id come first; rows with equal doc_id are
    all written. An empty table gives an empty list.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange(partitions(documents), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(_write(folder, vocabulary, end_id), "part long, file string, documents long, tokens long"), "token-files")


class TokenFile:
    """A written file, of which any document's ids can be read alone."""

    def __init__(self, folder: str, name: str) -> None:
        store, root = _opened(folder)
        self.data = store.open_input_file(f"{root}/{name}")
        size, foot = self.data.size(), struct.calcsize(_FOOT)
        ids, ends, doc_ids, nulls, self.width, mark = struct.unpack(_FOOT, self._at(size - foot, foot))
        if mark != _MARK or ids + ends + doc_ids + nulls + foot != size:
            raise ValueError(f"{name} is not a whole token file")
        self.ends = EliasFano.from_bytes(self._at(ids, ends))
        missing = np.frombuffer(self._at(ids + ends + doc_ids, nulls), np.uint8)
        self.doc_ids = pa.array(np.frombuffer(self._at(ids + ends, doc_ids), "<i8"), mask=missing.astype(bool))

    def _at(self, start: int, size: int) -> bytes:
        self.data.seek(start)
        return self.data.read(size)

    def document(self, i: int) -> np.ndarray:
        """The ids of document i of the file."""
        start = self.ends.select(i - 1) if i else 0
        return self._ids(self._at(self.width * start, self.width * (self.ends.select(i) - start)))

    def _ids(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of all documents in order."""
        self.data.seek(0)
        start = 0
        for end in self.ends.values().tolist():
            yield self._ids(self.data.read(self.width * (end - start)))
            start = end


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                ends = file.ends.values()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        file.doc_ids,
                        pa.array(starts + row["first"], pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([zlib.crc32(ids) for ids in file.documents()], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in the written files: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it in the corpus; the checksum is over the document's ids as little-endian 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    spread = placed.select("part", "file", "first").repartition(partitions(files), "part")
    return spread.select("file", "first").mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(documents: DataFrame) -> str:
    """A fresh folder for token files in the cluster's shared folder."""
    return f"{work_root(documents.sparkSession)}/corpus/tokens-{uuid.uuid4().hex}"
