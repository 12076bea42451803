"""Token ids of documents by a ready-made tokenizer file of the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadastra.llm.tasks import map_batches, slices

#: Bytes of all pieces that a task remembers with their ids; then it forgets all but the latest.
REMEMBERED_BYTES = 4 << 20

#: Rows and bytes of text that are cut into pieces at a time; many share their pieces.
ROWS_AT_ONCE, BYTES_AT_ONCE = 1024, 2 << 20

#: New pieces that the tokenizer gets as one text.
PIECES_AT_ONCE = 50

#: How byte-level vocabularies write a space.
SPACE_BYTE = "\u0120"

#: Kinds of bytes.  Characters of kind OTHER may be of any kind to a tokenizer; letters from
#: \u00c0 to \u047f are known as such, and so are the dashes, quotes and dots from \u2010 to \u2027.
OTHER, LETTER, DIGIT, MARK, SPACE, BREAK = range(6)


def _kinds() -> np.ndarray:
    """The kind of each byte; bytes within a character have that of its first byte."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[33:127] = MARK
    for c in range(256):
        if chr(c).isalpha() and c < 128 or 0xC3 <= c <= 0xC9 or c in (0xD0, 0xD1):
            kinds[c] = LETTER
    kinds[48:58], kinds[32], kinds[[9, 10, 13]] = DIGIT, SPACE, BREAK
    return kinds


KINDS = _kinds()


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def kinds_of(data: np.ndarray) -> np.ndarray:
    """The kind of each byte of UTF-8 text."""
    kinds = KINDS[data]
    if data.max(initial=0) < 128:
        return kinds
    inner = np.flatnonzero((data & 0xC0) == 0x80)
    first = inner[kinds[inner - 1] == LETTER]  # the second of two bytes
    kinds[first] = LETTER
    sign = first[(data[first - 1] == 0xC3) & ((data[first] == 0x97) | (data[first] == 0xB7))]  # \u00d7 and \u00f7
    quotes = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & (data[2:] >= 0x90) & (data[2:] <= 0xA7))
    kinds[np.r_[sign, sign - 1, quotes, quotes + 1, quotes + 2]] = MARK
    return kinds


def cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where to cut UTF-8 texts into pieces whose ids don't depend on each other.

    data: the bytes of all texts; ends: where the texts begin, and the last one's end.  A
    byte-level tokenizer joins letters, digits or marks, each with one space before them, and
    white space up to the last character before a visible one.  Letters after an apostrophe
    and all that touches characters of unknown kind stay together."""
    if not len(data):
        return ends
    k = np.r_[np.uint8(BREAK), kinds_of(data), np.uint8(OTHER)]
    visible, blank = (k == LETTER) | (k == DIGIT) | (k == MARK), k >= SPACE
    a, b = slice(0, -2), slice(1, -1)  # what lies before and after each possible cut
    cut = visible[a] & (blank[b] | visible[b] & (k[a] != k[b]) & ~((np.r_[np.uint8(0), data[:-1]] == 39) & (k[b] == LETTER)))
    cut |= blank[a] & blank[b] & visible[2:]
    cut |= (k[a] == BREAK) & visible[b] & (np.r_[np.uint8(BREAK), k[:-3]] != OTHER)
    last = ends[1:][np.diff(ends) > 1] - 1  # white space at a text's end is one piece
    cut[last[blank[last + 1] & blank[last]]] = False
    cut = np.r_[cut, True]
    cut[ends] = True
    return np.flatnonzero(cut)


def as_bytes(values: pa.BinaryArray) -> list[bytes]:
    """A whole array without nulls as a list; faster than to_pylist."""
    ends, data = np.frombuffer(values.buffers()[1], "<i4")[:len(values) + 1].tolist(), values.buffers()[2].to_pybytes()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


class PieceTokenizer:
    """Encodes texts piece by piece and remembers the ids of each piece.

    The ids always equal those of encoding the whole text, special tokens' strings being
    ordinary text.  Tokenizers that aren't byte-level get whole texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[bytes, bytes] = {}
        self._size = 0
        self._by_piece = type(self._tokenizer.pre_tokenizer).__name__ == "ByteLevel" and not self._tokenizer.normalizer
        ids = self._tokenizer.get_vocab()
        self._after_space = np.zeros(max(ids.values()) + 1, bool)
        self._after_space[[i for token, i in ids.items() if token.startswith(SPACE_BYTE)]] = True

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_spaced(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces of a space and visible characters.  Many go through the tokenizer
        as one text, in which each begins at a token with a space."""
        out = []
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces[at:at + PIECES_AT_ONCE]
            ids = np.array(self._tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self._after_space[ids])
            if len(starts) != len(some):
                out += self._encode_each(some)
                continue
            data, ends = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
            out += [data[a:b] for a, b in zip(ends, ends[1:])]
        return out

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces, which it remembers."""
        known = self._known
        new = [p for p in pieces if p not in known]
        size = sum(map(len, new))
        if self._size + size > REMEMBERED_BYTES:
            known = self._known = {p: known[p] for p in pieces if p in known}
            self._size = sum(map(len, known))
        self._size += size
        texts = [p.decode() for p in new]
        spaced = [len(t) > 1 and t[0] == " " and t[1:].isalpha() for t in texts]
        together = iter(self._encode_spaced([t for t, s in zip(texts, spaced) if s]))
        others = iter(self._encode_each([t for t, s in zip(texts, spaced) if not s]))
        known.update((p, next(together if s else others)) for p, s in zip(new, spaced))
        return [known[p] for p in pieces]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; no text may be null."""
        if not self._by_piece:
            return self._encode_each(texts.to_pylist())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, "<i4")[texts.offset:texts.offset + len(texts) + 1]
        if ends[0] == ends[-1]:
            return [b""] * len(texts)
        places = cuts(np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0])
        pieces = pa.BinaryArray.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer((places + ends[0]).astype("<i4")), data]).dictionary_encode()
        ids = pa.array(self._ids(as_bytes(pieces.dictionary)), pa.large_binary()).take(pieces.indices)
        until = np.frombuffer(ids.buffers()[1], "<i8")[np.searchsorted(places, ends - ends[0])].tolist()
        found = memoryview(ids.buffers()[2])
        return [bytes(found[a:b]) for a, b in zip(until, until[1:])]


def encoded_batches(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Replace the texts in the second column by `ids`: their token ids, then `end_id`.  What
    the tokenizer remembers is freed with the task."""
    tokenizer, end = PieceTokenizer(path), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for part in slices(batch, "text", ROWS_AT_ONCE, BYTES_AT_ONCE):
            ids = [x + end for x in tokenizer.encode(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def with_token_ids(docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each document's id and `ids`: its text's token ids, then `end_id`, as
    little-endian unsigned 32-bit integers.  A null text counts as empty; repeated
    rows stay.  Other columns are left out, and rows keep their order and partition."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_batches(rows, lambda batches: encoded_batches(batches, path, end_id), "doc_id bigint, ids binary")
