"""Terms of whole Arrow columns of text, found with numpy.

A term is a longest run of letters A to Z, digits and characters beyond ASCII; only A to Z
are lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

NEW_LINE = 10


def _plain() -> bytes:
    """Lower-cases A to Z and turns all that's in no term into spaces, but for new lines."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    table[48:58], table[97:123], table[65:91], table[NEW_LINE] = b"0123456789", bytes(range(97, 123)), bytes(range(97, 123)), NEW_LINE
    return bytes(table)


PLAIN = _plain()


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, lower-cased and with spaces between terms, and where
    each text begins, with the last one's end.  A null is empty."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, "<i4")[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = b"" if data is None else bytes(data[int(ends[0]):int(ends[-1])]).translate(PLAIN)
    return np.frombuffer(data, np.uint8), ends - ends[0]


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow array of the slices of `data` between neighbouring ends."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(data)])


def terms(data: np.ndarray, ends: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms in order, with their distinct ones numbered, and the text that each is in."""
    if not len(data):
        return binary_array(data, np.zeros(1, np.int64)).dictionary_encode(), np.zeros(0, np.int64)
    inside = data > 32
    begins = inside & np.r_[True, ~inside[:-1]]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = inside[first]
    begins = np.flatnonzero(begins)
    places = np.cumsum(inside)
    found = binary_array(data[inside], np.r_[places[begins] - 1, places[-1]])
    return found.dictionary_encode(), np.searchsorted(ends, begins, "right") - 1
