"""Words of whole Arrow text columns, found and hashed with NumPy instead of one text at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])

# Bytes of text handled at once; the arrays made on the way take about forty times as much.
SLICE_BYTES = 1 << 21

# An odd multiplier, its inverse modulo 2**64, and one random value for each byte.
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[0] = 0


class Words(NamedTuple):
    """Words of several texts in reading order; ``data`` holds zero where a byte belongs to no word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Maps separators to zero and each other byte to itself, A-Z to a-z if ``lower``.

    A zero byte inside a word becomes 255, which UTF-8 never has.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


SPACED_WORDS = byte_table(SPACES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset of each text and of the end. Null counts as empty."""
    wide = texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).cast(pa.large_binary())
    if wide.null_count:
        wide = wide.fill_null(b"")
    if not len(wide):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text is a range of its own."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, len(texts))
        first = last


def word_texts(words: Words, chosen: np.ndarray) -> pa.Array:
    """The bytes of the ``chosen`` words as an Arrow column."""
    lengths = words.ends[chosen] - words.starts[chosen]
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    places = np.arange(offsets[-1]) + np.repeat(words.starts[chosen] - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[places])])


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes, so that any of them can serve as a table index."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def find_words(texts: pa.Array, table: np.ndarray = SPACED_WORDS) -> Words:
    """All words of ``texts``: runs of bytes that ``table`` doesn't map to zero, which never cross texts."""
    raw, offsets = text_bytes(texts)
    data = table[raw]
    inside = data != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if not len(starts):
        return Words(data, starts, ends, starts, np.zeros(0, np.uint64))
    sums = np.add.reduceat(BYTE_VALUES[data] * powers(STEP, len(data)), starts)
    hashes = mixed(sums * powers(STEP_BACK, len(data))[starts])
    return Words(data, starts, ends, np.searchsorted(offsets, starts, "right") - 1, hashes)
