"""Words of whole text columns as numpy arrays.

Texts arrive as Arrow columns; words are found on their UTF-8 bytes with array
operations, so no Python object is made per word. All functions treat a null text
as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, and of texts handled together; bounds temporary arrays.
SLICE_BYTES = 1 << 21

_BYTES = np.arange(256)
#: Byte values of a word that ends at ASCII white space.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Byte values of a word of letters, digits and all characters beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
    | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
    | ((_BYTES >= ord("A")) & (_BYTES <= ord("Z")))
    | (_BYTES >= 0x80)
)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
#: ``LOWER[b]`` is byte b with A-Z in lower case.
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(_BASE, 1 << 16)
_INVERSE = powers(pow(_BASE, -1, 1 << 64), 1 << 16)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown on demand and kept."""
    global _POWERS, _INVERSE
    if count > len(_POWERS):
        size = 1 << (count - 1).bit_length()
        _POWERS, _INVERSE = powers(_BASE, size), powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS, _INVERSE


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Words(NamedTuple):
    """Words of several texts: text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of neighbouring texts of about ``SLICE_BYTES`` (at least one text) with the index of the first."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    marks = np.cumsum(sizes) // SLICE_BYTES
    begins = np.flatnonzero(np.diff(marks, prepend=-1))
    for begin, end in zip(begins, np.append(begins[1:], len(texts)), strict=True):
        yield int(begin), texts.slice(begin, end - begin)


def find_words(texts: pa.Array, kind: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes of ``kind``; ``lower`` turns A-Z to lower case first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit value per word; equal words have equal values in every process."""
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        origin = words.starts[at]
        end = max(at + 1, int(np.searchsorted(words.ends, origin + SLICE_BYTES, side="right")))
        starts, stop = words.starts[at:end] - origin, words.ends[end - 1] - origin
        up, down = _tables(int(stop))
        values = _BYTE_VALUES[words.data[origin : origin + stop]] * up[:stop]
        ends = words.ends[at:end] - origin
        spans = np.column_stack([starts, ends]).ravel()
        if spans[-1] == stop:
            spans = spans[:-1]
        out[at:end] = np.add.reduceat(values, spans)[::2] * down[starts]
        at = end
    return mix(out)


def hash_runs(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit value for each run of ``length`` neighbouring word values, by its first word."""
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    if length <= 8:
        for i in range(length):
            out = out * np.uint64(_BASE) + values[i : i + count]
        return mix(out)
    up, down = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[:count])
