"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; UTF-8 never uses these inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of texts of about ``size`` bytes; a longer text is a run of its own.

    ``offsets`` has one entry more than the run has texts. Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, words): byte spans of all words, and where each text's words begin among them."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (splitmix64)."""
    x = values.copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; equal bytes have equal hashes wherever they stand.

    Bytes are summed with powers of an odd base, modulo 2**64. A span's sum is divided by
    the power at its start, which an odd base allows.
    """
    powers = np.full(len(data) + 1, BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    inverse = np.full(int(starts[-1]) + 1 if len(starts) else 1, np.uint64(pow(int(BASE), -1, 1 << 64)))
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def per_text(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one per word) over each text's words."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[words[1:]] - sums[words[:-1]]
