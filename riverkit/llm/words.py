"""Words of Arrow text columns as 64-bit hashes, computed on whole batches at a time.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
IS_LINE_END = np.zeros(256, bool)
IS_LINE_END[[10, 13]] = True

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part has at most ``limit`` bytes of text and ``SLICE_ROWS`` rows, or
    one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < len(size):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            stop = min(stop, at + SLICE_ROWS)
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the bounds of each text in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(column: pa.Array, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and the bounds of each text's words. Words are what lies
    ``between`` bytes of other kinds too: lines, with ``IS_LINE_END``.

    The hash is a polynomial over the word's bytes, taken from running sums, so that no loop
    runs over words. Different words share one with a chance of about 2**-60.
    """
    raw, bounds = text_bytes(column)
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    gap = between[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    first = ~gap
    first[1:] &= gap[:-1] | edge[1:-1]
    last = ~gap
    last[:-1] &= gap[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(CODES[LOWER[raw]] * powers(BASE, len(raw)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(INVERSE, len(raw))[starts]
    return mix(hashes), np.searchsorted(starts, bounds)


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions ``first[i] .. first[i] + count[i] - 1`` of every i, in a row."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)
