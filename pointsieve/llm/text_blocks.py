"""Text columns as flat byte arrays, for numpy work inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\r\x0b\x0c"


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a string or binary column without nulls, end to end, and
    the offsets where each begins (one more than there are values)."""
    values = column.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole values of about ``limit`` bytes: first and end row, bytes
    and offsets.  A longer value forms a run of its own."""
    if not len(column):
        return
    data, offsets = flat_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def row_slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows whose ``sizes`` add up to about ``limit``; a larger row
    forms a run of its own."""
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(first, end - first)
        first = end


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + length]``, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slices of a flat array, given by element offsets, as binary values."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer((offsets * flat.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(flat))],
    ).cast(pa.binary())


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def slice_prints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the slices ``data[start:end]``."""
    up, down = _powers(1 << max(21, (len(data) - 1).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])])
    return (sums[ends] - sums[starts]) * down[starts]


def mixed(prints: np.ndarray) -> np.ndarray:
    """Spreads differences over all bits of 64-bit fingerprints."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        prints = (prints ^ (prints >> np.uint64(shift))) * np.uint64(factor)
    return prints ^ (prints >> np.uint64(33))


def word_prints(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words (runs without white space) of the texts and the
    offsets of each text's words.  ``lower`` maps A-Z to a-z first."""
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = np.ones(256, bool)
    inside[[*SPACES]] = False
    word = inside[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    texts = offsets[:-1][np.diff(offsets) > 0]
    begins[texts] = word[texts]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    lasts = texts[1:] - 1
    closes[lasts] = word[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return mixed(slice_prints(data, starts, ends)), np.searchsorted(starts, offsets)


def grams(prints: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Fingerprints of ``size`` values, ``step`` apart, from each position on."""
    count = max(0, len(prints) - (size - 1) * step)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + prints[i * step : i * step + count]
    return mixed(total)
