"""Words of many texts at once, as arrays: the common first step of the text operators.

Texts arrive as Arrow string columns. Their UTF-8 bytes are read as one array, so
splitting and hashing cost a few vector operations a batch instead of a Python object a word.
A missing text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that are handled at once; a longer single text is handled whole.
SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_STEP = np.uint64(_ODD)
_BACK = np.uint64(pow(_ODD, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(2718).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: True for the bytes of a word: all but space, tab, line breaks, vertical tab and form feed.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash step, and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, factor in enumerate((_STEP, _BACK)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit changes about half of the output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, row after the last, their bytes, start of each text and the end)`` in pieces of about ``most`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        end = min(end, len(texts))
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, solid: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and the index of the first word of each text (with the total at the end)."""
    inside = solid[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    starts[firsts] = inside[firsts]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    up, down = _power(len(data))
    codes = _BYTE_CODES[data] * up
    codes[~inside] = 0
    return mixed(np.add.reduceat(codes, starts) * down[starts]), np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, by its first word; runs may cross text ends, which callers cut off."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    up, down = _power(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up)])
    return mixed((sums[length:] - sums[:-length]) * down[: len(words) - length + 1])


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from. A document without an id is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(True))
