"""SetSketch registers: mergeable, locality-sensitive summaries of sets of 64-bit hashes.

Every element gives each register one exponentially distributed value; a register keeps
the smallest, on a logarithmic scale. The values of one element come in ascending order
from consecutive intervals (truncated exponentials), so for all but small sets the first
one or two of them settle every register (Ertl, "SetSketch: Filling the Gap between
MinHash and HyperLogLog", 2021).
"""

from __future__ import annotations

import numpy as np

from touchline.llm.text import mixed

REGISTERS = 128
BASE = 1.001
LARGEST = 65_534

_RANKS = np.arange(REGISTERS)
#: Start of the interval of an element's j-th smallest value; the last interval has no end.
_FROM = np.log1p(_RANKS / (REGISTERS - _RANKS))
_SHARE = np.append(-np.expm1(-np.diff(_FROM)), 1.0)
_LOG_BASE = np.log(BASE)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a set of distinct hashes (``uint16``); all zero for the empty set."""
    least = np.full(REGISTERS, np.inf)
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    first = mixed(hashes ^ np.uint64(0xA5A5A5A55A5A5A5A))
    place = (first % np.uint64(REGISTERS)).astype(np.int64)
    stride = (((first >> np.uint64(20)) % np.uint64(REGISTERS // 2)) * np.uint64(2) + np.uint64(1)).astype(np.int64)
    rank = 0
    while rank < REGISTERS:
        # enough ranks that the registers fill with few repeats of the loop
        until = min(REGISTERS, rank + max(1, int(np.ceil(900 / len(hashes)))))
        ranks = np.arange(rank, until)
        noise = mixed(hashes[:, None] + (ranks.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        uniform = (noise >> np.uint64(11)).astype(np.float64) / (1 << 53)
        values = _FROM[ranks] - np.log1p(-uniform * _SHARE[ranks])
        np.minimum.at(least, ((place[:, None] + ranks * stride[:, None]) % REGISTERS).ravel(), values.ravel())
        rank = until
        if rank < REGISTERS and least.max() < _FROM[rank]:
            break
    # a register counts down as its minimum grows; the offset keeps the minima of small sets above zero
    return np.clip(np.floor(1 - np.log(np.maximum(least, 1e-300)) / _LOG_BASE) + 8_000, 1, LARGEST).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets, from their registers (one row a pair) and sizes.

    A register is larger for the first set with probability u - vJ, larger for the second
    with v - uJ, and equal with J, where u and v are the sets' shares of the summed sizes.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u = size_a / np.maximum(size_a + size_b, 1)
    v = 1 - u
    low, high = np.zeros(len(u)), np.minimum(u, v) / np.maximum(np.maximum(u, v), 1e-12)
    for _ in range(30):  # the slope of the log-likelihood falls as J grows
        j = (low + high) / 2
        slope = same / np.maximum(j, 1e-12) - more * v / np.maximum(u - v * j, 1e-12) - less * u / np.maximum(v - u * j, 1e-12)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2
