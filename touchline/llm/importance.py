"""Importance resampling: draw the documents that look most like a target collection, by hashed word features.

A feature is a run of words, and its bucket is the CRC-32 of its bytes. The checksum is linear: each byte
adds a value that depends only on the byte and on its distance from the end of the feature. These values come from a table,
so all features of many texts are hashed at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.text import LOWER, slices
from touchline.session import materialize

WORDS = 1
BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
SEED = "2024"
#: Distances from the end of a feature that the table holds. Longer features are hashed in blocks of this length.
REACH = 64

#: True for the bytes of a word: digits, letters in lower case, and characters beyond ASCII.
_SOLID = np.array([c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A for c in range(256)])


@lru_cache(maxsize=1)
def _tables() -> np.ndarray:
    """What each byte (column) at each distance from the end (row) adds to a CRC-32."""
    rows = [[zlib.crc32(bytes([c]) + bytes(d)) for c in range(256)] for d in range(REACH)]
    table = np.array(rows, np.uint32)
    return table ^ table[:, :1]


def _moved(codes: np.ndarray) -> np.ndarray:
    """Checksums so far, with a further block of ``REACH`` bytes behind them."""
    table = _tables()
    return np.bitwise_xor.reduce([table[REACH - 1 - k, codes >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each span; spans may overlap and hold at least one byte."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    blocks = -(-lengths // REACH)
    first = np.cumsum(blocks) - blocks
    behind = np.repeat(first + blocks, blocks) - np.arange(blocks.sum()) - 1  # blocks that follow in the span
    block_ends = np.repeat(ends, blocks) - behind * REACH
    sizes = block_ends - np.maximum(np.repeat(starts, blocks), block_ends - REACH)
    offsets = np.cumsum(sizes) - sizes
    distance = np.repeat(offsets + sizes, sizes) - np.arange(sizes.sum()) - 1
    added = _tables()[distance, data[np.repeat(block_ends, sizes) - 1 - distance]]
    parts = np.bitwise_xor.reduceat(added, offsets)
    codes = parts[first]
    long = np.flatnonzero(blocks > 1)
    for k in range(1, blocks.max()):
        long = long[blocks[long] > k]
        codes[long] = _moved(codes[long]) ^ parts[first[long] + k]
    sizes, which = np.unique(lengths, return_inverse=True)
    return codes ^ np.array([zlib.crc32(bytes(n)) for n in sizes.tolist()], np.uint32)[which]


def _features(texts: pa.Array, words: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, row after the last, words of each text, features of each text, bucket of each feature)``, piece by piece."""
    for first, last, data, bounds in slices(texts):
        data = LOWER[data]
        solid = _SOLID[data]
        before = np.append(False, solid[:-1])
        # words apart by one space; a text's last word is followed by one even where the next text begins with a word
        edge = np.zeros(len(data), bool)
        edge[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]] = True
        glued = solid & before & edge
        kept = solid | before
        joined = np.where(solid, data, 32)[kept]
        at = np.cumsum(kept) - 1
        starts = np.flatnonzero(solid & (~before | edge))
        word_bounds = np.searchsorted(starts, bounds)
        starts = at[starts]
        stops = np.sort(np.concatenate([at[np.flatnonzero(~solid & before)], at[glued]]))
        if len(stops) < len(starts):
            stops = np.append(stops, len(joined))
        n_words = np.diff(word_bounds)
        text = np.repeat(np.arange(last - first), n_words)
        owner, codes = [], []
        for n in range(1, words + 1):
            whole = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :]) if len(text) >= n else np.zeros(0, np.int64)
            owner.append(text[whole])
            codes.append(span_checksums(joined, starts[whole], stops[whole + n - 1]) % buckets)
        owner, codes = np.concatenate(owner), np.concatenate(codes)
        order = np.argsort(owner, kind="stable") if words > 1 else slice(None)
        yield first, last, n_words, np.bincount(owner, minlength=last - first), codes[order].astype(np.int64)


def _counted(words: int, buckets: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, codes in _features(batch["text"], words, buckets):
                counts += np.bincount(codes, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    return rows


def _weighed(words: int, buckets: int, gains):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, n_words, n_features, codes in _features(batch["text"], words, buckets):
                sums = np.append(0, np.cumsum(gains.value[codes]))
                ends = np.cumsum(n_features)
                weight = (sums[ends] - sums[ends - n_features]) // np.maximum(n_features, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), *(pa.array(c, pa.int64()) for c in (n_words, n_features, weight))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return rows


def bucket_gains(docs: DataFrame, target: DataFrame, words: int = WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """By how much each bucket is more frequent in ``target``, in thousandths of a natural logarithm."""
    counts = np.zeros((2, buckets), np.int64)
    for side, texts in enumerate((docs, target)):
        counted = texts.select("text").mapInArrow(_counted(words, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
        for row in counted.collect():  # one row a bucket
            counts[side, row["bucket"]] = row["n"]
    (all_s, all_t), (s, t) = (counts.sum(1) + buckets).tolist(), counts.tolist()
    return np.array([math.floor(1000 * math.log((there + 1) * all_s / ((here + 1) * all_t))) for here, there in zip(s, t, strict=True)], np.int64)


def _noise(doc_id: Column, seed: str) -> Column:
    """A Gumbel-distributed number from the id, in thousandths; with it, the highest scores are a random draw by weight."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def importance_draw(
    docs: DataFrame, target: DataFrame, words: int = WORDS, buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
    percent: int = PERCENT, seed: str = SEED,
) -> DataFrame:
    """Draw documents without repetition, more likely the more they resemble ``target``.

    Returns ``(doc_id, n_features, weight, score, rank)``, one row per row of ``docs``. Features are all runs of up to
    ``words`` words in lower case. ``weight`` is their mean gain (see :func:`bucket_gains`), 0 for a text without words
    or NULL. ``percent`` of the documents with at least ``least_words`` words are drawn: those with the highest ``score``
    (weight and noise) have a ``rank`` from 1 on, ties going to the smaller doc_id, and all others NULL. A row without a doc_id
    has neither score nor rank and does not count. Only ``doc_id`` and ``text`` are read; other columns may have any name.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, words, buckets))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weighed(words, buckets, gains), "doc_id long, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "importance-scores")
    able = scored.withColumn("level", F.when(F.col("n_words") >= least_words, F.col("score")))
    # Scores are whole numbers within a fixed range, so their counts are a small table however many documents there are.
    counts = able.where("level is not null").groupBy("level").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("level"))) - F.col("n")
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    places = counts.select("level", above.alias("above"), drawn.alias("drawn")).where("above < drawn")
    placed = able.join(places, "level", "left")
    rank = F.col("above") + F.row_number().over(Window.partitionBy("level").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return (
        placed.where("above is not null").withColumn("rank", rank)
        .select(*columns, F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
        .unionByName(placed.where("above is null").select(*columns, F.lit(None).cast("long").alias("rank")))
    )
