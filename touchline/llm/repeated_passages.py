"""Removal of passages that occur more than once in a corpus, within or across documents.

A passage counts from ``WINDOW`` consecutive words. Every window is filed under its anchor, the short word run
inside it with the smallest hash, so equal windows always meet under one anchor, and consecutive
windows with the same anchor travel as one passage. Most anchors are unique and end there. Equal passages are
only counted. Different passages of one anchor may still share windows: they go to that anchor's
shard, which builds an FM-index of them and streams them through it to find the longest matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.fm_index import FMIndex, repeated_windows
from touchline.llm.text import mixed, slices, window_hashes, word_hashes
from touchline.session import materialize

WINDOW = 35
ANCHOR_WORDS = 8

_PLACE = np.uint64((1 << 24) - 1)


def anchored(hashes: np.ndarray, starts: np.ndarray, window: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Passages of several texts: ``(text, first window, number of windows, anchor, passage hash)``; windows count from the text's first word."""
    texts = np.flatnonzero(np.diff(starts) >= window)
    if not len(texts):
        return (np.zeros(0, np.int64),) * 5
    grams = window_hashes(hashes, anchor_words)
    least = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)  # ties go to the first run
    span, wide = 1, window - anchor_words + 1
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    inside = np.zeros(len(hashes) + 1, np.int8)
    np.add.at(inside, starts[texts], 1)
    np.add.at(inside, starts[texts + 1] - window + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside[:-1]))
    least = least[windows]
    new = np.append(True, (least[1:] != least[:-1]) | (np.diff(windows) != 1))
    first = windows[new]
    count = np.diff(np.append(np.flatnonzero(new), len(windows)))
    at = first + ((least[new] - first.astype(np.uint64)) & _PLACE).astype(np.int64)
    text = np.searchsorted(starts, first, "right") - 1
    # the first and the last window and their distance tell passages of one anchor apart
    whole = window_hashes(hashes, window)
    passage = mixed(whole[first] + mixed(whole[first + count - 1] + count.astype(np.uint64)))
    return text, first - starts[text], count, grams[at].view(np.int64), passage.view(np.int64)


def _passages(window: int, anchor_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, _, data, bounds in slices(batch["text"]):
                text, *columns = anchored(*word_hashes(data, bounds), window, anchor_words)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first + text]), *map(pa.array, columns)], ["key", "first", "windows", "anchor", "passage"])

    return rows


def _words(window: int):
    """The word hashes of the wanted passages of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch["text"]):
                hashes, starts = word_hashes(data, bounds)
                out = []
                for key, wanted, start in zip(batch["key"].to_pylist()[first:last], batch["wanted"].to_pylist()[first:last], starts, strict=False):
                    for w in wanted:
                        a = start + w["first"]
                        out.append((key, w["first"], w["anchor"], w["known"], hashes[a : a + w["windows"] + window - 1].tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                                                 ["key", "first", "anchor", "known", "words"])

    return rows


def _shared(window: int):
    """Runs of repeated windows in the passages of one shard that are not known to be repeated whole."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        key, start, known = (np.concatenate([b[c].to_numpy(zero_copy_only=False) for b in held]) for c in ("key", "first", "known"))
        words = [np.frombuffer(w, np.uint64) for b in held for w in b["words"].to_pylist()]
        ends = np.cumsum([len(w) + 1 for w in words])
        symbols = np.ones(ends[-1], np.int64)  # 1 parts the passages
        inside = np.ones(len(symbols), bool)
        inside[ends - 1] = False
        symbols[inside] = np.unique(np.concatenate(words), return_inverse=True)[1] + 2
        begin = ends - np.array([len(w) + 1 for w in words])
        open_ = np.flatnonzero(~known)
        lane, a, b = repeated_windows(FMIndex(symbols), symbols, begin[open_], ends[open_] - 1 - window, window)
        lane = open_[lane]
        yield pa.RecordBatch.from_arrays([pa.array(key[lane]), pa.array(a - begin[lane] + start[lane]), pa.array(b - begin[lane] + start[lane])],
                                         ["key", "first", "last"])

    return rows


def _removed(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, runs in zip(batch["text"], batch["runs"].to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if runs:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, [r["first"] for r in runs], 1)
                    np.add.at(edge, [r["last"] + window for r in runs], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    return rows


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Texts without the words of any ``window``-word run that starts at two or more places of the corpus.

    Returns ``(doc_id, n_words, n_removed, text)``, one row per row of ``docs``, with the kept words joined by single
    spaces. All occurrences go, the first included, and runs are judged on the texts as they
    came. Words are parted by ASCII white space and compared as they are. NULL has no words. Repeated rows repeat their passages.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    found = materialize(texts.select("key", "text").mapInArrow(
        _passages(window, anchor_words), "key long, first long, windows long, anchor long, passage long"), "passages")
    kinds = found.groupBy("anchor", "passage").agg(F.count("*").alias("copies"))
    anchors = kinds.groupBy("anchor").agg(F.sum("copies").alias("met"), F.count("*").alias("kinds")).where("met > 1")
    met = materialize(found.join(kinds.join(anchors, "anchor"), ["anchor", "passage"]), "met-passages")
    whole = met.where("copies > 1").select("key", "first", (F.col("first") + F.col("windows") - 1).alias("last"))
    wanted = met.where("kinds > 1").dropDuplicates(["anchor", "passage"]).groupBy("key").agg(
        F.collect_list(F.struct("first", "windows", "anchor", (F.col("copies") > 1).alias("known"))).alias("wanted"))
    shared = (
        texts.select("key", "text").join(wanted, "key")
        .mapInArrow(_words(window), "key long, first long, anchor long, known boolean, words binary")
        .repartition("anchor")
        .mapInArrow(_shared(window), "key long, first long, last long")
    )
    runs = whole.unionByName(shared).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return texts.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        _removed(window), "doc_id long, n_words long, n_removed long, text string")
