"""Text scores from context-tree weighting over bytes, learned from the whole corpus.

Each byte is coded as eight binary decisions. Every decision has a Krichevsky-Trofimov estimate
after each context of up to ``DEPTH`` earlier bytes, and the estimates of all depths are mixed with the weights
that context-tree weighting gives them. These weights follow from counts alone, so the tree is built from one
distributed count of byte runs and needs no order of the documents.

Scoring adds one table value for each byte. Values of frequent runs are sent to every task: no
more than ``2 ** FREQUENT_RUNS`` runs can each make up that share of the text. The others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import LOWER, slices, word_hashes
from touchline.session import materialize

DEPTH = 5
END = 255  # not a byte of any UTF-8 text
END_TOKEN = 0
FREQUENT_RUNS, FREQUENT_TOKENS = 23, 21
#: Depth of the contexts that parts of the tree are divided by.
CUT = 2
#: Distinct runs that a counting task holds before it passes them on.
HELD = 3_000_000

Level = dict[str, np.ndarray]


def byte_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` before it as one number, end marks included, and where each text's runs start."""
    texts = len(bounds) - 1
    lengths = np.diff(bounds)
    padded = np.full(len(data) + texts * (DEPTH + 1), END, np.uint8)
    inside = np.ones(len(padded), bool)
    starts = bounds[:-1] + np.arange(texts) * (DEPTH + 1)
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    padded[np.arange(len(data)) + np.repeat(np.arange(texts) * (DEPTH + 1) + DEPTH, lengths)] = LOWER[data]
    runs = padded.astype(np.int64)
    for k in range(1, DEPTH + 1):
        runs[k:] |= padded[:-k].astype(np.int64) << (8 * k)
    return runs[inside], bounds + np.arange(texts + 1)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run (kind 0) and token (kind 1) occurs in learned texts; those of other texts come with 0."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {0: [], 1: []}

    def passed_on(kind: int) -> pa.RecordBatch:
        keys, counts = _summed(*(np.concatenate(c) for c in zip(*held[kind], strict=True)))
        held[kind] = []
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])

    for batch in batches:
        for learn in (True, False):
            for first, last, data, bounds in slices(batch.filter(pa.array(batch["learn"].to_numpy(zero_copy_only=False) == learn))["text"]):
                tokens = word_hashes(LOWER[data], bounds)[0].view(np.int64)
                for kind, units in enumerate((byte_runs(data, bounds)[0], tokens)):
                    keys, counts = np.unique(units, return_counts=True)
                    held[kind].append((keys, counts * learn))
                held[1].append((np.array([END_TOKEN]), np.array([(last - first) * learn])))
        for kind in held:
            if sum(len(k) for k, _ in held[kind]) > HELD:
                yield passed_on(kind)
    for kind in held:
        if held[kind]:
            yield passed_on(kind)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by six; exact to about 1e-11 for x >= 0.5."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _decisions(runs: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The tree node of the ``bit``-th decision of each run's last byte (context and bits so far), and its outcome."""
    symbol = runs & 255
    return (runs >> 8 << 8) | (1 << bit) | (symbol >> (8 - bit)), symbol >> (7 - bit) & 1


def deepest_level(runs: np.ndarray, counts: np.ndarray) -> Level:
    """Nodes after contexts of full depth, with their counts of zeros and ones."""
    found = [_decisions(runs, bit) for bit in range(8)]
    outcome = np.concatenate([o for _, o in found])
    key, zeros, ones = _summed(np.concatenate([k for k, _ in found]), np.tile(counts, 8) * (1 - outcome), np.tile(counts, 8) * outcome)
    return {"key": key, "zeros": zeros, "ones": ones}


def weigh(level: Level, below: np.ndarray | None) -> None:
    """Add a level's weighted block probability, and the odds of its own estimate against those of deeper contexts."""
    zeros, ones = level["zeros"].astype(float), level["ones"].astype(float)
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    level["odds"] = np.full(len(own), np.inf) if below is None else own - below
    level["weighted"] = own if below is None else np.logaddexp(own, below) - np.log(2)


def _above(key: np.ndarray, depth: int) -> np.ndarray:
    """Nodes of contexts of ``depth`` bytes without their earliest byte."""
    return key & ((1 << (8 * depth)) - 1)


def shallower(level: Level, depth: int, until: int) -> list[Level]:
    """The levels from ``until`` to ``depth``, given the weighed one at ``depth``."""
    levels = [level]
    for d in range(depth, until, -1):
        last = levels[0]
        key, zeros, ones, below = _summed(_above(last["key"], d), last["zeros"], last["ones"], last["weighted"])
        levels.insert(0, {"key": key, "zeros": zeros, "ones": ones})
        weigh(levels[0], below)
    return levels


def mix(levels: list[Level], first: int, start: tuple[np.ndarray, ...] | None = None) -> tuple[np.ndarray, ...]:
    """For each node of the last level: mixed probabilities of zero and one so far, and the weight left for deeper levels.

    ``first`` is the depth of the first level and ``start`` the same for the nodes of the level above it.
    """
    above_key, mixed = (start[0], start[1:]) if start else (None, None)
    for depth, level in enumerate(levels, first):
        total = level["zeros"] + level["ones"] + 1
        share = 1 / (1 + np.exp(-np.clip(level["odds"], -700, 700)))
        share[np.isinf(level["odds"])] = 1
        if above_key is None:
            zero, one, left = 0.0, 0.0, np.ones(len(total))
        else:
            zero, one, left = (v[np.searchsorted(above_key, _above(level["key"], depth))] for v in mixed)
        mixed = (zero + left * share * (level["zeros"] + 0.5) / total, one + left * share * (level["ones"] + 0.5) / total, left * (1 - share))
        above_key = level["key"]
    return above_key, *mixed


def _part(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, list[Level]]:
    rows = list(batches)
    runs, counts = (np.concatenate([b[c].to_numpy() for b in rows]) if rows else np.zeros(0, np.int64) for c in ("key", "n"))
    level = deepest_level(runs, counts)
    weigh(level, None)
    return runs, counts, shallower(level, DEPTH, CUT)


def _crowns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes at the depth by which the tree is divided."""
    names = ["key", "zeros", "ones", "weighted"]
    top = _part(batches)[2][0]
    yield pa.RecordBatch.from_arrays([pa.array(top[c]) for c in names], names)


def _run_values(start):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts, levels = _part(batches)
        if len(runs):
            key, zero, one, _ = mix(levels, CUT, start.value)
            value = np.zeros(len(runs))
            for bit in range(8):
                node, outcome = _decisions(runs, bit)
                at = np.searchsorted(key, node)
                value += np.log10(np.where(outcome == 1, one[at], zero[at]))
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(counts), pa.array(value)], ["key", "n", "value"])

    return rows


class Lookup:
    """Values by 64-bit key, for arrays of keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._shift = np.uint64(64 - max(4, int(len(keys)).bit_length() + 1))
        slot = self._slots(keys)
        order = np.argsort(slot, kind="stable")
        self._keys, self._values = np.append(keys[order], 0), np.append(values[order], 0.0)
        self._starts = np.searchsorted(slot[order], np.arange((1 << (64 - int(self._shift))) + 1)).astype(np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key (0 if unknown) and whether it is known."""
        slot = self._slots(keys)
        at, end = self._starts[slot], self._starts[slot + 1]
        known = (self._keys[at] == keys) & (at < end)
        rest = np.flatnonzero(~known & (at + 1 < end))
        while len(rest):
            at[rest] += 1
            known[rest] = self._keys[at[rest]] == keys[rest]
            rest = rest[~known[rest] & (at[rest] + 1 < end[rest])]
        return np.where(known, self._values[at], 0.0), known


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0.0, np.cumsum(values))[starts])


def _scored(tables):
    """A row of sums for each text (kind -1), and a row for each run or token whose value must be joined."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = [Lookup(*t) for t in tables.value]
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last, data, bounds in slices(batch["text"]):
                n = last - first
                hashes, starts = word_hashes(LOWER[data], bounds)
                parts = [[np.arange(row, row + n), np.full(n, -1, np.int8), np.arange(row, row + n)]]
                sums = []
                for kind, (units, begin) in enumerate((byte_runs(data, bounds), (hashes.view(np.int64), starts))):
                    value, known = lookups[kind].find(units)
                    sums.append(_per_text(value, begin))
                    rare = np.flatnonzero(~known)
                    parts.append([row + np.searchsorted(begin, rare, "right") - 1, np.full(len(rare), kind, np.int8), units[rare]])
                    if kind:
                        known_tokens = np.diff(np.append(0, np.cumsum(known))[begin])
                end = lookups[1].find(np.array([END_TOKEN]))
                extra = sum(len(p[0]) for p in parts[1:])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)),
                     pa.concat_arrays([batch["doc_id"].slice(first, n), pa.nulls(extra, pa.int64())]),
                     *(pa.concat_arrays([pa.array(v), pa.nulls(extra, pa.array(v).type)]) for v in (
                         np.diff(starts) + 1, known_tokens + int(end[1][0]), sums[1] + end[0][0], sums[0]))],
                    ["row", "kind", "key", "doc_id", "n_tokens", "n_known", "base_score", "score"])
                row += n

    return rows


def text_scores(docs: DataFrame, learn: Callable[[Column], Column]) -> DataFrame:
    """Log-probabilities of every text, in lower case (A-Z): ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``.

    Learns from the documents whose id satisfies ``learn``. ``score`` is the base-10 logarithm of the
    text's probability, its end included; divided by -0.30103 and by the bytes it is the code length in bits a byte. ``base_score``
    compares it with single tokens: words and one end mark, with one added to every count. NULL counts as empty text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = texts.select("text", learn(F.col("doc_id")).alias("learn")).mapInArrow(_counts, "kind byte, key long, n long")
    stats = materialize(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")), "unit-counts")
    totals = {r["kind"]: r for r in stats.groupBy("kind").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("v")).collect()}
    run_total, tokens, vocabulary = (totals[k][c] if k in totals else 0 for k, c in ((0, "n"), (1, "n"), (1, "v")))

    runs = stats.where("kind = 0").repartition(F.expr("key >> 8 & 65535")).select("key", "n")
    crown = runs.mapInArrow(_crowns, "key long, zeros long, ones long, weighted double").toArrow()  # at most one row for two bytes and a decision
    crown = dict(zip(("key", "zeros", "ones", "weighted"), _by_key(*(crown[c].to_numpy() for c in crown.column_names)), strict=True))
    start = spark.sparkContext.broadcast(mix(shallower(crown, CUT, 0)[:CUT], 0))
    run_values = materialize(runs.mapInArrow(_run_values(start), "key long, n long, value double"), "run-values")
    smoothed = F.log10((F.col("n") + 1) / F.lit(float(tokens + vocabulary + 1)))
    token_values = stats.where("kind = 1").select("key", "n", smoothed.alias("value"))
    frequent, rare = [], []
    for kind, (values, total, bits) in enumerate(((run_values, run_total, FREQUENT_RUNS), (token_values, tokens, FREQUENT_TOKENS))):
        often = (F.col("n") > 0) & (F.col("n") >= total / 2**bits)
        found = values.where(often).select("key", "value").toArrow()
        frequent.append(_by_key(found["key"].to_numpy(), found["value"].to_numpy()))
        rare.append(values.where(~often).select(F.lit(kind).cast("byte").alias("kind"), "key", "value", (F.col("n") > 0).alias("seen")))
    scored = texts.mapInArrow(
        _scored(spark.sparkContext.broadcast(frequent)),
        "row long, kind byte, key long, doc_id long, n_tokens long, n_known long, base_score double, score double",
    ).join(rare[0].unionByName(rare[1]), ["kind", "key"], "left")

    def total(column: str, joined: Column) -> Column:
        return F.sum(F.coalesce(column, joined)).alias(column)

    token = F.col("kind") == 1
    return scored.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), total("n_tokens", F.lit(0)), total("n_known", F.when(token & F.col("seen"), 1).otherwise(0)),
        total("base_score", F.when(token, F.col("value")).otherwise(0.0)), total("score", F.when(~token, F.col("value")).otherwise(0.0)),
    ).select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _by_key(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(key)
    return key[order], *(v[order] for v in values)
