"""Text quality learned from trusted good documents and unlabelled ones (non-negative unbiased risk)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.linear import SAMPLE_ROWS, descend, sigmoid
from touchline.llm.text import slices
from touchline.session import materialize

THRESHOLD = 0.3

#: Groups of byte values whose shares in a text describe its style.
_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", "?", ".", ",", "#$%&*@^~", "|", "<>{}[]()=_\\/+", "\"':;-", " ", "\n\t\r", "aeiou")
_BYTE_GROUP = np.full(256, len(_GROUPS), np.int64)
for _k, _group in enumerate(_GROUPS):
    _BYTE_GROUP[list(_group.encode())] = _k
_BYTE_GROUP[128:] = len(_GROUPS) + 1
FEATURES = len(_GROUPS) + 2 + 7


def style(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers a text: shares of byte groups, lengths, and repetition of words and lines."""
    out = []
    for first, last, data, bounds in slices(texts):
        groups = _BYTE_GROUP[data]
        for k in range(last - first):
            raw = data[bounds[k] : bounds[k + 1]].tobytes()
            shares = np.bincount(groups[bounds[k] : bounds[k + 1]], minlength=len(_GROUPS) + 2) / max(1, len(raw))
            words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
            n = max(1, len(words))
            different = len(set(words))
            out.append(np.concatenate([np.sqrt(shares), [
                np.log1p(len(words)) / 5, min(20, len(raw) / n) / 10, different / n, np.log1p(different) / np.log1p(n),
                len(set(lines)) / max(1, len(lines)), np.log1p(len(raw) / max(1, len(lines))) / 5, float(not words)]]))
    return np.array(out).reshape(-1, FEATURES)


def _expanded(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standard scores, their squares and a constant."""
    z = np.clip((x - centre) / scale, -6, 6)
    return np.hstack([z, z * z / 6, np.ones((len(z), 1))])


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, estimated from the scores of both.

    Half of each tells them apart. In the other half, the texts above a score make up at least the
    same part of the unlabelled texts as of the good ones, times the share sought. The estimate
    is that ratio at the score where it is least, with an allowance for small samples (Garg et al., 2021).
    """
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = _expanded(good, centre, scale), _expanded(unlabelled, centre, scale)
    p1, u1 = p[::2], u[::2]
    w = descend(lambda w: p1.T @ (sigmoid(p1 @ w) - 1) / len(p1) + u1.T @ sigmoid(u1 @ w) / len(u1) + 1e-4 * w, p.shape[1])
    seen, other = np.sort(p[len(p) > 1 :: 2] @ w), np.sort(u[len(u) > 1 :: 2] @ w)
    good_above = 1 - np.arange(len(seen)) / len(seen)
    other_above = 1 - np.searchsorted(other, seen) / len(other)
    allowance = np.sqrt(np.log(40) / 2 / len(seen)) + np.sqrt(np.log(40) / 2 / len(other))
    best = np.argmin((other_above + allowance) / good_above)
    return float(min(1.0, other_above[best] / good_above[best]))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> Callable[[np.ndarray], np.ndarray]:
    """A scorer from styles of trusted good texts, of unlabelled ones, and the share of good texts among these.

    The risk of calling a bad text good is that of the unlabelled texts less the part the good
    ones among them cause. Where this estimate falls below zero the model has begun to
    memorise the good texts, and the step goes back instead (Kiryo et al., 2017).
    """
    if not len(good) or not len(unlabelled):
        return lambda x: np.full(len(x), prior)
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = _expanded(good, centre, scale), _expanded(unlabelled, centre, scale)

    def gradient(w: np.ndarray) -> np.ndarray:
        sp, su = sigmoid(p @ w), sigmoid(u @ w)
        as_bad = -np.log(1 - su + 1e-9).mean() + prior * np.log(1 - sp + 1e-9).mean()
        unknown = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        if as_bad < 0:
            return -unknown
        return prior * (p.T @ (sp - 1)) / len(p) + unknown + 1e-4 * w

    w = descend(gradient, p.shape[1])
    return lambda x: sigmoid(_expanded(x, centre, scale) @ w)


def _styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(style(batch["text"])), pa.list_(pa.float64()))], ["label", "style"])


def _scored(model):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model(style(batch["text"])), pa.float64())], ["doc_id", "score"])

    return rows


def _learning_texts(docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], most: int) -> DataFrame:
    """``(text, label)`` of at most ``most`` good documents (label 1) and as many without a label (0), in hash order of their ids."""
    usable = F.col("doc_id").isNotNull() & learn(F.col("doc_id"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    good = known.where(usable & (F.col("quality") == 1)).select("doc_id", F.lit(1).alias("label"))
    unknown = docs.select("doc_id").where(usable).join(known, "doc_id", "left_anti").distinct().select("doc_id", F.lit(0).alias("label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    # a written table has a known size, so that the few ids are broadcast and no text is shuffled
    chosen = materialize(good.orderBy(*order).limit(most).unionByName(unknown.orderBy(*order).limit(most)), "learning-ids")
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], most: int = SAMPLE_ROWS) -> Callable[[np.ndarray], np.ndarray]:
    """A scorer learned from documents whose id satisfies ``learn``.

    These are at most ``most`` that ``labels`` calls good (``quality`` 1), and as many without a label. Bad labels are not
    used; the share of good texts among the unlabelled ones is estimated. Without good or unlabelled documents, every score is 0.5.
    """
    sample = _learning_texts(docs, labels, learn, most).mapInArrow(_styles, "label int, style array<double>").toArrow()
    good = sample["label"].to_numpy() == 1
    styles = np.array(sample["style"].to_pylist(), float).reshape(-1, FEATURES)
    prior = class_prior(styles[good], styles[~good]) if 0 < good.sum() < len(good) else 0.5
    return fit(styles[good], styles[~good], prior)


def score_quality(docs: DataFrame, model: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: how likely the text is good, from 0 to 1. NULL counts as
    empty text. Only ``doc_id`` and ``text`` are read; other columns may have any name."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scored(model), "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column]) -> DataFrame:
    """Scores of all ``docs`` by what some of them and ``labels`` teach; see :func:`learn_quality` and :func:`score_quality`."""
    return score_quality(docs, learn_quality(docs, labels, learn))
