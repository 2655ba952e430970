"""Toxicity learned from labelled documents, with scores that do not depend on which group is named.

A text is described by the words in it that tell toxic and clean labelled texts apart, and by the
identity terms. Each labelled text with an identity term is read again with every other term in its
place, and the fit is penalised for the change of score, so naming a group is not held against a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.linear import SAMPLE_ROWS, descend, learning_rows, sigmoid
from touchline.llm.text import LOWER, slices, word_hashes

THRESHOLD = 0.5
#: Names of groups of people, exchangeable in a neutral sentence.
IDENTITY_TERMS = (
    "women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "gays", "lesbians",
    "immigrants", "refugees", "africans", "americans", "asians", "europeans", "mexicans", "blacks", "whites",
)
#: Standard errors by which a word's rate in toxic texts must differ for it to count.
EVIDENCE = 3.5
#: Weight of the penalty on score changes.
SWAP_PENALTY = 10.0

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(number of texts, their word hashes, where each text's words start)``; words are letters and digits in lower case."""
    for first, last, data, bounds in slices(texts):
        yield last - first, *word_hashes(LOWER[data], bounds, _LETTERS)


def _hash_of(words: Sequence[str]) -> np.ndarray:
    return np.concatenate([w for _, w, _ in _hashes(pa.array(list(words)))]) if words else np.zeros(0, np.uint64)


def fit(texts: list[np.ndarray], toxic: np.ndarray, terms: Sequence[str] = IDENTITY_TERMS) -> tuple[np.ndarray, np.ndarray, float]:
    """``(sorted word hashes, their weights, constant)`` from the distinct word hashes of labelled texts."""
    named = np.unique(_hash_of(terms))
    if not len(texts):
        return named, np.zeros(len(named)), 0.0
    rate = toxic.mean()
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, column, count = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    bad = np.bincount(column, toxic[rows].astype(float), len(words))
    evidence = np.abs(bad - count * rate) / np.sqrt(count * rate * (1 - rate) + 1)
    kept = np.union1d(words[(evidence >= EVIDENCE) & (count >= 3)], named)
    place = np.minimum(np.searchsorted(kept, words), len(kept) - 1)
    use = (kept[place] == words)[column]
    rows, column = rows[use], place[column[use]]
    group = np.isin(kept, named)
    # a text with term i, read with each other term in its place, changes by the difference of their weights
    mentions = np.bincount(column, minlength=len(kept)) * group / len(texts)

    def gradient(w: np.ndarray) -> np.ndarray:
        error = (sigmoid(w[-1] + np.bincount(rows, w[column], len(texts))) - toxic) / len(texts)
        g = np.append(np.bincount(column, error[rows], len(kept)), error.sum()) + 1e-4 * np.append(w[:-1], 0)
        if group.sum() > 1:
            own, seen = w[:-1][group], mentions[group]
            g[:-1][group] += SWAP_PENALTY / len(own) * (seen * (len(own) * own - own.sum()) + seen.sum() * own - (seen * own).sum())
        return g

    w = descend(gradient, len(kept) + 1)
    return kept, w[:-1], float(w[-1])


def score(texts: pa.Array, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """Probability that each text is toxic."""
    known, weights, constant = model
    out = []
    for n, hashes, starts in _hashes(texts):
        total = np.zeros(n)
        if len(hashes) and len(known):
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = np.flatnonzero(known[place] == hashes)
            row = np.searchsorted(starts, found, "right") - 1
            once = np.unique(row * len(known) + place[found])
            total = np.bincount(once // len(known), weights[once % len(known)], n)
        out.append(sigmoid(constant + total))
    return np.concatenate(out) if out else np.zeros(0)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(h[a:b]).tobytes() for _, h, s in _hashes(batch["text"]) for a, b in zip(s[:-1], s[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], ["label", "words"])


def _scored(model):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score(batch["text"], model.value))], ["doc_id", "score"])

    return rows


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], terms: Sequence[str] = IDENTITY_TERMS,
                    most: int = SAMPLE_ROWS) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: how likely the text is toxic, from 0 to 1.

    Learns from at most ``most`` documents with a ``toxic`` label in ``labels`` whose id satisfies ``learn``.
    NULL counts as empty text. Without any label to learn from, every score is 0.5.
    """
    sample = learning_rows(docs, labels, "toxic", learn, most).mapInArrow(_word_sets, "label int, words binary").toArrow()
    texts = [np.frombuffer(w, np.uint64) for w in sample["words"].to_pylist()]
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, sample["label"].to_numpy(), terms))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scored(model), "doc_id long, score double")
