"""Periodic runs of words: stretches that repeat themselves over and over, found with a suffix automaton.

The states of the automaton form a tree in which the parents of a state hold its shorter suffixes. Each
path from the root is coloured with the place where its strings ended last. A new word recolours the path
of the text so far. The colours that it meets there say how long a suffix occurred last at which place, and a
suffix that reaches back beyond its own last occurrence is a square: the text repeats with that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import mixed, slices, window_hashes, word_hashes

#: A run holds its period at least so many times and has at least so many words.
REPEATS = 4
LEAST = 6
NONE = -1

Run = tuple[int, int, int]


class RunFinder:
    """Suffix automaton of a growing sequence, with link-cut access to its tree of suffixes.

    Stretches of a path with one colour are splay trees ordered by length, so a word
    costs logarithmic time on average, also in a text that repeats one word throughout.
    """

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._length, self._link = [0], [NONE]
        self._last_state = 0
        # Splay trees: shorter and longer neighbours. The root of one points up to the state that its stretch hangs from.
        self._up, self._shorter, self._longer = [NONE], [NONE], [NONE]
        self._ended = [NONE]  # colour of the stretch, kept at the root of its splay tree

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self._next.append(follow)
        self._length.append(length)
        self._link.append(link)
        for column in (self._up, self._shorter, self._longer, self._ended):
            column.append(NONE)
        return len(self._next) - 1

    def _rotate(self, x: int, above: int, inner: bool) -> None:
        up, shorter, longer = self._up, self._shorter, self._longer
        top = up[above]
        if shorter[above] == x:
            moved = shorter[above] = longer[x]
            longer[x] = above
        else:
            moved = longer[above] = shorter[x]
            shorter[x] = above
        if moved != NONE:
            up[moved] = above
        if not inner:
            self._ended[x] = self._ended[above]
        elif shorter[top] == above:
            shorter[top] = x
        else:
            longer[top] = x
        up[above], up[x] = x, top

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, shorter, longer = self._up, self._shorter, self._longer
        while (above := up[x]) != NONE and (shorter[above] == x or longer[above] == x):
            top = up[above]
            inner = top != NONE and (shorter[top] == above or longer[top] == above)
            if inner:
                higher = up[top]
                beyond = higher != NONE and (shorter[higher] == top or longer[higher] == top)
                if (shorter[top] == above) == (shorter[above] == x):
                    self._rotate(above, top, beyond)
                    self._rotate(x, above, beyond)
                else:
                    self._rotate(x, above, True)
                    self._rotate(x, top, beyond)
            else:
                self._rotate(x, above, False)

    def _split(self, above: int, word: int, below: int) -> int:
        """A state of its own for the shorter strings of ``below``; both ended last at the same place."""
        state = self._state(self._length[above] + 1, dict(self._next[below]), self._link[below])
        self._link[below] = state
        while above != NONE and self._next[above].get(word) == below:
            self._next[above][word] = state
            above = self._link[above]
        self._splay(below)
        rest = self._shorter[state] = self._shorter[below]
        if rest != NONE:
            self._up[rest] = state
        self._shorter[below], self._up[state] = state, below
        return state

    def append(self, word: int) -> list[tuple[int, int]]:
        """Add a word. Returns ``(place, length)``: the longest suffix of the text that ended last at each earlier place."""
        now = self._length[self._last_state]
        new = self._state(now + 1, {}, 0)
        at = self._last_state
        while at != NONE and word not in self._next[at]:
            self._next[at][word] = new
            at = self._link[at]
        if at != NONE:
            found = self._next[at][word]
            self._link[new] = found if self._length[found] == self._length[at] + 1 else self._split(at, word, found)
        self._last_state = new
        return self._access(new, now)

    def _access(self, new: int, now: int) -> list[tuple[int, int]]:
        """Colour the path from the root to ``new``; the empty string at the root has no colour."""
        met, below, at = [], new, self._link[new] or NONE
        self._up[new] = at
        while at != NONE:
            self._splay(at)
            met.append((self._ended[at], self._length[at]))
            rest = self._longer[at]
            if rest != NONE:  # longer strings that did not occur again keep their place
                self._ended[rest] = self._ended[at]
            self._longer[at] = below
            below, at = at, self._up[at]
        self._ended[below] = now
        return met


def runs_of(words: list[int], repeats: int = REPEATS, least: int = LEAST) -> list[Run]:
    """All runs ``(start, length, period)`` of a sequence, by start and period.

    A run cannot be extended on either side without breaking its smallest period, and holds it at least ``repeats`` times.
    """
    finder, ends = RunFinder(), {}
    for at, word in enumerate(words):
        for place, length in finder.append(word):
            period = at - place
            if length + period >= max(least, repeats * period):
                ends[at + 1 - length - period, period] = at + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def repeated_stretches(words: np.ndarray, bounds: np.ndarray, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and word after the last of the stretches that can hold a run; no run crosses their ends.

    A run begins anew after each period, so each of its words lies in a short window that occurs
    again no further away than the run's length divided by ``repeats``. Most texts have no such stretch.
    """
    size = min(max(least, repeats * q) - q for q in range(1, least + 1))
    windows = window_hashes(words, size)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.flatnonzero(text[: len(windows)] == text[size - 1 :]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[place] ^ mixed(text[place].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same, gaps = keys[order][1:] == keys[order][:-1], np.diff(place[order])
    near = np.full(len(place), len(words) + 1)
    near[order[1:][same]] = gaps[same]
    near[order[:-1][same]] = np.minimum(near[order[:-1][same]], gaps[same])
    room = np.diff(bounds)[text[place]]
    while True:
        fits = near * repeats <= room
        place, near = place[fits], near[fits]
        change = np.bincount(place, minlength=len(words) + 1) - np.bincount(place + size, minlength=len(words) + 1)
        covered = np.cumsum(change)[:-1] > 0
        first = covered & ~np.append(False, covered[:-1])
        inner = bounds[:-1][bounds[:-1] < len(words)]
        first[inner] = covered[inner]
        starts = np.flatnonzero(first)
        last = covered & np.append(first[1:] | ~covered[1:], True)
        ends = np.flatnonzero(last) + 1
        if fits.all():
            return starts, ends
        room = (ends - starts)[np.searchsorted(starts, place, "right") - 1]


def _found(repeats: int, least: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch["text"]):
                hashes, word_bounds = word_hashes(data, bounds)
                runs: list[list[Run]] = [[] for _ in range(last - first)]
                for start, end in zip(*repeated_stretches(hashes, word_bounds, repeats, least), strict=True):
                    text = int(np.searchsorted(word_bounds, start, "right")) - 1
                    shift = int(start - word_bounds[text])
                    runs[text] += [(at + shift, n, p) for at, n, p in runs_of(hashes[start:end].tolist(), repeats, least)]
                collapsed = []
                for k, own in enumerate(runs):
                    words = data[bounds[k] : bounds[k + 1]].tobytes().split()
                    if own:
                        again = np.zeros(len(words), bool)
                        for at, n, p in own:
                            again[at + p : at + n] = True
                        words = [words[i] for i in np.flatnonzero(~again)]
                    collapsed.append(b" ".join(words).decode())
                listed = [[{"start": at, "length": n, "period": p} for at, n, p in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(listed, _RUNS), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return rows


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, least: int = LEAST) -> DataFrame:
    """Runs of each text, and the text without their repetitions: ``(doc_id, runs, collapsed)``, one row per row of ``docs``.

    Words are parted by white space. ``runs`` lists ``(start, length, period)`` in words, by start and period: the
    stretches of at least ``least`` words that repeat their first ``period`` words at least ``repeats`` times and
    that no neighbouring word continues. ``collapsed`` keeps a run's first period only, with one space between words. Runs
    may overlap, and a word goes if any of them repeats it. A text without words (or NULL) has no runs and
    becomes empty. Only ``doc_id`` and ``text`` are read; other columns may have any name.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _found(repeats, least), "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
