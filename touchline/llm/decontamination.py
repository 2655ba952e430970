"""Passages of test items in documents, found with a suffix automaton of the items and cut out.

The automaton knows every run of words of the items. A document's words are streamed through
it while the length of the longest run that ends at the current word is tracked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize

WINDOW = 10
#: Text of test items that one automaton holds. More items are matched block by block.
BLOCK_CHARS = 4_000_000
#: A document is dropped if a larger share of its words lies in item windows. What is left of it would have no context.
LARGEST_SHARE = 0.5

#: Letters in lower case and digits stay, bytes of other alphabets too; all else parts words.
_FOLDED = bytes(
    c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only): runs of digits, letters a-z and characters beyond ASCII."""
    return (text or "").encode().translate(_FOLDED).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of items.

    A window is a run of ``window`` words of an item; an item of fewer words is one window.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        split = [(item, words_of(text)) for item, text in items]
        for _, words in split:
            last = 0
            for word in words:
                last = self._extend(last, word)
        size = len(self.next)
        self.full: list[set] = [set() for _ in range(size)]  # items with the window of full length that a state holds
        short: list[dict[int, set]] = [{} for _ in range(size)]  # the same for whole short items, by their length
        for item, words in split:
            state = 0
            for at, word in enumerate(words, 1):
                state = self._narrow(self.next[state][word])
                if at >= window:
                    self.full[state].add(item)
            if 0 < len(words) < window:
                short[state].setdefault(len(words), set()).add(item)
        for state in sorted(range(1, size), key=self.length.__getitem__):  # a shorter run ends wherever a longer one does
            for length, found in short[self.link[state]].items():
                short[state].setdefault(length, set()).update(found)
        self.short = [sorted(found.items()) for found in short]

    def _narrow(self, state: int) -> int:
        """The state of the last ``window`` words of what ``state`` holds."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.next.append(follow)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, above: int, word: bytes, below: int) -> int:
        """A state of its own for the shorter runs of ``below`` that follow ``above``."""
        copy = self._state(self.length[above] + 1, dict(self.next[below]), self.link[below])
        self.link[below] = copy
        while above >= 0 and self.next[above].get(word) == below:
            self.next[above][word] = copy
            above = self.link[above]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:  # an earlier item has this run already
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            below = self.next[last][word]
            self.link[state] = below if self.length[below] == self.length[last] + 1 else self._split(last, word, below)
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Runs of words inside windows, as ``(first word, word after the last)``, and the items they come from."""
        spans, items = [], set()
        follow, link, length, window, full, short = self.next, self.link, self.length, self.window, self.full, self.short
        state = matched = 0
        for at, word in enumerate(words, 1):
            after = follow[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = follow[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                matched = window
                spans.append((at - window, at))
                items |= full[state]
            for size, found in short[state]:
                if size <= matched:
                    spans.append((at - size, at))
                    items |= found
        return spans, items


def _matched(block, window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(block.value, window)
        for batch in batches:
            counts, all_spans, all_items = [], [], []
            for text, spans, items in zip(batch["text"], batch["spans"].to_pylist(), batch["items"].to_pylist(), strict=True):
                words = words_of(text.as_py())
                found, known = automaton.match(words)
                counts.append(len(words))
                if found:
                    hit = np.zeros(len(words) + 2, np.int8)
                    for a, b in [*found, *zip(spans[::2], spans[1::2], strict=True)]:
                        hit[a + 1 : b + 1] = 1
                    spans = np.flatnonzero(np.diff(hit)).tolist()
                all_spans.append(spans)
                all_items.append(sorted({*items, *(known - {None})}))
            found = {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(all_spans, pa.list_(pa.int64())),
                     "items": pa.array(all_items, pa.list_(pa.int64()))}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([found[name] if name in found else batch[name] for name in names], names)

    return rows


def _marked(docs: DataFrame, items: DataFrame, window: int, block_chars: int, *carried: Column) -> DataFrame:
    """``(doc_id, text, n_words, spans, items, n_hit)`` and the ``carried`` columns, one row per row of ``docs``."""
    spark = docs.sparkSession
    known = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = 1 + (known.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    none = F.lit([]).cast("array<long>")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), none.alias("spans"), none.alias("items"), *carried)
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        held = spark.sparkContext.broadcast([tuple(r) for r in rows])
        found = found.mapInArrow(_matched(held, window), found.schema)
    ends = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("sign")),
                       lambda s, x: F.struct((s["sum"] + s["sign"] * x).alias("sum"), (-s["sign"]).alias("sign")))
    return found.withColumn("n_hit", ends["sum"])


def item_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where documents repeat test items: ``(doc_id, n_words, spans, items, n_hit)``, one row per row of ``docs``.

    ``spans`` lists first word and word after the last of each stretch inside a window of ``window``
    consecutive item words, one after the other; ``n_hit`` counts their words, and ``items`` holds the ids
    of the items met. NULL text has no words, and an item without an id marks words but is not listed.
    The items are held in memory in blocks of bounded size, and documents pass all blocks.
    """
    return _marked(docs, items, window, block_chars).select("doc_id", "n_words", "spans", "items", "n_hit")


def without_spans(text: str, spans: list[int]) -> str:
    """``text`` without the words of ``spans`` and what stands between them; all else stays as it was."""
    data = text.encode()
    words = [word.span() for word in re.finditer(rb"[^ ]+", data.translate(_FOLDED))]
    kept, end = [], 0
    for first, after in zip(spans[::2], spans[1::2], strict=True):
        kept.append(data[end : words[first][0]])
        end = words[after - 1][1]
    return b"".join([*kept, data[end:]]).decode()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [without_spans(t, s) for t, s in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch["row"]], ["text", "row"])


def decontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, largest_share: float = LARGEST_SHARE) -> DataFrame:
    """``docs`` with the passages of test items cut out of their texts.

    Documents whose words lie in item windows by more than ``largest_share`` are dropped. Words that a cut
    brings together can form a window again, so cut documents are searched until none is found.
    """
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    found = materialize(_marked(docs, items, window, BLOCK_CHARS, others), "item-matches")
    clean = found.where("n_hit = 0").select(columns)
    hit = found.where((F.col("n_hit") > 0) & (F.col("n_hit") <= largest_share * F.col("n_words"))).select("text", "spans", "row")
    if hit.isEmpty():
        return clean
    cut = hit.mapInArrow(_cut, hit.drop("spans").schema).select(columns)
    return clean.unionByName(decontaminated(cut, items, window, largest_share))
