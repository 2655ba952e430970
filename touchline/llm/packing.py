"""Packing tokenised documents into sequences of a fixed length, with little padding and few cuts.

Which documents share a sequence depends on their lengths only, so the packing is planned on the
table of lengths: at most one row for each length up to the sequence size, however large the
corpus. The plan is made of patterns (lengths that fill a sequence) and how often each is used.
Documents then take the places of their length by rank, in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.text import slices
from touchline.session import materialize

SEQUENCE = 1024
END_ID = 2
#: Steps of the search that follows best-fit. It stops sooner once no packing can be shorter.
SEARCH_STEPS = 3000
#: Encoded words that a worker remembers.
REMEMBERED = 500_000

#: Strings that the tokenizer gets at once. Its results take far more memory than their ids.
ENCODED_AT_ONCE = 1000
#: Bytes of texts whose words a worker holds at once; each different word among them is looked up once.
BYTES_AT_ONCE = 4 << 20

_SPACE = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space inside white space, where the words before and after it are not encoded independently.
_WIDE_GAP = rf"{_SPACE} (?:{_SPACE}|\z)"
_LATIN = "A-Za-zÀ-ÖØ-öø-ʯ"
_LETTERS = re.compile(f" ?[{_LATIN}]+")
#: A letter and a sign behind it that is neither a letter nor a space.
_LETTER_ENDS = rf"([{_LATIN}])([\x00-\x1f!-@\[-`{{-\x7f])"
#: Begins a word that has no space before it.
_NO_SPACE = "\0"

Pattern = tuple[int, ...]


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _shown_bytes(tokenizer) -> dict[int, str]:
    """The character that stands for each byte in the tokenizer's vocabulary; empty if it does not work on bytes alone."""
    from tokenizers import models, pre_tokenizers

    split = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(split, pre_tokenizers.ByteLevel) or split.add_prefix_space or not isinstance(tokenizer.model, models.BPE):
        return {}
    plain = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    shown = {byte: s for c in map(chr, range(0x2B0)) for byte, s in zip(c.encode(), plain.pre_tokenize_str(c)[0][0], strict=True)}
    return shown | {ord("\n"): "\n"}  # parts the strings of a list


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers; each different word is encoded once.

    A word also ends where a letter is followed by another sign. Texts with special tokens, or with wide gaps, are encoded
    whole. Words of letters alone go straight to the tokenizer's merges where it works on bytes: its search for
    word bounds takes longer than those. Known words are kept as Arrow arrays, which take little memory.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = _tokenizer(definition)
        self._model = self._tokenizer.model
        self._shown = _shown_bytes(self._tokenizer)
        special = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([_WIDE_GAP, " " + _NO_SPACE, *special])
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.uint32()))

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        found = []
        for at in range(0, len(texts), ENCODED_AT_ONCE):
            found += [e.ids for e in self._tokenizer.encode_batch_fast(texts[at : at + ENCODED_AT_ONCE], add_special_tokens=False)]
        return found

    def _merged(self, words: list[str]) -> list[list[int]]:
        """The ids of words that the tokenizer would not part."""
        shown = "\n".join(words).encode().decode("latin-1").translate(self._shown).split("\n")
        return [[token.id for token in self._model.tokenize(word)] for word in shown] if words else []

    def _learn(self, new: pa.Array) -> None:
        words = [word[1:] if word.startswith(_NO_SPACE) else " " + word for word in new.to_numpy(zero_copy_only=False)]
        plain = [bool(self._shown) and _LETTERS.fullmatch(word) is not None for word in words]
        merged = iter(self._merged(list(compress(words, plain))))
        encoded = iter(self._encoded([word for word, p in zip(words, plain, strict=True) if not p]))
        ids = [next(merged) if p else next(encoded) for p in plain]
        found = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, ids)]), np.fromiter(chain.from_iterable(ids), np.uint32))
        self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays([self._ids, found])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        rows = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(rows, self._whole)
        parted = pc.replace_substring_regex(pc.if_else(whole, "", rows), _LETTER_ENDS, rf"\1 {_NO_SPACE}\2")
        split = pc.split_pattern(pc.utf8_replace_slice(parted, 0, 0, _NO_SPACE), " ")
        words = split.values.dictionary_encode()
        if len(self._words) > REMEMBERED:  # forget the older half
            self._words, self._ids = self._words[REMEMBERED // 2 :], self._ids[REMEMBERED // 2 :]
        at, known = pc.index_in(words.dictionary, self._words), len(self._words)
        new = words.dictionary.filter(at.is_null())
        self._learn(new)
        at = pc.replace_with_mask(at, at.is_null(), pa.array(np.arange(known, known + len(new)), pa.int32()))
        ids = self._ids.take(at.take(words.indices))
        ends, ids = ids.offsets.to_numpy()[split.offsets.to_numpy()], ids.values.to_numpy().astype("<u4", copy=False)
        encoded = iter(self._encoded(rows.filter(whole).to_pylist()))
        for w, a, b in zip(whole.to_pylist(), ends[:-1], ends[1:], strict=True):
            yield np.array(next(encoded), "<u4").tobytes() if w else ids[a:b].tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that common words stay known."""
    return WordEncoder(definition)


def _pieces(definition: str, size: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ranks, block = _encoder(definition), np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for at, after, _, _ in slices(batch["text"], BYTES_AT_ONCE):
                part = batch.slice(at, after - at)
                out: list[tuple] = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()]), strict=True):
                    ids += end
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        length = ((total - 1) % size + 1) if piece == 0 else size
                        out.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), block, int(ranks[length])))
                        ranks[length] += 1
                        start, piece = start + length, piece + 1
                columns = zip(*out, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "block", "rank"])
                # Arrow would keep the memory of the split texts, and a worker goes on to other tasks with it
                pa.default_memory_pool().release_unused()

    return rows


def best_fit(counts: dict[int, int], size: int) -> Counter[Pattern]:
    """Best-fit decreasing over whole groups of equal lengths: patterns and how often each is used."""
    by_room: dict[int, list[list]] = defaultdict(list)  # room left -> [pattern, times]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = next((r for r in range(length, size) if by_room.get(r)), size)
            each = min(room // length, left)
            if room == size:
                pattern, times = (), left // each
            else:
                pattern, available = by_room[room].pop()
                times = min(available, left // each)
                if available > times:
                    by_room[room].append([pattern, available - times])
            by_room[room - each * length].append([pattern + (length,) * each, times])
            left -= each * times
    packed: Counter[Pattern] = Counter()
    for group in by_room.values():
        for pattern, times in group:
            packed[pattern] += times
    return packed


def _exchange(source: Pattern, target: Pattern, room: int) -> tuple[Pattern, Pattern] | None:
    """What to take from ``source`` and from ``target`` so that the target gains most and still fits."""
    best, gain = None, 0
    gives = [*{(a,) for a in source}, *set(combinations(source, 2))]
    takes = [(), *{(b,) for b in target}, *set(combinations(target, 2))]
    for given in gives:
        for taken in takes:
            if len(given) == 2 and len(taken) == 2:
                continue
            more = sum(given) - sum(taken)
            if gain < more <= room:
                best, gain = (given, taken), more
    return best


def _without(pattern: Pattern, items: Pattern) -> list[int]:
    left = list(pattern)
    for item in items:
        left.remove(item)
    return left


def improve(packed: Counter[Pattern], size: int, steps: int = SEARCH_STEPS) -> Counter[Pattern]:
    """Empty the least filled sequences by moves and exchanges with fuller ones.

    Documents move, or are exchanged one for one or two for one, always from the emptiest
    sequence to a fuller one that gains by it. Each step raises the sum of squared fills, so the
    search ends; it stops when the number of sequences is the least possible, or after ``steps``.
    """
    packed = Counter(packed)
    least = -(-sum(sum(p) * n for p, n in packed.items()) // size)
    bins, stuck = sum(packed.values()), set()
    for _ in range(steps):
        open_bins = sorted((p for p in packed if sum(p) < size), key=sum)
        source = next((p for p in open_bins if p not in stuck), None)
        if bins <= least or source is None:
            break
        fill = sum(source)
        for target in reversed(open_bins):  # fullest first
            if sum(target) < fill or (target == source and packed[source] < 2):
                continue
            found = _exchange(source, target, size - sum(target))
            if found:
                break
        else:
            stuck.add(source)
            continue
        stuck.clear()
        given, taken = found
        times = packed[source] // 2 if target == source else min(packed[source], packed[target])
        for pattern in (source, target):
            packed[pattern] -= times
            if not packed[pattern]:
                del packed[pattern]
        for pattern in (_without(source, given) + list(taken), _without(target, taken) + list(given)):
            if pattern:
                packed[tuple(sorted(pattern, reverse=True))] += times
            else:
                bins -= times
    return packed


def _places(packed: Counter[Pattern]) -> tuple[np.ndarray, ...]:
    """For each length and first rank: the first sequence and the offset that documents take from there on."""
    next_rank: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, times in packed.items():
        offset = 0
        for length in pattern:
            rows.append((length, next_rank[length], sequence, offset))
            next_rank[length] += times
            offset += length
        sequence += times
    return tuple(np.array(c, np.int64) for c in zip(*sorted(rows), strict=True)) if rows else (np.zeros(0, np.int64),) * 4


def _placed(plan):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = plan.value
        keys = (lengths << 48) + ranks
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return rows


def pack_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens.

    ``tokenizer`` is the definition file of the tokenizer (JSON). A document's ids are those of its
    text followed by ``end_id``; NULL counts as empty text, so every row has at least one token. Only
    a longer document is cut, into full pieces behind a first piece that takes the rest.
    Returns per piece ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: where the piece
    starts in its document, the checksum of its ids as little-endian 32-bit numbers, and its place
    in its sequence. Rows are packed one by one, so repeated rows and missing ids are no special case.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    pieces = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _pieces(definition, size, end_id),
            "doc_id long, piece int, start long, length long, ids_crc32 long, block int, rank long"),
        "pieces",
    )
    blocks = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row a length
    plan = spark.sparkContext.broadcast(_places(improve(best_fit(counts, size), size)))
    return (
        pieces.join(shifts, ["length", "block"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
        .mapInArrow(_placed(plan), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
