"""Importance draws, periodic runs and fingerprints against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import fingerprints
from touchline.llm.importance import importance_draw, span_checksums
from touchline.llm.periodic_runs import periodic_runs, repeated_stretches, runs_of
from touchline.llm.queries import run_digests
from touchline.llm.text import mixed

#: Columns whose names clash with those of results.
SCHEMA = "doc_id long, text string, runs string, score string, rank long, print string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "a", None, 7, "b") for i, t in texts], SCHEMA).repartition(3)


def plain_runs(words, repeats, least):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        at = 0
        while at + p < len(words):
            start = at
            while at + p < len(words) and words[at] == words[at + p]:
                at += 1
            length = at - start + p
            if at > start and length >= max(least, repeats * p):
                inner = words[start : start + length]
                if not any(inner[q:] == inner[:-q] for q in range(1, p)):
                    found[start, length, p] = True
            at += at == start
    return sorted(found)


def test_runs_match_all_periods():
    rng = random.Random(4)
    for _ in range(400):
        kinds, n = rng.choice([1, 2, 3]), rng.randint(0, 50)
        words = [rng.randrange(kinds) for _ in range(n)]
        if n > 5 and rng.random() < 0.5:
            first, period = rng.randrange(n), rng.randint(1, 7)
            words = [words[i] if i < first else words[first + (i - first) % period] for i in range(n)]
        for repeats, least in ((4, 6), (2, 2), (3, 5)):
            expected = plain_runs(words, repeats, least)
            assert runs_of(words, repeats, least) == expected
            # three equal texts side by side, and an empty one: no stretch crosses a text's end
            hashes = np.tile(mixed(np.array(words, np.uint64) + np.uint64(9)), 3)
            found = []
            for a, b in zip(*repeated_stretches(hashes, np.array([0, n, n, 2 * n, 3 * n]), repeats, least), strict=True):
                assert a // n == (b - 1) // n
                found += [(a + s, length, p) for s, length, p in runs_of(hashes[a:b].tolist(), repeats, least)]
            assert found == [(k * n + s, length, p) for k in range(3) for s, length, p in expected]


def test_one_word_repeated_throughout_a_long_text():
    assert runs_of([5] * 30_000) == [(0, 30_000, 1)]


def test_collapsed_texts(spark):
    texts = [(1, "a b\tc  a b c a b c a b c d"), (2, "x\n" * 6), (3, "x x x x x"), (4, None), (5, " \n"), (5, "é " * 9 + "y"), (None, "q q q q q q")]
    rows = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in periodic_runs(table(spark, texts)).collect()}
    assert rows == {(1, "a b c d"): [(0, 12, 3)], (2, "x"): [(0, 6, 1)], (3, "x x x x x"): [], (4, ""): [], (5, ""): [], (5, "é y"): [(0, 9, 1)],
                    (None, "q"): [(0, 6, 1)]}
    assert periodic_runs(table(spark, [])).count() == 0
    best = {r["doc_id"]: r for r in run_digests(table(spark, [(1, "a a a a a a b c b c b c b c"), (2, "w")])).collect()}
    # "b c" four times and "a" six times
    assert (best[1]["n_runs"], best[1]["start"], best[1]["length"], best[1]["period"], best[1]["exponent_milli"]) == (2, 0, 6, 1, 6000)
    assert best[1]["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,8,2\n").hexdigest()
    assert best[2]["start"] is None and best[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()


def test_checksums_of_spans():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 4000).astype(np.uint8)
    starts = rng.integers(0, 3000, 300)
    ends = starts + rng.integers(1, np.resize([4, 64, 65, 1000], 300))
    assert span_checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


@pytest.mark.parametrize("words", [1, 2])
def test_draw_matches_plain_scores(spark, words):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 5))) for _ in range(60)] + ["x" * 200]
    texts = [(i, " - ".join(rng.choices(vocabulary, k=rng.randint(0, 40))).upper().replace("É", "é")) for i in range(150)]
    texts += [(150, None), (151, ""), (152, texts[3][1]), (153, "end"), (None, texts[4][1])]
    goal = [(1, " ".join(vocabulary[:20] * 3)), (2, None)]

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(w), [zlib.crc32(" ".join(w[i : i + n]).encode()) % 100 for n in range(1, words + 1) for i in range(len(w) - n + 1)]

    here, there = (Counter(k for _, t in side for k in features(t)[1]) for side in (texts, goal))
    gains = [math.floor(1000 * math.log((there[k] + 1) * (here.total() + 100) / ((here[k] + 1) * (there.total() + 100)))) for k in range(100)]
    expected, able = {}, []
    for i, t in texts:
        n_words, found = features(t)
        weight = sum(gains[k] for k in found) // len(found) if found else 0
        score = None
        if i is not None:
            share = (int(hashlib.sha256(f"s:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
            score = weight + math.floor(-1000 * math.log(-math.log(share)))
            able += [(-score, i)] * (n_words >= 10)
        expected[i] = [len(found), weight, score, None]
    for rank, (_, i) in enumerate(sorted(able)[: len(able) * 30 // 100], 1):
        expected[i][3] = rank
    docs, target = table(spark, texts), spark.createDataFrame(goal, "item_id long, text string")
    rows = importance_draw(docs, target, words, buckets=100, least_words=10, percent=30, seed="s").collect()
    assert len(rows) == len(texts) and {r["doc_id"]: list(r)[1:] for r in rows} == expected


def test_draw_from_nothing(spark):
    nothing = spark.createDataFrame([], "text string")
    assert importance_draw(table(spark, []), nothing).count() == 0
    assert [r["weight"] for r in importance_draw(table(spark, [(1, "a b")]), nothing).collect()] == [-693]


def test_fingerprints_add_up(spark):
    texts = [(1, "One. Two!\nThree"), (2, "Three\nTwo!\nOne."), (3, "One. Two!"), (4, "Three"), (5, None), (6, ""), (7, "One. Two!\nFour\n"), (8, "same\n" * 3000)]
    prints = {r["doc_id"]: r["f"] for r in table(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()}
    assert prints[1] == prints[2] and prints[5] == prints[6]
    assert len({tuple(p) for p in prints.values()}) == 6
    pairs = spark.createDataFrame([(prints[a], prints[b]) for a, b in ((3, 4), (1, 4), (1, 1), (1, 8), (5, 1))], "a array<long>, b array<long>")
    found = pairs.select(fingerprints.with_parts(F.col("a"), F.col("b")), fingerprints.without_parts(F.col("a"), F.col("b")),
                         fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    assert found[0][0] == prints[1] and found[1][1] == prints[3]
    assert set(found[2][1]) == {0} and found[2][2] == 1.0
    assert found[3][2] < 0.25 and found[4][2] < 0.25


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(7)
    lines = [str(rng.random()) for _ in range(200)]
    rows = [(k, "\n".join(lines[:100]), "\n".join(lines[k : k + 100])) for k in (0, 10, 50, 90)]
    pairs = spark.createDataFrame(rows, "k int, a string, b string")
    for k, near in pairs.select("k", fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect():
        assert abs(near - (100 - k) / 100) < 0.25
