"""Near-duplicate documents: SetSketch bands propose pairs, estimates thin them, full shingle sets confirm them.

Documents with equal shingle sets are one class and enter once. Classes that share a band of
registers meet in a bucket. Small buckets compare their members directly. A large bucket
compares all members with one pivot only, which takes as many comparisons as members, and hands
on only what that leaves open, so no large group is ever compared pair by pair.

What stays open: two members that are both linked to the pivot are connected already. If one is
not, a link between them requires that they differ from the pivot in the same way in many places,
and an index of these differences finds the pairs. Members far from the pivot cannot be linked to
near ones (Jaccard distance obeys the triangle inequality) and go on in buckets of their own,
split by a second band so that chance meetings fall apart.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.setsketch import REGISTERS, joint_similarity, sketch
from touchline.llm.text import LOWER, mixed, slices, window_hashes, word_hashes
from touchline.operators.components import component_labels
from touchline.session import Materialized, materialize

WORDS = 5
PERCENT = 85
#: Registers in a band. With 32 bands a pair of similarity 0.85 misses all of them once in 10^10,
#: one of 0.80 once in 10^7.
BAND = 4
#: Largest bucket whose members are compared with each other directly. It grows fourfold each round, as the later buckets
#: hold only the few members that are far from every pivot so far.
SMALL_BUCKET = 8
#: Members far from a pivot are split by so many second bands that a linked pair shares none of them with this chance.
#: Every bucket that the pair shares uses other ones, so it meets again.
MISSED = 0.015
#: Pairs whose estimate is this far below the limit (about six standard errors) are not confirmed.
MARGIN = 0.21


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    for first, last, data, bounds in slices(texts):
        hashes, starts = word_hashes(LOWER[data], bounds)
        windows = window_hashes(hashes, words)
        for k in range(last - first):
            a, b = starts[k], starts[k + 1]
            if b - a >= words:
                yield np.unique(windows[a : b - words + 1])
            elif b > a:
                yield window_hashes(np.append(hashes[a:b], np.uint64(b - a)), int(b - a) + 1)
            else:
                yield np.zeros(0, np.uint64)


def _sketches(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(REGISTERS // BAND, dtype=np.uint64) << np.uint64(52)
        for batch in batches:
            counts, keys, registers, bands = [], [], [], []
            for found in shingle_sets(batch["text"], words):
                counts.append(len(found))
                keys.append(found.sum().tobytes() + mixed(found).sum().tobytes())
                own = sketch(found)
                registers.append(own.tobytes())
                # four 16-bit registers fill one 64-bit number
                bands.append(mixed(mixed(own.view(np.uint64)) + salt).view(np.int64) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "registers", "bands"],
            )

    return rows


def _likely(least: float):
    """Keep the pairs whose estimated similarity reaches ``least``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                found = joint_similarity(a, b, batch["na"].to_numpy(), batch["nb"].to_numpy())
                yield batch.filter(pa.array(found >= least)).select(["a", "b"])

    return rows


def _sets(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in shingle_sets(batch["text"], words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["id", "shingles"])

    return rows


def _nearest_open(percent: int) -> int:
    """Least similarity to a pivot, in percent, of a member that may be linked to one not far from the pivot.

    A member is far from twice the distance of a link on; one more link adds its distance once more.
    """
    return 3 * percent - 200


def _compared(near: int | None):
    """Exact sizes of two sets' union and intersection; from ``near`` percent on also what b adds to a, and what it lacks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, union, added, missing = [], [], [], []
            for x, y in zip(batch["sa"], batch["sb"], strict=True):
                a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                place = np.minimum(np.searchsorted(a, b), len(a) - 1)
                shared = a[place] == b
                common.append(n := int(shared.sum()))
                union.append(len(a) + len(b) - n)
                if near is not None:
                    rest = np.ones(len(a), bool)
                    rest[place[shared]] = False
                    listed = 100 * n >= near * union[-1]
                    added.append(b[~shared].view(np.int64) if listed else [])
                    missing.append(a[rest].view(np.int64) if listed else [])
            columns = [batch["a"], batch["b"], pa.array(common, pa.int64()), pa.array(union, pa.int64())]
            names = ["a", "b", "common", "together"]
            if near is not None:
                columns += [pa.array(added, pa.list_(pa.int64())), pa.array(missing, pa.list_(pa.int64()))]
                names += ["added", "missing"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows


def _with_sets(pairs: DataFrame, sets: DataFrame, near: int | None = None) -> DataFrame:
    named = [sets.select(F.col("id").alias(c), F.col("shingles").alias(f"s{c}")) for c in ("a", "b")]
    schema = "a long, b long, common long, together long" + ", added array<long>, missing array<long>" * (near is not None)
    return pairs.join(named[1], "b").join(named[0], "a").select("a", "b", "sa", "sb").mapInArrow(_compared(near), schema)


def _open_pairs(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs of a pivot's near members that may be linked although one of them is not linked to the pivot.

    A member differs from the pivot by the shingles it adds and those it lacks. For a link, two members must
    share a number of these differences that follows from their sizes. With the differences of each
    member in one common order, rarest first, such a pair then shares one among the first few of both.
    """
    share = (100 - percent) / (100 + percent)
    size, pivot = F.col("together") - F.size("missing"), F.col("together") - F.size("added")
    tagged = F.concat(F.transform("added", lambda e: F.struct(F.lit(1).alias("kind"), e.alias("e"))),
                      F.transform("missing", lambda e: F.struct(F.lit(0).alias("kind"), e.alias("e"))))
    near = compared.where(100 * F.col("common") >= _nearest_open(percent) * F.col("together")).select(
        "a", F.col("b").alias("id"), "linked", size.alias("n"), pivot.alias("pivot"), tagged.alias("differences"))
    rows = near.select("a", "id", "linked", "n", "pivot", F.size("differences").alias("d"), F.explode("differences").alias("x"))
    spread = rows.groupBy("a", "x").agg(F.count("*").alias("times"), F.bool_and("linked").alias("settled"))
    order = Window.partitionBy("a", "id").orderBy("times", "x")
    # the fewest differences to share: with a partner not linked to the pivot, and with one that is
    d, n = F.col("d"), F.col("n")
    fewest = (d + share * (F.col("pivot") - n)) / 2
    fewest = F.when(F.col("linked"), fewest).otherwise(F.least(fewest, d - share * n * (1 + 100 / percent)))
    first = (
        rows.join(spread, ["a", "x"]).withColumn("place", F.row_number().over(order))
        .where((F.col("times") > 1) & ~F.col("settled") & (F.col("place") <= d - F.greatest(fewest, F.lit(1.0)) + 1.001))
    )
    x, y = (first.select("a", "x", *(F.col(c).alias(c + k) for c in ("id", "linked", "n", "d", "place"))) for k in "xy")
    shared = F.ceil((F.col("dx") + F.col("dy") - share * (F.col("nx") + F.col("ny"))) / 2 - 1e-6)
    fits = (F.col("idx") < F.col("idy")) & ~(F.col("linkedx") & F.col("linkedy")) & (
        F.col("placex") <= F.col("dx") - shared + 1) & (F.col("placey") <= F.col("dy") - shared + 1)
    return x.join(y, ["a", "x"]).where(fits).select(F.col("idx").alias("a"), F.col("idy").alias("b")).distinct()


def _pairs_of(members: str, percent: int) -> Column:
    """All pairs ``(a, b)`` of a short list of members whose sizes allow a link."""
    def partners(x: Column) -> Column:
        def fits(y: Column) -> Column:
            return (x["id"] < y["id"]) & (100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"]))

        return F.transform(F.filter(members, fits), lambda y: F.struct(x["id"].alias("a"), y["id"].alias("b")))

    return F.flatten(F.transform(members, partners))


def near_duplicate_links(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough confirmed links ``(src, dst)`` between classes to connect all that are linked.

    ``classes`` holds ``(doc_id, n_shingles, registers, bands)`` of one document a class.
    """
    bands = REGISTERS // BAND
    splits = min(bands, math.ceil(math.log(MISSED) / math.log(1 - min(percent / 100, 0.99) ** BAND)))
    signatures = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "registers")
    buckets = classes.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
    sets: Materialized | None = None
    links: list[DataFrame] = []
    for largest in (SMALL_BUCKET << 2 * k for k in itertools.count()):
        counts = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        met = Materialized(buckets.join(counts, "bucket"), "near-buckets")
        if met.df.isEmpty():
            met.discard()
            break
        pairs = met.df.where(F.col("members") <= largest).groupBy("bucket").agg(F.collect_list(F.struct("id", "n")).alias("all")).select(
            F.inline(_pairs_of("all", percent))).distinct()
        many = met.df.where(F.col("members") > largest)
        # the pivot is the member with the most company: an original has more near copies than its copies have
        company = F.sum("members").over(Window.partitionBy("id"))
        pivots = many.withColumn("company", company).groupBy("bucket").agg(F.max(F.struct("company", -F.col("id"))).alias("best"))
        pivots = pivots.select("bucket", (-F.col("best.col2")).alias("a"))
        spokes = Materialized(many.join(pivots, "bucket").where("a != id").select("bucket", "a", F.col("id").alias("b")), "near-spokes")
        spoke_pairs = spokes.df.select("a", "b").distinct()
        ends = [signatures.select(F.col("id").alias(c), F.col("n").alias(f"n{c}"), F.col("registers").alias(f"r{c}")) for c in "ab"]
        likely = Materialized(
            pairs.join(ends[1], "b").join(ends[0], "a").select("a", "b", "na", "nb", "ra", "rb").mapInArrow(
                _likely(percent / 100 - MARGIN), "a long, b long"),
            "near-pairs",
        )
        if sets is None:  # later rounds meet members of these pairs again, and no others
            both = likely.df.unionByName(spoke_pairs)
            needed = Materialized(both.select("a").union(both.select("b")).distinct().withColumnRenamed("a", "doc_id"), "near-ids")
            # a written table has a known size, so that texts are only shuffled where the ids are too many to broadcast
            sets = Materialized(docs.join(needed.df, "doc_id", "left_semi").mapInArrow(_sets(words), "id long, shingles binary")
                                .dropDuplicates(["id"]), "near-sets")
            needed.discard()
        linked = 100 * F.col("common") >= percent * F.col("together")
        compared = Materialized(_with_sets(spoke_pairs, sets.df, _nearest_open(percent)).withColumn("linked", linked), "near-compared")
        more = _open_pairs(compared.df, percent)
        confirmed = _with_sets(likely.df.unionByName(more), sets.df).where(linked)
        links.append(materialize(
            confirmed.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
                compared.df.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))),
            "near-links"))
        apart = compared.df.where(100 * F.col("common") <= (2 * percent - 100) * F.col("together")).select("a", "b")
        far = spokes.df.join(apart, ["a", "b"]).select("bucket", F.col("b").alias("doc_id")).join(classes.drop("registers"), "doc_id")
        finer = F.transform(F.sequence(F.lit(0), F.lit(splits - 1)), lambda k: F.xxhash64(
            "bucket", F.element_at("bands", (F.pmod(F.hash("bucket"), F.lit(bands)) + k) % bands + 1)))
        left = Materialized(far.select(F.explode(finer).alias("bucket"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n")), "near-left")
        for used in (met, spokes, likely, compared, *([buckets_left] if len(links) > 1 else [])):
            used.discard()
        buckets_left, buckets = left, left.df
    found = docs.sparkSession.createDataFrame([], "src long, dst long")
    for part in links:
        found = found.unionByName(part)
    return found


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of near-duplicate documents: ``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Two documents are linked if their sets of distinct ``words``-word shingles, in lower
    case, have ``100 * intersection >= percent * union``. ``component_id`` is the smallest
    doc_id that links reach, and ``kept`` marks it. A text with fewer words is one shingle;
    one without words (or NULL) has none and is linked with nothing. Rows that repeat a
    doc_id share its component, and a row without a doc_id has no component and is kept.
    Only ``doc_id`` and ``text`` are read; other columns may have any name.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = materialize(
        texts.mapInArrow(_sketches(words), "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>"),
        "near-sketches",
    )
    known = sketched.where("n_shingles > 0 and doc_id is not null")
    least = F.min(F.struct("doc_id", "n_shingles", "registers", "bands")).alias("first")
    first = materialize(known.groupBy("set_key").agg(least, F.count("*").alias("copies")), "near-classes")
    repeated = first.where("copies > 1").select("set_key", F.col("first.doc_id").alias("src"))
    copies = known.select("set_key", F.col("doc_id").alias("dst")).join(repeated, "set_key").select("src", "dst")
    classes = first.select("first.*")
    if not known.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").isEmpty():  # one set stands for a repeated id
        classes = materialize(classes.dropDuplicates(["doc_id"]), "near-classes")
    links = copies.unionByName(near_duplicate_links(texts, classes, words, percent))
    labels = component_labels(links).withColumnRenamed("node", "doc_id")
    return sketched.select("doc_id", "n_shingles").join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )
