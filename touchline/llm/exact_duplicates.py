"""Exact duplicates by text digest, found through cuckoo-filter indexes that each hold one range of digests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize

SLOTS = 4
#: Moves of fingerprints before an insertion gives up and the index grows.
MOVES = 200


class CuckooIndex:
    """Values of live digests, behind a cuckoo filter of 16-bit fingerprints.

    A key that the filter does not know is absent, without a look at the contents. A hit
    is verified against the whole digests stored in the key's bucket. Keys can be deleted.
    When an insertion finds no free slot, the filter is rebuilt at twice the size from the stored keys.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self._contents: dict[int, dict[bytes, object]] = {}
        self._clear(buckets)
        self._live = 0

    def __len__(self) -> int:
        return self._live

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints: list[list[int]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        number = int.from_bytes(digest[-8:], "little")
        mark = (number & 0xFFFF) or 1
        first = (number >> 16) & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ ((mark * 0x5BD1E995) & self._mask)

    def get(self, digest: bytes):
        """The value of a live digest, else ``None``."""
        mark, first, second = self._places(digest)
        if mark not in self._prints[first] and mark not in self._prints[second]:
            return None
        return self._contents.get(hash(digest) & 0xFFFFF, {}).get(digest)

    def insert(self, digest: bytes, value) -> None:
        """Add a digest that is not live yet."""
        self._contents.setdefault(hash(digest) & 0xFFFFF, {})[digest] = value
        self._live += 1
        if not self._mark(digest):
            self._grow()

    def delete(self, digest: bytes) -> None:
        """Remove a live digest."""
        del self._contents[hash(digest) & 0xFFFFF][digest]
        mark, first, second = self._places(digest)
        self._prints[first if mark in self._prints[first] else second].remove(mark)
        self._live -= 1

    def _mark(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        place = first if len(self._prints[first]) < SLOTS else second
        for move in range(MOVES):
            bucket = self._prints[place]
            if len(bucket) < SLOTS:
                bucket.append(mark)
                return True
            bucket[move % SLOTS], mark = mark, bucket[move % SLOTS]
            place = self._other(place, mark)
        return False

    def _grow(self) -> None:
        buckets = 2 * (self._mask + 1)
        self._clear(buckets)
        while not all(self._mark(digest) for bucket in self._contents.values() for digest in bucket):
            buckets *= 2
            self._clear(buckets)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each digest of a batch, so that a text with very many copies sends few rows."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "max"), ([], "count_all")])
        yield from rows.select(["digest", "doc_id_max", "count_all"]).rename_columns(["digest", "last", "copies"]).to_batches()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests with more than one row, their largest doc_id and their number of rows.

    The index holds the digests met once; one that is met again leaves it for the groups.
    """
    single, groups = CuckooIndex(), {}
    for batch in batches:
        for digest, last, copies in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            known = groups.get(digest)
            if known is None:
                once = single.get(digest)
                if once is None and copies == 1:
                    single.insert(digest, (last,))
                    continue
                known = groups[digest] = [None, 0]
                if once is not None:
                    single.delete(digest)
                    known[:] = [once[0], 1]
            if last is not None and (known[0] is None or last > known[0]):
                known[0] = last
            known[1] += copies
    yield pa.RecordBatch.from_arrays(
        [pa.array(groups, pa.binary()), pa.array([g[0] for g in groups.values()], pa.int64()),
         pa.array([g[1] for g in groups.values()], pa.int64())],
        ["digest", "last", "copies"],
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of identical texts: ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs``.

    NULL counts as empty text. Of equal texts the row with the largest doc_id stays; rows
    that repeat this doc_id stay together. Rows without a doc_id go if an equal text has one,
    else they stay, with a NULL ``keep_id``. Only ``doc_id`` and ``text`` are read.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    digests = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")), "digests")
    schema = "digest binary, last long, copies long"
    groups = digests.mapInArrow(_counted, schema).repartition("digest").mapInArrow(_groups, schema)
    grouped = F.col("copies").isNotNull()
    keep = F.when(grouped, F.col("last")).otherwise(F.col("doc_id"))
    return digests.join(groups, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, keep.isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
