"""Delivered files: inventory, checksums, manifest and delivery reconciliation.

Listing a folder is metadata only and happens once, through ``pyarrow.fs`` (local
disks, HDFS and object stores alike); it sees zero-byte files, which Spark's
``binaryFile`` source leaves out. Checksums are computed on the executors: the
file list becomes a DataFrame, and each task streams its files through SHA-256 in
fixed-size chunks, so there is no limit on file size and no file passes through
the driver. The same pass can tell whether quoted values of a CSV file hold line breaks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

CHUNK_BYTES = 8 * 1024 * 1024
#: Bytes of a chunk that are split at their quotes at once.
PIECE_BYTES = 256 * 1024
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

LISTING_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
    ]
)

FILE_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("size_bytes", LongType()),
        StructField("sha256", StringType()),
    ]
)

#: Keys under which a manifest may name the version of the source; the first that is set counts.
VERSION_KEYS = ("version", "dataset_version", "kaggle_version")
MANIFEST_SCHEMA = StructType(
    [
        StructField("dataset_handle", StringType()),
        StructField("downloaded_at_utc", StringType()),
        StructField("file_count", IntegerType()),
        StructField("files", ArrayType(FILE_SCHEMA)),
        *(StructField(key, StringType()) for key in VERSION_KEYS),
    ]
)


def _filesystem(path: str):
    """The ``pyarrow`` filesystem of ``path`` and the path within it (``file:`` URIs are local)."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def path_exists(path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    from pyarrow import fs

    filesystem, inner = _filesystem(path)
    return filesystem.get_file_info(inner).type != fs.FileType.NotFound


def remove_folder(path: str) -> None:
    """Remove a folder and everything below it (for a job's own intermediate folders only)."""
    filesystem, inner = _filesystem(path)
    filesystem.delete_dir(inner)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(name, path, size_bytes)`` of every file directly in ``folder``, empty files included."""
    from pyarrow import fs

    filesystem, inner = _filesystem(folder)
    infos = filesystem.get_file_info(fs.FileSelector(inner, recursive=False))
    prefix = folder.rstrip("/")
    rows = [
        (info.base_name, f"{prefix}/{info.base_name}", int(info.size or 0))
        for info in infos
        if info.type == fs.FileType.File
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _quoted_break(piece: bytes, inside: int) -> tuple[bool, int]:
    """Whether quoted text in ``piece`` holds a line break, and whether its end is quoted; ``inside``: whether its start is."""
    texts = piece.split(b'"')
    quoted = b"".join(texts[1 - inside::2])
    return b"\n" in quoted or b"\r" in quoted, (inside + len(texts) - 1) % 2


def _read_through(path: str, line_breaks: bool) -> tuple[str, bool]:
    """The SHA-256 of a file and, with ``line_breaks``, whether quoted text in it holds a line break or does not end."""
    filesystem, inner = _filesystem(path)
    digest, found, inside = hashlib.sha256(), False, 0
    with filesystem.open_input_stream(inner) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            digest.update(chunk)
            for start in range(0, len(chunk) if line_breaks and not found else 0, PIECE_BYTES):
                broken, inside = _quoted_break(chunk[start:start + PIECE_BYTES], inside)
                found |= broken
    return digest.hexdigest(), found or inside == 1


def checksum_files(listing: DataFrame, line_breaks: bool = False) -> DataFrame:
    """``(name, size_bytes, sha256)`` with the lower-case hex SHA-256 of each listed file.

    Each file has a task of its own, so the longest file alone sets the time and none waits
    for another. With ``line_breaks``, a column of that name tells of each CSV file whether
    quoted values hold line breaks, so that loading it needs no search for them. Files that a
    job filters out by name are not read.
    """
    def read(paths: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        found = [(EMPTY_SHA256, False) if size == 0 else _read_through(path, line_breaks) for path, size in zip(paths, sizes)]
        return pd.DataFrame(found, columns=["sha256", "line_breaks"])

    found = F.pandas_udf(read, "sha256 string, line_breaks boolean")("path", "size_bytes")
    alone = listing.repartitionByRange(max(1, listing.count()), "path")
    sums = alone.select("name", "size_bytes", found.alias("found")).select("name", "size_bytes", "found.*")
    return sums if line_breaks else sums.drop("line_breaks")


def write_manifest(
    files: DataFrame, manifest_path: str, dataset_handle: str, downloaded_at_utc: str, versions: dict[str, str] | None = None
) -> None:
    """Write the JSON manifest (handle, time, file count, list of files) to a new folder ``manifest_path``.

    ``versions`` gives values for some of :data:`VERSION_KEYS`.
    """
    files.agg(
        F.lit(dataset_handle).alias("dataset_handle"),
        F.lit(downloaded_at_utc).alias("downloaded_at_utc"),
        F.count(F.lit(1)).cast("int").alias("file_count"),
        F.sort_array(F.collect_list(F.struct("name", "size_bytes", "sha256"))).alias("files"),
        *(F.lit(value).alias(key) for key, value in (versions or {}).items()),
    ).coalesce(1).write.json(manifest_path)


def source_version(spark: SparkSession, manifest_path: str) -> str | None:
    """The version of the source that a manifest names: the first non-empty one of :data:`VERSION_KEYS`, if any."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(manifest_path, multiLine=True, mode="FAILFAST")
    return manifest.select(F.coalesce(*(F.nullif(F.col(key), F.lit('')) for key in VERSION_KEYS))).first()[0]


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """The manifest's files as rows ``(name, size_bytes, sha256)``. Its JSON may span several lines; other text is an error."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(manifest_path, multiLine=True, mode="FAILFAST")
    return manifest.select(F.inline("files"))


def file_manifest(
    spark: SparkSession, folder: str, manifest_path: str, dataset_handle: str, downloaded_at_utc: str
) -> DataFrame:
    """Inventory and checksum the files of ``folder``, write the manifest and read it back."""
    write_manifest(checksum_files(list_files(spark, folder)), manifest_path, dataset_handle, downloaded_at_utc)
    return read_manifest(spark, manifest_path)


#: The twelve files a delivery must hold.
EXPECTED_FILES = (
    "appearances.csv",
    "club_games.csv",
    "clubs.csv",
    "competitions.csv",
    "countries.csv",
    "game_events.csv",
    "game_lineups.csv",
    "games.csv",
    "national_teams.csv",
    "player_valuations.csv",
    "players.csv",
    "transfers.csv",
)


class DeliveryError(RuntimeError):
    """A delivery with a missing or empty expected file."""


def delivery_check(listing: DataFrame, expected: Iterable[str] = EXPECTED_FILES) -> DataFrame:
    """``(name, status)`` for every expected or delivered name.

    ``ok`` expected and non-empty, ``missing`` expected but absent, ``empty``
    expected with zero bytes, ``unexpected`` delivered but not expected. Names
    compare exactly.
    """
    spark = listing.sparkSession
    wanted = spark.createDataFrame([(n, True) for n in expected], "name string, _expected boolean")
    present = listing.select("name", "size_bytes")
    joined = wanted.join(present, "name", "full")
    status = (
        F.when(F.col("_expected").isNull(), F.lit("unexpected"))
        .when(F.col("size_bytes").isNull(), F.lit("missing"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("name", status.alias("status"))


def assert_deliverable(check: DataFrame) -> list[str]:
    """Raise :class:`DeliveryError` on missing or empty files; return the unexpected names (warnings)."""
    rows = check.collect()
    fatal = sorted(f"{r['name']} ({r['status']})" for r in rows if r["status"] in ("missing", "empty"))
    if fatal:
        raise DeliveryError("delivery is incomplete: " + ", ".join(fatal))
    return sorted(r["name"] for r in rows if r["status"] == "unexpected")
