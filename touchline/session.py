"""Session settings the jobs rely on, and the shared checkpoint folder.

The jobs assume ANSI casts (a malformed hard cast fails the job), UTC dates and
adaptive query execution, which coalesces small shuffles, turns joins with a
small runtime side into broadcast joins and splits skewed join partitions
(one club plays about a fifth of all games).
"""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Bytes of rows that a Python worker gets at once when a job writes an intermediate table. Spark's own limit is eight
#: times as high, and rows with long texts or large sets would then take much memory in both processes.
BATCH_BYTES = 8 << 20

#: Runtime SQL settings applied by :func:`tune`; all are safe to set on a live session.
SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`SQL_SETTINGS` to ``spark`` and return it."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "touchline") -> SparkSession:
    """A local session for tests and timing runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, streaming state and intermediate tables below it, so on
    a cluster it must be a shared filesystem. When the setting is missing and Spark
    runs in local mode (tests, a laptop) a fresh local folder is used and recorded
    on the context; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="touchline-ckpt-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    suffix = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return f"{root}/{suffix}"


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python workers in batches of at most :data:`BATCH_BYTES` while the block runs."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Materialized:
    """A DataFrame written once below the checkpoint root and read back.

    Writing to the shared folder cuts the lineage in a single job (an RDD checkpoint
    of an uncached frame computes it twice), keeps the data columnar, and survives
    lost executors. ``discard`` removes the folder again; only the job that wrote it
    calls it, for intermediate rounds it no longer needs.
    """

    def __init__(self, df, name: str) -> None:
        spark = df.sparkSession
        self.path = scratch_folder(spark, name)
        with small_batches(spark):
            df.write.parquet(self.path)
        self.df = spark.read.parquet(self.path)

    def discard(self) -> None:
        from touchline.sources.files import remove_folder

        remove_folder(self.path)


def materialize(df, name: str):
    """``df`` written below the checkpoint root and read back (see :class:`Materialized`)."""
    return Materialized(df, name).df
