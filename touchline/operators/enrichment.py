"""Resumable completion of player names from stored profile pages.

The work list is the stored pages ``(player_id, url, status, html)``. A page is
pending while its player has no row in the full-name lookup; each pending page is
parsed on the executors and every non-empty name found is appended to the lookup.
Misses are never recorded, so they stay pending for the next run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from touchline.functions.profile_html import full_name_from_page

FULL_NAME_SCHEMA = StructType(
    [StructField("player_id", LongType(), True), StructField("full_name", StringType(), True)]
)


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        names = [
            full_name_from_page(None if pd.isna(status) else int(status), None if html is None else html)
            for status, html in zip(batch["status"].tolist(), batch["html"].tolist())
        ]
        yield pd.DataFrame({"player_id": batch["player_id"].astype("Int64"), "full_name": names})


def extract_full_names(pages: DataFrame) -> DataFrame:
    """One ``(player_id, full_name)`` row per page; NULL unless status 200 with a labelled name.

    Parsing runs in ``mapInPandas`` over Arrow batches of the pages, partition by
    partition; only the three columns it needs leave the scan.
    """
    needed = pages.select(
        F.col("player_id").cast("bigint").alias("player_id"),
        F.col("status").cast("int").alias("status"),
        F.col("html").cast("string").alias("html"),
    )
    return needed.mapInPandas(_extract_batches, FULL_NAME_SCHEMA)


def found_names(extracted: DataFrame) -> DataFrame:
    """Extracted names that are neither NULL nor empty: the rows worth storing."""
    return extracted.where(F.length("full_name") > 0)


def pending_enrichment(work_list: DataFrame, lookup: DataFrame) -> DataFrame:
    """Work-list rows whose player id, compared as an integer, is not yet in the lookup.

    Repeated work-list rows stay repeated.
    """
    known = lookup.select(F.col("player_id").cast("bigint").alias("player_id")).where(
        F.col("player_id").isNotNull()
    )
    return work_list.withColumn("player_id", F.col("player_id").cast("bigint")).join(
        known, "player_id", "left_anti"
    )


def append_full_names(spark: SparkSession, found: DataFrame, lookup_path: str) -> DataFrame:
    """Append non-empty ``(player_id, full_name)`` rows to the lookup at ``lookup_path``.

    The lookup is a Parquet folder, created on first use; existing files are never
    rewritten. Returns the lookup as stored after the append.
    """
    rows = found_names(found.select(F.col("player_id").cast("bigint"), F.col("full_name").cast("string")))
    rows.write.mode("append").parquet(lookup_path)
    return spark.read.schema(FULL_NAME_SCHEMA).parquet(lookup_path)


def read_lookup(spark: SparkSession, lookup_path: str) -> DataFrame:
    """The stored lookup, or an empty one when it does not exist yet."""
    from touchline.sources.files import path_exists

    if path_exists(lookup_path):
        return spark.read.schema(FULL_NAME_SCHEMA).parquet(lookup_path)
    return spark.createDataFrame([], FULL_NAME_SCHEMA)


def enrich_player_full_names(spark: SparkSession, pages: DataFrame, lookup_path: str) -> DataFrame:
    """One enrichment run: parse the pending pages and append the names found.

    Returns exactly the rows this run appended. The run's rows are first written to
    a staging folder of their own (below the shared checkpoint folder), then
    appended to the lookup. All names of a player lie in one file, and files appear
    whole: a run stopped during the append has stored all of a player's names or none,
    and the next run adds the players that are missing. Restarting never appends a row
    twice, and a run after a completed one finds nothing pending.
    """
    from touchline.session import scratch_folder

    lookup = read_lookup(spark, lookup_path)
    work = pages.select("player_id", "url", "status", "html")
    appended = found_names(extract_full_names(pending_enrichment(work, lookup)))
    staging = scratch_folder(spark, "full-names-run")
    appended.write.parquet(staging)
    staged = spark.read.schema(FULL_NAME_SCHEMA).parquet(staging)
    staged.repartition("player_id").write.mode("append").option("maxRecordsPerFile", 0).parquet(lookup_path)
    return staged
