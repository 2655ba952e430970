"""Raw tables as landed: one all-text Parquet table per source file.

A warehouse root holds ``<name>.parquet`` (a file or a folder of part files) for
each raw table and lookup. Reading is lazy, so filters and column pruning of the
jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The twelve source tables of a delivery.
SOURCE_TABLES = (
    "appearances",
    "club_games",
    "clubs",
    "competitions",
    "countries",
    "game_events",
    "game_lineups",
    "games",
    "national_teams",
    "player_valuations",
    "players",
    "transfers",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw or lookup table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))
