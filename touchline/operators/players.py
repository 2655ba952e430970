"""Player names and the player dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.casts import DECIMAL, blank_to_null


def complete_player_names(stg_players: DataFrame) -> DataFrame:
    """The completed name columns of staged players."""
    return stg_players.select("player_id", "popular_name", "player_name", "first_name", "last_name")


def inferred_players(stg_appearances: DataFrame, stg_players: DataFrame) -> DataFrame:
    """Players seen in appearances but not registered, with their greatest non-empty name.

    ``stg_players`` may be any frame of registered ``player_id`` values.

    Names compare in binary code-point order, so ``Zed`` beats ``Abe`` and ``Á``
    sorts after ``Z``. A NULL player id forms one group of its own. Appearances are
    reduced to one row per player before the anti-join, so only distinct players
    cross the shuffle to the registry.
    """
    seen = stg_appearances.groupBy("player_id").agg(
        F.max(blank_to_null(F.col("player_name"))).alias("player_name")
    )
    registered = stg_players.select("player_id").where(F.col("player_id").isNotNull())
    return seen.join(registered, "player_id", "left_anti")


DIM_PLAYER_COLUMNS = [
    ("player_id", "int"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("player_name", "string"),
    ("popular_name", "string"),
    ("player_code", "string"),
    ("country_of_birth", "string"),
    ("city_of_birth", "string"),
    ("country_of_citizenship", "string"),
    ("date_of_birth", "date"),
    ("sub_position", "string"),
    ("position", "string"),
    ("dominant_foot", "string"),
    ("height_in_cm", "int"),
    ("market_value_in_eur", DECIMAL),
    ("highest_market_value_in_eur", DECIMAL),
    ("agent_name", "string"),
    ("image_url", "string"),
    ("url", "string"),
    ("is_inferred", "boolean"),
]


def dim_players(stg_players: DataFrame, inferred: DataFrame) -> DataFrame:
    """Registered players followed by inferred ones.

    An inferred player is named ``Unknown player <id>`` when no name was seen
    (NULL when the id is NULL); its other attributes are NULL.
    """
    registered = stg_players.select(
        *[
            F.col("foot").alias(name) if name == "dominant_foot"
            else F.lit(False).alias(name) if name == "is_inferred"
            else F.col(name)
            for name, _ in DIM_PLAYER_COLUMNS
        ]
    )
    placeholder = F.coalesce(
        F.col("player_name"), F.concat(F.lit("Unknown player "), F.col("player_id").cast("string"))
    )
    members = inferred.select(
        *[
            F.col("player_id") if name == "player_id"
            else placeholder.alias(name) if name == "player_name"
            else F.lit(True).alias(name) if name == "is_inferred"
            else F.lit(None).cast(kind).alias(name)
            for name, kind in DIM_PLAYER_COLUMNS
        ]
    )
    return registered.unionByName(members)
