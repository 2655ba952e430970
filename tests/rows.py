"""Builders of small raw (all-text) tables for rule tests; every value here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

GAME_COLUMNS = [
    "game_id", "competition_id", "season", "round", "date", "home_club_id", "away_club_id", "home_club_goals",
    "away_club_goals", "home_club_position", "away_club_position", "home_club_manager_name",
    "away_club_manager_name", "stadium", "attendance", "referee", "url", "home_club_formation",
    "away_club_formation", "home_club_name", "away_club_name", "aggregate", "competition_type",
]
EVENT_COLUMNS = [
    "game_event_id", "date", "game_id", "minute", "type", "club_id", "club_name", "player_id", "description",
    "player_in_id", "player_assist_id",
]
CLUB_COLUMNS = [
    "club_id", "club_code", "name", "domestic_competition_id", "total_market_value", "squad_size", "average_age",
    "foreigners_number", "foreigners_percentage", "national_team_players", "stadium_name", "stadium_seats",
    "net_transfer_record", "coach_name", "last_season", "filename", "url",
]
NATIONAL_COLUMNS = [
    "national_team_id", "name", "team_code", "country_id", "country_name", "country_code", "confederation",
    "team_image_url", "coach_name", "url", "squad_size", "average_age", "foreigners_number",
    "foreigners_percentage", "total_market_value", "fifa_ranking", "last_season",
]
COMPETITION_COLUMNS = [
    "competition_id", "competition_code", "name", "sub_type", "type", "country_id", "country_name",
    "domestic_league_code", "confederation", "url", "is_major_national_league", "total_clubs",
]
COUNTRY_COLUMNS = [
    "country_id", "country_name", "country_code", "confederation", "total_clubs", "total_players", "average_age",
    "url",
]
PLAYER_COLUMNS = [
    "player_id", "first_name", "last_name", "name", "last_season", "current_club_id", "player_code",
    "country_of_birth", "city_of_birth", "country_of_citizenship", "date_of_birth", "sub_position", "position",
    "foot", "height_in_cm", "contract_expiration_date", "agent_name", "image_url", "url",
    "current_club_domestic_competition_id", "current_club_name", "market_value_in_eur",
    "highest_market_value_in_eur", "current_national_team_id", "international_caps", "international_goals",
]
APPEARANCE_COLUMNS = [
    "appearance_id", "game_id", "player_id", "player_club_id", "player_current_club_id", "date", "player_name",
    "competition_id", "yellow_cards", "red_cards", "goals", "assists", "minutes_played",
]


def text_frame(spark: SparkSession, columns: list[str], rows: list[dict]) -> DataFrame:
    """An all-text frame: each dict gives some columns, the rest are NULL."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def game(game_id, home, away, hg, ag, **extra) -> dict:
    row = {
        "game_id": str(game_id), "competition_id": "FIWC", "season": "2022", "round": "Final",
        "date": "2022-12-18", "home_club_id": str(home), "away_club_id": str(away),
        "home_club_goals": hg, "away_club_goals": ag, "url": f"https://example.test/game/{game_id}",
        "attendance": "1000", "home_club_name": f"Team {home}", "away_club_name": f"Team {away}",
    }
    row.update(extra)
    return row


def event(n, game_id, kind, club, description="", minute="10") -> dict:
    return {
        "game_event_id": f"e{n}", "date": "2022-12-18", "game_id": str(game_id), "minute": minute, "type": kind,
        "club_id": None if club is None else str(club), "description": description,
    }
