"""Staging models: type and rename the all-text raw tables.

Every staging model is a pure projection: one output row per raw row, repeats
kept, nothing filtered. Extra raw columns are ignored, so a delivery may carry
more columns than staging reads. Five sources cast their ids to integers; the
other seven keep them as text, and joins cast at the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.casts import DECIMAL, hard, soft, text

#: SQL select list of each model. Jobs apply it to a DataFrame, and the warehouse makes views of it.
COLUMNS = {
    "stg_appearances": (
        text("appearance_id"),
        hard("game_id", "int"),
        hard("player_id", "int"),
        soft("player_club_id", "int"),
        soft("player_current_club_id", "int"),
        text("player_name"),
        text("competition_id"),
        soft("date", "date", "appearance_date"),
        soft("yellow_cards", "int"),
        soft("red_cards", "int"),
        soft("goals", "int"),
        soft("assists", "int"),
        soft("minutes_played", "int"),
    ),
    "stg_club_games": (
        text("game_id"),
        text("club_id", "team_id"),
        text("own_goals"),
        text("own_position"),
        text("own_manager_name", "team_manager_name"),
        text("opponent_id"),
        text("opponent_goals"),
        text("opponent_position"),
        text("opponent_manager_name"),
        text("hosting"),
        text("is_win"),
    ),
    "stg_clubs": (
        hard("club_id", "int"),
        text("club_code"),
        text("name"),
        text("domestic_competition_id"),
        text("stadium_name"),
        text("coach_name"),
        text("net_transfer_record"),
        text("filename"),
        text("url"),
        soft("squad_size", "int"),
        soft("average_age", DECIMAL),
        soft("foreigners_number", "int"),
        soft("foreigners_percentage", DECIMAL),
        soft("national_team_players", "int"),
        soft("stadium_seats", "int"),
        soft("total_market_value", DECIMAL),
        soft("last_season", "int"),
    ),
    "stg_competitions": (
        text("competition_id"),
        text("competition_code"),
        text("name", "competition_name"),
        text("sub_type"),
        text("type", "competition_type"),
        text("country_id"),
        text("country_name"),
        text("domestic_league_code"),
        text("confederation"),
        text("total_clubs"),
        text("url"),
    ),
    "stg_countries": (
        "country_id",
        "country_name",
        "country_code",
        "confederation",
        "total_clubs",
        "total_players",
        "average_age",
        "url",
    ),
    "stg_game_events": (
        text("game_event_id"),
        hard("date", "date", "event_date"),
        text("game_id"),
        hard("minute", "int"),
        text("type", "event_type"),
        text("club_id", "team_id"),
        text("club_name", "team_name"),
        text("player_id"),
        text("description"),
        text("player_in_id"),
        text("player_assist_id"),
    ),
    "stg_game_lineups": (
        text("game_lineups_id"),
        hard("date", "date", "game_date"),
        text("game_id"),
        text("player_id"),
        text("club_id", "team_id"),
        text("player_name"),
        text("type", "lineup_type"),
        text("position"),
        text("number", "jersey_number"),
        hard("team_captain", "int", "is_team_captain"),
    ),
    "stg_games": (
        hard("game_id", "int"),
        soft("home_club_id", "int"),
        soft("away_club_id", "int"),
        text("competition_id"),
        text("round"),
        text("home_club_manager_name"),
        text("away_club_manager_name"),
        text("stadium"),
        text("referee"),
        text("url"),
        text("home_club_formation"),
        text("away_club_formation"),
        text("home_club_name"),
        text("away_club_name"),
        text("aggregate"),
        text("competition_type"),
        soft("date", "date", "game_date"),
        soft("season", "int"),
        soft("home_club_goals", "int"),
        soft("away_club_goals", "int"),
        soft("home_club_position", "int"),
        soft("away_club_position", "int"),
        soft("attendance", "int"),
    ),
    "stg_national_teams": (
        hard("national_team_id", "int"),
        hard("country_id", "int"),
        text("name"),
        text("team_code"),
        text("country_name"),
        text("country_code"),
        text("confederation"),
        text("team_image_url"),
        text("coach_name"),
        text("url"),
        soft("squad_size", "int"),
        soft("average_age", DECIMAL),
        soft("foreigners_number", "int"),
        soft("foreigners_percentage", DECIMAL),
        soft("total_market_value", DECIMAL),
        soft("fifa_ranking", "int"),
        soft("last_season", "int"),
    ),
    "stg_player_valuations": (
        text("player_id"),
        hard("date", "date", "valuation_date"),
        hard("market_value_in_eur", DECIMAL),
        text("current_club_name"),
        text("current_club_id"),
        text("player_club_domestic_competition_id"),
    ),
    "stg_players": (
        hard("player_id", "int"),
        soft("current_club_id", "int"),
        soft("current_national_team_id", "int"),
        text("current_club_domestic_competition_id"),
        "`name` as popular_name",
        "coalesce(_full_name, `name`) as player_name",
        "coalesce(first_name, split_part(_full_name, ' ', 1)) as first_name",
        "coalesce(nullif(last_name, `name`), substr(_full_name, instr(_full_name, ' ') + 1), last_name) as last_name",
        text("player_code"),
        text("country_of_birth"),
        text("city_of_birth"),
        text("country_of_citizenship"),
        text("sub_position"),
        text("position"),
        text("foot"),
        soft("height_in_cm", "int"),
        text("agent_name"),
        text("url"),
        text("image_url"),
        soft("date_of_birth", "date"),
        soft("contract_expiration_date", "date"),
        soft("last_season", "int"),
        soft("international_caps", "int"),
        soft("international_goals", "int"),
        hard("market_value_in_eur", DECIMAL),
        hard("highest_market_value_in_eur", DECIMAL),
    ),
    "stg_transfers": (
        text("player_id"),
        hard("transfer_date", "date"),
        text("transfer_season"),
        text("from_club_id"),
        text("to_club_id"),
        text("from_club_name"),
        text("to_club_name"),
        text("transfer_fee"),
        hard("market_value_in_eur", DECIMAL),
        text("player_name"),
    ),
}


def staging_query(model: str, raw: str, full_names: str) -> str:
    """The SQL text of a staging model over the relation ``raw``. Only ``stg_players`` reads the lookup ``full_names``."""
    source = raw
    if model == "stg_players":
        lookup = f"(select cast(player_id as bigint) as _lookup_id, full_name as _full_name from {full_names})"
        source = f"{raw} left join {lookup} on cast(cast(player_id as int) as bigint) = _lookup_id"
    return f"select {', '.join(COLUMNS[model])} from {source}"


def stg_appearances(raw: DataFrame) -> DataFrame:
    """Appearances with hard game and player ids and soft club ids, date and statistics."""
    return raw.selectExpr(*COLUMNS["stg_appearances"])


def stg_club_games(raw: DataFrame) -> DataFrame:
    """The source's per-club match rows, renamed; every column stays text."""
    return raw.selectExpr(*COLUMNS["stg_club_games"])


def stg_clubs(raw: DataFrame) -> DataFrame:
    """Clubs with a hard id, soft integers and soft nine-digit decimals."""
    return raw.selectExpr(*COLUMNS["stg_clubs"])


def stg_competitions(raw: DataFrame) -> DataFrame:
    """Competitions with a fixed column list; every column stays text."""
    return raw.selectExpr(*COLUMNS["stg_competitions"])


def stg_countries(raw: DataFrame) -> DataFrame:
    """Countries with a fixed column list; every column stays text."""
    return raw.selectExpr(*COLUMNS["stg_countries"])


def stg_game_events(raw: DataFrame) -> DataFrame:
    """Events with a hard date and minute; game, team and player ids stay text."""
    return raw.selectExpr(*COLUMNS["stg_game_events"])


def stg_game_lineups(raw: DataFrame) -> DataFrame:
    """Lineups with a hard date and captain flag; the shirt number stays text."""
    return raw.selectExpr(*COLUMNS["stg_game_lineups"])


def stg_games(raw: DataFrame) -> DataFrame:
    """Games with a hard id and soft club ids, date, season, goals, positions and attendance."""
    return raw.selectExpr(*COLUMNS["stg_games"])


def stg_national_teams(raw: DataFrame) -> DataFrame:
    """National teams with hard team and country ids and soft measures."""
    return raw.selectExpr(*COLUMNS["stg_national_teams"])


def stg_player_valuations(raw: DataFrame) -> DataFrame:
    """Valuations with a hard date and market value; ids and names stay text."""
    return raw.selectExpr(*COLUMNS["stg_player_valuations"])


def stg_players(raw: DataFrame, full_names: DataFrame) -> DataFrame:
    """Players typed, with display, first and last names completed from the lookup.

    ``full_names`` is ``(player_id, full_name)``, and every row of it for a player joins (the ids compare as
    integers): a player with k rows appears k times, and one without appears once with no full name.

    * ``popular_name`` is the source ``name``;
    * ``player_name`` is the full name, else ``name``;
    * ``first_name`` is the source value, else the full name up to its first space;
    * ``last_name`` is the first present of: the source value unless it equals
      ``name``; the full name after its first space (all of it without a space);
      the source value.

    ``''`` counts as present. Spaces are plain U+0020 and nothing is trimmed.
    """
    return raw.sparkSession.sql(staging_query("stg_players", "{raw}", "{full_names}"), raw=raw, full_names=full_names)


def stg_transfers(raw: DataFrame) -> DataFrame:
    """Transfers with a hard date and market value; the fee stays text."""
    return raw.selectExpr(*COLUMNS["stg_transfers"])


#: Raw source name of each staging model, for jobs that stage a whole delivery.
STAGING_SOURCES = {
    "stg_appearances": "appearances",
    "stg_club_games": "club_games",
    "stg_clubs": "clubs",
    "stg_competitions": "competitions",
    "stg_countries": "countries",
    "stg_game_events": "game_events",
    "stg_game_lineups": "game_lineups",
    "stg_games": "games",
    "stg_national_teams": "national_teams",
    "stg_player_valuations": "player_valuations",
    "stg_players": "players",
    "stg_transfers": "transfers",
}
