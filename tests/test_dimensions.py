"""Inferred dimension members and completed player names on hand-made rows."""

from __future__ import annotations

from rows import (
    APPEARANCE_COLUMNS,
    PLAYER_COLUMNS,
    text_frame,
)

from touchline.operators import players, staging


def test_inferred_players_take_the_greatest_name(spark):
    apps = [
        {"appearance_id": "1_5", "game_id": "1", "player_id": "5", "player_name": "Abe", "competition_id": "C"},
        {"appearance_id": "2_5", "game_id": "2", "player_id": "5", "player_name": "Zed", "competition_id": "C"},
        {"appearance_id": "1_6", "game_id": "1", "player_id": "6", "player_name": "", "competition_id": "C"},
        {"appearance_id": "1_7", "game_id": "1", "player_id": "7", "player_name": "Álvaro", "competition_id": "C"},
        {"appearance_id": "2_7", "game_id": "2", "player_id": "7", "player_name": "Zeca", "competition_id": "C"},
        {"appearance_id": "1_3", "game_id": "1", "player_id": "3", "player_name": "Known", "competition_id": "C"},
    ]
    stg_apps = staging.stg_appearances(text_frame(spark, APPEARANCE_COLUMNS, apps))
    registry = text_frame(spark, PLAYER_COLUMNS, [{"player_id": "3", "name": "Known", "market_value_in_eur": "1",
                                                   "highest_market_value_in_eur": "2"}])
    empty_lookup = spark.createDataFrame([], "player_id bigint, full_name string")
    stg_players = staging.stg_players(registry, empty_lookup)
    inferred = {r["player_id"]: r["player_name"] for r in players.inferred_players(stg_apps, stg_players).collect()}
    assert inferred == {5: "Zed", 6: None, 7: "Álvaro"}
    dim = {r["player_id"]: r for r in players.dim_players(stg_players, players.inferred_players(stg_apps, stg_players)).collect()}
    assert dim[6]["player_name"] == "Unknown player 6" and dim[6]["is_inferred"] is True
    assert dim[3]["is_inferred"] is False


def test_player_names_are_completed_from_the_lookup(spark):
    people = [
        {"player_id": "1", "name": "Tico", "first_name": None, "last_name": "Tico"},
        {"player_id": "2", "name": "Tico", "first_name": None, "last_name": "Tico"},
        {"player_id": "3", "name": "Tico", "first_name": None, "last_name": "Tico"},
        {"player_id": "4", "name": "Tico", "first_name": "", "last_name": "Tico"},
        {"player_id": "5", "name": "Jo Berg", "first_name": "Jo", "last_name": "Berg"},
    ]
    for p in people:
        p.update(market_value_in_eur="1", highest_market_value_in_eur="1")
    lookup = spark.createDataFrame(
        [(1, "Artur Lima Reis"), (3, "Artur"), (4, "Artur Reis"), (5, "Johan A Berg")],
        "player_id bigint, full_name string",
    )
    staged = staging.stg_players(text_frame(spark, PLAYER_COLUMNS, people), lookup)
    got = {r["player_id"]: (r["player_name"], r["first_name"], r["last_name"])
           for r in players.complete_player_names(staged).collect()}
    assert got == {
        1: ("Artur Lima Reis", "Artur", "Lima Reis"),
        2: ("Tico", None, "Tico"),
        3: ("Artur", "Artur", "Artur"),
        4: ("Artur Reis", "", "Reis"),
        5: ("Johan A Berg", "Jo", "Berg"),
    }


def test_duplicate_lookup_rows_multiply_players(spark):
    people = [{"player_id": "1", "name": "Tico", "market_value_in_eur": "1", "highest_market_value_in_eur": "1"}]
    lookup = spark.createDataFrame([(1, "A B"), (1, "C D")], "player_id bigint, full_name string")
    assert staging.stg_players(text_frame(spark, PLAYER_COLUMNS, people), lookup).count() == 2
