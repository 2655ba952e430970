"""The warehouse build: tables by schema, and the gate that reports planted faults."""

from __future__ import annotations

import pytest

from touchline.operators import quality
from touchline.sources.raw import read_table

CLUB_GAME_COLUMNS = ["game_id", "club_id", "own_goals", "own_position", "own_manager_name", "opponent_id", "opponent_goals",
                     "opponent_position", "opponent_manager_name", "hosting", "is_win"]
TRANSFER_COLUMNS = ["player_id", "transfer_date", "transfer_season", "from_club_id", "to_club_id", "from_club_name",
                    "to_club_name", "transfer_fee", "market_value_in_eur", "player_name"]


def _appearance(name: str, game_id: int) -> dict:
    return {"appearance_id": name, "game_id": str(game_id), "player_id": "5", "player_club_id": "10", "date": "2022-12-18",
            "player_name": "Ana Example", "competition_id": "L1", "goals": "0", "minutes_played": "90"}


def test_values_outside_a_declared_list_are_reported(spark):
    df = spark.createDataFrame([("home",), ("away",), ("neutral",)], "venue string")
    assert [r[0] for r in quality.check_accepted_values(df, "venue", ("home", "away")).collect()] == ["neutral"]


def test_null_counts_of_stored_models_read_only_parts_with_nulls(spark, scratch):
    columns = {m: sorted({c for n, c in quality.NOT_NULL_COLUMNS if n == m}) for m, _ in quality.NOT_NULL_COLUMNS}
    # made-up rows: one model is empty, one has NULLs in some rows and a repeated row, the others are complete
    for model, names in columns.items():
        rows = [["1"] * len(names)] * 3
        if model == "fct_appearances":
            rows += [[None, "1", "1"], [None, "1", "1"], [None, None, "1"]]
        held = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names)).limit(0 if model == "dim_teams" else 9)
        held.write.parquet(f"{scratch}/{model}")
    counts = quality._null_counts(lambda model: spark.read.parquet(f"{scratch}/{model}"))
    found = {(r["model"], r["column"]): r["failures"] for r in counts.collect()}
    assert len(found) == len(quality.NOT_NULL_COLUMNS)
    first, second, _ = columns["fct_appearances"]
    assert {key: n for key, n in found.items() if n} == {("fct_appearances", first): 3, ("fct_appearances", second): 1}
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("PushedFilters: [IsNull(") + plan.count("PushedFilters: [Or(") == len(columns)
