"""Transfers, lineup values, goal balance and delivery changes on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from touchline.operators import analytics, staging

from rows import EVENT_COLUMNS, GAME_COLUMNS, event, game, text_frame

LINEUP_COLUMNS = ["game_lineups_id", "date", "game_id", "player_id", "club_id", "player_name", "type", "position", "number", "team_captain"]
VALUATION_COLUMNS = ["player_id", "date", "market_value_in_eur", "current_club_name", "current_club_id", "player_club_domestic_competition_id"]
TRANSFER_COLUMNS = ["player_id", "transfer_date", "transfer_season", "from_club_id", "to_club_id", "from_club_name", "to_club_name",
                    "transfer_fee", "market_value_in_eur", "player_name"]


def move(player, date, source, target, fee, value="5", **extra):
    return {"player_id": player, "transfer_date": date, "transfer_season": "19/20", "from_club_id": source, "to_club_id": target,
            "transfer_fee": fee, "market_value_in_eur": value, **extra}


def listed(n, player, team="10", kind="starting_lineup", game_id="1", date="2022-12-18"):
    return {"game_lineups_id": f"l{n}", "date": date, "game_id": game_id, "player_id": player, "club_id": team, "type": kind, "team_captain": "0",
            "number": "-"}


@pytest.fixture(scope="module")
def transfers(spark):
    return text_frame(spark, TRANSFER_COLUMNS, [
        move("1", "2020-07-02", "b", "c", "7.50"), move("1", "2019-07-01", "a", "b", "0"), move("1", "2019-07-01", "a", "b", "0"),
        move("1", "2020-07-02", "c", "", "?", None), move("1", "2021-01-01", None, "a", ""), move("2", "2020-07-02", "a", "b", None)])


def test_moves_of_one_day_share_a_number_and_the_next_date_is_later(transfers):
    rows = sorted((r["player_id"], r["move_number"], str(r["transfer_date"]), str(r["next_transfer_date"]), r["to_team_id"], r["fee_in_eur"])
                  for r in analytics.player_transfer_history(transfers).collect())
    assert rows == [("1", 1, "2019-07-01", "2020-07-02", "b", 0), ("1", 2, "2020-07-02", "2021-01-01", "", None),
                    ("1", 2, "2020-07-02", "2021-01-01", "c", 7.5), ("1", 3, "2021-01-01", "None", "a", None), ("2", 1, "2020-07-02", "None", "b", None)]


def test_malformed_transfer_values_stop_the_job(spark):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        analytics.player_transfer_history(text_frame(spark, TRANSFER_COLUMNS, [move("1", "2020-07-02", "b", "c", "1", "")])).collect()


def test_transfer_balance(transfers):
    rows = {r["team_id"]: tuple(r)[2:] for r in analytics.team_transfer_balance(analytics.player_transfer_history(transfers)).collect()}
    assert rows == {"a": (1, 2, 2, 0, 0, 0), "b": (2, 1, 1, 0, 7.5, 7.5), "c": (1, 1, 1, 7.5, 0, -7.5)}


def test_lineup_takes_the_latest_earlier_value(spark):
    values = [("1", "2022-12-18", "5"), ("1", "2022-12-18", "7"), ("1", "2022-12-19", "100"), ("1", "2020-01-01", "50"), ("2", "2022-12-19", "9"), ("3", "2021-01-01", "3")]
    # a player with very many earlier values, and one listed both as a starter and on the bench
    values += [("4", f"{1900 + k // 12}-{k % 12 + 1:02}-01", str(k)) for k in range(1200)]
    valuations = text_frame(spark, VALUATION_COLUMNS, [{"player_id": p, "date": d, "market_value_in_eur": v} for p, d, v in values])
    lineups = text_frame(spark, LINEUP_COLUMNS, [listed(1, "1"), listed(1, "1"), listed(2, "2"), listed(3, "3", kind="substitutes"), listed(4, "4", kind=None),
                                                 listed(5, "4"), listed(6, "9", team="20", kind="substitutes")])
    rows = {r["team_id"]: tuple(r)[3:] for r in analytics.lineup_market_values(
        staging.stg_game_lineups(lineups), staging.stg_player_valuations(valuations)).collect()}
    assert rows == {"10": (3, 2, 7 + 1199, 1, 1, 3), "20": (0, 0, 0, 1, 0, 0)}


def test_goals_count_while_a_player_is_on_the_pitch(spark):
    events = [event(1, 1, "Goals", 10, minute="1"), event(2, 1, "Goals", 20, minute="30"), event(3, 1, "Substitutions", 10, minute="30") | {"player_id": "a", "player_in_id": "b"},
              event(4, 1, "Goals", 10, minute="31"), event(5, 1, "Cards", 10, "Second Yellow", "40") | {"player_id": "c"}, event(5, 1, "Cards", 10, "Second Yellow", "40") | {"player_id": "c"},
              event(6, 1, "Goals", 20, minute="41"), event(7, 1, "Goals", None, minute="42"), event(8, 1, "Cards", 10, "Yellow card", "50") | {"player_id": "b"},
              event(9, 1, "Goals", 10, minute="90"), event(10, 77, "Goals", 10)]
    lineups = [listed(1, "a"), listed(2, "b", kind="substitutes"), listed(3, "c"), listed(3, "c"), listed(4, "d", kind="substitutes"), listed(5, "e", "20"),
               listed(6, "a", game_id="2"), listed(7, "a", game_id="77")]
    games = text_frame(spark, GAME_COLUMNS, [game(1, 10, 20, "3", "2"), game(2, 10, 20, "0", "0")])
    rows = {r["player_id"]: tuple(r)[1:] for r in analytics.player_goal_balance(
        staging.stg_game_lineups(text_frame(spark, LINEUP_COLUMNS, lineups)), staging.stg_game_events(text_frame(spark, EVENT_COLUMNS, events)),
        staging.stg_games(games)).collect()}
    # a leaves and b enters in minute 30, when a goal falls; c is sent off in minute 40; d never enters
    assert rows == {"a": ("10", 2022, 1, 1, 1, 0), "b": ("10", 2022, 1, 2, 1, 1), "c": ("10", 2022, 1, 2, 1, 1), "e": ("20", 2022, 1, 2, 3, -1)}
