"""Comebacks, goal reconciliation, club spells and fee estimates, on made-up rows and against brute force."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

from touchline.operators import matches, staging
from touchline.plans import queries

from rows import APPEARANCE_COLUMNS, EVENT_COLUMNS, event, text_frame


def test_comebacks_match_a_replay_of_every_game(spark, small_dir):
    games = {r["game_id"]: r for r in queries.stg_games(spark, small_dir).collect()}
    goals = defaultdict(lambda: defaultdict(list))
    for e in {r["game_event_id"]: r for r in queries.stg_game_events(spark, small_dir).collect() if r["event_type"] == "Goals"}.values():
        goals[int(e["game_id"])][e["minute"]].append(int(e["team_id"]) if e["team_id"] else None)
    expected = defaultdict(lambda: [0] * 5)
    for c in queries.game_score_components(spark, small_dir).where("score_reconciled").collect():
        g = games[c["game_id"]]
        home, away = g["home_club_id"], g["away_club_id"]
        if home is None or away is None or home == away:
            continue
        score, leads = {home: 0, away: 0}, [0]
        for minute in sorted(goals[c["game_id"]]):
            for team in goals[c["game_id"]][minute]:
                if team in score:
                    score[team] += 1
            leads.append(score[home] - score[away])
        final = c["home_team_goals_excl_shootout"] - c["away_team_goals_excl_shootout"]
        for team, sign in ((home, 1), (away, -1)):
            points = 3 if sign * final > 0 else int(final == 0)
            trailed, led = min(sign * x for x in leads) < 0, max(sign * x for x in leads) > 0
            row = expected[team, g["season"]]
            for k, n in enumerate((1, trailed, points * trailed, led, (3 - points) * led)):
                row[k] += n
    found = {tuple(r)[:2]: list(r)[2:] for r in queries.comeback_points(spark, small_dir).collect()}
    assert found == dict(expected) and sum(r[2] for r in found.values()) > 0


def test_goals_of_players_are_compared_in_games_that_both_sources_hold(spark):
    def played(game, player, goals, assists, copy=""):
        return {"appearance_id": f"{game}_{player}{copy}", "game_id": game, "player_id": player, "date": "2022-12-18", "goals": goals, "assists": assists}

    appearances = [played("1", "1", "1", "0"), played("1", "1", "1", "0"), played("1", "2", "", "1"), played("1", "3", "0", "0"), played("1", "5", "2", ""),
                   played("2", "1", "4", "0"), played("1", "6", "1", "0"), played("1", "6", "", "0", "again")]
    events = [event(1, 1, "Goals", 10) | {"player_id": "1", "player_assist_id": "2"}, event(2, 1, "Goals", 10) | {"player_id": "2", "player_assist_id": ""},
              event(2, 1, "Goals", 10) | {"player_id": "2", "player_assist_id": ""}, event(3, 1, "Goals", 10) | {"player_id": "4", "player_assist_id": "3"},
              event(4, 1, "Cards", 10) | {"player_id": "6"}, event(5, 3, "Goals", 10) | {"player_id": "1"}]
    rows = {tuple(r) for r in matches.reconcile_player_goals(staging.stg_appearances(text_frame(spark, APPEARANCE_COLUMNS, appearances)),
                                                             staging.stg_game_events(text_frame(spark, EVENT_COLUMNS, events))).collect()}
    # player 2 has no reported goals to compare; player 4 never appeared; games 2 and 3 are in one source only
    assert rows == {(1, 3, 0, 0, 0, 1), (1, 4, 0, 1, 0, 0), (1, 5, 2, 0, None, 0), (1, 6, 1, 0, 0, 0)}


def test_spells_follow_the_matches_and_find_their_transfer(spark):
    day = dt.date
    matches_played = [("a", 1, 10, day(2020, 1, 1)), ("b", 2, 10, day(2020, 2, 1)), ("b", 2, 10, day(2020, 2, 1)), ("c", 3, 99, day(2020, 3, 1)),
                      ("d", 4, 20, day(2020, 4, 1)), ("e", 5, 10, day(2020, 5, 1)), ("f", 6, 20, day(2020, 6, 1)), ("g", 7, None, day(2020, 7, 1)), ("h", 8, 30, None)]
    appearances = spark.createDataFrame([(a, g, 1, t, d) for a, g, t, d in matches_played],
                                        "appearance_id string, game_id int, player_id int, team_id int, game_date date")
    moves = spark.createDataFrame([("1", "10", day(2019, 1, 1)), ("1", "20", day(2020, 4, 1)), ("1", "20", day(2020, 4, 1)), ("1", "", day(2020, 5, 1)), (None, "10", day(2020, 5, 1))],
                                  "player_id string, to_team_id string, transfer_date date")
    rows = sorted(tuple(r)[1:] for r in matches.player_club_spells(appearances, spark.createDataFrame([(99,)], "national_team_id int"), moves).collect())
    # the first move to team 20 is older than the last match for team 10 before the second spell there
    assert rows == [(1, 10, day(2020, 1, 1), day(2020, 2, 1), 2, True), (2, 20, day(2020, 4, 1), day(2020, 4, 1), 1, True),
                    (3, 10, day(2020, 5, 1), day(2020, 5, 1), 1, False), (4, 20, day(2020, 6, 1), day(2020, 6, 1), 1, False)]


def test_estimated_fees_of_unseen_players(spark, small_dir):
    rows = queries.estimate_transfer_fees(spark, small_dir).collect()
    seen = [float(r["fee_in_eur"]) for r in queries.player_transfer_history(spark, small_dir).collect() if r["fee_in_eur"] and int(r["player_id"]) % 5]
    held_out = [r for r in rows if r["fee_in_eur"] is not None]

    def error(estimate):
        return statistics.median(abs(math.log10(estimate(r) / float(r["fee_in_eur"]))) for r in held_out)

    assert all(r["estimated_fee"] > 0 for r in rows) and all(int(r["player_id"]) % 5 == 0 for r in held_out)
    assert error(lambda r: r["estimated_fee"]) < 0.7 * error(lambda r: statistics.median(seen))
