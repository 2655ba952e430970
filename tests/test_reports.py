"""Reports against brute-force versions computed in plain Python from the same inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from touchline.operators import analytics
from touchline.plans.models import WarehouseModels


@pytest.fixture(scope="module")
def models(spark, small_dir):
    return WarehouseModels(spark, small_dir)


@pytest.fixture(scope="module")
def team_games(models):
    return [r.asDict() for r in models.fct_team_games_enriched().collect()]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_league_table(models, team_games):
    got = {(r["competition_id"], r["season"], r["team_id"]): r for r in _rows(analytics.league_table(
        models.fct_team_games_enriched()))}
    table = defaultdict(lambda: Counter())
    for r in team_games:
        if r["competition_type"] != "domestic_league" or r["team_id"] is None or r["season"] is None:
            continue
        t = table[(r["competition_id"], r["season"], r["team_id"])]
        t["played"] += 1
        t[{"win": "won", "draw": "drawn", "loss": "lost"}[r["result"]]] += 1
        t["goals_for"] += r["goals_for"] or 0
        t["goals_against"] += r["goals_against"] or 0
        t["points"] += r["points"]
    assert set(got) == set(table)
    for key, t in table.items():
        row = got[key]
        for col in ("played", "won", "drawn", "lost", "goals_for", "goals_against", "points"):
            assert row[col] == t[col], (key, col)
        mine = (t["points"], t["goals_for"] - t["goals_against"], t["goals_for"])
        ahead = sum(
            1 for other_key, o in table.items()
            if other_key[:2] == key[:2] and (o["points"], o["goals_for"] - o["goals_against"], o["goals_for"]) > mine
        )
        assert row["position"] == ahead + 1, key


def test_team_form(models, team_games):
    got = {r["team_id"]: r for r in _rows(analytics.team_form(models.fct_team_games_enriched()))}
    per_team = defaultdict(list)
    for r in team_games:
        if r["team_id"] is not None and r["game_date"] is not None:
            per_team[r["team_id"]].append(r)
    assert set(got) == set(per_team)
    for team, games in per_team.items():
        latest = sorted(games, key=lambda g: (g["game_date"], g["game_id"]), reverse=True)[:5]
        form = "".join({"win": "W", "draw": "D", "loss": "L"}[g["result"]] for g in latest)
        assert got[team]["form"] == form, team
        assert got[team]["form_points"] == sum(g["points"] for g in latest)
        assert got[team]["last_game_date"] == latest[0]["game_date"]


def test_head_to_head(models, team_games):
    got = {(r["team_a"], r["team_b"]): r for r in _rows(analytics.head_to_head(models.fct_team_games_enriched()))}
    pairs = defaultdict(lambda: {"games": 0, "a": 0, "b": 0, "d": 0, "ga": 0, "gb": 0})
    for r in team_games:
        if r["venue"] != "home" or r["team_id"] is None or r["opponent_id"] is None or r["team_id"] == r["opponent_id"]:
            continue
        a, b = sorted((r["team_id"], r["opponent_id"]))
        p = pairs[(a, b)]
        p["games"] += 1
        a_home = r["team_id"] == a
        res = r["result"] if a_home else {"win": "loss", "loss": "win", "draw": "draw"}[r["result"]]
        p[{"win": "a", "loss": "b", "draw": "d"}[res]] += 1
        p["ga"] += (r["goals_for"] if a_home else r["goals_against"]) or 0
        p["gb"] += (r["goals_against"] if a_home else r["goals_for"]) or 0
    assert set(got) == set(pairs)
    for key, p in pairs.items():
        g = got[key]
        assert (g["games"], g["team_a_wins"], g["team_b_wins"], g["draws"]) == (p["games"], p["a"], p["b"], p["d"])
        assert (g["team_a_goals"] or 0, g["team_b_goals"] or 0) == (p["ga"], p["gb"])


def test_player_season_stats_count_each_appearance_once(models):
    apps = _rows(models.fct_appearances())
    once = {r["appearance_id"]: r for r in apps}
    totals = defaultdict(Counter)
    for r in once.values():
        t = totals[(r["player_id"], r["season"])]
        t["appearances"] += 1
        for c in ("goals", "assists", "minutes_played", "yellow_cards", "red_cards"):
            t[c] += r[c] or 0
    got = {(r["player_id"], r["season"]): r for r in _rows(analytics.player_season_stats(models.fct_appearances()))}
    assert set(got) == set(totals)
    for key, t in totals.items():
        for c in ("appearances", "goals", "assists", "minutes_played", "yellow_cards", "red_cards"):
            assert got[key][c] == t[c], (key, c)


def test_top_scorers(models):
    apps = {r["appearance_id"]: r for r in _rows(models.stg("stg_appearances"))}
    seasons = {r["game_id"]: r["season"] for r in _rows(models.stg("stg_games"))}
    goals = Counter()
    for r in apps.values():
        season = seasons.get(r["game_id"])
        if season is not None and r["goals"]:
            goals[(r["competition_id"], season, r["player_id"])] += r["goals"]
    ranked = defaultdict(list)
    for (comp, season, player), g in goals.items():
        if g > 0:
            ranked[(comp, season)].append((-g, player))
    expected = {}
    for key, items in ranked.items():
        for rank, (neg, player) in enumerate(sorted(items)[:10], start=1):
            expected[(key[0], key[1], rank)] = (player, -neg)
    got = {(r["competition_id"], r["season"], r["rank"]): (r["player_id"], r["goals"])
           for r in _rows(analytics.top_scorers(models.stg("stg_appearances"), models.stg("stg_games")))}
    assert got == expected


def test_valuations(models):
    vals = _rows(models.stg("stg_player_valuations"))
    per = defaultdict(list)
    for r in vals:
        per[r["player_id"]].append((r["valuation_date"], r["market_value_in_eur"]))
    latest = {r["player_id"]: r for r in _rows(analytics.player_latest_valuation(models.stg("stg_player_valuations")))}
    changes = {(r["player_id"], r["valuation_date"]): r
               for r in _rows(analytics.player_valuation_changes(models.stg("stg_player_valuations")))}
    for player, items in per.items():
        dates = sorted({d for d, _ in items})
        best = {d: max(v for dd, v in items if dd == d) for d in dates}
        row = latest[player]
        assert (row["valuations"], row["first_date"], row["latest_date"]) == (len(dates), dates[0], dates[-1])
        assert row["latest_value"] == best[dates[-1]] and row["highest_value"] == max(v for _, v in items)
        for i, d in enumerate(dates):
            c = changes[(player, d)]
            assert c["value"] == best[d]
            if i == 0:
                assert c["previous_date"] is None and c["change"] is None
            else:
                assert c["previous_date"] == dates[i - 1] and c["change"] == best[d] - best[dates[i - 1]]


def test_event_profiles(models):
    events = {r["game_event_id"]: r for r in _rows(models.stg("stg_game_events"))}
    goals = Counter()
    for r in events.values():
        if r["event_type"] == "Goals":
            m = r["minute"]
            period = ("other" if m < 1 else "1-15" if m <= 15 else "16-30" if m <= 30 else "31-45" if m <= 45
                      else "46-60" if m <= 60 else "61-75" if m <= 75 else "76-90" if m <= 90 else "90+")
            goals[period] += 1
    got = {r["period"]: r for r in _rows(analytics.goal_minute_profile(models.stg("stg_game_events")))}
    assert {p: r["goals"] for p, r in got.items()} == dict(goals)
    assert abs(sum(r["share"] for r in got.values()) - 1.0) < 1e-9

    seasons = {r["game_id"]: r["season"] for r in _rows(models.stg("stg_games"))}
    cards = defaultdict(lambda: {"y": set(), "r": set(), "g": set()})
    for r in events.values():
        gid = int(r["game_id"])
        if r["event_type"] != "Cards" or gid not in seasons:
            continue
        text = (r["description"] or "").lower()
        red = "red card" in text or "second yellow" in text
        c = cards[(r["team_id"], seasons[gid])]
        c["r" if red else "y"].add(r["game_event_id"])
        c["g"].add(gid)
    got = {(r["team_id"], r["season"]): r for r in
           _rows(analytics.cards_by_team_season(models.stg("stg_game_events"), models.stg("stg_games")))}
    assert set(got) == set(cards)
    for key, c in cards.items():
        assert (got[key]["yellow_cards"], got[key]["red_cards"], got[key]["games"]) == (len(c["y"]), len(c["r"]),
                                                                                       len(c["g"]))


def test_game_summaries(models):
    fct = _rows(models.fct_games())
    summary = Counter()
    for r in fct:
        summary[(r["competition_id"], r["score_format"], "games")] += 1
        if r["score_reconciled"] is True:
            summary[(r["competition_id"], r["score_format"], "rec")] += 1
        if r["score_reconciled"] is False:
            summary[(r["competition_id"], r["score_format"], "unrec")] += 1
    for r in _rows(analytics.score_format_summary(models.fct_games())):
        key = (r["competition_id"], r["score_format"])
        assert (r["games"], r["reconciled"], r["unreconciled"]) == (
            summary[key + ("games",)], summary[key + ("rec",)], summary[key + ("unrec",)])
    shootouts = defaultdict(Counter)
    for r in fct:
        if r["went_to_shootout"] is not True:
            continue
        for own, other in (("home", "away"), ("away", "home")):
            team = r[f"{own}_team_id"]
            if team is None:
                continue
            mine, theirs = r[f"{own}_team_shootout_goals"], r[f"{other}_team_shootout_goals"]
            s = shootouts[team]
            s["shootouts"] += 1
            s["won"] += mine > theirs
            s["lost"] += mine < theirs
            s["kicks"] += mine
    got = {r["team_id"]: r for r in _rows(analytics.shootout_records(models.fct_games()))}
    assert set(got) == set(shootouts)
    for team, s in shootouts.items():
        assert (got[team]["shootouts"], got[team]["won"], got[team]["lost"], got[team]["kicks_scored"]) == (
            s["shootouts"], s["won"], s["lost"], s["kicks"])


def test_appearances_without_lineup(models):
    lineups = defaultdict(set)
    for r in _rows(models.stg("stg_game_lineups")):
        lineups[int(r["game_id"])].add(int(r["player_id"]))
    expected = {r["appearance_id"] for r in _rows(models.stg("stg_appearances"))
                if r["game_id"] in lineups and r["player_id"] not in lineups[r["game_id"]]}
    got = [r["appearance_id"] for r in _rows(analytics.appearances_without_lineup(
        models.stg("stg_appearances"), models.stg("stg_game_lineups")))]
    assert len(got) == len(set(got)) and set(got) == expected


def test_season_summary(models):
    fct = _rows(models.fct_games())
    acc = defaultdict(lambda: {"games": 0, "goals": 0, "scored": 0, "shoot": 0, "rec": 0, "judged": 0})
    for r in fct:
        a = acc[(r["competition_id"], r["season"])]
        a["games"] += 1
        h = r["home_team_goals_excl_shootout"] if r["home_team_goals_excl_shootout"] is not None else r["home_team_goals"]
        w = r["away_team_goals_excl_shootout"] if r["away_team_goals_excl_shootout"] is not None else r["away_team_goals"]
        if h is not None and w is not None:
            a["goals"] += h + w
            a["scored"] += 1
        a["shoot"] += r["went_to_shootout"] is True
        if r["score_reconciled"] is not None:
            a["judged"] += 1
            a["rec"] += r["score_reconciled"]
    got = {(r["competition_id"], r["season"]): r for r in _rows(analytics.season_summary(models.fct_games()))}
    assert set(got) == set(acc)
    for key, a in acc.items():
        g = got[key]
        assert (g["games"], g["goals"], g["shootouts"]) == (a["games"], a["goals"], a["shoot"])
        if a["scored"]:
            assert abs(g["goals_per_game"] - a["goals"] / a["scored"]) < 1e-12
        if a["judged"]:
            assert abs(g["reconciled_share"] - a["rec"] / a["judged"]) < 1e-12


def test_player_minutes_share(models):
    once = {r["appearance_id"]: r for r in _rows(models.fct_appearances()) if r["team_id"] is not None}
    minutes = Counter()
    for r in once.values():
        minutes[(r["team_id"], r["season"], r["player_id"])] += r["minutes_played"] or 0
    totals = Counter()
    for (team, season, _), m in minutes.items():
        totals[(team, season)] += m
    got = {(r["team_id"], r["season"], r["player_id"]): r for r in
           _rows(analytics.player_minutes_share(models.fct_appearances()))}
    assert set(got) == set(minutes)
    for key, m in minutes.items():
        assert got[key]["minutes"] == m
        total = totals[key[:2]]
        if total:
            assert abs(got[key]["share"] - m / total) < 1e-12
