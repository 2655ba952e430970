"""Ratings, graph jobs and learned models against brute-force versions or held-out quality."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from touchline.operators import analytics, graphs, learning
from touchline.operators.components import component_labels
from touchline.plans.models import WarehouseModels


@pytest.fixture(scope="module")
def models(spark, small_dir):
    return WarehouseModels(spark, small_dir)


@pytest.fixture(scope="module")
def games(models):
    return [r.asDict() for r in models.stg("stg_games").collect()]


def test_earlier_results_ignore_games_of_the_same_date(spark):
    # made-up games: three on one date, one on the next
    games = spark.createDataFrame(
        [("2020-01-01", 1, 10, 20, 1.0), ("2020-01-01", 2, 10, 30, 1.0), ("2020-01-01", 3, 20, 30, 0.5),
         ("2020-01-02", 4, 10, 20, 0.0)],
        "game_date string, game_id int, home int, away int, outcome double",
    ).selectExpr("cast(game_date as date) as game_date", "game_id", "home", "away", "outcome")
    rows = {(r["team_id"], r["game_date"].day): (r["games"], r["won"]) for r in learning.earlier_results(games).collect()}
    assert rows == {(10, 1): (0, 0.0), (20, 1): (0, 0.0), (30, 1): (0, 0.0), (10, 2): (2, 2.0), (20, 2): (2, 0.5)}


def test_match_features_need_no_python_group(models):
    plan = learning.match_features(models.stg("stg_games"))._jdf.queryExecution().toString()
    assert "InPandas" not in plan


def test_page_rank_matches_power_iteration(models, games):
    edges = defaultdict(float)
    for g in games:
        if None in (g["home_club_id"], g["away_club_id"], g["home_club_goals"], g["away_club_goals"]):
            continue
        if g["home_club_goals"] == g["away_club_goals"]:
            continue
        winner, loser = ((g["home_club_id"], g["away_club_id"]) if g["home_club_goals"] > g["away_club_goals"]
                         else (g["away_club_id"], g["home_club_id"]))
        edges[(loser, winner)] += 1
    nodes = sorted({n for e in edges for n in e})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (u, _), w in edges.items():
        out[index[u]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        incoming = np.zeros(n)
        for (u, v), w in edges.items():
            incoming[index[v]] += r[index[u]] * w / out[index[u]]
        dangling = r[out == 0].sum()
        new = 0.15 / n + 0.85 * (incoming + dangling / n)
        if np.max(np.abs(new - r)) < 1e-15:
            r = new
            break
        r = new
    got = {row["team_id"]: row["rank"] for row in graphs.page_rank(graphs.win_graph(models.stg("stg_games"))).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node] - r[index[node]]) <= 1e-6 * r[index[node]]


def test_components_match_union_find(models):
    rows = models.stg("stg_game_lineups").select("player_id", "game_id", "team_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    squads = defaultdict(list)
    for r in rows:
        squads[(int(r["game_id"]), int(r["team_id"]))].append(int(r["player_id"]))
    for members in squads.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    smallest = defaultdict(lambda: None)
    for p in list(parent):
        root = find(p)
        smallest[root] = p if smallest[root] is None else min(smallest[root], p)
    got = {r["player_id"]: r["component_id"] for r in
           graphs.connected_components(graphs.squad_memberships(models.stg("stg_game_lineups"))).collect()}
    assert set(got) == set(parent)
    for p in parent:
        assert got[p] == smallest[find(p)]


def test_match_outcome_model_beats_class_frequencies(models, games):
    predictions = {r["game_id"]: r for r in learning.match_outcome_model(models.stg("stg_games")).collect()}
    scored = [g for g in games if g["home_club_goals"] is not None and g["away_club_goals"] is not None]

    def label(g):
        return 0 if g["home_club_goals"] > g["away_club_goals"] else 1 if g["home_club_goals"] == g["away_club_goals"] else 2

    train = [label(g) for g in scored if g["season"] is not None and g["season"] <= 2023]
    test = [g for g in scored if g["season"] in (2024, 2025)]
    assert set(predictions) == {g["game_id"] for g in test}
    freq = np.bincount(train, minlength=3) / len(train)
    model_loss, base_loss = 0.0, 0.0
    for g in test:
        p = predictions[g["game_id"]]
        probs = [p["p_home_win"], p["p_draw"], p["p_away_win"]]
        assert abs(sum(probs) - 1.0) < 1e-9 and all(0.0 <= x <= 1.0 for x in probs)
        model_loss -= math.log(max(probs[label(g)], 1e-15))
        base_loss -= math.log(freq[label(g)])
    assert model_loss <= 1.02 * base_loss


def test_player_value_model_beats_the_training_median(models):
    latest = analytics.player_latest_valuation(models.stg("stg_player_valuations"))
    labels = {}
    for r in latest.collect():
        if r["player_id"].isdigit():
            labels[int(r["player_id"])] = math.log10(max(float(r["latest_value"]), 1.0))
    registered = {r["player_id"] for r in models.stg("stg_players").select("player_id").collect()}
    got = {r["player_id"]: r["predicted_value"] for r in
           learning.player_value_model(models.stg("stg_players"), models.stg("stg_appearances"), latest).collect()}
    held_out = {p for p in registered if p % 5 == 0 and p in labels}
    assert set(got) == held_out
    train = sorted(labels[p] for p in registered if p % 5 != 0 and p in labels)
    median = train[len(train) // 2] if len(train) % 2 else (train[len(train) // 2 - 1] + train[len(train) // 2]) / 2
    model_err = sorted(abs(math.log10(got[p]) - labels[p]) for p in held_out)
    base_err = sorted(abs(median - labels[p]) for p in held_out)
    assert all(v > 0 for v in got.values())
    assert np.median(model_err) <= np.median(base_err)


def test_components_of_random_graphs_match_a_search(spark):
    rng = np.random.default_rng(5)
    for nodes, links in ((40, 25), (300, 290), (60, 0)):
        edges = [(int(a), int(b)) for a, b in rng.integers(0, nodes, (links, 2))] + [(i, i + 1) for i in range(1000, 1060)]
        root = {n: n for e in edges for n in e if e[0] != e[1]}
        changed = True
        while changed:
            changed = False
            for a, b in edges:
                if a != b and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
        got = component_labels(spark.createDataFrame(edges, "src long, dst long")).collect()
        assert {r["node"]: r["component"] for r in got} == root and len(got) == len(root)


def test_graph_jobs_raise_when_unfinished(spark):
    chain = spark.range(200).selectExpr("id as src", "id + 1 as dst")
    with pytest.raises(RuntimeError, match="unfinished"):
        component_labels(chain, max_rounds=1)
    with pytest.raises(RuntimeError, match="still change"):
        graphs.page_rank(chain.selectExpr("src", "dst", "1.0D as weight"), max_rounds=1)
