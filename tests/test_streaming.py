"""Streaming jobs: the same final result whether the stream runs once or is restarted part-way."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from touchline.sources.raw import read_table
from touchline.streaming import events as streams


def _split(source_file: str, folder: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files in file order (names sort in that order)."""
    table = pq.read_table(source_file)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def event_files(small_dir, tmp_path):
    staged = tmp_path / "all"
    staged.mkdir()
    return _split(os.path.join(small_dir, "game_events.parquet"), str(staged), 6)


def _feed(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_events_reach_the_fact_once_across_a_restart(spark, small_dir, tmp_path, event_files):
    source, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _feed(event_files[:2], source)
    streams.run_to_end(streams.stream_events_to_fact(spark, source, sink, ckpt, files_per_batch=1))
    _feed(event_files[2:], source)
    streams.run_to_end(streams.stream_events_to_fact(spark, source, sink, ckpt, files_per_batch=1))
    written = spark.read.parquet(sink)
    ids = [r["game_event_id"] for r in written.select("game_event_id").collect()]
    expected = {r["game_event_id"] for r in read_table(spark, small_dir, "game_events").select("game_event_id").collect()}
    assert len(ids) == len(set(ids)) and set(ids) == expected


def test_goal_tally_is_the_same_after_a_restart(spark, small_dir, tmp_path, event_files):
    games = read_table(spark, small_dir, "games")
    once_src, once_sink, once_ckpt = str(tmp_path / "a_src"), str(tmp_path / "a_sink"), str(tmp_path / "a_ckpt")
    _feed(event_files, once_src)
    streams.run_to_end(streams.live_match_scores(spark, once_src, games, once_sink, once_ckpt))
    once = {tuple(r) for r in streams.read_latest(spark, once_sink, ["game_id"]).collect()}

    src, sink, ckpt = str(tmp_path / "b_src"), str(tmp_path / "b_sink"), str(tmp_path / "b_ckpt")
    _feed(event_files[:3], src)
    streams.run_to_end(streams.live_match_scores(spark, src, games, sink, ckpt, files_per_batch=1))
    _feed(event_files[3:], src)
    streams.run_to_end(streams.live_match_scores(spark, src, games, sink, ckpt, files_per_batch=1))
    restarted = {tuple(r) for r in streams.read_latest(spark, sink, ["game_id"]).collect()}
    assert once == restarted

    goals = {}
    for r in read_table(spark, small_dir, "game_events").where("type = 'Goals'").collect():
        goals[r["game_event_id"]] = r
    sides = {int(r["game_id"]): (r["home_club_id"], r["away_club_id"]) for r in games.collect()}
    expected = Counter()
    for r in goals.values():
        gid = int(r["game_id"])
        if gid not in sides:
            continue
        home, away = (int(x) if x not in (None, "") else None for x in sides[gid])
        club = int(r["club_id"]) if r["club_id"] not in (None, "") else None
        expected[(gid, "h")] += club is not None and club == home
        expected[(gid, "a")] += club is not None and club == away
        expected[(gid, "o")] += not (club is not None and club in (home, away))
    games_with_goals = {g for g, _ in expected}
    assert {row[0] for row in once} == games_with_goals
    for game_id, h, a, o in once:
        assert (h, a, o) == (expected[(game_id, "h")], expected[(game_id, "a")], expected[(game_id, "o")])


def test_team_points_stream(spark, small_dir, tmp_path):
    staged = tmp_path / "games_all"
    staged.mkdir()
    paths = _split(os.path.join(small_dir, "games.parquet"), str(staged), 3)
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _feed(paths[:1], src)
    streams.run_to_end(streams.stream_team_points(spark, src, sink, ckpt))
    _feed(paths[1:], src)
    streams.run_to_end(streams.stream_team_points(spark, src, sink, ckpt))
    got = {r["team_id"]: (r["games"], r["points"]) for r in streams.read_latest(spark, sink, ["team_id"]).collect()}
    expected = Counter()
    played = Counter()
    for g in read_table(spark, small_dir, "games").collect():
        if g["home_club_goals"] in (None, "") or g["away_club_goals"] in (None, ""):
            continue
        h, a = int(g["home_club_goals"]), int(g["away_club_goals"])
        for team, own, other in ((g["home_club_id"], h, a), (g["away_club_id"], a, h)):
            if team in (None, ""):
                continue
            played[int(team)] += 1
            expected[int(team)] += 3 if own > other else 1 if own == other else 0
    assert got == {t: (played[t], expected[t]) for t in played}
