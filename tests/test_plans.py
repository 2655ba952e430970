"""Physical plans: no cartesian products, no Python in relational jobs, pruned scans, partial aggregates."""

from __future__ import annotations

import pytest

from touchline.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_counts_aggregate_before_the_shuffle(spark, tiny_dir):
    plan = _plan(queries.game_event_counts(spark, tiny_dir))
    assert "partial_count" in plan and "partial_sum" in plan


def test_scans_read_only_the_needed_columns(spark, tiny_dir):
    plan = _plan(queries.game_event_counts(spark, tiny_dir))
    events_scan = [line for line in plan.splitlines() if "game_events.parquet" in line][0]
    assert "ReadSchema: struct<game_id:string,type:string,club_id:string,description:string>" in events_scan


def test_latest_form_is_limited_per_team_before_the_shuffle(spark, tiny_dir):
    df = queries.team_form(spark, tiny_dir)
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in _plan(df)


def test_only_page_parsing_runs_python_among_player_models(spark, tiny_dir):
    plan = _plan(queries.dim_players(spark, tiny_dir))
    assert plan.count("MapInPandas") == 1
