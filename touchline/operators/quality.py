"""Data-quality checks that return the violating rows; no rows means the check passes.

The generic checks (unique, not null, relationships, accepted values) take any
DataFrame and column; the declared checks of the warehouse are listed in
:data:`UNIQUE_KEYS`, :data:`NOT_NULL_COLUMNS`, :data:`RELATIONSHIPS` and
:data:`ACCEPTED_VALUES`. :func:`quality_report` evaluates all 47 of them.

Every check aggregates before it joins, so only distinct key values cross a
shuffle, and partial aggregation keeps a hot key (a club in a fifth of all
games) from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.scores import SCORE_FORMATS

#: Columns declared unique (and not null), as (model, column).
UNIQUE_KEYS = [
    ("stg_clubs", "club_id"),
    ("stg_national_teams", "national_team_id"),
    ("stg_players", "player_id"),
    ("stg_games", "game_id"),
    ("stg_appearances", "appearance_id"),
    ("dim_players", "player_id"),
    ("dim_teams", "team_id"),
    ("fct_games", "game_id"),
    ("fct_appearances", "appearance_id"),
]

#: Columns declared not null, as (model, column): the unique keys and 13 more.
NOT_NULL_COLUMNS = UNIQUE_KEYS + [
    ("fct_games", "home_team_id"),
    ("fct_games", "away_team_id"),
    ("fct_appearances", "player_id"),
    ("fct_appearances", "game_id"),
    ("fct_team_games_enriched", "game_id"),
    ("fct_team_games_enriched", "competition_id"),
    ("fct_team_games_enriched", "team_id"),
    ("fct_team_games_enriched", "opponent_id"),
    ("fct_team_games_enriched", "goals_for"),
    ("fct_team_games_enriched", "goals_against"),
    ("fct_team_games_enriched", "venue"),
    ("fct_team_games_enriched", "result"),
    ("fct_team_games_enriched", "points"),
]

#: Declared foreign keys, as (child model, child column, parent model, parent column).
RELATIONSHIPS = [
    ("fct_games", "home_team_id", "dim_teams", "team_id"),
    ("fct_games", "away_team_id", "dim_teams", "team_id"),
    ("fct_appearances", "player_id", "dim_players", "player_id"),
    ("fct_appearances", "game_id", "fct_games", "game_id"),
    ("fct_team_games_enriched", "game_id", "fct_games", "game_id"),
    ("fct_team_games_enriched", "competition_id", "dim_competitions", "competition_id"),
    ("fct_team_games_enriched", "team_id", "dim_teams", "team_id"),
    ("fct_team_games_enriched", "opponent_id", "dim_teams", "team_id"),
]

#: Declared value lists, as (model, column, accepted values).
ACCEPTED_VALUES = [
    ("fct_team_games_enriched", "venue", ("home", "away")),
    ("fct_team_games_enriched", "result", ("win", "draw", "loss")),
    ("fct_team_games_enriched", "points", (0, 1, 3)),
    ("fct_games", "score_format", SCORE_FORMATS),
]

#: The four hand-written checks, as (model, check name).
CUSTOM_CHECKS = [
    ("fct_games", "shootout_score_arithmetic"),
    ("fct_team_games_enriched", "team_game_perspectives_reconcile"),
    ("fct_team_games_enriched", "team_games_have_two_perspectives"),
    ("fct_games", "world_cup_scores_reconciled"),
]


# generic checks


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row: ``(value, n_records)``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL child keys without a parent: ``(value, n_records)`` with the child rows per key."""
    keys = (
        child.where(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("_key"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    parents = parent.select(F.col(pk).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return keys.join(parents, "_key", "left_anti").select(
        F.col("_key").cast("string").alias("value"), "n_records"
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside ``values``: ``(value, n_records)``; exact, case-sensitive."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


# hand-written checks


def check_shootout_arithmetic(fct_games: DataFrame) -> DataFrame:
    """Reconciled shootout games whose goal parts do not add up, or whose shootout-free goals are negative."""
    fmt = F.col("score_format")
    hg, ag = F.col("home_team_goals"), F.col("away_team_goals")
    hx, ax = F.col("home_team_goals_excl_shootout"), F.col("away_team_goals_excl_shootout")
    hs, as_ = F.col("home_team_shootout_goals"), F.col("away_team_shootout_goals")
    broken = (
        ((fmt == "includes_shootout") & ((hg != hx + hs) | (ag != ax + as_)))
        | ((fmt == "excludes_shootout") & ((hg != hx) | (ag != ax)))
        | (hx < 0)
        | (ax < 0)
    )
    return fct_games.where(
        F.col("went_to_shootout") & F.col("score_reconciled") & broken
    ).select(
        "game_id",
        "home_team_goals",
        "away_team_goals",
        "home_team_goals_excl_shootout",
        "away_team_goals_excl_shootout",
        "home_team_shootout_goals",
        "away_team_shootout_goals",
    )


def check_perspectives_mirror(team_games: DataFrame) -> DataFrame:
    """Home and away rows of a game that disagree on teams, goals, difference, total, attendance or result.

    Every home row meets every away row of its game through an equi-join on the game
    id (normally one of each). Attendance compares null-safely; other comparisons
    with NULL do not select.
    """
    cols = ["game_id", "team_id", "opponent_id", "goals_for", "goals_against", "goal_difference",
            "total_goals", "attendance", "result"]
    h = team_games.where(F.col("venue") == "home").select(*[F.col(c).alias(f"h_{c}") for c in cols])
    a = team_games.where(F.col("venue") == "away").select(*[F.col(c).alias(f"a_{c}") for c in cols])
    pairs = h.join(a, F.col("h_game_id") == F.col("a_game_id"), "inner")
    hr, ar = F.col("h_result"), F.col("a_result")
    disagree = (
        (F.col("h_team_id") != F.col("a_opponent_id"))
        | (F.col("h_opponent_id") != F.col("a_team_id"))
        | (F.col("h_goals_for") != F.col("a_goals_against"))
        | (F.col("h_goals_against") != F.col("a_goals_for"))
        | (F.col("h_goal_difference") != -F.col("a_goal_difference"))
        | (F.col("h_total_goals") != F.col("a_total_goals"))
        | ~F.col("h_attendance").eqNullSafe(F.col("a_attendance"))
        | ((hr == "win") & (ar != "loss"))
        | ((hr == "loss") & (ar != "win"))
        | ((hr == "draw") & (ar != "draw"))
    )
    return pairs.where(disagree).select(
        F.col("h_game_id").alias("game_id"),
        F.col("h_team_id").alias("home_team_id"),
        F.col("a_team_id").alias("away_team_id"),
    )


def check_two_perspectives(team_games: DataFrame) -> DataFrame:
    """Games without exactly two rows, two distinct teams, one home and one away row."""
    counts = team_games.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("perspective_count"),
        F.count_distinct("team_id").alias("team_count"),
        F.count_if(F.col("venue") == "home").alias("home_count"),
        F.count_if(F.col("venue") == "away").alias("away_count"),
    )
    return counts.where(
        (F.col("perspective_count") != 2)
        | (F.col("team_count") != 2)
        | (F.col("home_count") != 1)
        | (F.col("away_count") != 1)
    )


def check_competition_reconciled(fct_games: DataFrame, competition_id: str = "FIWC") -> DataFrame:
    """Games of one competition (the World Cup by default) whose score does not reconcile; NULL passes."""
    return fct_games.where(
        (F.col("competition_id") == competition_id) & ~F.col("score_reconciled")
    ).select("game_id", "score_format")


# declared checks over a set of models


def _labelled(df: DataFrame, model: str, column: str) -> DataFrame:
    return df.select(F.lit(model).alias("model"), F.lit(column).alias("column"), *df.columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique_keys(models: Callable[[str], DataFrame]) -> DataFrame:
    """Duplicated values of the nine declared unique keys: ``(model, column, value, n_records)``."""
    return _union([_labelled(check_unique(models(m), c), m, c) for m, c in UNIQUE_KEYS])


def _null_counts(models: Callable[[str], DataFrame]) -> DataFrame:
    """NULL count of every declared not-null column, one scan per model.

    Rows without a NULL are filtered out first, so that Parquet skips the parts of a stored model that its statistics
    show to hold none.
    """
    by_model: dict[str, list[str]] = {}
    for m, c in NOT_NULL_COLUMNS:
        by_model.setdefault(m, []).append(c)
    frames = []
    for m, columns in by_model.items():
        incomplete = reduce(Column.__or__, [F.col(c).isNull() for c in columns])
        counts = models(m).where(incomplete).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(m).alias("model"), F.lit(c).alias("column"), F.col(c).alias("failures"))
                      for c in columns]
                )
            )
        )
        frames.append(stacked)
    return _union(frames)


def check_not_null_keys(models: Callable[[str], DataFrame]) -> DataFrame:
    """Declared not-null columns holding NULLs: ``(model, column, failures)``."""
    return _null_counts(models).where(F.col("failures") > 0)


def check_relationships(models: Callable[[str], DataFrame]) -> DataFrame:
    """Orphan child keys of the eight declared relationships: ``(model, column, value, n_records)``."""
    return _union(
        [_labelled(check_relationship(models(cm), cc, models(pm), pc), cm, cc) for cm, cc, pm, pc in RELATIONSHIPS]
    )


def check_declared_values(models: Callable[[str], DataFrame]) -> DataFrame:
    """Values outside the four declared lists: ``(model, column, value, n_records)``."""
    return _union([_labelled(check_accepted_values(models(m), c, v), m, c) for m, c, v in ACCEPTED_VALUES])


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def _sum_records(df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("failures"))


def _report_row(failures: DataFrame, model: str, check: str, column: str | None) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column"),
        F.col("failures"),
    )


def quality_report(models: Callable[[str], DataFrame]) -> DataFrame:
    """All 47 declared checks: ``(model, check_name, column, failures, passed)``.

    ``failures`` counts distinct duplicated values for ``unique``, NULL rows for
    ``not_null``, orphan child rows for ``relationships``, distinct bad values for
    ``accepted_values`` and returned rows for the four hand-written checks. The
    models should be materialised first: each is read by several checks.
    """
    rows = [_report_row(_count_rows(check_unique(models(m), c)), m, "unique", c) for m, c in UNIQUE_KEYS]
    rows.append(
        _null_counts(models).select(
            "model", F.lit("not_null").alias("check_name"), "column", F.col("failures").cast("bigint")
        )
    )
    rows += [
        _report_row(_sum_records(check_relationship(models(cm), cc, models(pm), pc)), cm, "relationships", cc)
        for cm, cc, pm, pc in RELATIONSHIPS
    ]
    rows += [
        _report_row(_count_rows(check_accepted_values(models(m), c, v)), m, "accepted_values", c)
        for m, c, v in ACCEPTED_VALUES
    ]
    custom = {
        "shootout_score_arithmetic": lambda: check_shootout_arithmetic(models("fct_games")),
        "team_game_perspectives_reconcile": lambda: check_perspectives_mirror(models("fct_team_games_enriched")),
        "team_games_have_two_perspectives": lambda: check_two_perspectives(models("fct_team_games_enriched")),
        "world_cup_scores_reconciled": lambda: check_competition_reconciled(models("fct_games")),
    }
    rows += [_report_row(_count_rows(custom[name]()), m, name, None) for m, name in CUSTOM_CHECKS]
    report = _union(rows)
    return report.withColumn("passed", F.col("failures") == 0)


def failed_checks(report: DataFrame) -> list[tuple[str, str, str | None, int]]:
    """The failing rows of a quality report (at most 47, so safe to collect)."""
    return [
        (r["model"], r["check_name"], r["column"], r["failures"])
        for r in report.where(~F.col("passed")).collect()
    ]

