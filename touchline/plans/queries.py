"""Model jobs: each takes a session and the folder of raw tables and returns one model.

These are the entry points a scheduler or notebook calls; every function reads the
raw Parquet tables below ``root`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import analytics, enrichment, graphs, learning, matches, players, quality
from touchline.plans.models import WarehouseModels
from touchline.sources.profile import column_profiles
from touchline.sources.raw import SOURCE_TABLES, read_table


def _models(spark: SparkSession, root: str) -> WarehouseModels:
    return WarehouseModels(spark, root)


# staging


def stg_games(spark: SparkSession, root: str) -> DataFrame:
    """Typed games."""
    return _models(spark, root).stg("stg_games")


def stg_game_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed game events."""
    return _models(spark, root).stg("stg_game_events")


def stg_game_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Typed lineups."""
    return _models(spark, root).stg("stg_game_lineups")


def stg_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Typed appearances."""
    return _models(spark, root).stg("stg_appearances")


def stg_players(spark: SparkSession, root: str) -> DataFrame:
    """Typed players with names completed from the stored profile pages."""
    return _models(spark, root).stg("stg_players")


def stg_clubs(spark: SparkSession, root: str) -> DataFrame:
    """Typed clubs."""
    return _models(spark, root).stg("stg_clubs")


def stg_national_teams(spark: SparkSession, root: str) -> DataFrame:
    """Typed national teams."""
    return _models(spark, root).stg("stg_national_teams")


def stg_competitions(spark: SparkSession, root: str) -> DataFrame:
    """Competitions with a fixed column list."""
    return _models(spark, root).stg("stg_competitions")


def stg_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries with a fixed column list."""
    return _models(spark, root).stg("stg_countries")


def stg_player_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Typed valuations."""
    return _models(spark, root).stg("stg_player_valuations")


# simple facts


def fct_game_events(spark: SparkSession, root: str) -> DataFrame:
    """Event fact."""
    return _models(spark, root).fct_game_events()


def fct_game_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Lineup fact."""
    return _models(spark, root).fct_game_lineups()


def fct_player_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Valuation fact."""
    return _models(spark, root).fct_player_valuations()


def fct_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Appearance fact with date and season from the game."""
    return _models(spark, root).fct_appearances()


# players


def extract_full_names(spark: SparkSession, root: str) -> DataFrame:
    """Full name found on each stored profile page."""
    return enrichment.extract_full_names(read_table(spark, root, "profile_pages"))


def complete_player_names(spark: SparkSession, root: str) -> DataFrame:
    """Players' display, first and last names completed from the profile pages."""
    return players.complete_player_names(_models(spark, root).stg("stg_players"))


def inferred_players(spark: SparkSession, root: str) -> DataFrame:
    """Unregistered players seen in appearances."""
    return _models(spark, root).inferred_players()


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension."""
    return _models(spark, root).dim_players()


# teams


def current_teams(spark: SparkSession, root: str) -> DataFrame:
    """Registered clubs and national teams."""
    return _models(spark, root).current_teams()


def game_teams(spark: SparkSession, root: str) -> DataFrame:
    """Home and away side of every game."""
    return _models(spark, root).game_teams()


def latest_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Best known name of every team seen in games."""
    return _models(spark, root).latest_team_names()


def inferred_teams(spark: SparkSession, root: str) -> DataFrame:
    """Unregistered teams that played."""
    return _models(spark, root).inferred_teams()


def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension."""
    return _models(spark, root).dim_teams()


# competitions


def observed_competitions(spark: SparkSession, root: str) -> DataFrame:
    """Competitions seen in games with their greatest observed type."""
    return _models(spark, root).observed_competitions()


def inferred_competitions(spark: SparkSession, root: str) -> DataFrame:
    """Unregistered competitions that were played."""
    return _models(spark, root).inferred_competitions()


def int_competitions(spark: SparkSession, root: str) -> DataFrame:
    """Registered plus inferred competitions."""
    return _models(spark, root).int_competitions()


def dim_competitions(spark: SparkSession, root: str) -> DataFrame:
    """Competition dimension."""
    return _models(spark, root).dim_competitions()


# scores and games


def game_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event, goal and shootout counts per game."""
    return _models(spark, root).game_event_counts()


def game_score_components(spark: SparkSession, root: str) -> DataFrame:
    """Match and shootout goals of every game."""
    return _models(spark, root).score_components()


def fct_games(spark: SparkSession, root: str) -> DataFrame:
    """Game fact."""
    return _models(spark, root).fct_games()


def games_with_competition(spark: SparkSession, root: str) -> DataFrame:
    """Games with competition attributes and effective goals."""
    return _models(spark, root).games_with_competition()


def team_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per game, one per side."""
    return _models(spark, root).team_perspectives()


def team_games_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Flagship team-game fact: result, points, flags and goal bucket per side and game."""
    return _models(spark, root).fct_team_games_enriched()


# quality checks


CHECKED_MODELS = ("dim_teams", "int_game_score_components", "fct_games", "dim_competitions", "fct_team_games_enriched",
                  "dim_players", "fct_appearances")


def materialized_models(spark: SparkSession, root: str, names: tuple[str, ...] = CHECKED_MODELS) -> WarehouseModels:
    """Models with the named ones, which checks read several times, written once in dependency order.

    The checks read the team dimension, the game fact and the team-game fact many
    times; writing each once below the checkpoint root (and reading it back) keeps
    each check a short scan instead of a rebuild of the whole chain.
    """
    from touchline.session import materialize

    m = WarehouseModels(spark, root)
    for name in names:
        m.replace(name, materialize(m.model(name), name))
    return m


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated values of the nine declared unique keys."""
    return quality.check_unique_keys(materialized_models(spark, root).model)


def check_not_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the 22 declared not-null columns that hold NULLs."""
    return quality.check_not_null_keys(materialized_models(spark, root).model)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orphan keys of the eight declared relationships."""
    return quality.check_relationships(materialized_models(spark, root).model)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the four declared lists."""
    return quality.check_declared_values(materialized_models(spark, root, ("fct_games", "fct_team_games_enriched")).model)


def check_shootout_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled shootout games whose goal parts do not add up."""
    return quality.check_shootout_arithmetic(_models(spark, root).fct_games())


def check_perspectives_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Games whose home and away rows disagree."""
    return quality.check_perspectives_mirror(
        materialized_models(spark, root, ("fct_team_games_enriched",)).fct_team_games_enriched())


def check_two_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Games without exactly one home and one away row of two distinct teams."""
    return quality.check_two_perspectives(_models(spark, root).fct_team_games_enriched())


def check_world_cup_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """World Cup games whose score does not reconcile with the event log."""
    return quality.check_competition_reconciled(_models(spark, root).fct_games(), "FIWC")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 47 declared checks with their failure counts."""
    return quality.quality_report(materialized_models(spark, root).model)


# reports


def league_table(spark: SparkSession, root: str) -> DataFrame:
    """Standings per league season."""
    return analytics.league_table(_models(spark, root).fct_team_games_enriched())


def team_form(spark: SparkSession, root: str) -> DataFrame:
    """Each team's last five results."""
    return analytics.team_form(_models(spark, root).fct_team_games_enriched())


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Record of every pair of teams that met."""
    return analytics.head_to_head(_models(spark, root).fct_team_games_enriched())


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Home win, draw and away win shares per competition."""
    return analytics.home_advantage(_models(spark, root).fct_games())


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per player and season totals."""
    return analytics.player_season_stats(_models(spark, root).fct_appearances())


def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Ten leading scorers of every competition season."""
    m = _models(spark, root)
    return analytics.top_scorers(m.stg("stg_appearances"), m.stg("stg_games"))


def player_latest_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Each player's latest and highest market value."""
    return analytics.player_latest_valuation(_models(spark, root).stg("stg_player_valuations"))


def player_valuation_changes(spark: SparkSession, root: str) -> DataFrame:
    """Value change between consecutive valuation dates."""
    return analytics.player_valuation_changes(_models(spark, root).stg("stg_player_valuations"))


def shootout_records(spark: SparkSession, root: str) -> DataFrame:
    """Shootouts played, won and lost per team."""
    return analytics.shootout_records(_models(spark, root).fct_games())


def goal_minute_profile(spark: SparkSession, root: str) -> DataFrame:
    """Goals per match period."""
    return analytics.goal_minute_profile(_models(spark, root).stg("stg_game_events"))


def cards_by_team_season(spark: SparkSession, root: str) -> DataFrame:
    """Cards per team and season."""
    m = _models(spark, root)
    return analytics.cards_by_team_season(m.stg("stg_game_events"), m.stg("stg_games"))


def score_format_summary(spark: SparkSession, root: str) -> DataFrame:
    """Games per competition and score format."""
    return analytics.score_format_summary(_models(spark, root).fct_games())


def dedupe_game_events(spark: SparkSession, root: str) -> DataFrame:
    """Event fact without repeated rows."""
    return analytics.dedupe_game_events(_models(spark, root).fct_game_events())


def appearances_without_lineup(spark: SparkSession, root: str) -> DataFrame:
    """Appearances missing from their game's lineup."""
    m = _models(spark, root)
    return analytics.appearances_without_lineup(m.stg("stg_appearances"), m.stg("stg_game_lineups"))


# sketches


# graphs, ratings and models


def team_win_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of teams over the loser-to-winner graph."""
    return graphs.page_rank(graphs.win_graph(_models(spark, root).stg("stg_games")))


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of players connected through shared lineups."""
    return graphs.connected_components(graphs.squad_memberships(_models(spark, root).stg("stg_game_lineups")))


def match_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Outcome probabilities for the last two seasons' games."""
    return learning.match_outcome_model(_models(spark, root).stg("stg_games"))


def player_value_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted market values of held-out players."""
    m = _models(spark, root)
    latest = analytics.player_latest_valuation(m.stg("stg_player_valuations"))
    return learning.player_value_model(m.stg("stg_players"), m.stg("stg_appearances"), latest)


# streams over the raw tables of a root


def live_match_scores_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final running goal tally per game after streaming the whole event log."""
    from touchline.session import scratch_folder
    from touchline.streaming import events

    work = scratch_folder(spark, "live-match-scores")
    query = events.live_match_scores(
        spark, f"{root.rstrip('/')}/game_events.parquet", read_table(spark, root, "games"),
        f"{work}/sink", f"{work}/checkpoint",
    )
    events.run_to_end(query)
    return events.read_latest(spark, f"{work}/sink", ["game_id"])


def stream_events_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """Event fact written once per event by the streaming job."""
    from touchline.session import scratch_folder
    from touchline.streaming import events

    work = scratch_folder(spark, "events-to-fact")
    query = events.stream_events_to_fact(
        spark, f"{root.rstrip('/')}/game_events.parquet", f"{work}/sink", f"{work}/checkpoint"
    )
    events.run_to_end(query)
    return spark.read.parquet(f"{work}/sink")


def stream_team_points(spark: SparkSession, root: str) -> DataFrame:
    """Final running points per team after streaming all games."""
    from touchline.session import scratch_folder
    from touchline.streaming import events

    work = scratch_folder(spark, "team-points")
    query = events.stream_team_points(spark, f"{root.rstrip('/')}/games.parquet", f"{work}/sink",
                                      f"{work}/checkpoint")
    events.run_to_end(query)
    return events.read_latest(spark, f"{work}/sink", ["team_id"])


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Games, goals, shootouts and reconciled share per competition season."""
    return analytics.season_summary(_models(spark, root).fct_games())


def player_minutes_share(spark: SparkSession, root: str) -> DataFrame:
    """Players' minutes and share of their team's minutes per season."""
    return analytics.player_minutes_share(_models(spark, root).fct_appearances())


def player_transfer_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's moves between clubs with fees and market values."""
    return analytics.player_transfer_history(read_table(spark, root, "transfers"))


def team_transfer_balance(spark: SparkSession, root: str) -> DataFrame:
    """Players bought and sold and the money involved, per team and season."""
    return analytics.team_transfer_balance(player_transfer_history(spark, root))


def lineup_market_values(spark: SparkSession, root: str) -> DataFrame:
    """Market value of each side's starters and bench on the day of the match."""
    m = _models(spark, root)
    return analytics.lineup_market_values(m.stg("stg_game_lineups"), m.stg("stg_player_valuations"))


def player_goal_balance(spark: SparkSession, root: str) -> DataFrame:
    """Goals scored and conceded with each player on the pitch, per season."""
    m = _models(spark, root)
    return analytics.player_goal_balance(m.stg("stg_game_lineups"), m.stg("stg_game_events"), m.stg("stg_games"))


def comeback_points(spark: SparkSession, root: str) -> DataFrame:
    """Points won after trailing and lost after leading, per team and season."""
    m = _models(spark, root)
    return matches.comeback_points(m.stg("stg_games"), m.stg("stg_game_events"), m.score_components())


def reconcile_player_goals(spark: SparkSession, root: str) -> DataFrame:
    """Players whose goals or assists in a match differ between appearances and event log."""
    m = _models(spark, root)
    return matches.reconcile_player_goals(m.stg("stg_appearances"), m.stg("stg_game_events"))


def player_club_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each player's clubs in playing order, and whether the transfer record holds the moves."""
    m = _models(spark, root)
    return matches.player_club_spells(m.fct_appearances(), m.stg("stg_national_teams"), m.fct_transfers())


def profile_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, distinct values and narrowest type of every column of the landed tables."""
    return column_profiles(spark, {name: read_table(spark, root, name) for name in SOURCE_TABLES if name != "club_games"})


def estimate_transfer_fees(spark: SparkSession, root: str) -> DataFrame:
    """Estimated fees of undisclosed transfers, and of held-out players' disclosed ones."""
    return learning.estimate_transfer_fees(player_transfer_history(spark, root), read_table(spark, root, "players"))
