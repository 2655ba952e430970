"""The warehouse's 26 models, wired from raw tables to marts.

:class:`WarehouseModels` builds each model lazily from the raw tables below one
root and remembers it, so a job that needs several models shares one plan per
model. Nothing is computed until a job writes or collects a result.

Lineage (each arrow a DataFrame function of :mod:`touchline.operators`)::

    clubs, national_teams -> current_teams ; games -> game_teams -> latest names
        -> inferred_teams ; both -> dim_teams (also int_teams)
    game_events, games -> game_event_counts -> game_score_components
    games -> observed_competitions -> inferred_competitions -> int_competitions
        -> dim_competitions
    games, dim_teams, score components -> fct_games -> games_with_competition
        -> team_perspectives -> fct_team_games_enriched
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import competitions as comp
from touchline.operators import enrichment, facts, players, scores, staging, teams
from touchline.sources.raw import read_table

#: Layer (schema) of each model, in build order.
MODEL_LAYERS = {
    "stg_appearances": "staging",
    "stg_club_games": "staging",
    "stg_clubs": "staging",
    "stg_competitions": "staging",
    "stg_countries": "staging",
    "stg_game_events": "staging",
    "stg_game_lineups": "staging",
    "stg_games": "staging",
    "stg_national_teams": "staging",
    "stg_player_valuations": "staging",
    "stg_players": "staging",
    "stg_transfers": "staging",
    "fct_game_events": "core",
    "fct_game_lineups": "core",
    "int_teams": "core",
    "int_competitions": "core",
    "int_game_score_components": "core",
    "dim_teams": "marts",
    "dim_competitions": "marts",
    "dim_players": "marts",
    "fct_games": "marts",
    "fct_team_games_enriched": "marts",
    "fct_appearances": "marts",
    "fct_club_games": "marts",
    "fct_player_valuations": "marts",
    "fct_transfers": "marts",
}


class WarehouseModels:
    """Lazily built models over the raw tables below ``root``.

    ``tables`` overrides raw tables by name (for example a landed delivery or
    tables that a root lacks); ``full_names`` is the name lookup, by default the
    non-empty names extracted from the stored ``profile_pages``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        tables: dict[str, DataFrame] | None = None,
        full_names: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._tables = dict(tables or {})
        self._full_names = full_names
        self._built: dict[str, DataFrame] = {}

    # raw inputs -----------------------------------------------------------------

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(f"no raw table {name!r}")
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def full_names(self) -> DataFrame:
        if self._full_names is None:
            self._full_names = enrichment.found_names(enrichment.extract_full_names(self.raw("profile_pages")))
        return self._full_names

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    # staging --------------------------------------------------------------------

    def stg(self, model: str) -> DataFrame:
        if model == "stg_players":
            return self._once(model, lambda: staging.stg_players(self.raw("players"), self.full_names()))
        source = staging.STAGING_SOURCES[model]
        return self._once(model, lambda: getattr(staging, model)(self.raw(source)))

    # core -----------------------------------------------------------------------

    def current_teams(self) -> DataFrame:
        return self._once(
            "current_teams", lambda: teams.current_teams(self.stg("stg_clubs"), self.stg("stg_national_teams"))
        )

    def game_teams(self) -> DataFrame:
        return self._once("game_teams", lambda: teams.game_teams(self.stg("stg_games")))

    def latest_team_names(self) -> DataFrame:
        return self._once("latest_team_names", lambda: teams.latest_team_names(self.game_teams()))

    def inferred_teams(self) -> DataFrame:
        return self._once(
            "inferred_teams", lambda: teams.inferred_teams(self.latest_team_names(), self.current_teams())
        )

    def dim_teams(self) -> DataFrame:
        return self._once("dim_teams", lambda: teams.dim_teams(self.current_teams(), self.inferred_teams()))

    def observed_competitions(self) -> DataFrame:
        return self._once("observed_competitions", lambda: comp.observed_competitions(self.stg("stg_games")))

    def inferred_competitions(self) -> DataFrame:
        return self._once(
            "inferred_competitions",
            lambda: comp.inferred_competitions(
                self.observed_competitions(), self.stg("stg_competitions"), self.raw("competition_overrides")
            ),
        )

    def int_competitions(self) -> DataFrame:
        return self._once(
            "int_competitions",
            lambda: comp.int_competitions(self.stg("stg_competitions"), self.inferred_competitions()),
        )

    def dim_competitions(self) -> DataFrame:
        return self._once(
            "dim_competitions",
            lambda: comp.dim_competitions(self.int_competitions(), self.stg("stg_countries")),
        )

    def game_event_counts(self) -> DataFrame:
        return self._once(
            "game_event_counts",
            lambda: scores.game_event_counts(self.stg("stg_game_events"), self.stg("stg_games")),
        )

    def score_components(self) -> DataFrame:
        return self._once(
            "int_game_score_components",
            lambda: scores.game_score_components(self.stg("stg_games"), self.game_event_counts()),
        )

    def fct_game_events(self) -> DataFrame:
        return self._once("fct_game_events", lambda: facts.fct_game_events(self.stg("stg_game_events")))

    def fct_game_lineups(self) -> DataFrame:
        return self._once("fct_game_lineups", lambda: facts.fct_game_lineups(self.stg("stg_game_lineups")))

    # marts ----------------------------------------------------------------------

    def registered_player_ids(self) -> DataFrame:
        """Ids of the registry, typed as staging types them; every one of them is in ``stg_players``.

        Inferring players needs only these ids, so it does not pull in the name lookup
        (and its page parsing) a second time.
        """
        return self._once(
            "registered_player_ids",
            lambda: self.raw("players").select(F.col("player_id").cast("int").alias("player_id")),
        )

    def inferred_players(self) -> DataFrame:
        return self._once(
            "inferred_players",
            lambda: players.inferred_players(self.stg("stg_appearances"), self.registered_player_ids()),
        )

    def dim_players(self) -> DataFrame:
        return self._once(
            "dim_players", lambda: players.dim_players(self.stg("stg_players"), self.inferred_players())
        )

    def fct_games(self) -> DataFrame:
        return self._once(
            "fct_games",
            lambda: facts.fct_games(self.stg("stg_games"), self.dim_teams(), self.score_components()),
        )

    def games_with_competition(self) -> DataFrame:
        return self._once(
            "games_with_competition",
            lambda: facts.games_with_competition(self.fct_games(), self.dim_competitions()),
        )

    def team_perspectives(self) -> DataFrame:
        return self._once("team_perspectives", lambda: facts.team_perspectives(self.games_with_competition()))

    def fct_team_games_enriched(self) -> DataFrame:
        return self._once(
            "fct_team_games_enriched", lambda: facts.team_games_enriched(self.team_perspectives())
        )

    def fct_appearances(self) -> DataFrame:
        return self._once(
            "fct_appearances",
            lambda: facts.fct_appearances(self.stg("stg_appearances"), self.stg("stg_games")),
        )

    def fct_club_games(self) -> DataFrame:
        return self._once("fct_club_games", lambda: facts.fct_club_games(self.stg("stg_club_games")))

    def fct_player_valuations(self) -> DataFrame:
        return self._once(
            "fct_player_valuations", lambda: facts.fct_player_valuations(self.stg("stg_player_valuations"))
        )

    def fct_transfers(self) -> DataFrame:
        return self._once("fct_transfers", lambda: facts.fct_transfers(self.stg("stg_transfers")))

    # by name --------------------------------------------------------------------

    def model(self, name: str) -> DataFrame:
        """Any of the 26 models of :data:`MODEL_LAYERS` by name."""
        if name.startswith("stg_"):
            return self.stg(name)
        if name == "int_teams":
            return self.dim_teams()
        if name == "int_game_score_components":
            return self.score_components()
        return getattr(self, name)()

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for model ``name`` from now on (for example a materialised copy)."""
        self._built[name] = df
