"""Predictive models: match outcome probabilities, player market values and transfer fees.

All use Spark ML estimators, so training and scoring run on the executors over
the full tables; only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ratings import rated_games
from touchline.session import materialize

#: Last season used for training; later seasons are predicted.
LAST_TRAINING_SEASON = 2023
PREDICTED_SEASONS = (2024, 2025)
OUTCOMES = ("home_win", "draw", "away_win")


#: Drawn games that every team starts with, so that few results do not make an extreme record.
PRIOR_GAMES = 10


def earlier_results(games: DataFrame) -> DataFrame:
    """What each team had played before each of its dates: ``(team_id, game_date, games, won)``.

    ``games`` are those of :func:`rated_games`; a draw counts as half a win. Results are first summed
    per team and date, so the running totals order one row a date.
    """
    sides = games.select("game_date", F.inline(F.array(
        F.struct(F.col("home").alias("team_id"), F.col("outcome").alias("won")),
        F.struct(F.col("away").alias("team_id"), (1 - F.col("outcome")).alias("won")),
    )))
    dates = sides.groupBy("team_id", "game_date").agg(F.count("*").alias("games"), F.sum("won").alias("won"))
    before = Window.partitionBy("team_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    return dates.select("team_id", "game_date", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("games", "won")))


def match_features(stg_games: DataFrame) -> DataFrame:
    """Per game with both goals known: label and features from games dated strictly before it.

    Features are the difference of both teams' shares of games won and their numbers of
    games before the game's date; an undated game, or a team without earlier games,
    counts as zero games.
    """
    earlier = materialize(earlier_results(rated_games(stg_games)), "earlier-results")
    scored = stg_games.where(F.col("home_club_goals").isNotNull() & F.col("away_club_goals").isNotNull())
    label = (
        F.when(F.col("home_club_goals") > F.col("away_club_goals"), F.lit(0.0))
        .when(F.col("home_club_goals") == F.col("away_club_goals"), F.lit(1.0))
        .otherwise(F.lit(2.0))
    )
    joined = scored.select("game_id", "season", "game_date", "home_club_id", "away_club_id", label.alias("label"))
    for side in ("home", "away"):
        record = earlier.select(F.col("team_id").alias(f"{side}_club_id"), "game_date", F.col("games").alias(f"{side}_games"),
                                F.col("won").alias(f"{side}_won"))
        joined = joined.join(record, [f"{side}_club_id", "game_date"], "left").fillna(0, [f"{side}_games", f"{side}_won"])

    def share(side: str):
        return (F.col(f"{side}_won") + PRIOR_GAMES / 2) / (F.col(f"{side}_games") + PRIOR_GAMES)

    return joined.select(
        "game_id",
        "season",
        "label",
        (share("home") - share("away")).alias("strength_gap"),
        F.log1p("home_games").alias("home_experience"),
        F.log1p("away_games").alias("away_experience"),
    )


def match_outcome_model(stg_games: DataFrame) -> DataFrame:
    """Home win, draw and away win probabilities for the games of the predicted seasons.

    A multinomial logistic regression trained on seasons up to
    :data:`LAST_TRAINING_SEASON`; probabilities of each game sum to one.
    """
    features = materialize(match_features(stg_games), "match-features")
    assembler = VectorAssembler(
        inputCols=["strength_gap", "home_experience", "away_experience"], outputCol="features"
    )
    model = Pipeline(
        stages=[
            assembler,
            LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=0.0, maxIter=100),
        ]
    ).fit(features.where(F.col("season") <= LAST_TRAINING_SEASON))
    scored = model.transform(features.where(F.col("season").isin(*PREDICTED_SEASONS)))
    p = vector_to_array("probability")
    return scored.select(
        "game_id",
        p[0].alias("p_home_win"),
        p[1].alias("p_draw"),
        p[2].alias("p_away_win"),
    )


def player_features(stg_players: DataFrame, stg_appearances: DataFrame) -> DataFrame:
    """Profile and playing features per registered player (no valuation or market value columns)."""
    played = (
        stg_appearances.groupBy("player_id", "appearance_id")
        .agg(*[F.first(c).alias(c) for c in ("goals", "assists", "minutes_played", "yellow_cards", "red_cards",
                                             "competition_id")])
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("apps"),
            F.coalesce(F.sum("goals"), F.lit(0)).alias("goals"),
            F.coalesce(F.sum("assists"), F.lit(0)).alias("assists"),
            F.coalesce(F.sum("minutes_played"), F.lit(0)).alias("minutes"),
            F.coalesce(F.sum("yellow_cards"), F.lit(0)).alias("yellows"),
            F.count_distinct("competition_id").alias("competitions"),
        )
    )
    profile = stg_players.dropDuplicates(["player_id"]).select(
        "player_id",
        F.coalesce(F.nullif(F.col("position"), F.lit("")), F.lit("?")).alias("position"),
        F.coalesce(F.nullif(F.col("sub_position"), F.lit("")), F.lit("?")).alias("sub_position"),
        F.coalesce(F.nullif(F.col("foot"), F.lit("")), F.lit("?")).alias("foot"),
        F.coalesce(F.nullif(F.col("current_club_domestic_competition_id"), F.lit("")), F.lit("?")).alias("league"),
        F.coalesce("height_in_cm", F.lit(0)).cast("double").alias("height"),
        F.coalesce(
            F.col("last_season") - F.year("date_of_birth"), F.lit(0)
        ).cast("double").alias("age"),
        F.coalesce("last_season", F.lit(0)).cast("double").alias("last_season"),
        F.coalesce("international_caps", F.lit(0)).cast("double").alias("caps"),
        F.coalesce("international_goals", F.lit(0)).cast("double").alias("intl_goals"),
    )
    joined = profile.join(played, "player_id", "left")
    numeric = ["apps", "goals", "assists", "minutes", "yellows", "competitions"]
    return joined.select(
        "player_id",
        "position",
        "sub_position",
        "foot",
        "league",
        "height",
        "age",
        "last_season",
        "caps",
        "intl_goals",
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in numeric],
    )


def player_value_model(
    stg_players: DataFrame, stg_appearances: DataFrame, latest_valuation: DataFrame
) -> DataFrame:
    """Predicted latest market value of held-out players (integer id divisible by 5).

    Gradient-boosted trees on log10 of the value with absolute loss, trained on the
    other registered players that have a valuation.
    """
    labels = latest_valuation.select(
        F.col("player_id").try_cast("int").alias("player_id"),
        F.log10(F.greatest(F.col("latest_value").cast("double"), F.lit(1.0))).alias("label"),
    ).where(F.col("player_id").isNotNull())
    data = materialize(player_features(stg_players, stg_appearances).join(labels, "player_id", "inner"),
                       "player-features")
    held_out = (F.col("player_id") % 5) == 0
    categorical = ["position", "sub_position", "foot", "league"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                            handleInvalid="keep")
    numeric = ["height", "age", "last_season", "caps", "intl_goals", "apps", "goals", "assists", "minutes",
               "yellows", "competitions"]
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in categorical] + numeric, outputCol="features")
    # absolute loss fits the conditional median, the quantity the error is judged on;
    # shallow trees and small steps keep the model from chasing noise
    gbt = GBTRegressor(maxIter=20, maxDepth=2, stepSize=0.05, lossType="absolute", seed=7)
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(data.where(~held_out))
    predicted = model.transform(data.where(held_out))
    return predicted.select("player_id", F.pow(F.lit(10.0), F.col("prediction")).alias("predicted_value"))


def estimate_transfer_fees(history: DataFrame, players: DataFrame) -> DataFrame:
    """Estimated fee of each transfer whose fee is undisclosed, and of held-out players' disclosed ones.

    ``history`` holds the rows of ``player_transfer_history``. The model learns by how much fees exceed the market value of the day, by season and by the
    buying club's league, from the disclosed fees of players whose integer id is not divisible by 5. Where no market value is known it learns the fee
    itself. A few fees are far from any value, so a loss is used that such rows hardly move. ``players`` tells the league of each club: the
    one that most of its registered players name.
    """
    leagues = players.where("current_club_id <> ''").groupBy(F.col("current_club_id").alias("to_team_id")).agg(
        F.mode("current_club_domestic_competition_id", deterministic=True).alias("league"))
    value = F.when(F.col("market_value_in_eur") > 0, F.log10(F.col("market_value_in_eur").cast("double")))
    season = F.coalesce(F.substring("transfer_season", 1, 2).try_cast("double"), F.lit(0.0))
    moves = history.join(leagues, "to_team_id", "left").select(
        "player_id", "transfer_date", "from_team_id", "to_team_id", "fee_in_eur", F.coalesce(value, F.lit(0.0)).alias("base"),
        value.isNull().cast("double").alias("unvalued"), season.alias("season"), F.coalesce(F.nullif(F.col("league"), F.lit("")), F.lit("?")).alias("league"),
        F.when(F.col("fee_in_eur") > 0, F.log10(F.col("fee_in_eur").cast("double")) - F.coalesce(value, F.lit(0.0))).alias("label"),
        F.coalesce(F.col("player_id").try_cast("int") % 5 == 0, F.lit(False)).alias("held_out"))
    moves = materialize(moves, "transfer-features")
    stages = [StringIndexer(inputCol="league", outputCol="league_i", handleInvalid="keep"),
              OneHotEncoder(inputCol="league_i", outputCol="league_v", handleInvalid="keep"),
              VectorAssembler(inputCols=["unvalued", "season", "league_v"], outputCol="features"),
              LinearRegression(loss="huber", regParam=0.001, elasticNetParam=0.0)]
    model = Pipeline(stages=stages).fit(moves.where("label is not null and not held_out"))
    asked = moves.where("fee_in_eur is null or (held_out and fee_in_eur > 0)")
    return model.transform(asked).select("player_id", "transfer_date", "from_team_id", "to_team_id", "fee_in_eur",
                                         F.pow(F.lit(10.0), F.col("base") + F.col("prediction")).alias("estimated_fee"))
