"""Reports that follow the course of matches and compare the match sources with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def comeback_points(games: DataFrame, events: DataFrame, components: DataFrame) -> DataFrame:
    """Points won after trailing and lost after leading, per team and season.

    Only games whose event log agrees with the score count. Goals are summed by game and minute first, and the running score is
    read after each such minute, so the order of goals within a minute does not matter. A goal of neither team changes nothing.
    A win gives 3 points and a draw 1, without shootouts.
    """
    reconciled = components.where("score_reconciled").select(
        "game_id", F.col("home_team_goals_excl_shootout").alias("home_goals"), F.col("away_team_goals_excl_shootout").alias("away_goals"))
    played = games.where("home_club_id <> away_club_id").select("game_id", "season", "home_club_id", "away_club_id").join(reconciled, "game_id")
    goals = events.where("event_type = 'Goals'").dropDuplicates(["game_event_id"]).select(
        F.col("game_id").try_cast("int").alias("game_id"), "minute", F.col("team_id").try_cast("int").alias("team_id"))
    lead = F.when(F.col("team_id") == F.col("home_club_id"), 1).when(F.col("team_id") == F.col("away_club_id"), -1).otherwise(0)
    by_minute = played.join(goals, "game_id").groupBy("game_id", "minute").agg(F.sum(lead).alias("gained"))
    so_far = Window.partitionBy("game_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    course = by_minute.select("game_id", F.sum("gained").over(so_far).alias("lead")).groupBy("game_id").agg(
        F.max("lead").alias("best"), F.min("lead").alias("worst"))

    def side(team: str, own: str, other: str, led, trailed):
        points = F.when(F.col(own) > F.col(other), 3).when(F.col(own) == F.col(other), 1).otherwise(0)
        return F.struct(F.col(team).alias("team_id"), points.alias("points"), F.coalesce(led, F.lit(False)).alias("led"),
                        F.coalesce(trailed, F.lit(False)).alias("trailed"))

    ahead, behind = F.col("best") > 0, F.col("worst") < 0
    sides = played.join(course, "game_id", "left").select("season", F.inline(F.array(
        side("home_club_id", "home_goals", "away_goals", ahead, behind), side("away_club_id", "away_goals", "home_goals", behind, ahead))))

    def points_if(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("points"))), F.lit(0)).cast("bigint")

    return sides.groupBy("team_id", "season").agg(
        F.count("*").alias("games"), F.count_if("trailed").alias("games_trailed"), points_if("trailed").alias("points_after_trailing"),
        F.count_if("led").alias("games_led"), (3 * F.count_if("led") - points_if("led")).alias("points_lost_after_leading"))


def reconcile_player_goals(appearances: DataFrame, events: DataFrame) -> DataFrame:
    """Players whose goals or assists in a match differ between the appearance figures and the event log.

    Only games that both sources hold are compared, rows with a repeated id count once, and an unknown figure agrees with any. A player without an
    appearance is reported with 0. Both sources are summed by game and player together, and a row without a player says that the game has events.
    """
    reported = appearances.dropDuplicates(["appearance_id"]).select(
        "game_id", "player_id", F.lit(True).alias("appeared"), "goals", "assists", F.lit(0).alias("logged_goals"), F.lit(0).alias("logged_assists"))
    goal = F.col("event_type").eqNullSafe(F.lit("Goals"))

    def entry(player, goals: int, assists: int):
        return F.struct(player.try_cast("int").alias("player_id"), F.lit(goals).alias("logged_goals"), F.lit(assists).alias("logged_assists"))

    nobody = F.lit(None).cast("string")
    logged = events.dropDuplicates(["game_event_id"]).select(F.col("game_id").try_cast("int").alias("game_id"), F.inline(F.array(
        entry(nobody, 0, 0), entry(F.when(goal, F.col("player_id")), 1, 0), entry(F.when(goal, F.col("player_assist_id")), 0, 1))))
    both = reported.unionByName(logged.withColumn("appeared", F.lit(False)), allowMissingColumns=True).where("game_id is not null")
    figures = both.groupBy("game_id", "player_id").agg(
        F.bool_or("appeared").alias("appeared"), F.bool_or(~F.col("appeared")).alias("logged"),
        *(F.when(F.bool_or("appeared"), F.sum(c)).otherwise(0).cast("bigint").alias(f"reported_{c}") for c in ("goals", "assists")),
        F.sum("logged_goals").alias("logged_goals"), F.sum("logged_assists").alias("logged_assists"))
    game = Window.partitionBy("game_id")  # one row a player
    differs = F.coalesce(F.col("reported_goals") != F.col("logged_goals"), F.lit(False)) | F.coalesce(
        F.col("reported_assists") != F.col("logged_assists"), F.lit(False))
    return figures.withColumn("in_both", F.bool_or("appeared").over(game) & F.bool_or("logged").over(game)).where(
        F.col("in_both") & F.col("player_id").isNotNull() & differs).select(
        "game_id", "player_id", "reported_goals", "logged_goals", "reported_assists", "logged_assists")


def player_club_spells(appearances: DataFrame, national_teams: DataFrame, transfers: DataFrame) -> DataFrame:
    """Each player's clubs in the order of the matches played, and whether the transfer record holds the move there.

    A spell is a longest run of a player's club appearances for one team. The move that may explain it is the last one to that team on or before the
    spell's first match; it counts if it is not older than the last match for the club before. Moves and spells of a player and team
    are put in one order by date for this, so they are never paired with each other.
    """
    clubs = appearances.where("game_date is not null and team_id is not null").join(
        national_teams.select(F.col("national_team_id").alias("team_id")), "team_id", "left_anti").dropDuplicates(["appearance_id"])
    career = Window.partitionBy("player_id").orderBy("game_date", "game_id", "appearance_id")
    moved = F.coalesce(F.lag("team_id").over(career) != F.col("team_id"), F.lit(True))
    numbered = clubs.withColumn("moved", moved.cast("int")).withColumn("spell_number", F.sum("moved").over(career).cast("int"))
    spells = numbered.groupBy("player_id", "spell_number", "team_id").agg(
        F.min("game_date").alias("first_game_date"), F.max("game_date").alias("last_game_date"), F.count("*").alias("appearances"))
    spells = spells.withColumn("left_last", F.lag("last_game_date").over(Window.partitionBy("player_id").orderBy("spell_number")))
    moves = transfers.select(F.col("player_id").try_cast("int").alias("player_id"), F.col("to_team_id").try_cast("int").alias("team_id"),
                             F.col("transfer_date").alias("moved_on")).where("player_id is not null and team_id is not null and moved_on is not null")
    both = spells.unionByName(moves.distinct(), allowMissingColumns=True)
    # a move of the first match's own day comes before the spell
    so_far = Window.partitionBy("player_id", "team_id").orderBy(
        F.coalesce("moved_on", "first_game_date"), F.col("spell_number").isNotNull(), "spell_number").rowsBetween(Window.unboundedPreceding, 0)
    last_move = F.last("moved_on", ignorenulls=True).over(so_far)
    recorded = last_move.isNotNull() & (F.col("left_last").isNull() | F.coalesce(last_move >= F.col("left_last"), F.lit(False)))
    return both.withColumn("transfer_recorded", recorded).where("spell_number is not null").select(
        "player_id", "spell_number", "team_id", "first_game_date", "last_game_date", "appearances", "transfer_recorded")
