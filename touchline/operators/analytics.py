"""Reports over the marts: standings, form, records, player statistics and event profiles.

All of them are aggregations the engine can split: partial aggregates run before
every shuffle, distinct counts use two-phase aggregation, and ranking windows are
either partitioned by small groups (a league season) or limited per group, which
Spark pushes below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.casts import DECIMAL


def league_table(team_games: DataFrame) -> DataFrame:
    """Standings per domestic league season.

    A NULL score counts as drawn with 0 points, as the team-game fact says. Teams
    rank by points, then goal difference, then goals scored; full ties share a
    position (``rank``: one plus the number of teams strictly ahead).
    """
    rows = team_games.where(
        (F.col("competition_type") == "domestic_league")
        & F.col("team_id").isNotNull()
        & F.col("season").isNotNull()
    )
    table = rows.groupBy("competition_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "win").alias("won"),
        F.count_if(F.col("result") == "draw").alias("drawn"),
        F.count_if(F.col("result") == "loss").alias("lost"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).cast("bigint").alias("goals_against"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"),
    ).withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    order = Window.partitionBy("competition_id", "season").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for")
    )
    return table.select(
        "competition_id",
        "season",
        "team_id",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
        F.rank().over(order).cast("int").alias("position"),
    )


FORM_LENGTH = 5


def team_form(team_games: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Each team's last ``length`` dated results as a string such as ``WDLWW``, most recent first.

    The latest games are picked with a row-number filter that Spark turns into a
    per-group limit applied before the shuffle, so even a team in a fifth of all games
    sends only ``length`` rows per map task.
    """
    dated = team_games.where(F.col("team_id").isNotNull() & F.col("game_date").isNotNull())
    latest_first = Window.partitionBy("team_id").orderBy(F.desc("game_date"), F.desc("game_id"))
    recent = dated.withColumn("_n", F.row_number().over(latest_first)).where(F.col("_n") <= length)
    letter = F.when(F.col("result") == "win", "W").when(F.col("result") == "draw", "D").otherwise("L")
    grouped = recent.groupBy("team_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_n"), letter.alias("letter")))).alias("_games"),
        F.sum("points").cast("bigint").alias("form_points"),
        F.max("game_date").alias("last_game_date"),
    )
    return grouped.select(
        "team_id",
        F.array_join(F.transform("_games", lambda g: g["letter"]), "").alias("form"),
        "form_points",
        "last_game_date",
    )


def head_to_head(team_games: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, from the home rows (one per game).

    ``team_a`` is the smaller id. Wins and draws are read from team_a's side; a NULL
    score counts as a draw.
    """
    home = team_games.where(
        (F.col("venue") == "home")
        & F.col("team_id").isNotNull()
        & F.col("opponent_id").isNotNull()
        & (F.col("team_id") != F.col("opponent_id"))
    )
    a_is_home = F.col("team_id") < F.col("opponent_id")
    a_result = F.when(
        a_is_home, F.col("result")
    ).otherwise(F.when(F.col("result") == "win", "loss").when(F.col("result") == "loss", "win").otherwise("draw"))
    return (
        home.select(
            F.least("team_id", "opponent_id").alias("team_a"),
            F.greatest("team_id", "opponent_id").alias("team_b"),
            a_result.alias("_a_result"),
            F.when(a_is_home, F.col("goals_for")).otherwise(F.col("goals_against")).alias("_a_goals"),
            F.when(a_is_home, F.col("goals_against")).otherwise(F.col("goals_for")).alias("_b_goals"),
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("_a_result") == "win").alias("team_a_wins"),
            F.count_if(F.col("_a_result") == "loss").alias("team_b_wins"),
            F.count_if(F.col("_a_result") == "draw").alias("draws"),
            F.sum("_a_goals").cast("bigint").alias("team_a_goals"),
            F.sum("_b_goals").cast("bigint").alias("team_b_goals"),
        )
    )


def home_advantage(fct_games: DataFrame) -> DataFrame:
    """Share of home wins, draws and away wins per competition, over games with both goals known."""
    scored = fct_games.where(F.col("home_team_goals").isNotNull() & F.col("away_team_goals").isNotNull())
    counts = scored.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("game_result") == "home_win").alias("_home"),
        F.count_if(F.col("game_result") == "draw").alias("_draw"),
        F.count_if(F.col("game_result") == "away_win").alias("_away"),
        F.avg("home_team_goals").alias("avg_home_goals"),
        F.avg("away_team_goals").alias("avg_away_goals"),
    )
    games = F.col("games").cast("double")
    return counts.select(
        "competition_id",
        "games",
        (F.col("_home") / games).alias("home_win_share"),
        (F.col("_draw") / games).alias("draw_share"),
        (F.col("_away") / games).alias("away_win_share"),
        F.col("avg_home_goals").cast("double"),
        F.col("avg_away_goals").cast("double"),
    )


def player_season_stats(fct_appearances: DataFrame) -> DataFrame:
    """Per player and season: appearances, goals, assists, minutes and cards, each appearance once.

    Repeated appearance rows are identical. Grouping by appearance first lets every
    task collapse its copies before the shuffle, however many copies one appearance
    has; the second grouping then sums at most one row per appearance.
    """
    once = fct_appearances.groupBy("player_id", "season", "appearance_id").agg(
        *[F.first(c).alias(c) for c in ("goals", "assists", "minutes_played", "yellow_cards", "red_cards")]
    )

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)

    return once.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("appearances"),
        total("goals"),
        total("assists"),
        total("minutes_played"),
        total("yellow_cards"),
        total("red_cards"),
    )


TOP_SCORERS = 10


def top_scorers(stg_appearances: DataFrame, stg_games: DataFrame, top: int = TOP_SCORERS) -> DataFrame:
    """The ``top`` leading scorers of every competition season (goals desc, then player id).

    Appearances take their season from their game, as the appearance fact does;
    repeated appearance rows count once and unknown or undated games drop out.
    """
    seasons = stg_games.select("game_id", "season")
    goals = (
        stg_appearances.select("appearance_id", "game_id", "player_id", "competition_id", "goals")
        .join(seasons, "game_id", "inner")
        .where(F.col("season").isNotNull())
        .groupBy("competition_id", "season", "player_id", "appearance_id")
        .agg(F.first("goals").alias("goals"))
        .groupBy("competition_id", "season", "player_id")
        .agg(F.sum("goals").cast("bigint").alias("goals"))
        .where(F.col("goals") > 0)
    )
    order = Window.partitionBy("competition_id", "season").orderBy(F.desc("goals"), F.asc("player_id"))
    ranked = goals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("competition_id", "season", F.col("rank").cast("int"), "player_id", "goals")


def player_latest_valuation(stg_player_valuations: DataFrame) -> DataFrame:
    """Each player's number of valuation dates, first and latest date, latest and highest value.

    The latest value is the greatest on the latest date; file order, late rows and
    repeats do not matter.
    """
    latest = F.max(F.struct("valuation_date", "market_value_in_eur"))
    return stg_player_valuations.groupBy("player_id").agg(
        F.count_distinct("valuation_date").alias("valuations"),
        F.min("valuation_date").alias("first_date"),
        F.max("valuation_date").alias("latest_date"),
        latest["market_value_in_eur"].alias("latest_value"),
        F.max("market_value_in_eur").alias("highest_value"),
    )


def player_valuation_changes(stg_player_valuations: DataFrame) -> DataFrame:
    """Change in each player's value from one valuation date to the next (greatest value per date)."""
    per_date = stg_player_valuations.groupBy("player_id", "valuation_date").agg(
        F.max("market_value_in_eur").alias("value")
    )
    by_date = Window.partitionBy("player_id").orderBy("valuation_date")
    return per_date.select(
        "player_id",
        "valuation_date",
        "value",
        F.lag("valuation_date").over(by_date).alias("previous_date"),
        F.lag("value").over(by_date).alias("previous_value"),
    ).withColumn("change", (F.col("value") - F.col("previous_value")).cast("decimal(38,9)"))


def shootout_records(fct_games: DataFrame) -> DataFrame:
    """Shootouts played, won and lost per team, with kicks scored; equal counts decide nothing."""
    games = fct_games.where(F.col("went_to_shootout"))

    def side(own: str, other: str):
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"),
            F.col(f"{own}_team_shootout_goals").alias("own"),
            F.col(f"{other}_team_shootout_goals").alias("other"),
        )

    sides = games.select(F.inline(F.array(side("home", "away"), side("away", "home"))))
    return (
        sides.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("shootouts"),
            F.count_if(F.col("own") > F.col("other")).alias("won"),
            F.count_if(F.col("own") < F.col("other")).alias("lost"),
            F.coalesce(F.sum("own"), F.lit(0)).cast("bigint").alias("kicks_scored"),
        )
    )


def minute_period(minute):
    """Match period of a minute: 15-minute blocks, ``90+`` above 90, ``other`` below 1."""
    m = F.col(minute)
    return (
        F.when(m < 1, "other")
        .when(m <= 15, "1-15")
        .when(m <= 30, "16-30")
        .when(m <= 45, "31-45")
        .when(m <= 60, "46-60")
        .when(m <= 75, "61-75")
        .when(m <= 90, "76-90")
        .when(m > 90, "90+")
    )


def goal_minute_profile(stg_game_events: DataFrame) -> DataFrame:
    """Goals per match period and their share of all goals; a repeated event counts once.

    Repeats carry the same minute, so a distinct count of event ids per period is
    exact; the final share divides by the total over at most eight period rows.
    """
    goals = stg_game_events.where(F.col("event_type") == "Goals").select(
        minute_period("minute").alias("period"), "game_event_id"
    )
    per_period = goals.where(F.col("period").isNotNull()).groupBy("period").agg(
        F.count_distinct("game_event_id").alias("goals")
    )
    everything = Window.partitionBy()
    return per_period.select(
        "period", "goals", (F.col("goals") / F.sum("goals").over(everything)).cast("double").alias("share")
    )


def cards_by_team_season(stg_game_events: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Yellow and red cards per team and season, with the number of games carded.

    A card is red when its description mentions ``red card`` or ``second yellow`` in
    any case. Repeated events count once (distinct event ids); events of unknown
    games drop out in the join.
    """
    cards = stg_game_events.where(F.col("event_type") == "Cards").select(
        F.col("game_id").cast("int").alias("game_id"),
        "team_id",
        "game_event_id",
        (
            F.coalesce(F.col("description").ilike("%red card%"), F.lit(False))
            | F.coalesce(F.col("description").ilike("%second yellow%"), F.lit(False))
        ).alias("_red"),
    )
    seasons = stg_games.select("game_id", "season")
    return (
        cards.join(seasons, "game_id", "inner")
        .groupBy("team_id", "season")
        .agg(
            F.count_distinct(F.when(~F.col("_red"), F.col("game_event_id"))).alias("yellow_cards"),
            F.count_distinct(F.when(F.col("_red"), F.col("game_event_id"))).alias("red_cards"),
            F.count_distinct("game_id").alias("games"),
        )
    )


def score_format_summary(fct_games: DataFrame) -> DataFrame:
    """Games per competition and score format, with how many reconcile (NULL in neither count)."""
    return fct_games.groupBy("competition_id", "score_format").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("score_reconciled")).alias("reconciled"),
        F.count_if(~F.col("score_reconciled")).alias("unreconciled"),
    )


def dedupe_game_events(fct_game_events: DataFrame) -> DataFrame:
    """The event fact with exact repeated rows removed."""
    return fct_game_events.distinct()


def appearances_without_lineup(stg_appearances: DataFrame, stg_game_lineups: DataFrame) -> DataFrame:
    """Appearances whose player is missing from the lineup of a game that has one.

    Lineups are reduced to one row per game holding the set of listed players (a
    bounded set, a squad per side), so the appearances cross one shuffle on the game
    id and each is tested against its game's set. Repeated appearances are removed
    from the (small) result.
    """
    listed = stg_game_lineups.groupBy(F.col("game_id").cast("int").alias("game_id")).agg(
        F.collect_set(F.col("player_id").cast("int")).alias("_listed")
    )
    missing = (
        stg_appearances.select("appearance_id", "game_id", "player_id", "player_club_id")
        .join(listed, "game_id", "inner")
        .where(~F.array_contains("_listed", F.col("player_id")))
    )
    return missing.select("appearance_id", "game_id", "player_id", "player_club_id").dropDuplicates(
        ["appearance_id"]
    )


def season_summary(fct_games: DataFrame) -> DataFrame:
    """Per competition season: games, goals, goals per game, shootouts and share of reconciled scores.

    Goals are the effective goals (shootout-free when known, else the source score)
    of games with both values known; the reconciled share is over games whose
    reconciliation is known. A monitoring view of each delivery's scores.
    """
    home = F.coalesce(F.col("home_team_goals_excl_shootout"), F.col("home_team_goals").cast("bigint"))
    away = F.coalesce(F.col("away_team_goals_excl_shootout"), F.col("away_team_goals").cast("bigint"))
    summary = fct_games.groupBy("competition_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum(home + away), F.lit(0)).cast("bigint").alias("goals"),
        F.count_if(home.isNotNull() & away.isNotNull()).alias("_scored"),
        F.count_if(F.col("went_to_shootout")).alias("shootouts"),
        F.count_if(F.col("score_reconciled")).alias("_reconciled"),
        F.count("score_reconciled").alias("_judged"),
    )
    return summary.select(
        "competition_id",
        "season",
        "games",
        "goals",
        (F.col("goals") / F.nullif(F.col("_scored"), F.lit(0))).cast("double").alias("goals_per_game"),
        "shootouts",
        (F.col("_reconciled") / F.nullif(F.col("_judged"), F.lit(0))).cast("double").alias("reconciled_share"),
    )


def player_minutes_share(fct_appearances: DataFrame) -> DataFrame:
    """Each player's minutes per team and season and their share of the team's minutes.

    Repeated appearance rows count once. The share divides by the team-season total,
    a window over one squad's rows, so every window group is a bounded squad.
    """
    once = fct_appearances.where(F.col("team_id").isNotNull()).dropDuplicates(["appearance_id"])
    minutes = once.groupBy("team_id", "season", "player_id").agg(
        F.coalesce(F.sum("minutes_played"), F.lit(0)).cast("bigint").alias("minutes")
    )
    squad = Window.partitionBy("team_id", "season")
    total = F.sum("minutes").over(squad)
    return minutes.select(
        "team_id",
        "season",
        "player_id",
        "minutes",
        (F.col("minutes") / F.nullif(total, F.lit(0))).cast("double").alias("share"),
    )


def player_transfer_history(raw_transfers: DataFrame) -> DataFrame:
    """Each player's moves between clubs, numbered by date, with the date of the next move.

    Rows equal in every column count once. A fee that is not a plain number is undisclosed (NULL), 0 is a free move; the
    date and the market value must be well-formed. Moves on one day share a number.
    """
    fee = F.when(F.col("transfer_fee").rlike(r"^[0-9]+(\.[0-9]+)?$"), F.col("transfer_fee")).cast(DECIMAL)
    moves = raw_transfers.distinct().select(
        "player_id", F.col("transfer_date").cast("date").alias("transfer_date"), "transfer_season",
        F.col("from_club_id").alias("from_team_id"), F.col("from_club_name").alias("from_team_name"),
        F.col("to_club_id").alias("to_team_id"), F.col("to_club_name").alias("to_team_name"),
        fee.alias("fee_in_eur"), F.col("market_value_in_eur").cast(DECIMAL).alias("market_value_in_eur"))
    dates = Window.partitionBy("player_id").orderBy("day")
    later = dates.rangeBetween(1, Window.unboundedFollowing)  # by value: only later days
    return moves.withColumn("day", F.unix_date("transfer_date")).select(
        "player_id", F.dense_rank().over(dates).alias("move_number"), "transfer_date",
        F.min("transfer_date").over(later).alias("next_transfer_date"), "transfer_season", "from_team_id", "from_team_name",
        "to_team_id", "to_team_name", "fee_in_eur", "market_value_in_eur")


def team_transfer_balance(history: DataFrame) -> DataFrame:
    """Players bought and sold, money spent and received, and the balance, per team and season.

    ``history`` holds the rows of :func:`player_transfer_history`. A NULL or empty team id counts for no team, and an undisclosed fee adds nothing.
    """
    sides = F.array(*(F.struct(F.col(team).alias("team_id"), F.lit(buys).alias("buys")) for team, buys in (("to_team_id", True), ("from_team_id", False))))
    moves = history.select("transfer_season", "fee_in_eur", F.inline(sides)).where("team_id != ''")

    def money(buys: Column) -> Column:
        return F.coalesce(F.sum(F.when(buys, F.col("fee_in_eur"))), F.lit(0)).cast(DECIMAL)

    return moves.groupBy("team_id", "transfer_season").agg(
        F.count_if("buys").alias("arrivals"), F.count_if(~F.col("buys")).alias("departures"),
        F.count_if(F.col("fee_in_eur").isNull()).alias("undisclosed"),
        money(F.col("buys")).alias("spent"), money(~F.col("buys")).alias("received"),
    ).withColumn("balance", (F.col("received") - F.col("spent")).cast(DECIMAL))


def lineup_market_values(lineups: DataFrame, valuations: DataFrame) -> DataFrame:
    """Market value of each side's starting eleven and bench on the day of the match.

    A player is worth the greatest value of their latest valuation day on or before the match, and a later
    valuation never counts. Valuations and matches of a player are put in one order by date, and each match takes the last
    value before it, so no match is paired with all valuations. A player listed more than once counts once, as a starter if any row says so.
    """
    starts = F.bool_or(F.col("lineup_type").eqNullSafe(F.lit("starting_lineup")))
    listed = lineups.groupBy("game_id", "team_id", "game_date", "player_id").agg(starts.alias("starter"))
    values = valuations.where("market_value_in_eur is not null").groupBy("player_id", F.col("valuation_date").alias("day")).agg(
        F.max("market_value_in_eur").alias("value"))
    both = values.select("player_id", "day", "value", F.lit(None).cast("struct<game_id:string,team_id:string,starter:boolean>").alias("match")).unionByName(
        listed.select("player_id", F.col("game_date").alias("day"), F.lit(None).cast(DECIMAL).alias("value"), F.struct("game_id", "team_id", "starter").alias("match")))
    # a value of the match's own day comes before the match
    so_far = Window.partitionBy("player_id").orderBy("day", F.col("match").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    worth = F.when(F.col("day").isNotNull() & F.col("player_id").isNotNull(), F.last("value", ignorenulls=True).over(so_far))
    players = both.withColumn("worth", worth).where("match is not null").select("match.*", F.col("day").alias("game_date"), "worth")

    def side(name: str, members: Column) -> list[Column]:
        value = F.coalesce(F.sum(F.when(members, F.col("worth"))), F.lit(0)).cast(DECIMAL)
        return [F.count_if(members).alias(name), F.count_if(members & F.col("worth").isNotNull()).alias(f"{name.removesuffix('_players')}_valued"),
                value.alias(f"{name.removesuffix('_players')}_value")]

    return players.groupBy("game_id", "team_id", "game_date").agg(*side("starters", F.col("starter")), *side("bench_players", ~F.col("starter")))


#: Cards that end a player's match, in any case.
SENT_OFF = "(?i)red card|second yellow"


def player_goal_balance(lineups: DataFrame, events: DataFrame, games: DataFrame) -> DataFrame:
    """Goals that each player's team scored and conceded while the player was on the pitch, per season.

    Starters are on from kick-off, others from the minute in which they are substituted in. They leave when they are substituted out or
    sent off, at the earliest exit not before they came on. A goal counts if it falls after the entry minute (for starters in any minute)
    and not after the exit minute. Only games with events count, and rows with a repeated id count once. Players are not paired with
    goals: each game carries its goals summed by minute and team, a list that is short however many rows a game has.
    """
    events = events.dropDuplicates(["game_event_id"])
    changed = events.event_type == "Substitutions"
    off = changed | ((events.event_type == "Cards") & events.description.rlike(SENT_OFF))
    moves = events.select("game_id", F.inline(F.array(
        F.struct(F.when(changed, F.col("player_in_id")).alias("player_id"), F.col("minute").alias("enters"), F.lit(None).cast("int").alias("leaves")),
        F.struct(F.when(off, F.col("player_id")).alias("player_id"), F.lit(None).cast("int").alias("enters"), F.col("minute").alias("leaves")),
    ))).where("player_id is not null")
    stays = moves.groupBy("game_id", "player_id").agg(F.min("enters").alias("enters"), F.collect_set("leaves").alias("exits"))
    goals = events.groupBy("game_id", "team_id", "minute").agg(F.count_if(F.col("event_type") == "Goals").alias("n"))
    by_game = goals.groupBy("game_id").agg(F.collect_list(F.when((F.col("n") > 0) & F.col("team_id").isNotNull(), F.struct("minute", "team_id", "n"))).alias("goals"))
    listed = lineups.dropDuplicates(["game_lineups_id"]).groupBy("game_id", "player_id", "team_id").agg(
        F.bool_or(F.col("lineup_type").eqNullSafe(F.lit("starting_lineup"))).alias("starter"))
    seasons = games.select(F.col("game_id").cast("string").alias("game_id"), "season")
    played = (
        listed.join(stays, ["game_id", "player_id"], "left").where(F.col("starter") | F.col("enters").isNotNull())
        .withColumn("enters", F.when(~F.col("starter"), F.col("enters")))
        .withColumn("leaves", F.array_min(F.filter("exits", lambda m: F.col("starter") | (m >= F.col("enters")))))
        .join(by_game.join(seasons, "game_id"), "game_id")
    )

    def scored(own: bool) -> Column:
        def counts(goal: Column) -> Column:
            present = (F.col("starter") | (goal["minute"] > F.col("enters"))) & (F.col("leaves").isNull() | (goal["minute"] <= F.col("leaves")))
            return present & ((goal["team_id"] == F.col("team_id")) if own else (goal["team_id"] != F.col("team_id")))

        return F.aggregate(F.filter("goals", counts), F.lit(0).cast("bigint"), lambda total, goal: total + goal["n"])

    return played.select("player_id", "team_id", "season", scored(True).alias("f"), scored(False).alias("a")).groupBy("player_id", "team_id", "season").agg(
        F.count("*").alias("games"), F.sum("f").alias("goals_for"), F.sum("a").alias("goals_against"),
    ).withColumn("goal_balance", F.col("goals_for") - F.col("goals_against"))
