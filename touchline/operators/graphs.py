"""Graph jobs over teams and players, iterated as DataFrame joins.

Both graphs are bounded by the number of teams or player-squad memberships, not by
the number of rows read, and both run as repeated join + aggregate rounds. The
driver only holds one number per round (the convergence test). Each round's result
is written to the shared checkpoint folder and read back, so lineage stays short
and a lost executor recomputes one round, not all of them; the previous round's
folder is removed once the next one is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import MAX_ROUNDS, component_labels
from touchline.session import Materialized, checkpoint_root, materialize

DAMPING = 0.85
#: Largest relative change of any rank at which PageRank stops; the distance to the
#: fixed point is then below tolerance / (1 - damping), well inside 1e-6.
RANK_TOLERANCE = 1e-8
MAX_RANK_ROUNDS = 500
CHECKPOINT_EVERY = 5
#: Power-iteration steps chained into one plan between checkpoints.
STEPS_PER_ROUND = 8


def win_graph(stg_games: DataFrame) -> DataFrame:
    """Weighted edges ``(src, dst, weight)``: every loser points to the team that beat it."""
    decided = stg_games.where(
        F.col("home_club_id").isNotNull()
        & F.col("away_club_id").isNotNull()
        & F.col("home_club_goals").isNotNull()
        & F.col("away_club_goals").isNotNull()
        & (F.col("home_club_goals") != F.col("away_club_goals"))
    )
    home_won = F.col("home_club_goals") > F.col("away_club_goals")
    return (
        decided.select(
            F.when(home_won, F.col("away_club_id")).otherwise(F.col("home_club_id")).alias("src"),
            F.when(home_won, F.col("home_club_id")).otherwise(F.col("away_club_id")).alias("dst"),
        )
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def page_rank(edges: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE,
              max_rounds: int = MAX_RANK_ROUNDS, steps_per_round: int = STEPS_PER_ROUND) -> DataFrame:
    """PageRank ``(team_id, rank)`` of a weighted graph; ranks sum to 1.

    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N)`` where ``W(u)`` is the
    weight out of ``u`` and ``D`` the rank held by nodes without out-edges.

    With teleport and dangling mass both spread uniformly, ``r`` is proportional to
    the fixed point of ``x = (1-d)/N + d * sum_u x(u) w(u,v) / W(u)`` in which the
    dangling mass is simply dropped, so ``x`` needs no global sum per step. Several
    steps are chained into one plan, the result is checkpointed, and the rounds stop
    once the largest relative change of a step is below ``tolerance``; one final sum
    normalises the ranks.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    nodes = materialize(
        edges.select(F.col("src").alias("team_id")).unionByName(edges.select(F.col("dst").alias("team_id"))).distinct(),
        "rank-nodes",
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = materialize(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("share")),
        "rank-transitions",
    )
    teleport = F.lit((1.0 - damping) / n)

    def step(x: DataFrame) -> DataFrame:
        incoming = (
            transitions.join(x.select(F.col("team_id").alias("src"), F.col("x").alias("_x")), "src")
            .groupBy(F.col("dst").alias("team_id"))
            .agg(F.sum(F.col("_x") * F.col("share")).alias("_in"))
        )
        # every node keeps a row (nodes without incoming edges get only the teleport share);
        # ``x`` is read once per step, so chained steps form a linear plan
        return nodes.join(incoming, "team_id", "left").select(
            "team_id", (teleport + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x")
        )

    x = nodes.select("team_id", F.lit(1.0 / n).alias("x"))
    stored = None
    for _ in range(max_rounds):
        before_last = x
        for _ in range(steps_per_round - 1):
            before_last = step(before_last)
        last = step(before_last)
        compared = last.join(before_last.withColumnRenamed("x", "_prev"), "team_id").select(
            "team_id", "x", (F.abs(F.col("x") - F.col("_prev")) / F.col("x")).alias("_delta")
        )
        round_result = Materialized(compared, "rank-round")
        if stored is not None:
            stored.discard()
        stored = round_result
        change = stored.df.agg(F.max("_delta")).first()[0] or 0.0
        x = stored.df.select("team_id", "x")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change:.1e} after {max_rounds} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("team_id", (F.col("x") / F.lit(total)).alias("rank"))


def squad_memberships(stg_game_lineups: DataFrame) -> DataFrame:
    """Distinct ``(player_id, squad)`` pairs, a squad being one team in one game."""
    typed = stg_game_lineups.select(
        F.col("player_id").try_cast("int").alias("player_id"),
        F.col("game_id").try_cast("int").alias("game_id"),
        F.col("team_id").try_cast("int").alias("team_id"),
    ).where(F.col("player_id").isNotNull() & F.col("game_id").isNotNull() & F.col("team_id").isNotNull())
    return typed.select("player_id", F.struct("game_id", "team_id").alias("squad")).distinct()


def connected_components(memberships: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Smallest player id reachable from every player through shared squads: ``(player_id, component_id)``.

    Each squad (one team's players in one game, a bounded group) becomes a star: every
    member is linked to the squad's smallest player. The links are then contracted
    (:func:`touchline.operators.components.component_labels`).
    """
    members = materialize(memberships, "squad-members")
    smallest = members.groupBy("squad").agg(F.min("player_id").alias("dst"))
    links = members.join(smallest, "squad").select(F.col("player_id").alias("src"), "dst")
    labels = component_labels(links, max_rounds).withColumnRenamed("node", "player_id")
    return members.select("player_id").distinct().join(labels, "player_id", "left").select(
        "player_id", F.coalesce("component", "player_id").alias("component_id")
    )
