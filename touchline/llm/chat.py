"""Reply trees as training conversations: the best branches of each tree, as marked-up text with a loss mask.

A turn reads ``<turn:role>``, its text, ``</turn>`` and a line break. Inside roles and texts a
backslash, ``<`` and ``>`` are written as a backslash and a letter, so no text can look like a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import materialize

_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
OPEN, CLOSE = "<turn:", "</turn>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without control characters of the template."""
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def best_paths(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """Root-to-leaf paths of the ``branches`` best leaves of each tree: ``(tree_id, leaf_id, depth, node_id)``.

    ``nodes`` holds ``(tree_id, node_id, parent_id, score)``; a parent that is NULL or absent makes a
    root. A branch is worth the sum of its scores (NULL: 0), and ties go to the smaller leaf.
    Each self-join doubles the distance that the links reach, so long threads take
    few rounds. Raises ``ValueError`` if replies form a circle.
    """
    key = F.struct("tree_id", "node_id")
    plain = nodes.select(key.alias("node"), F.struct("tree_id", F.col("parent_id").alias("node_id")).alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = plain.select(F.col("node").alias("up"), F.lit(True).alias("there"))
    links = materialize(plain.join(known, "up", "left").select(
        "node", F.when(F.col("there"), F.col("up")).alias("up"), "total", F.lit(1).alias("depth")), "reply-links")
    parents = links.where("up is not null").select(F.col("up").alias("node")).distinct()
    leaves = links.select("node").join(parents, "node", "left_anti")
    rounds = [links]
    most = links.count().bit_length() + 1
    while not rounds[-1].where("up is not null").isEmpty():
        if len(rounds) > most:
            raise ValueError("replies form a circle")
        last = rounds[-1]
        above = last.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("depth").alias("_depth"))
        rounds.append(materialize(last.join(above, "up", "left").select(
            "node", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")), "reply-links"))
    rank = F.row_number().over(Window.partitionBy("node.tree_id").orderBy(F.desc("total"), "node"))
    chosen = rounds[-1].join(leaves, "node").withColumn("rank", rank).where(F.col("rank") <= branches)
    paths = chosen.select(F.col("node").alias("leaf"), "node")
    for links in rounds[:-1]:
        further = paths.join(links.where("up is not null"), "node").select("leaf", F.col("up").alias("node"))
        paths = materialize(paths.unionByName(further), "reply-paths")
    return paths.join(rounds[-1].select("node", "depth"), "node").select(
        F.col("leaf.tree_id").alias("tree_id"), F.col("leaf.node_id").alias("leaf_id"), "depth", F.col("node.node_id").alias("node_id"))


def format_trees(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation for each chosen branch: ``(tree_id, leaf_id, formatted, loss_spans)``.

    ``nodes`` also has ``role`` and ``text`` (NULL: empty). ``loss_spans`` lists ``(start, length)``, in characters
    from 0, of the assistant's texts in ``formatted``.
    """
    role, text = (escaped(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), role, F.lit(">"))
    learned = F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))
    turn = F.struct("depth", F.concat(head, text, F.lit(CLOSE)).alias("turn"), F.length(head).alias("head"),
                    F.when(learned, F.length(text)).alias("learned"))
    same = F.col("p.tree_id").eqNullSafe(F.col("n.tree_id")) & (F.col("p.node_id") == F.col("n.node_id"))
    rows = best_paths(nodes, branches).alias("p").join(nodes.select("tree_id", "node_id", "role", "text").alias("n"), same)
    turns = rows.groupBy("p.tree_id", "leaf_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def step(s: Column, t: Column) -> Column:
        span = F.struct((s["at"] + t["head"]).alias("start"), t["learned"].alias("length"))
        return F.struct((s["at"] + F.length(t["turn"])).alias("at"),
                        F.when(t["learned"].isNull(), s["spans"]).otherwise(F.concat(s["spans"], F.array(span))).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,length:int>>").alias("spans"))
    return turns.select("tree_id", "leaf_id", F.concat_ws("", "turns.turn").alias("formatted"), F.aggregate("turns", start, step)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation."""
    marked = F.slice(F.split(formatted, OPEN), 2, F.greatest(F.size(F.split(formatted, OPEN)) - 1, F.lit(0)))
    return F.transform(marked, lambda t: F.struct(
        unescaped(F.substring_index(t, ">", 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(t, "<", 1), ">", -1)).alias("text")))


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations ``(conv_id, turn, role, text)`` as reply trees in which each turn answers the one before.

    Turns with equal numbers follow each other by role and text, and a missing number comes first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(F.col("conv_id").alias("tree_id"), place.alias("node_id"), (place - 1).alias("parent_id"),
                                F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, read back from the formatted text.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``: the digests of all roles
    and texts, each followed by a line break, and of all text that the loss mask covers.
    """
    nodes = materialize(linear_threads(conversations), "threads")
    turns = read_turns(F.col("formatted"))
    learned = F.concat_ws("", F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))))
    everything = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return format_trees(nodes).withColumns({"turns": turns, "learned": learned}).select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(everything, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
