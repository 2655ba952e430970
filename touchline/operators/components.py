"""Connected components of an edge list, by contracting the graph until no edge is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import Materialized

#: The nodes left fall by a constant factor each round, so this is beyond any graph that can be stored.
MAX_ROUNDS = 100


def _ranked(node: str) -> Column:
    """A node behind its hash: an order in which chains of ever smaller neighbours are short."""
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def component_labels(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The smallest node reachable from each node that has an edge: ``(node, component)``.

    ``edges`` holds pairs ``(src, dst)`` in any direction; loops and missing ends are left out.
    Each round hooks every node to its first neighbour in hash order, follows two hops of
    these links, and keeps the edges between different results, so rounds grow with the
    logarithm of the nodes. Edges are only grouped by partial aggregates and joined on plain keys, where adaptive execution
    splits a node with very many neighbours. Raises ``RuntimeError`` rather than return
    unfinished components.
    """
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    stored = Materialized(known.select(low.alias("src"), high.alias("dst")).distinct(), "component-edges")
    labels: Materialized | None = None
    for _ in range(max_rounds):
        if stored.df.isEmpty():
            stored.discard()
            if labels is None:
                return edges.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0)
            return _smallest(labels.df)
        both = stored.df.unionByName(stored.df.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hooks = Materialized(
            both.groupBy(F.col("src").alias("node")).agg(F.min(_ranked("dst")).alias("_near")).select(
                "node", F.least(_ranked("node"), "_near")["node"].alias("parent")
            ),
            "component-hooks",
        )
        above = hooks.df.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        links = hooks.df.join(above, "parent").select("node", F.col("_above").alias("parent"))
        contracted = stored.df
        for end in ("src", "dst"):
            moved = links.select(F.col("node").alias(end), F.col("parent").alias("_to"))
            contracted = contracted.join(moved, end).drop(end).withColumnRenamed("_to", end)
        next_edges = Materialized(
            contracted.where(F.col("src") != F.col("dst")).select(low.alias("src"), high.alias("dst")).distinct(),
            "component-edges",
        )
        if labels is None:
            next_labels = Materialized(links.withColumnRenamed("parent", "component"), "component-labels")
        else:
            moved = links.select(F.col("node").alias("component"), F.col("parent").alias("_to"))
            next_labels = Materialized(
                labels.df.join(moved, "component", "left").select("node", F.coalesce("_to", "component").alias("component")),
                "component-labels",
            )
            labels.discard()
        stored.discard()
        hooks.discard()
        stored, labels = next_edges, next_labels
    raise RuntimeError(f"components are unfinished after {max_rounds} rounds")


def _smallest(labels: DataFrame) -> DataFrame:
    """Name each component after its smallest node."""
    names = labels.groupBy("component").agg(F.min("node").alias("_name"))
    return labels.join(names, "component").select("node", F.col("_name").alias("component"))
