"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.llm.common import saved


def _ranked(node: Column, turn: int) -> Column:
    """``node`` behind a hash that puts all nodes into another order in every ``turn``."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns a and b).

    In each round every node points to the first of its neighbours, in an order
    drawn anew, and moves to the first of that one and the one that it points
    to in turn. The links are redrawn between the nodes moved to. Rounds end
    when no link is left. A star takes one round; as the order is random, a long chain
    loses about half of its nodes in each. The moves are then followed from the
    last round to the first. All nodes of a component get the same ``root``, one of them.
    """
    rounds = []
    links = saved(links.filter("a <> b").select("a", "b"), "links")
    while not rounds or not links.isEmpty():
        turn = len(rounds)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(_ranked(F.col("b"), turn)).alias("to"))
        first = saved(first, "pointers")
        then = first.select(F.col("node").alias("next"), F.col("to").alias("then"))
        pointers = saved(
            first.join(then, F.col("to.node") == F.col("next")).select("node", F.least("to", "then")["node"].alias("root")), "moves"
        )
        rounds.append(pointers)
        a, b = (pointers.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b"))
        links = saved(
            links.join(a, "a").join(b, "b").filter("a_root <> b_root")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
            .distinct(),
            "links",
        )
    result = rounds.pop()
    while rounds:
        after = result.select(F.col("node").alias("root"), F.col("root").alias("last"))
        result = saved(rounds.pop().join(after, "root", "left").select("node", F.coalesce("last", "root").alias("root")), "roots")
    return result
