"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.session import ensure_checkpoint_dir


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    linked = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node that is not itself the smallest.

    ``edges`` has two columns of comparable node ids; direction, repeats and
    self-links do not matter.  No edges give no rows.  Nodes are grouped by
    minimum and join only, so a hub with any number of links fits; each step is
    checkpointed.  The steps end when they no longer change the links, which
    then all lead to the smallest node of a component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.toDF("a", "b").where("a <> b")
    before = None
    while True:
        links = small_star(large_star(links)).checkpoint()
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if not state[0] or state == before:
            return links.toDF("node", "component")
        before = state
