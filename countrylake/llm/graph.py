"""Connected components of a link table, by repeated contraction of every node into its smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countrylake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) of long ids to one row (node, component) per linked node; component is its smallest reachable id.

    Neighbours are ranked by a reversible hash of their ids, so even a path in the order of its ids shrinks by a share
    in each step and the number of steps grows with the logarithm of its length. Minima combine before the shuffle and
    joins read materialised tables, which lets Spark split a hub's partition. Null ends and self-links are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    edges = links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = (
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("least"))
            .select("node", F.least("node", "least").alias("parent"))
            .checkpoint()
        )
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component"))
        else:
            moved = parents.select(F.col("node").alias("component"), "parent")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            )
        labels = labels.checkpoint()
        ends = edges.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a").join(
            parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b"
        )
        edges = (
            ends.where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct()
            .checkpoint()
        )
        if edges.isEmpty():
            break
    named = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("node", F.xxhash64("id"))
    named = named.join(labels, "node").select("id", "component").checkpoint()
    least = named.groupBy("component").agg(F.min("id").alias("least")).checkpoint()
    return named.join(least, "component").select(F.col("id").alias("node"), F.col("least").alias("component"))
