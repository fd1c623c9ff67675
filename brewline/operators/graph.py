"""Connected components of large link tables.

Links are rewired in two alternating steps until nothing changes. First every
node hands its larger neighbours over to the smallest node it knows, then it
joins its smaller neighbours to that node. Distances to the smallest node of a
component shrink quickly, so long chains settle in few rounds. Each step is a
partially aggregated group-by and a join, which adaptive execution splits if
one node has very many links. Lineage is cut every round with a reliable
checkpoint, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.session import ensure_checkpoint_dir


def _hand_over(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _join_up(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``a`` is the larger end."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", "low")).distinct()


def components_of_links(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that occurs in ``links``.

    ``component`` is the smallest node reachable. A link of a node with itself
    makes it a component of its own; links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    stars, before = links.where("a <> b"), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        stars = _join_up(_hand_over(stars)).checkpoint()
    return nodes.join(stars, nodes["node"] == stars["a"], "left").select(
        "node", F.coalesce("b", "node").alias("component"))


def connected_components(links: DataFrame, item: str, attribute: str) -> DataFrame:
    """(item, component) of items that are linked through shared attributes.

    ``component`` is the smallest item id of the item's component. Only items
    with a non-null attribute in ``links`` are returned.
    """
    links = links.select(item, attribute).where(
        F.col(item).isNotNull() & F.col(attribute).isNotNull()).distinct()
    first = links.groupBy(attribute).agg(F.min(item).alias("_first"))
    return components_of_links(links.join(first, attribute), item, "_first").withColumnRenamed("node", item)
