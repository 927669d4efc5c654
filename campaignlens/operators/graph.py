"""Connected groups of identities: tracker ids linked to the chat and member
ids they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import ID_MEMBER, ID_UNION
from campaignlens.functions.columns import member_id
from campaignlens.sources.workspace import Scratch


def identity_edges(identities: DataFrame) -> DataFrame:
    """(gio_id, node_type, node_value) links, repeated as the identity rows
    are; member ids are read as integers and written without leading zeros."""
    member = F.col("prop_key") == ID_MEMBER
    return identities.where(F.col("prop_key").isin(ID_MEMBER, ID_UNION)).select(
        "gio_id",
        F.when(member, "member").otherwise("union").alias("node_type"),
        F.when(member, member_id("prop_value").cast("string")).otherwise(F.col("prop_value")).alias("node_value"),
    ).where("gio_id is not null and node_value is not null")


def _linked(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link the ``other`` end of every (node, other) row in ``links``, and the
    node itself, to the node's ``root`` in ``smallest``. That is a written
    table: with a shuffle on both sides of the join, a node with very many
    links is split over tasks."""
    moved = links.join(smallest, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    return moved.unionByName(smallest.select("node", F.col("root").alias("other"))).where("node <> other")


def _named(scratch: Scratch, hung: list[DataFrame]) -> DataFrame:
    """(node, component) for nodes that were taken off hanging on ``other``:
    the last ones hang on the smallest node of their component, earlier ones
    there or on a node taken off later."""
    named = hung[-1].withColumnRenamed("other", "component")
    for earlier in reversed(hung[:-1]):
        named = scratch.write(named)
        later = named.select(F.col("node").alias("other"), "component")
        moved = earlier.join(later, "other", "left").select("node", F.coalesce("component", "other").alias("component"))
        named = moved.unionByName(named)
    return named


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an undirected edge list; the
    component is the smallest node it holds.

    Every round first takes off the nodes whose only neighbour is smaller:
    they belong wherever that neighbour does. Among the rest, every node links
    its larger neighbours to the smallest node it knows, then its smaller
    ones, which turns more of them into such nodes. Finished components thus
    leave at once, and later rounds move only what is still open. Each round
    about halves the length of chains, so the rounds grow with the logarithm
    of the longest one; nothing limits them. Edges with a NULL end are
    ignored; a node linked only to itself is its own component.
    """
    scratch = Scratch(edges.sparkSession, "components")
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    ends = scratch.write(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    links, hung = ends.where("node <> other"), []
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        near = scratch.write(both.groupBy("node").agg(F.min("other").alias("low"), F.max("other").alias("high")))
        hangs = (F.col("low") == F.col("high")) & (F.col("low") < F.col("node"))
        hung.append(near.where(hangs).select("node", F.col("low").alias("other")))
        links = scratch.write(links.join(near.where(~hangs), "node", "left_semi"))
        if links.isEmpty():
            break
        # larger neighbours, and the node itself, move to the smallest node of the closed neighbourhood
        smallest = near.where(~hangs).select("node", F.least("low", "node").alias("root"))
        upward = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
        spread = scratch.write(_linked(upward, smallest).distinct())
        # smaller neighbours, and the node itself, move to the smallest of them
        smallest = scratch.write(spread.groupBy("node").agg(F.min("other").alias("root")))
        links = scratch.write(_linked(spread, smallest).distinct())
    nodes = _named(scratch, hung)
    seen = ends.select("node").unionByName(ends.select(F.col("other").alias("node")))
    roots = seen.distinct().join(nodes, "node", "left_anti").select("node", F.col("node").alias("component"))
    return nodes.unionByName(roots)


def connected_groups(identities: DataFrame) -> DataFrame:
    """Every tracker, member and chat id with its person: the smallest tracker
    id of its connected group, and the number of ids in the group.

    Only trackers are linked with each other, through the ids that several of
    them carry; every other id follows its smallest tracker.
    """
    scratch = Scratch(identities.sparkSession, "people")
    edges = identity_edges(identities)
    carried = scratch.write(edges.groupBy("node_type", "node_value").agg(F.min("gio_id").alias("tracker"), F.max("gio_id").alias("last")))
    shared = carried.where("tracker < last").drop("last")
    links = edges.join(shared, ["node_type", "node_value"]).where("gio_id <> tracker")
    people = scratch.write(connected_components(links, "gio_id", "tracker").select(F.col("node").alias("tracker"), "component"))
    trackers = identities.where(F.col("gio_id").isNotNull()).select(F.col("gio_id").alias("node_value")).distinct()
    ids = trackers.select(F.lit("gio").alias("node_type"), "node_value", F.col("node_value").alias("tracker")).unionByName(carried.drop("last"))
    nodes = scratch.write(ids.join(people, "tracker", "left").select("node_type", "node_value", F.coalesce("component", "tracker").alias("person")))
    # written first, so that the ids of a very large group are split over tasks
    sizes = scratch.write(nodes.groupBy("person").agg(F.count(F.lit(1)).alias("group_size")))
    return nodes.join(sizes, "person").select("node_type", "node_value", "person", "group_size")
