"""Groups of near copies from buckets of candidates.

A bucket holds items that may be alike. In a group of near copies most items are
linked by comparing each with a neighbour in its buckets, which costs little
however large the group is. What is still apart in a bucket after that is
compared all with all, in blocks. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.texts import stored

#: Items of a bucket that meet as many others at a time when all are compared with all.
BLOCK = 64


def connected_groups(edges: DataFrame) -> DataFrame:
    """(``node``, ``group``) for every node of ``edges`` (``a``, ``b``); the group is its smallest node.

    Alternates between hanging each node's larger neighbours and its smaller
    neighbours on the smallest node next to it, until nothing changes; the
    number of steps grows with the logarithm of the longest chain.
    """
    tree = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    last = None
    while True:
        tree = stored(tree, "links")
        state = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("group")).union(
                tree.select("v", "v").distinct()
            )
        last = state
        both = tree.union(tree.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        tree = larger.join(least, "u").select("v", "m").union(least).toDF("u", "v").where("u != v").distinct()


def neighbour_pairs(members: DataFrame, *order: str) -> DataFrame:
    """Pairs (``a``, ``b``) of ``members`` (``bucket``, ``node``, ``group``) that follow each other in a bucket by the hash of ``order`` and are in different groups."""
    placed = Window.partitionBy("bucket").orderBy(F.xxhash64(*order))
    near = members.select("node", "group", F.lag(F.struct("node", "group")).over(placed).alias("x"))
    near = near.where("x IS NOT NULL AND x.group != group")
    return near.select(F.least("node", "x.node").alias("a"), F.greatest("node", "x.node").alias("b")).distinct()


def facing_blocks(rows: DataFrame, key: str, held: list[str], size: int) -> DataFrame:
    """(``same``, ``one``, ``two``): every two blocks of rows with an equal ``key``, and each block with itself (``same``).

    A block is a list of some ``size`` structs of the columns ``held``, the first of which deals the rows out.
    """
    blocks = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    dealt = rows.join(blocks, key).withColumn("block", F.pmod(F.xxhash64(held[0]), F.col("blocks")))
    dealt = stored(dealt.groupBy(key, "block", "blocks").agg(F.collect_list(F.struct(*held)).alias("held")), "blocks")
    # A key with a single block needs no partner.
    alone = dealt.where("blocks = 1").select(F.lit(True).alias("same"), F.col("held").alias("one"), F.col("held").alias("two"))
    dealt = dealt.where("blocks > 1")
    later = F.explode(F.expr("sequence(block, blocks - 1)")).alias("block")
    one = dealt.select(key, F.col("block").alias("first"), F.col("held").alias("one"), later)
    both = one.join(dealt.select(key, "block", F.col("held").alias("two")), [key, "block"])
    return alone.union(both.select((F.col("first") == F.col("block")).alias("same"), "one", "two"))


def link_buckets(
    members: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    similar: Callable[[DataFrame], DataFrame],
    join_blocks: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Groups, as in :func:`connected_groups`, of alike ``members`` (``bucket``, ``node``, no row twice).

    ``fetch`` is called once, with all nodes that share a bucket with another one,
    and returns each with its ``content``; that is read several times, so it should
    be stored. ``similar`` gets pairs (``a``, ``b``) with their contents (``ca``,
    ``cb``) and returns those that are alike. Any two alike items that share a bucket end in one group.
    Neighbours are first the same in every bucket, which keeps pairs few, then
    others in each; only items that this leaves apart are compared all with all.
    ``join_blocks`` can do that for whole blocks, as :func:`facing_blocks` returns
    them with ``node``, ``group`` and ``content``: it returns pairs (``a``, ``b``)
    that connect all alike items of two blocks. Without it they are taken apart
    into pairs for ``similar``.
    """

    def alike(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        both = pairs.join(contents.toDF("a", "ca"), "a").join(contents.toDF("b", "cb"), "b")
        return stored(similar(both).select("a", "b"), "links", large=True)

    def mixed(rows: DataFrame) -> DataFrame:
        """Members of buckets that hold more than one group; the others are done with."""
        bucket = Window.partitionBy("bucket")
        ends = rows.withColumns({"low": F.min("group").over(bucket), "high": F.max("group").over(bucket), "size": F.count(F.lit(1)).over(bucket)})
        return stored(ends.where("low != high").drop("low", "high"), "shared", large=True)

    def regrouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
        named = rows.drop("group", "size").join(groups, "node", "left")
        return mixed(named.select("bucket", "node", F.coalesce("group", "node").alias("group")))

    def joined(groups: DataFrame, found: DataFrame) -> DataFrame:
        # Each group found so far is one link per item from here on.
        return stored(connected_groups(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).union(found)), "groups")

    members = mixed(members.select("bucket", "node", F.col("node").alias("group")))
    # Contents are large, so they are looked up among all others only here.
    contents = fetch(members.select("node").distinct())
    groups = stored(connected_groups(alike(neighbour_pairs(members, "node"))), "groups")
    # Two items alone in a bucket have met by now.
    members = regrouped(members, groups).where("size > 2")
    groups = joined(groups, alike(neighbour_pairs(members, "node", "bucket")))
    members = regrouped(members, groups)
    blocks = facing_blocks(members.join(contents, "node"), "bucket", ["node", "group", "content"], BLOCK)
    if join_blocks:
        return joined(groups, stored(join_blocks(blocks), "links", large=True))
    # Only items that face another group are taken out of the blocks, so a large group costs no pairs of its own.
    facing = F.expr("filter(one, x -> exists(two, y -> y.group != x.group))")
    pairs = blocks.select("same", "two", F.explode(facing).alias("x"))
    pairs = pairs.select("x", F.explode(F.expr("filter(two, y -> y.group != x.group AND (NOT same OR x.node < y.node))")).alias("y"))
    pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.content").alias("ca"), F.col("y.content").alias("cb"))
    return joined(groups, stored(similar(pairs).select("a", "b"), "links", large=True))
