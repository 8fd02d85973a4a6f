"""Merkle manifest of a dataset: one root that vouches for every record, and a proof for each.

Records are leaves. Within its tree (say, a language) every ``fanout``
neighbouring nodes hash into one parent until one node remains, the subroot; the
subroots hash into the root in the same way. A record's proof lists its siblings
on the way up, so that a copy of the record can be checked against the root alone.

Leaves are cut into aligned blocks that hash their own lower levels. Above the
blocks the trees grow by a butterfly exchange: in every round, groups of
``fanout`` blocks swap the digests of the nodes they stand for, and each block
hashes the common parent for itself. After the last round every block knows the
root and the siblings along its way, and nothing has to travel back down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import durable

#: Nodes that hash into one parent.
FANOUT = 8

#: Levels that a block hashes by itself; it holds ``FANOUT ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 3

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits

_STEPS = "array<struct<place:int,siblings:array<string>>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _step(nodes: Column, run: Column, place: Column, fanout: int) -> Column:
    """The siblings of a node: the others of its run of ``fanout`` nodes, beside its place there."""
    before = F.slice(nodes, run * fanout + 1, place)
    after = F.slice(nodes, run * fanout + place + 2, F.lit(fanout - 1) - place)
    return F.struct(place.cast("int").alias("place"), F.concat(before, after).alias("siblings"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with its proof; it equals the manifest's root only for the true leaf."""

    def parent(node: Column, step: Column) -> Column:
        before = F.array_join(F.slice(step.siblings, F.lit(1), step.place), "")
        after = F.array_join(F.slice(step.siblings, step.place + 1, F.greatest(F.size(step.siblings), F.lit(1))), "")
        return F.sha2(F.concat(before, node, after), 256)

    return F.aggregate(proof, leaf, parent)


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof, left to right and from leaf to root."""
    return F.flatten(F.transform(proof, lambda step: step.siblings))


def _div(a: Column, b: int) -> Column:
    return F.floor(a / b).cast("int")


def _blocks(rows: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(tree, block, leaves, size, blocks): the sorted leaves of every tree in aligned blocks.

    Positions come from a range-partitioned sort and one count for each
    partition and tree, so a tree with most of the rows spreads over all tasks.
    """
    numbered = durable(rows.orderBy("tree", "order", "leaf").withColumn("at", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("part", F.shiftright("at", _LOCAL_BITS))
    runs = numbered.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    width = fanout**levels
    placed = numbered.join(shifts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("leaves"),
        F.first("size").alias("size"),
        F.ceil(F.first("size") / width).alias("blocks"),
    )


def _swap(nodes: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: blocks that stand for neighbouring nodes swap digests and hash the parent.

    A node stands on ``span`` blocks, and blocks at the same place below
    neighbouring nodes form a group. A tree's last node may have fewer blocks;
    these then serve several groups. Trees with one node left stay as they are.
    """
    node = F.floor(F.col("block") / span)
    width = F.least(F.lit(span), F.col("blocks") - node * span)
    lane = F.col("block") % span
    lanes = F.when(node % fanout == 0, F.array(lane)).otherwise(F.sequence(lane, F.lit(span - 1), width))
    dealt = nodes.select("*", node.alias("node"), lane.alias("own"), F.explode(lanes).alias("lane"))
    guest = F.col("lane") != F.col("own")  # brings its digest only
    peer = F.struct("node", "digest", F.when(~guest, F.col("block")).alias("block"), F.when(~guest, F.col("proof")).alias("proof"))
    groups = dealt.groupBy("tree", "blocks", F.floor(F.col("node") / fanout).alias("parent"), "lane").agg(
        F.sort_array(F.collect_list(peer)).alias("peers")
    )
    digests = F.transform("peers", lambda p: p.digest)
    several = F.col("blocks") > span

    def risen(p: Column) -> Column:
        step = _step(F.col("digests"), F.lit(0), p.node % fanout, fanout)
        proof = F.when(several, F.concat(p.proof, F.array(step))).otherwise(p.proof)
        return F.struct(p.block.alias("block"), proof.alias("proof"))

    hashed = groups.withColumn("digests", digests).select(
        "tree", "blocks", F.when(several, _joined(F.col("digests"))).otherwise(F.get("digests", F.lit(0))).alias("digest"),
        F.explode(F.transform(F.filter("peers", lambda p: p.block.isNotNull()), risen)).alias("risen"),
    )
    return hashed.select("tree", "blocks", "digest", "risen.block", "risen.proof")


def _grown(rows: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Blocks with their lower levels, and per block the tree's top digest with the proof from block to top."""
    blocks = _blocks(rows, fanout, levels).withColumn("level0", F.transform("leaves", lambda x: x.leaf))
    for level in range(levels):
        below = F.col(f"level{level}")
        runs = F.sequence(F.lit(0), _div(F.size(below) - 1, fanout))
        parents = F.transform(runs, lambda run: _joined(F.slice(below, run * fanout + 1, F.lit(fanout))))
        more = F.col("size") > fanout**level  # else the tree has one node left
        blocks = blocks.withColumn(f"level{level + 1}", F.when(more, parents).otherwise(below))
    blocks = durable(blocks)
    digest = F.get(F.col(f"level{levels}"), F.lit(0)).alias("digest")
    tops = blocks.select("tree", "blocks", digest, "block", F.array().cast(_STEPS).alias("proof"))
    span, most = 1, blocks.agg(F.max("blocks")).first()[0] or 0
    while span < most:
        tops, span = _swap(tops, span, fanout), span * fanout
    return blocks, tops


def _leaves(blocks: DataFrame, tops: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(row, digest, proof, tree columns of ``tops``) for every leaf."""
    joined = blocks.drop("blocks").join(tops.drop("blocks"), ["tree", "block"])
    leaves = joined.select("*", F.posexplode("leaves").alias("at", "entry"))
    steps = []
    for level in range(levels):
        node = _div(F.col("at"), fanout**level)
        step = _step(F.col(f"level{level}"), _div(node, fanout), node % fanout, fanout)
        steps.append(F.when(F.col("size") > fanout**level, step))
    lower = F.filter(F.array(*steps), lambda step: step.isNotNull())
    return leaves.withColumn("proof", F.concat(lower, "proof"))


def manifest(
    records: DataFrame, tree: str, order: str, leaf: str, fanout: int = FANOUT, levels: int = BLOCK_LEVELS
) -> DataFrame:
    """(row, subroot, root, proof) for every record; ``row`` is a struct of all its columns.

    ``leaf`` names the column with the record's digest (see ``record_digest``),
    ``tree`` the column whose values have trees of their own, and ``order`` the
    column that sorts a tree. ``proof`` has one entry per level from the leaf to
    the root: the node's place in its run and its siblings there. Give only the
    columns that are needed beside a proof; texts would travel along.

    Null trees and orders are values that sort first. Records that tie sort by
    their digest, so repeated rows change nothing. An empty table gives no rows.
    """
    rows = records.select(
        F.struct(F.col(tree).alias("name")).alias("tree"),
        F.struct(F.col(order).alias("value")).alias("order"),
        F.col(leaf).alias("leaf"),
        F.struct("*").alias("row"),
    )
    blocks, tops = _grown(rows, fanout, levels)
    tops = durable(tops)
    subroots = tops.filter("block = 0").select(
        F.struct(F.lit(0).alias("name")).alias("tree"), F.col("tree").alias("order"), F.col("digest").alias("leaf"),
        F.col("tree").alias("row"),
    )
    upper = _leaves(*_grown(subroots, fanout, levels), fanout, levels)
    upper = upper.select(F.col("entry.row").alias("tree"), F.col("digest").alias("root"), F.col("proof").alias("last"))
    whole = tops.join(upper, "tree").withColumn("proof", F.concat("proof", "last")).drop("last")
    return _leaves(blocks, whole, fanout, levels).select(
        F.col("entry.row").alias("row"), F.col("digest").alias("subroot"), "root", "proof"
    )
