"""Fixity audit of replicated WARC archives with Merkle trees.

Each record is hashed; the hashes of neighbouring records, in the order of their
offsets, are hashed into a node for a range of offsets, and ranges into larger
ranges up to a root per archive. Two replicas with equal roots are equal. Where
roots differ, only the differing branches are followed down, to the records that
are damaged, missing or extra. Ranges have fixed limits, so a missing record
changes its own branch and no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import durable

#: Bytes of an archive under one lowest node, and nodes under each higher one.
LEAF_BYTES, FANOUT = 1 << 18, 16


def _digest(replica: str) -> Column:
    """Hash over a replica's entries of a group in order; null when it has none."""
    entries = F.array_sort(F.collect_list(F.when(F.col(replica).isNotNull(), F.struct("offset", replica))))
    text = F.array_join(F.transform(entries, lambda e: F.concat_ws(":", e.offset.cast("string"), e[replica])), "\n")
    return F.when(F.size(entries) > 0, F.sha2(text, 256)).alias(replica)


def _level(nodes: DataFrame, span: int) -> DataFrame:
    """Nodes over ``span`` units of offset, from the entries below them."""
    wider = nodes.withColumn("node", F.floor(F.col("offset") / span))
    return wider.groupBy("archive", "node").agg(_digest("left"), _digest("right")).withColumnRenamed("node", "offset")


def _differs() -> Column:
    return ~F.col("left").eqNullSafe(F.col("right"))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas: (archive, offset, left, right, state).

    Each replica has a row (archive, offset, record) per record, ``record``
    being its bytes. ``left`` and ``right`` are the SHA-256 of the record in
    either replica, null where it is absent; ``state`` is ``changed``,
    ``missing_left`` or ``missing_right``. A null record counts as one without
    bytes that equals only another null. Records that repeat an offset are
    compared as a set. Rows without an offset are compared together. Equal or
    empty replicas give no rows.

    Records are read and hashed once; the hashes are kept in the session's
    checkpoint folder. A node never has more than ``FANOUT`` children above the
    lowest level, where it holds the records of ``LEAF_BYTES`` bytes.
    """
    digest = F.coalesce(F.sha2("record", 256), F.lit("null"))
    none = F.lit(None).cast("string")
    records = durable(
        left.select("archive", "offset", digest.alias("left"), none.alias("right"))
        .unionByName(right.select("archive", "offset", none.alias("left"), digest.alias("right")))
    )
    top = records.agg(F.max("offset")).first()[0] or 0
    levels = [durable(_level(records, LEAF_BYTES))]
    reach = LEAF_BYTES
    while reach <= top:
        levels.append(_level(levels[-1], FANOUT))
        reach *= FANOUT
    suspect = levels.pop().filter(_differs()).select("archive", "offset")
    while levels:
        suspect = _below(levels.pop(), suspect, FANOUT).filter(_differs()).select("archive", "offset")
    damaged = _below(records, suspect, LEAF_BYTES)
    found = damaged.groupBy("archive", "offset").agg(_set("left"), _set("right")).filter(_differs())
    state = F.when(F.col("left").isNull(), "missing_left").when(F.col("right").isNull(), "missing_right")
    return found.withColumn("state", state.otherwise("changed"))


def _set(replica: str) -> Column:
    """The one hash of a replica at an offset, or several joined."""
    hashes = F.array_sort(F.collect_set(replica))
    return F.when(F.size(hashes) > 0, F.array_join(hashes, " ")).alias(replica)


def _below(entries: DataFrame, nodes: DataFrame, span: int) -> DataFrame:
    """Entries under the given nodes."""
    e, n = entries.alias("e"), nodes.alias("n")
    under = F.floor(F.col("e.offset") / span).eqNullSafe(F.col("n.offset"))
    return e.join(n, F.col("e.archive").eqNullSafe(F.col("n.archive")) & under, "left_semi")
