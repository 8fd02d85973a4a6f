"""Near-duplicate documents by SimHash, found through segment bit counts.

A 64-bit fingerprint is cut into 2-bit segments and mapped to the number of set
bits in each. One differing bit changes one count by one, so the Manhattan
distance of two count vectors never exceeds the number of differing bits: it is
a lower bound that a grid can search. Of the two halves of a vector, at least
one is within half the allowed distance. Each half therefore enters the grid at
its own cell and at every cell one step away; two halves at distance two or
less always meet in a cell. Pairs that meet are compared bit by bit.

Two fingerprints can meet in several cells; one of these is theirs, so that a
pair comes up once.

Large groups of near copies would still give the square of their size in links.
Fingerprints from busy cells are therefore first put into clusters: each enters
a table under itself and every value one bit away, and those that meet there
need only one link to the smallest. The grid then looks for links between
different clusters. In the busiest cells even comparing all pairs is too much;
their fingerprints meet under all values up to half the allowed bits away
instead, which finds every link by itself.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.fingerprints import fingerprint_column
from tarmac.llm.graph import components
from tarmac.session import durable

#: Largest bit distance that the grid covers: two steps in the nearer half.
MAX_BITS = 4

_LOW_BITS = 0x5555555555555555

#: Times the average of random fingerprints that a cell may hold without counting as busy.
CHANCE = 3

#: Changes of a packed count vector that alter no count, or one count by one.
_STEPS = [0, *(sign << (2 * segment) for segment in range(16) for sign in (1, -1))]


def _grid(prints: DataFrame) -> DataFrame:
    """Rows (cell, ..., step): every row of ``prints`` at its fingerprint's cell and the cells one step away, in both halves.

    A cell is a vector of sixteen counts from 0 to 2, packed two bits each, and
    the half's number in the lowest bit. A step out of range leaves a 3.
    ``step`` is the place in ``_STEPS``: 0 for the own cell, then two for each segment.
    """
    low, columns = F.lit(_LOW_BITS), prints.columns
    bits = F.array(F.col("print").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned("print", 32))
    halves = prints.select("*", F.posexplode(bits).alias("half", "bits"))
    counts = F.col("bits").bitwiseAND(low) + F.shiftrightunsigned("bits", 1).bitwiseAND(low)
    steps = F.posexplode(F.array(*map(F.lit, _STEPS))).alias("step", "change")
    moved = halves.select(*columns, "half", counts.alias("counts")).select("*", steps)
    moved = moved.select(*columns, "half", "step", (F.col("counts") + F.col("change")).alias("at"))
    valid = F.col("at").bitwiseAND(F.shiftrightunsigned("at", 1)).bitwiseAND(low) == 0
    return moved.filter(valid).select((F.col("at") * 2 + F.col("half")).alias("cell"), *columns, "step")


def _lower_distance(a: Column, b: Column) -> Column:
    """Manhattan distance of the counts in the lower halves of two fingerprints.

    Counts 0, 1 and 2 become the bits 00, 01 and 11, which differ in as many places as the counts do.
    """

    def unary(print_: Column) -> Column:
        one = print_.bitwiseAND(F.lit(_LOW_BITS & ((1 << 32) - 1)))
        other = F.shiftrightunsigned(print_, 1).bitwiseAND(F.lit(_LOW_BITS & ((1 << 32) - 1)))
        return one.bitwiseOR(other).bitwiseOR(F.shiftleft(one.bitwiseAND(other), 1))

    return F.bit_count(unary(a).bitwiseXOR(unary(b)))


def _meet_here(a: str, b: str) -> Column:
    """True in one of the cells where rows ``a`` and ``b`` of the grid meet.

    Within a half that is the cell of ``a`` if ``b`` is at most one step away, else
    the one where ``a`` has moved in the earlier segment. The upper half counts
    only for pairs that do not meet in the lower one.
    """
    step_a, step_b = F.col(f"{a}.step"), F.col(f"{b}.step")
    segment = lambda step: F.floor((step + 1) / 2)
    halfway = (step_b != 0) & (step_a != step_b) & (segment(step_a) <= segment(step_b))
    lower = F.col(f"{a}.cell") % 2 == 0
    return ((step_a == 0) | halfway) & (lower | (_lower_distance(F.col(f"{a}.print"), F.col(f"{b}.print")) > 2))


def _flips(bits: int) -> list[int]:
    """Signed 64-bit masks with at most ``bits`` set bits."""
    masks = [sum(1 << bit for bit in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _stars(prints: DataFrame, bits: int) -> DataFrame:
    """Links (u, v) from each fingerprint to the smallest of those it meets when both change at most ``bits`` bits."""
    around = prints.select("print", F.explode(F.array(*map(F.lit, _flips(bits)))).alias("flip"))
    around = around.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("near"))
    first = around.groupBy("near").agg(F.min("print").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = around.join(first, "near").filter("print <> first")
    return met.select(F.col("first").alias("u"), F.col("print").alias("v")).distinct()


def _by_chance(cell: Column, prints: int) -> Column:
    """How many of ``prints`` random fingerprints a cell holds on average.

    Two random bits add up to 1 half of the time, and to 0 or 2 a quarter each. The
    cells one step away send their fingerprints too.
    """
    other = 16 - F.bit_count(F.shiftright(cell, 1).bitwiseAND(F.lit(_LOW_BITS)))  # segments whose count is not 1
    return prints * F.pow(F.lit(2.0), -16 - other) * (17 + other)


def link_prints(prints: DataFrame, max_bits: int, busy: int = 32, cell_limit: int = 500) -> DataFrame:
    """Links (u, v) that connect all fingerprints within ``max_bits`` differing bits.

    ``prints`` has one column ``print`` of distinct values. Every close pair is
    linked directly, or over other links that are just as close. Cells with ``busy``
    fingerprints more than chance gives have these clustered first, and those with
    ``cell_limit`` more are searched by changed bits instead of pair by pair; the
    components are the same whatever the limits.
    """
    if max_bits % 2 or not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be even and at most {MAX_BITS}")
    surplus = F.col("count") - CHANCE * _by_chance(F.col("cell"), prints.count())
    cells = _grid(prints).groupBy("cell").count().select("cell", surplus.alias("surplus"))
    crowds = durable(cells.filter(F.col("surplus") > min(busy, cell_limit)))
    members, known = _grid(prints.withColumn("cluster", F.col("print"))), None
    if not crowds.isEmpty():
        found = _grid(prints).join(crowds.hint("shuffle_hash"), "cell")
        near = durable(found.groupBy("print").agg(F.max("surplus").alias("surplus")))
        far = near.filter(F.col("surplus") > cell_limit)
        known = durable(
            _stars(near.select("print"), min(1, max_bits // 2)).unionByName(_stars(far.select("print"), max_bits // 2))
        )
        clusters = components(known).select(F.col("node").alias("print"), F.col("root").alias("cluster"))
        # before the grid, where a fingerprint is one row and not fifty
        clustered = prints.join(clusters, "print", "left").select("print", F.coalesce("cluster", "print").alias("cluster"))
        crowded = crowds.filter(F.col("surplus") > cell_limit).select("cell")
        members = _grid(durable(clustered)).join(crowded, "cell", "left_anti")
    a, b = members.alias("a"), members.alias("b")
    close = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_bits
    wanted = (F.col("a.cluster") != F.col("b.cluster")) & close & _meet_here("a", "b")
    # the grid is far larger than Spark expects, so the hint keeps it from being broadcast
    pairs = a.join(b.hint("merge"), (F.col("a.cell") == F.col("b.cell")) & (F.col("a.print") < F.col("b.print")) & wanted)
    links = pairs.select(F.col("a.print").alias("u"), F.col("b.print").alias("v"))
    return links if known is None else links.unionByName(known)


def _classes(docs: DataFrame, id_col: str, text_col: str, words: int, max_bits: int) -> DataFrame:
    """(id, key, print, root, component) for every row; ``key`` is a hash of its text, ``root`` a fingerprint.

    Fingerprints are computed once and kept in the session's checkpoint folder.
    """
    text = F.col(text_col)
    marked = durable(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), fingerprint_column(text, words).alias("print"))
    )
    prints = marked.groupBy("print").agg(F.min("id").alias("first"))
    found = durable(components(link_prints(prints.select("print"), max_bits)))
    named = found.join(prints, found.node == prints.print).groupBy("root").agg(F.min("first").alias("component"))
    linked = found.join(named, "root").select(F.col("node").alias("print"), "root", "component")
    component = F.coalesce("component", "first").alias("component")
    classes = prints.join(linked, "print", "left").select("print", F.coalesce("root", "print").alias("root"), component)
    return marked.join(classes, "print")


def near_copies(docs: DataFrame, id_col: str, text_col: str, words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, print, component) for every row: components of texts with close fingerprints.

    ``component`` is the smallest id reachable over fingerprints that differ in
    at most ``max_bits`` bits (an even number). Rows that repeat stay rows. Null, empty
    and blank texts have fingerprint zero and link like any other. Rows with a
    null id take part; a component of such rows alone has a null name. An
    empty table gives no rows.

    Equal fingerprints collapse before the search, so exact copies cost
    nothing there.
    """
    return _classes(docs, id_col, text_col, words, max_bits).select("id", "print", "component")


def one_of_each(docs: DataFrame, id_col: str, text_col: str, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near copies: of each component, the document with the smallest id stays.

    A document without an id stays only when no other member of its component
    has one. Of members with equal ids, one stays; of rows that repeat, too.
    """
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    kept = _classes(docs, id_col, text_col, words, max_bits).groupBy("root").agg(F.min(order).alias("kept"))
    kept = kept.select(F.col("kept.id").alias("kept_id"), F.col("kept.key").alias("kept_key"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")
