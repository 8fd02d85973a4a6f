"""Manifest proofs against plain trees, on small made-up records."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm.merkle_manifest import folded, manifest, record_digest, siblings


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes, fanout):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + fanout])) for i in range(0, len(out[-1]), fanout)])
    return out


def others(tree, at, fanout):
    found = []
    for level in tree[:-1]:
        start = at // fanout * fanout
        found += level[start:at] + level[at + 1 : start + fanout]
        at //= fanout
    return found


# Small blocks make many rounds of exchange; odd sizes leave incomplete groups in all of them.
@pytest.mark.parametrize("fanout, block_levels, sizes", [(2, 1, (1, 2, 3, 13, 22)), (3, 1, (50, 1, 31)), (2, 2, (37,)), (8, 3, (600, 3))])
def test_proofs_equal_plain_trees(spark, fanout, block_levels, sizes):
    rows = [(tree or None, i, sha(f"{tree}/{i}"), "x") for tree, size in enumerate(sizes) for i in range(size)]
    random.Random(3).shuffle(rows)
    records = spark.createDataFrame(rows, "tree int, proof int, leaf string, block string").repartition(5)
    found = manifest(records, "tree", "proof", "leaf", fanout, block_levels)
    got = found.select(
        "row.tree", "row.proof", "subroot", "root", siblings(F.col("proof")), folded(F.col("row.leaf"), F.col("proof"))
    ).collect()
    trees = [levels([sha(f"{tree}/{i}") for i in range(size)], fanout) for tree, size in enumerate(sizes)]
    top = levels([tree[-1][0] for tree in trees], fanout)
    root = top[-1][0]
    expected = [
        (tree or None, i, trees[tree][-1][0], root, others(trees[tree], i, fanout) + others(top, tree, fanout), root)
        for tree, size in enumerate(sizes) for i in range(size)
    ]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_a_changed_record_misses_the_root(spark):
    records = spark.range(30).select(F.lit("a").alias("tree"), "id", record_digest(F.col("id"), F.lit("text")).alias("leaf"))
    found = manifest(records, "tree", "id", "leaf", 3, 1)
    other = record_digest(F.col("row.id"), F.lit("Text"))
    assert found.filter(folded(F.col("row.leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert found.filter(folded(other, F.col("proof")) == F.col("root")).isEmpty()


def test_record_digest_tells_nulls_and_borders_apart(spark):
    rows = [(None, "ab"), ("", "ab"), ("a", "b"), ("ab", None), ("-", "ab"), ("é" * 50_000, "")]
    got = spark.createDataFrame(rows, "a string, b string").select(record_digest(F.col("a"), F.col("b"))).collect()
    plain = [sha("".join("-" if x is None else f"{len(x.encode())}:{x}" for x in row)) for row in rows]
    assert [row[0] for row in got] == plain and len(set(plain)) == len(rows)


def test_repeated_and_null_records(spark):
    rows = [(None, None, sha("a")), (None, None, sha("a")), ("t", None, sha("b")), ("t", 1, sha("c")), ("t", 1, sha("c"))]
    found = manifest(spark.createDataFrame(rows, "tree string, id int, leaf string"), "tree", "id", "leaf")
    got = found.select("row.leaf", "subroot", "root").collect()
    first, second = sha(sha("a") * 2), sha(sha("b") + sha("c") * 2)
    assert sorted(map(tuple, got)) == sorted(
        (leaf, first if tree is None else second, sha(first + second)) for tree, _, leaf in rows
    )


def test_no_records_give_no_rows(spark):
    empty = spark.createDataFrame([], "tree string, id int, leaf string")
    assert manifest(empty, "tree", "id", "leaf").isEmpty()
