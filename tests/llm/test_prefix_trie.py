"""Prefix tries against plain dictionaries, on small made-up conversations."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tarmac.llm.prefix_trie import Parentheses, trie_nodes

TURNS = "conv_id long, turns array<struct<role:string,text:string>>, id string, path int"


def plain_nodes(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for name, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((name, depth == len(turns)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = own + sum(saved[child] for child in children[node])
    rows = []
    for node, found in members.items():
        ends = ",".join(str(name) for name in sorted(name for name, end in found if end))
        parent = min(members[node[:-1]])[0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(found)[0], len(node), parent, len(found), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def nodes(spark, conversations, **options):
    table = spark.createDataFrame([(name, turns, "x", 1) for name, turns in conversations], TURNS)
    return sorted(map(tuple, trie_nodes(table, "conv_id", "turns", **options).collect()), key=str)


@pytest.mark.parametrize("opened", [1, 5, 33, 4000])
def test_findclose_equals_a_stack(opened):
    rng = random.Random(opened)
    opens, open_, partner = [], [], {}
    while len(partner) < opened:
        if len(partner) + len(open_) < opened and (not open_ or rng.random() < 0.55):
            open_.append(len(opens))
            opens.append(True)
        else:
            partner[open_.pop()] = len(opens)
            opens.append(False)
    at = np.array(sorted(partner))
    assert Parentheses(np.array(opens)).findclose(at).tolist() == [partner[i] for i in at]


@pytest.mark.parametrize("count, shard_turns", [(1, 5), (60, 1), (400, 20), (400, 100_000)])
def test_nodes_equal_a_plain_trie(spark, count, shard_turns):
    rng = random.Random(count + shard_turns)
    turn = lambda: (rng.choice(["user", "tool", None]), rng.choice(["", "é", "xx", None]))
    made = [(i, [turn() for _ in range(rng.choice([0, 1, 2, 3, 7]))]) for i in range(count)]
    made += [(1000 + i, made[3 % count][1]) for i in range(count)]  # half of all are copies of one conversation
    assert nodes(spark, made, shard_turns=shard_turns) == plain_nodes(made)


def test_odd_conversations(spark):
    long = [("user", "word " * 20_000)] + [("user", str(i)) for i in range(3000)]
    # a role must not run into its text, repeated ids count twice, and null turns are none
    made = [(5, [("ab", "c")]), (3, [("a", "bc")]), (3, [("a", "bc")]), (9, None), (8, []), (-1, long), (10, long[:-1])]
    assert nodes(spark, made) == plain_nodes(made)
    assert nodes(spark, made, shard_turns=1) == plain_nodes(made)


def test_no_conversations_give_no_rows(spark):
    assert nodes(spark, []) == []
