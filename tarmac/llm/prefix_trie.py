"""Prefix trie of conversations: what they share from the start, and what storing it once saves.

Conversations are sorted by the digests of their turns, so that those with a
common beginning are neighbours, and cut into shards. A shard writes its trie
as balanced parentheses in preorder: ``(`` opens a node, ``)`` closes it. The
running excess of opened nodes, with a tree of minima over its blocks, finds
where a node closes; the span between delimits its subtree. Leaves are the pairs
``()``, and their running count, like running sums of members and savings,
gives a subtree's figure by one subtraction.

Only the way to a shard's first and to its last conversation, its spines, can go
on in other shards. Spine nodes are therefore reported in parts and merged by
the digest of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import durable

#: Characters of a turn's digest in a path: 128 bits.
WIDTH = 32

#: Turns in a shard, apart from the last conversation's.
SHARD_TURNS = 1 << 18

_NODE = """id long, depth long, parent_id long, members long, children long, leaves long, saved long, ends_digest string,
    key string, parent_key string, shard string, side int, shared boolean, bytes long, ends_from long, ends binary"""

_NOTHING = hashlib.sha256().hexdigest()


class Parentheses:
    """Balanced parentheses that find the partner of an opening one.

    ``excess`` counts nodes open after each position. The range min-max tree
    keeps its minimum for every block, every two blocks and so on, so that
    blocks in which a node cannot close are skipped.
    """

    BLOCK = 32

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = 1 << max(0, -(-len(opens) // self.BLOCK) - 1).bit_length()
        self.padded = np.full(blocks * self.BLOCK, -1)
        self.padded[: len(opens)] = self.excess
        self.minima = [self.padded.reshape(blocks, self.BLOCK).min(axis=1)]
        while len(self.minima[-1]) > 1:
            self.minima.append(self.minima[-1].reshape(-1, 2).min(axis=1))

    def _scan(self, start: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """First place from ``start`` to the end of its block with at most ``goal`` open nodes, else -1."""
        found = np.full(len(start), -1)
        open_ = np.arange(len(start))
        at = start.copy()
        for _ in range(self.BLOCK):
            hit = self.padded[at] <= goal[open_]
            found[open_[hit]] = at[hit]
            at = at[~hit] + 1
            open_ = open_[~hit]
            inside = at % self.BLOCK != 0
            at, open_ = at[inside], open_[inside]
            if not len(open_):
                break
        return found

    def findclose(self, at: np.ndarray) -> np.ndarray:
        """The closing position of each opening position in ``at``."""
        goal = self.excess[at] - 1
        found = self._scan(at, goal)
        far = np.flatnonzero(found < 0)
        block, level = at[far] // self.BLOCK, np.zeros(len(far), dtype=int)
        climbing = np.arange(len(far))
        for height, low in enumerate(self.minima):  # up, until a block to the right goes low enough
            here = block[climbing]
            right = np.minimum(here + 1, len(low) - 1)
            hit = (here % 2 == 0) & (low[right] <= goal[far[climbing]])
            block[climbing[hit]], level[climbing[hit]] = right[hit], height
            climbing = climbing[~hit]
            block[climbing] //= 2
        for height in range(len(self.minima) - 1, 0, -1):  # and down again to the first such block
            down = level == height
            left = 2 * block[down]
            block[down] = left + (self.minima[height - 1][left] > goal[far[down]])
            level[down] -= 1
        found[far] = self._scan(block * self.BLOCK, goal[far])
        return found


def _shared(a: str, b: str) -> int:
    """Turns that two paths share from the start."""
    if a == b:
        return len(a) // WIDTH
    most, at = min(len(a), len(b)), 0
    while at < most and a[at : at + WIDTH] == b[at : at + WIDTH]:
        at += WIDTH
    return at // WIDTH


def _keys(path: str) -> list[str]:
    """A digest for every beginning of a path, the empty one included."""
    state, keys = hashlib.sha256(), []
    for at in range(0, len(path) + 1, WIDTH):
        keys.append(state.hexdigest())
        state.update(path[at : at + WIDTH].encode())
    return keys


def shard_nodes(ids: list[int], paths: list[str], sizes: list[np.ndarray], shard: str) -> pd.DataFrame:
    """The nodes of one shard's trie; its conversations are sorted by path and id.

    Nodes off the spines are whole. Spine nodes carry a key, and their own
    leaf, saving and place among the children of their parent are left to the
    merge, as other shards may know more of them.
    """
    opens, end_at, size, depth, first, parent = [True], [], [0], [0], [0], [-1]
    way, before = [0], ""  # numbers of the open nodes
    position_of_node = [0]
    for number, (path, lengths) in enumerate(zip(paths, sizes)):
        common, turns = _shared(before, path), len(path) // WIDTH
        opens.extend([False] * (len(way) - 1 - common))
        del way[common + 1 :]
        for turn in range(common, turns):
            parent.append(way[-1])
            way.append(len(size))
            position_of_node.append(len(opens))
            opens.append(True)
            size.append(int(lengths[turn]))
            depth.append(turn + 1)
            first.append(number)
        end_at.append(way[-1])
        before = path
    opens.extend([False] * len(way))

    opens, starts = np.array(opens), np.array(position_of_node)
    size, depth, first, parent, end_at = (np.array(x, dtype=np.int64) for x in (size, depth, first, parent, end_at))
    closes = Parentheses(opens).findclose(starts)

    def below(values: np.ndarray) -> np.ndarray:
        """Sums of a value per node over subtrees, from its running sum over all positions."""
        placed = np.zeros(len(opens) + 1, dtype=np.int64)
        placed[starts + 1] = values
        running = np.cumsum(placed)
        return running[closes + 1] - running[starts]

    ends = np.bincount(end_at, minlength=len(size))
    members = below(ends)
    spine = np.zeros(len(size), dtype=bool)
    common = _shared(paths[0], paths[-1])
    last_way = way  # still open after the last conversation
    first_way = [0]
    for node in range(1, len(paths[0]) // WIDTH + 1):  # the first conversation opens nodes 1, 2, ...
        first_way.append(node)
    spine[first_way], spine[last_way] = True, True

    leaf = ~opens[starts + 1] & ~spine
    own_saving = np.where(spine, 0, (members - 1) * size)
    children = np.bincount(parent[1:][~spine[1:]], minlength=len(size))
    names = np.append(np.array(ids, dtype=np.int64), np.iinfo(np.int64).max)
    smallest = np.minimum.reduceat(names, np.column_stack([first, first + members]).ravel())[::2]

    said = [b""] * len(size)
    for node in np.flatnonzero(ends):
        said[node] = ",".join(map(str, ids[first[node] : first[node] + ends[node]])).encode()
    digests = [_NOTHING if not s else None if on else hashlib.sha256(s).hexdigest() for s, on in zip(said, spine)]

    keys = dict(zip(first_way, _keys(paths[0]))) | dict(zip(last_way, _keys(paths[-1])))
    side = np.zeros(len(size), dtype=int)
    side[last_way[common + 1 :]] = 1
    known = (parent >= 0) & ~spine[parent]
    return pd.DataFrame(
        {
            "id": smallest, "depth": depth, "parent_id": pd.array(smallest[parent], dtype="Int64"), "members": members,
            "children": children, "leaves": below(leaf), "saved": below(own_saving), "ends_digest": digests,
            "key": [keys.get(node) for node in range(len(size))],
            "parent_key": [None if known[node] else keys.get(above) for node, above in enumerate(parent)],
            "shard": shard, "side": side, "shared": spine & (depth <= common), "bytes": size,
            "ends_from": names[first],
            "ends": [s if on and s else None for s, on in zip(said, spine)],
        }
    )


def _shards(turns: int):
    """Cuts sorted conversations (id, path, sizes) into shards of about ``turns`` turns."""

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, paths, sizes, held, number = [], [], [], 0, 0
        name = TaskContext.get().partitionId()
        for batch in batches:
            for id_, path, lengths in zip(batch["id"], batch["path"], batch["sizes"]):
                ids.append(id_)
                paths.append(path)
                sizes.append(lengths)
                held += len(lengths) + 1
                if held >= turns:
                    yield shard_nodes(ids, paths, sizes, f"{name}-{number}")
                    ids, paths, sizes, held, number = [], [], [], 0, number + 1
        if ids:
            yield shard_nodes(ids, paths, sizes, f"{name}-{number}")

    return nodes


def _digests_of_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per key over its pieces (key, ends), which arrive in order."""
    key, state = None, None
    for batch in batches:
        done = []
        for name, piece in zip(batch["key"], batch["ends"]):
            if name == key:
                state.update(b",")
            else:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = name, hashlib.sha256()
            state.update(piece)
        yield pd.DataFrame(done, columns=["key", "ends_digest"])
    if key is not None:
        yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends_digest"])


def _merged_spines(parts: DataFrame) -> DataFrame:
    """Spine nodes put together from their parts, one part for each shard that holds the node.

    Parts add up, apart from what each node brings itself: a child to its
    parent, and a leaf and a saving to all above it. That counts once, in the
    first shard that holds the node, and is summed there along the two spines.
    """
    kids = parts.select("key", "parent_key").distinct().groupBy("parent_key").agg(F.count(F.lit(1)).alias("kids"))
    whole = parts.groupBy("key").agg(
        F.min("id").alias("id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        F.sum("members").alias("members"), F.sum("children").alias("own_children"), F.min("shard").alias("home"),
        F.first("bytes").alias("bytes"),
    )
    whole = whole.join(kids.withColumnRenamed("parent_key", "key"), "key", "left")
    children = F.col("own_children") + F.coalesce("kids", F.lit(0))
    whole = durable(whole.withColumn("children", children))
    brought = whole.select(
        "key", F.col("home").alias("shard"), (F.col("children") == 0).cast("long").alias("leaf"),
        ((F.col("members") - 1) * F.col("bytes")).alias("saving"),
    )
    here = parts.select("key", "shard", "side", "depth", "shared", "leaves", "saved").join(brought, ["key", "shard"], "left")
    along = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    branch = Window.partitionBy("shard")

    def upward(column: str):
        value = F.coalesce(column, F.lit(0))
        other = F.when(F.col("shared"), F.sum(F.when(F.col("side") == 1, value).otherwise(0)).over(branch)).otherwise(0)
        return F.sum(value).over(along) + other

    sums = here.select("key", (F.col("leaves") + upward("leaf")).alias("leaves"), (F.col("saved") + upward("saving")).alias("saved"))
    sums = sums.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    pieces = parts.filter("ends is not null").select("key", "ends_from", "ends")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "ends_from", F.octet_length("ends")).select("key", "ends")
    ends = pieces.mapInPandas(_digests_of_ends, "key string, ends_digest string")
    above = whole.select(F.col("key").alias("parent_key"), F.col("id").alias("parent_id"))
    merged = whole.join(sums, "key").join(ends, "key", "left").join(above, "parent_key", "left")
    return merged.withColumn("ends_digest", F.coalesce("ends_digest", F.lit(_NOTHING)))


def trie_nodes(conversations: DataFrame, id_col: str, turns_col: str, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation.

    ``turns_col`` is an array of structs with ``role`` and ``text``, in order.
    Returns (id, depth, parent_id, members, children, leaves, saved,
    ends_digest): ``id`` is the smallest conversation that begins so, and
    ``parent_id`` that of the beginning one turn shorter; ``members`` counts
    conversations, ``children`` the ways to go on, ``leaves`` the nodes below, itself
    included, that nothing follows. ``saved`` is the text in UTF-8 bytes that the
    subtree stores once instead of for each member. ``ends_digest`` is the SHA-256 of the
    ids, ascending and joined by commas, of conversations that end here.

    Null roles and texts are empty, a null or empty array is a conversation without
    turns, which ends at the root, and repeated ids count as often as they occur.
    Rows without an id are left out. An empty table gives no rows. A task holds the digests of a
    conversation's turns, never its texts.
    """
    turns = F.coalesce(F.col(turns_col), F.array())
    role, text = (lambda t: F.coalesce(t.role, F.lit(""))), (lambda t: F.coalesce(t.text, F.lit("")))
    mark = lambda t: F.substring(F.sha2(F.concat(F.octet_length(role(t)), F.lit(":"), role(t), text(t)), 256), 1, WIDTH)
    marked = conversations.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.array_join(F.transform(turns, mark), "").alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"),
    )
    in_order = marked.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    nodes = durable(in_order.mapInPandas(_shards(shard_turns), _NODE))
    columns = ["id", "depth", "parent_id", "members", "children", "leaves", "saved", "ends_digest"]
    spines = durable(_merged_spines(nodes.filter("key is not null").drop("parent_id")))
    off = nodes.filter("key is null")
    below = off.filter("parent_key is not null").drop("parent_id").join(
        spines.select(F.col("key").alias("parent_key"), F.col("id").alias("parent_id")), "parent_key"
    )
    parts = [off.filter("parent_key is null"), below, spines]
    return parts[0].select(columns).unionByName(parts[1].select(columns)).unionByName(parts[2].select(columns))
