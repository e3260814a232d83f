"""The trie of conversation beginnings: who shares which first turns, and what that saves.

Conversations are sorted by the hashes of their turns and cut into shards. A
shard's trie is a sequence of balanced parentheses, one pair for each node: a
range-min tree over its excess finds where a subtree closes, a count of leaf pairs
gives its leaves, and cumulative arrays give its members and savings. Only the
paths to a shard's first and last conversation can go on in other shards. These
spines, two for each shard, are merged in a trie of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.plans.store import materialise

#: Characters of a turn's hash; conversations are sorted by all of them in a row.
KEY = 24
#: Turns in a shard, about; only a single longer conversation makes a larger one.
SHARD_TURNS = 500_000
#: Ids written into one row where several shards share the end of conversations.
LISTED_IDS = 50_000

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: part 0: a node. 1: a spine, its turns' hashes and values of its nodes. 2: ids of conversations that end at a node of a spine.
_PART = f"part int, {_NODE}, node binary, turns string, figures array<long>"
_FIELDS = ["part", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "node", "turns", "figures"]
_TYPES = [pa.int32(), *[pa.int64()] * 7, pa.string(), pa.binary(), pa.string(), pa.list_(pa.int64())]
_NOBODY = np.iinfo(np.int64).max


class Parentheses:
    """A balanced sequence with the least excess of each range of a binary tree."""

    def __init__(self, opening: np.ndarray):
        self.opens = np.flatnonzero(opening)
        excess = np.cumsum(np.where(opening, 1, -1))
        self.before = excess[self.opens] - 1
        self.levels = [np.append(excess, -1)]
        while len(self.levels[-1]) > 1:
            last = self.levels[-1]
            self.levels.append(np.minimum.reduceat(last, np.arange(0, len(last), 2)))
        leaf = opening[:-1] & ~opening[1:]
        self.leaf_pairs = np.concatenate(([0], np.cumsum(leaf), [0]))
        self.leaf_pairs[-1] = self.leaf_pairs[-2]

    def closes(self) -> np.ndarray:
        """Where the parenthesis that each opening one is matched by stands."""
        at, found = self.opens + 1, np.full(len(self.opens), -1)
        for level, least in enumerate(self.levels):  # up, until a range to the right holds the excess from before
            for _ in (0, 1):
                open_ = np.flatnonzero((found < 0) & (at < len(least)))
                found[open_[least[at[open_]] <= self.before[open_]]] = level
                at = np.where((found < 0) & (at % 2 == 0), at + 1, at)
            at = np.where(found < 0, (at + 1) // 2, at)
        for level in range(len(self.levels) - 2, -1, -1):  # and down to its first place
            below = found > level
            left = 2 * at[below]
            at[below] = left + (self.levels[level][left] > self.before[below])
        return at


class Trie:
    """Nodes, in preorder, of the paths given in sorted order; each path begins at a root of its own key."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.lengths = counts + 1
        starts = np.cumsum(self.lengths) - self.lengths
        path = np.zeros(int(self.lengths.sum()), dtype=f"S{KEY}")
        turns = np.ones(len(path), dtype=bool)
        turns[starts] = False
        path[turns] = keys
        shared = np.minimum(self.lengths[1:], self.lengths[:-1])
        place = np.arange(int(shared.sum())) - np.repeat(np.cumsum(shared) - shared, shared)
        same = path[place + np.repeat(starts[1:], shared)] == path[place + np.repeat(starts[:-1], shared)]
        met = np.where(same, np.repeat(shared, shared), place)
        self.common = np.concatenate(([0], np.minimum.reduceat(met, np.cumsum(shared) - shared) if len(shared) else [])).astype(np.int64)
        new = self.lengths - self.common
        self.size = int(new.sum())
        self.opener = np.repeat(np.arange(len(counts)), new)  # the first path through each node
        self.depth = np.arange(self.size) - np.repeat(np.cumsum(new) - new, new) + np.repeat(self.common, new)
        self.source = starts[self.opener] + self.depth  # place in the paths, roots included
        self.turns = turns
        runs = np.stack((np.append(0, self.lengths[:-1] - self.common[1:]), new), axis=1).ravel()
        opening = np.repeat(np.arange(len(runs) + 1) % 2 == 1, np.append(runs, self.lengths[-1]))
        self.parentheses = Parentheses(opening)
        closes = self.parentheses.closes()
        self.end = np.arange(self.size) + (closes - self.parentheses.opens + 1) // 2
        self.leaves = self.parentheses.leaf_pairs[closes] - self.parentheses.leaf_pairs[self.parentheses.opens]
        self.last = np.cumsum(new) - 1  # the node where each path ends
        by_depth = np.sort(self.depth * self.size + np.arange(self.size))
        above = by_depth[np.searchsorted(by_depth, (self.depth - 1) * self.size + np.arange(self.size)) - 1] % self.size
        self.parent = np.where(self.depth > 0, above, -1)
        self.children = np.bincount(self.parent[self.depth > 0], minlength=self.size)

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum of the nodes' values over each subtree."""
        total = np.concatenate(([0], np.cumsum(values)))
        return total[self.end] - total[:-1]

    def path_to(self, node: int) -> list[int]:
        nodes = []
        while node >= 0:
            nodes.append(node)
            node = int(self.parent[node])
        return nodes[::-1]


def _node_names(turns: bytes) -> list[bytes]:
    """A hash for each node on a path, the root first."""
    state = hashlib.md5()
    names = [state.digest()]
    for k in range(0, len(turns), KEY):
        state.update(turns[k:k + KEY])
        names.append(state.digest())
    return names


def _ends_hash(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _batch(rows: dict[str, object], count: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[f], t) if f in rows else pa.nulls(count, t) for f, t in zip(_FIELDS, _TYPES)], names=_FIELDS)


def shard_parts(ids: np.ndarray, turns: bytes, counts: np.ndarray, words: np.ndarray, listed_ids: int) -> Iterator[pa.RecordBatch]:
    """Finished nodes of a shard, and what its two spines hand on."""
    trie = Trie(np.frombuffer(turns, dtype=f"S{KEY}"), counts)
    weights = np.zeros(len(trie.turns), dtype=np.int64)
    weights[trie.turns] = words
    weights = weights[trie.source]
    members = trie.within(np.bincount(trie.last, minlength=trie.size))
    bounds = np.stack((trie.opener, trie.opener + members), axis=1).ravel()
    smallest = np.minimum.reduceat(np.append(ids, _NOBODY), bounds)[::2]
    gains = (members - 1) * weights
    saved = trie.within(gains)
    ends = np.flatnonzero(np.diff(trie.last, prepend=-1))  # first conversation that ends at a node, for each such node
    ending = dict(zip(trie.last[ends].tolist(), zip(ends.tolist(), np.append(ends[1:], len(ids)).tolist())))

    place = np.cumsum(counts) - counts
    spines, names, done = [trie.path_to(int(trie.last[0])), trie.path_to(int(trie.last[-1]))], {}, set()
    for row, spine in zip((0, -1), spines):
        path = turns[KEY * int(place[row]):KEY * int(place[row] + counts[row])]
        names.update(zip(spine, _node_names(path)))
    on_spine = np.zeros(trie.size, dtype=bool)
    on_spine[list(names)] = True
    # What hangs from a spine's node beside the spines; the rest is known once spines are merged.
    inner = np.flatnonzero(on_spine & (trie.depth > 0))
    beside = [trie.children.copy(), np.where(trie.children > 0, trie.leaves, 0), saved - gains]
    for values, own in zip(beside, (np.ones(trie.size, dtype=np.int64), trie.leaves, saved)):
        np.subtract.at(values, trie.parent[inner], own[inner])
    for row, spine in zip((0, -1), spines):
        figures = [[members[v], smallest[v], *(x[v] for x in beside), weights[v]] if v not in done else [0, _NOBODY, 0, 0, 0, weights[v]] for v in spine]
        path = turns[KEY * int(place[row]):KEY * int(place[row] + counts[row])].decode()
        yield _batch({"part": [1], "turns": [path], "figures": [[int(x) for own in figures for x in own]]}, 1)
        for node in set(spine).intersection(ending) - done:
            first, end = ending[node]
            for k in range(first, end, listed_ids):
                listed = ids[k:min(end, k + listed_ids)]
                yield _batch({"part": [2], "conv_id": listed[:1], "node": [names[node]], "ends_sha256": [",".join(map(str, listed.tolist()))]}, 1)
        done.update(spine)

    none = _ends_hash(ids[:0])
    free = np.flatnonzero(~on_spine)
    for k in range(0, len(free), 50_000):
        nodes = free[k:k + 50_000]
        parents = trie.parent[nodes]
        open_ = on_spine[parents]
        yield _batch({"part": np.zeros(len(nodes), dtype=np.int32), "conv_id": smallest[nodes], "depth": trie.depth[nodes],
                      "parent_conv_id": pa.array(smallest[parents], mask=open_), "n_convs": members[nodes], "n_children": trie.children[nodes],
                      "n_leaves": trie.leaves[nodes], "saved_tokens": saved[nodes],
                      "ends_sha256": [_ends_hash(ids[slice(*ending[v])]) if v in ending else none for v in nodes.tolist()],
                      "node": [names[p] if o else None for p, o in zip(parents.tolist(), open_.tolist())]}, len(nodes))


def _shards(shard_turns: int, listed_ids: int):
    """Cut a sorted partition into shards of about ``shard_turns``."""
    def run(batches):
        held, size = [], 0
        for batch in batches:
            step = min(1000, shard_turns)
            for k in range(0, batch.num_rows, step):
                held.append(batch.slice(k, step))
                size += len(held[-1].column("words").flatten())
                if size >= shard_turns:
                    yield from _one_shard(held, listed_ids)
                    held, size = [], 0
        if held:
            yield from _one_shard(held, listed_ids)
    return run


def _one_shard(held: list[pa.RecordBatch], listed_ids: int) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(held)
    words = rows.column("words").combine_chunks()
    counts = pc.list_value_length(words).to_numpy().astype(np.int64)
    return shard_parts(rows.column("conv_id").to_numpy(), "".join(rows.column("turns").to_pylist()).encode(), counts,
                       words.flatten().to_numpy(), listed_ids)


def _merge_spines(batches):
    """Nodes of all spines, given in sorted order; ``node`` is the name of the node and ``turns`` is not set."""
    rows = pa.Table.from_batches(batches)
    if not rows.num_rows:
        return
    paths = [path.encode() for path in rows.column("turns").to_pylist()]
    trie = Trie(np.frombuffer(b"".join(paths), dtype=f"S{KEY}"), np.array([len(path) // KEY for path in paths]))
    sums, smallest, weights = np.zeros((4, trie.size), dtype=np.int64), np.full(trie.size, _NOBODY), np.zeros(trie.size, dtype=np.int64)
    names: list[bytes] = [b""] * trie.size
    for path, last, figures in zip(paths, trie.last.tolist(), rows.column("figures").to_pylist()):
        nodes = trie.path_to(last)
        own = np.array(figures, dtype=np.int64).reshape(-1, 6).T
        sums[:, nodes] += own[[0, 2, 3, 4]]
        smallest[nodes] = np.minimum(smallest[nodes], own[1])
        weights[nodes] = own[5]
        for node, name in zip(nodes, _node_names(path)):
            names[node] = name
    members, children, leaves, saved = sums
    children = children + trie.children
    yield _batch({"part": np.full(trie.size, 1, dtype=np.int32), "conv_id": smallest, "depth": trie.depth,
                  "parent_conv_id": pa.array(smallest[trie.parent], mask=trie.depth == 0), "n_convs": members, "n_children": children,
                  "n_leaves": trie.within(leaves + (children == 0)), "saved_tokens": trie.within(saved + (members - 1) * weights), "node": names}, trie.size)


def _hash_listed(batches):
    """Hash the listed ids of each node from a stream sorted by node and id."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, text in zip(batch.column("node").to_pylist(), batch.column("ends_sha256").to_pylist()):
            if name != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(text.encode())
            else:
                state.update(b"," + text.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()), "listed": pa.array([d[1] for d in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "listed": [state.hexdigest()]})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Return one row for each distinct beginning (role and text of the first ``depth`` turns).

    ``conv_id`` is the smallest conversation with that beginning, ``parent_conv_id``
    the same for the beginning one turn shorter. ``n_leaves`` counts the distinct
    beginnings in the subtree that nothing follows, ``saved_tokens`` the words that
    need not be processed again there, and ``ends_sha256`` hashes the ids of the
    conversations that end here.

    Turns are taken in the order of their number, null first, then of role and text
    hash. Null roles and texts are empty. Repeated rows are turns of their own; rows
    without a conversation id are left out. ``conversations`` may name conversations
    without turns. Other columns are not read; no conversation: an empty result.

    A conversation's turns meet in one row, as about 50 bytes each, without texts.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), F.left(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lit(KEY)).alias("key"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
             .select("conv_id", F.array_join("t.key", "").alias("turns"), F.col("t.words").alias("words")))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = materialise(spark, paths.repartitionByRange(partitions, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                        .mapInArrow(_shards(SHARD_TURNS, LISTED_IDS), _PART), "trie-parts")

    # Two rows for each shard: their number does not grow with what a shard holds.
    spines = parts.where("part = 1").repartition(1).sortWithinPartitions("turns").mapInArrow(_merge_spines, _PART)
    spines = materialise(spark, spines, "spines")
    listed = (parts.where("part = 2").repartition("node").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_hash_listed, "node binary, listed string"))
    columns = [field.split()[0] for field in _NODE.split(", ")]
    merged = spines.join(listed, "node", "left").withColumn("ends_sha256", F.coalesce("listed", F.sha2(F.lit(""), 256)))
    nodes = parts.where("part = 0")
    below = (nodes.where("node is not null").drop("parent_conv_id")
             .join(spines.select("node", F.col("conv_id").alias("parent_conv_id")), "node"))
    return nodes.where("node is null").select(columns).union(below.select(columns)).union(merged.select(columns))
