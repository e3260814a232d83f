"""Jaccard self-join of whole texts over word shingles with a token-group matrix.

Links are found without comparing all pairs and without losing any:

1. Texts with equal shingle sets collapse into one node.
2. Each set is cut by hash into a few more parts than two linked sets can have
   differences, so linked sets agree in whole parts. The hash of a part is a
   *token*; tokens held by one node alone can link nothing and end here.
3. Nodes are partitioned into groups of similar texts: each is compared with the
   most typical node that shares a token with it, then with random ones, and
   linked nodes form groups. Large groups are cut into leaves of bounded size,
   small ones that share a frequent token lie in one leaf.
4. The token-group matrix holds each leaf's union of tokens. Every token of a
   query that is missing from the union is at least one difference from every
   member, which bounds the overlap from above; only leaves whose bound reaches
   the threshold are opened, and their members compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.graph import connected_components
from pumpwatch.llm.words import binary_arrays, lean, mix, release_memory, shingle_sets
from pumpwatch.plans.store import materialise, release_shuffles

#: Before the leaves are opened, each node is compared with one other in at most so many
#: rounds, until a round links fewer than this share of the nodes.
GROUPING_ROUNDS, FEW_LINKS = 8, 0.02
#: Shingles in a leaf, and queries that meet it in one task.
LEAF_SHINGLES, LEAF_QUERIES = 200_000, 1000
#: Tokens that a shuffle bucket receives, and that a task holds before it sends them.
BUCKET_TOKENS, SEND_TOKENS = 2_000_000, 500_000
#: Up to so many row keys (8 bytes each) are broadcast to select rows; more are joined by shuffle.
BROADCAST_KEYS = 4_000_000
#: More halves of hashes than this never agree by chance between two sets.
CHANCE_MATCHES = 4
#: Marks tokens of sets that have too many empty parts.
_SINGLE = 0xFFFF


def max_differences(total: int, part: int, whole: int) -> int:
    """Most differences between two linked sets of ``total`` elements together."""
    return max(t - 2 * -(-part * t // (part + whole)) for t in (total, max(total - 1, 0)))


@lru_cache(maxsize=8)
def size_classes(part: int, whole: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(smallest size, allowed differences, parts) of each class of set sizes.

    Linked sets lie in one class or in neighbouring ones; a class's figures
    cover pairs whose smaller set belongs to it.
    """
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * whole // part + 1)
    allowed = []
    for following in starts[1:]:
        smaller = following - 1
        allowed.append(max_differences(smaller + smaller * whole // part, part, whole))
    allowed = np.array(allowed)
    return np.array(starts), allowed, allowed + 1 + allowed // 32


def part_tokens(shingles: np.ndarray, part: int, whole: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (class, hashes of the set's parts) for the classes it can link in."""
    starts, allowed, parts = size_classes(part, whole)
    own = int(np.searchsorted(starts, len(shingles), side="right")) - 1
    for k in (own, own - 1):
        if k < 0 or allowed[k] == 0:  # only equal sets link
            continue
        count = int(parts[k])
        place = (shingles % np.uint64(count)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        place = place[order]
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        sums = np.add.reduceat(mix(shingles + np.uint64(k))[order], first)
        yield k, mix(sums + place[first].astype(np.uint64))
        if count - len(first) > count - allowed[k] - 1:
            # The parts that agree may all be empty: two such sets meet in their
            # first shingles, of which linked sets share one.
            head = shingles[:len(shingles) - -(-part * len(shingles) // whole) + 1]
            yield _SINGLE, mix(head + np.uint64(_SINGLE + k))


def _node(shingles: np.ndarray) -> int:
    """Identity of a shingle set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))


def text_nodes(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its id, row key, set size and node (null for no words)."""
    rows = _rows(docs, id_col, text_col)

    def describe(batches):
        for batch in batches:
            sets = [(len(s), _node(s) if len(s) else None) for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array([n for n, _ in sets], pa.int64()),
                 pa.array([x for _, x in sets], pa.int64())], names=["id", "row", "n", "node"])

    return rows.mapInArrow(lean(describe), f"id {rows.schema['id'].dataType.simpleString()}, row long, n long, node long")


def shared_tokens(docs: DataFrame, size: int, part: int, whole: int, buckets: int,
                  text_col: str = "text") -> DataFrame:
    """(token, allowed, node) for the tokens that two or more nodes hold.

    Tokens travel packed, one binary row per bucket and block of texts, and a
    node repeated within a task is sent once. Of a token that several nodes of a
    block hold, only one goes to the token's bucket, to meet those of other
    blocks; the rest are known to count and go to buckets of their nodes
    (negative numbers). So a token that a large share of all texts hold fills no
    bucket.
    """

    def pack(batches):
        seen: set[int] = set()
        held, count = [], 0

        def blocks(bucket, tokens, classes, nodes, shared):
            order = np.argsort(bucket, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
            columns = [pa.array([column[p].tobytes() for p in parts], pa.binary()) for column in (tokens, classes, nodes, shared)]
            return pa.RecordBatch.from_arrays([pa.array([int(bucket[p[0]]) for p in parts], pa.int64()), *columns], names=names)

        def send():
            tokens, classes, nodes = (np.concatenate(x) for x in zip(*held))
            bucket = (tokens % np.uint64(buckets)).astype(np.int64)
            keys = (tokens >> np.uint64(32)).astype(np.int64) * buckets + bucket
            order = np.argsort(keys, kind="stable")
            new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
            shared = ~(new & np.append(new[1:], True))
            first, rest = order[new], order[~new]
            yield blocks(bucket[first], keys[first], classes[first], nodes[first], shared[new])
            yield blocks(-1 - nodes[rest] % buckets, keys[rest], classes[rest], nodes[rest], shared[~new])

        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), size):
                if len(shingles) == 0 or (node := _node(shingles)) in seen:
                    continue
                seen.add(node)
                for k, tokens in part_tokens(shingles, part, whole):
                    held.append((tokens, np.full(len(tokens), k, np.uint16), np.full(len(tokens), node, np.int64)))
                    count += len(tokens)
                if count >= SEND_TOKENS:
                    yield from send()
                    held, count = [], 0
        if held:
            yield from send()

    def meet(table: pa.Table) -> pa.Table:
        release_memory()  # of the group before
        join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        tokens, classes, nodes, shared = join("tokens", np.int64), join("classes", np.uint16), join("nodes", np.int64), join("shared", bool)
        order = np.argsort(tokens, kind="stable")
        again = tokens[order][1:] == tokens[order][:-1]
        order = order[np.append(again, False) | np.concatenate(([False], again)) | shared[order]]
        allowed = np.append(size_classes(part, whole)[1], 0)
        return pa.table({"token": tokens[order], "allowed": allowed[np.minimum(classes[order], len(allowed) - 1)].astype(np.int64),
                         "node": nodes[order]})

    names = ["bucket", "tokens", "classes", "nodes", "shared"]
    packed = docs.select(F.col(text_col).alias("text")).mapInArrow(
        lean(pack), "bucket long, tokens binary, classes binary, nodes binary, shared binary")
    return packed.groupBy("bucket").applyInArrow(meet, "token long, allowed long, node long").distinct()


def _listed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose key (column ``row``) is in ``keys``; whole texts are shuffled only if there are too many keys to broadcast."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "row", "left_semi")


def node_sets(docs: DataFrame, wanted: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """(node, n, shingles) of the rows whose keys ``wanted`` lists."""

    def read(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                sets = list(shingle_sets(batch.column("text").slice(start, 500), size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "n", "shingles"])

    return (_listed(_rows(docs, id_col, text_col), wanted.select("row").distinct()).select("text")
            .mapInArrow(lean(read), "node long, n long, shingles binary").dropDuplicates(["node"]))


def _linked_pairs(part: int, whole: int):
    def compare(batches):
        for batch in batches:
            links = []
            for a, b, x, y in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(),
                                  binary_arrays(batch.column("x"), np.uint64), binary_arrays(batch.column("y"), np.uint64)):
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                if whole * common >= part * (len(x) + len(y) - common):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([l[k] for l in links], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])
    return compare


def _compared(pairs: DataFrame, sets: DataFrame, part: int, whole: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets link."""
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .mapInArrow(lean(_linked_pairs(part, whole)), "a long, b long"))


def _upper_halves(batches):
    """Keep the upper 32 bits of each shingle; they stay in order."""
    for batch in batches:
        halves = [(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in binary_arrays(batch.column("shingles"), np.uint64)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(halves, pa.binary())], names=["node", "halves"])


def _first_partner(tokens: DataFrame, groups: DataFrame, typical: DataFrame, turn: int) -> DataFrame:
    """(a, b): each node with the first node of another group that shares a token.

    In the first turn the most typical node comes first: in a family of edited
    copies it has the fewest edits, so it links with more of the family than two
    copies do with each other. Later turns take random groups and members.
    """
    grouped = tokens.join(groups, "node")
    if turn == 0:
        grouped = grouped.join(typical, "node")
        place = (-F.col("weight"), F.lit(0))
    else:
        place = (F.xxhash64("group", F.lit(turn)), F.xxhash64("node", F.lit(turn)))
    order = F.struct(place[0].alias("h"), place[1].alias("m"), F.col("group"), F.col("node"))
    first = grouped.groupBy("token").agg(F.min(order).alias("first"))
    return (grouped.join(first, "token").where(F.col("first.group") != F.col("group"))
            .groupBy(F.col("node").alias("a")).agg(F.min("first")["node"].alias("b")))


def _leaves(groups: DataFrame, sets: DataFrame, typical: DataFrame) -> DataFrame:
    """(node, n, group, rank, home, leaf): where each node lies in the matrix.

    A large group is its own home and has its size as rank. Small groups (rank
    0) whose most frequent token is the same share a home. Homes are cut into
    leaves of about :data:`LEAF_SHINGLES`.
    """
    sizes = groups.join(sets.select("node", "n"), "node").join(typical.select("node", "top"), "node")
    totals = sizes.groupBy("group").agg(F.count("*").alias("members"), F.sum("n").alias("total"), F.max("top").alias("top"))
    large = F.col("total") >= LEAF_SHINGLES // 10
    homes = totals.select("group", "total", F.when(large, F.col("members")).otherwise(0).alias("rank"),
                          F.when(large, F.col("group")).otherwise(F.col("top.token")).alias("home"))
    leaves = homes.groupBy("rank", "home").agg(F.ceil(F.sum("total") / LEAF_SHINGLES).alias("leaves"))
    return (sizes.select("node", "n", "group").join(homes.drop("total").join(leaves, ["rank", "home"]), "group")
            .withColumn("leaf", F.xxhash64("rank", "home", F.pmod(F.xxhash64("node"), F.col("leaves")))).drop("leaves"))


def _in_opened_leaves(tokens: DataFrame, groups: DataFrame, sets: DataFrame, typical: DataFrame,
                      part: int, whole: int) -> DataFrame:
    """Links between each node and the other groups' members in the leaves that its bound opens.

    The leaves are searched with half of each shingle's hash, which halves what is
    sent and can only find too much; what is found is compared in full. Leaves are
    opened in several passes, none of which sends more than all nodes' halves once,
    so the disk needed does not grow with the number of leaves that nodes open.
    """
    spark = tokens.sparkSession
    placed = materialise(spark, _leaves(groups, sets, typical), "leaves")
    held = tokens.join(placed, "node")
    matrix = held.groupBy("token", "allowed", "rank", "home", "leaf").agg(F.max("n").alias("largest"))
    # A large group is not compared with itself, so its members only look where a larger home holds the token.
    last = matrix.groupBy("token", "allowed").agg(F.max(F.struct("rank", "home")).alias("last"))
    queries = (held.join(last, ["token", "allowed"]).where("rank = 0 or struct(rank, home) < last")
               .select("token", "allowed", "node", "n", "rank", "home", "leaf"))
    others = matrix.select("token", "allowed", "largest", F.col("rank").alias("other_rank"),
                           F.col("home").alias("other_home"), F.col("leaf").alias("other"))
    total = F.col("n") + F.least(F.max("largest"), F.floor(F.col("n") * whole / part))
    differences = total - 2 * F.floor(part * F.greatest(total - 1, F.lit(0)) / (part + whole))
    opened = (queries.join(others, ["token", "allowed"])
              .where("(rank, home, leaf) <= (other_rank, other_home, other) and (rank = 0 or home <> other_home)")
              .groupBy("node", "n", F.col("other").alias("leaf"), "allowed")
              .agg(F.count("*").alias("shared"), differences.alias("most"))
              .where("shared >= allowed + 1 - most").select("node", "leaf").distinct())
    opened = materialise(spark, opened, "opened")
    release_shuffles(spark)
    shares = (opened.groupBy("leaf").count()
              .select("leaf", F.ceil(F.col("count") / LEAF_QUERIES).alias("shares")))
    halves = sets.select("node", "shingles").mapInArrow(lean(_upper_halves), "node long, halves binary")
    asked = opened.join(shares, "leaf").select("leaf", F.pmod(F.xxhash64("node"), F.col("shares")).alias("share"), "node")
    members = (placed.select("node", "group", "leaf").join(shares, "leaf")
               .select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), "node", "group"))
    shingles = lambda rows: rows.join(placed.select("node", "n"), "node").agg(F.sum("n")).first()[0] or 0
    passes = -(-(shingles(asked) + shingles(members)) // max(1, shingles(placed.select("node"))))

    def open_leaf(query: pa.Table, leaf: pa.Table) -> pa.Table:
        release_memory()  # of the leaf before
        links = []
        if len(query) and len(leaf):
            packed = binary_arrays(leaf.column("halves").combine_chunks(), np.uint32)
            counts = np.array([len(x) for x in packed])
            everything, first = np.concatenate(packed), np.cumsum(counts) - counts
            names, kinds = (leaf.column(name).to_numpy() for name in ("node", "group"))
            for node, group, own in zip(query.column("node").to_pylist(), query.column("group").to_pylist(),
                                        binary_arrays(query.column("own").combine_chunks(), np.uint32)):
                found = own[np.minimum(np.searchsorted(own, everything), len(own) - 1)] == everything
                common = np.add.reduceat(found.astype(np.int64), first)
                links_with = lambda shared: (whole * shared >= part * (counts + len(own) - shared)) & (kinds != group)
                near, sure = links_with(common), np.flatnonzero(links_with(common - CHANCE_MATCHES))
                near[sure] = False
                # A group's members are linked among themselves: one sure link to each group is enough.
                links += [(node, names[k]) for k in (*sure[np.unique(kinds[sure], return_index=True)[1]], *np.flatnonzero(near))]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    found = spark.createDataFrame([], "a long, b long")
    for turn in range(passes):
        now = F.pmod(F.xxhash64("leaf", "share"), F.lit(passes)) == turn
        queries = asked.where(now).join(halves.withColumnRenamed("halves", "own"), "node").join(groups, "node")
        leaves = members.where(now).join(halves, "node")
        pairs = queries.groupBy("leaf", "share").cogroup(leaves.groupBy("leaf", "share")).applyInArrow(open_leaf, "a long, b long")
        found = found.union(materialise(spark, pairs, "leaf-pairs"))
        release_shuffles(spark)
    return _compared(found, sets, part, whole)


def similar_text_groups(docs: DataFrame, size: int = 5, part: int = 80, whole: int = 100,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts joined by chains of links; return (id, row, n, component, first_id) per row.

    Two texts link when ``whole`` * |common shingles| >= ``part`` * |all
    shingles| for their sets of ``size``-word shingles. ``component`` names the
    group (null for texts without words, which link with nothing), ``first_id``
    is its smallest id, ``row`` the hash of id and text. Rows without an id take part, and get the smallest id of
    their group, or null. Repeated rows each get a row. Other columns are not
    read, so their names do not matter; no rows: no result.
    """
    spark = docs.sparkSession
    texts = materialise(spark, text_nodes(docs, size, id_col, text_col), "text-nodes")
    total = texts.agg(F.sum("n")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (2 * BUCKET_TOKENS) + 1)
    tokens = materialise(spark, shared_tokens(docs, size, part, whole, buckets, text_col), "shared-tokens")
    release_shuffles(spark)
    one = texts.where("node is not null").groupBy("node").agg(F.min("row").alias("row"))
    nodes = tokens.select("node").distinct()
    sets = materialise(spark, node_sets(docs, one.join(nodes, "node", "left_semi"), size, id_col, text_col), "sets")
    holders = tokens.groupBy("token").agg(F.count("*").alias("holders"))
    typical = materialise(spark, tokens.join(holders, "token").groupBy("node").agg(
        F.sum("holders").alias("weight"), F.max(F.struct("holders", "token")).alias("top")), "typical")
    release_shuffles(spark)
    links = spark.createDataFrame([], "a long, b long")
    groups = nodes.withColumn("group", F.col("node"))
    for turn in range(GROUPING_ROUNDS):
        found = materialise(spark, _compared(_first_partner(tokens, groups, typical, turn), sets, part, whole), "near-pairs")
        release_shuffles(spark)
        links = links.union(found)
        if found.count() <= FEW_LINKS * typical.count():
            break
        labels = connected_components(links)
        groups = materialise(spark, nodes.join(labels, "node", "left")
                             .select("node", F.coalesce("component", "node").alias("group")), "groups")
        release_shuffles(spark)
    release_shuffles(spark)
    links = links.union(_in_opened_leaves(tokens, groups, sets, typical, part, whole))
    labels = connected_components(links)
    grouped = texts.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("first_id"))
    return (grouped.join(first, "component", "left")
            .select("id", "row", "n", "component", F.when(F.col("component").isNull(), F.col("id"))
                    .otherwise(F.col("first_id")).alias("first_id")))


def first_of_each_group(docs: DataFrame, size: int = 5, part: int = 80, whole: int = 100,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of similar texts, the one with the smallest id.

    Texts without words are kept. Of rows with the same id and text one stays.
    """
    spark = docs.sparkSession
    groups = materialise(spark, similar_text_groups(docs, size, part, whole, id_col, text_col).select("id", "row", "component"), "text-groups")
    release_shuffles(spark)
    rest = (groups.where("component is not null").groupBy("component")
            .agg(F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))).alias("first")).select("first.row"))
    rest = rest.union(groups.where("component is null").select("row").distinct())
    # Only rows that come again have to meet; the others stay where they are.
    again = groups.groupBy("row").agg((F.count("*") > 1).alias("again"))
    kept = materialise(spark, rest.join(again, "row"), "kept-rows")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))
    single, repeated = (_listed(rows, kept.where(which).select("row")) for which in ("not again", "again"))
    return single.union(repeated.dropDuplicates(["row"])).select("doc.*")


def similar_documents(spark, folder: str) -> DataFrame:
    """Per document of ``folder``: number of shingles and component over four-word shingles at 0.85."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_text_groups(docs, 4, 85, 100).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("first_id").alias("component_id"))
