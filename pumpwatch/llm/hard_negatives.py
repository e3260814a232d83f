"""Hard negatives: for each anchor and positive, unlike rows that score nearly as high.

Anchors meet all rows in a grid of blocks, each a matrix product of bounded size.
A first pass over the grid finds every anchor's best rows of its own label. They
bound the scores at which negatives are wanted, so in the second pass a block hands
on only its first few rows below each bound; no later row of the block could be
among the first few of all. What is left is sorted by anchor, falling score and id,
and one pass over the stream opens a window at each positive and fills it with the
negatives that follow; no anchor's rows are ever held together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.plans.store import materialise

#: Rows and anchors in a block of the grid, at most; small tables are cut finer, so that every core has work.
BLOCK_ROWS, BLOCK_ANCHORS, LEAST_ROWS = 65_536, 32_768, 2048
#: Scores held at once by a task.
SCORES = 2_000_000
SCALE = 256.0

_ITEM = "id long, label long, vector binary, block long"


def whole_vectors(batches):
    """Scale components to whole numbers and leave out rows without a usable vector; one row for each id of a batch."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False)
        parts = vectors.flatten().cast(pa.float64())
        scaled = np.floor(SCALE * parts.to_numpy(zero_copy_only=False))
        bad = np.concatenate(([0], np.cumsum(~np.isfinite(scaled))))
        ends = np.cumsum(lengths)
        usable = np.flatnonzero(bad[ends] == bad[ends - lengths])
        packed = [scaled[a:b].tobytes() for a, b in zip((ends - lengths)[usable].tolist(), ends[usable].tolist())]
        rows = pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(usable)) for c in ("id", "label")), pa.array(packed, pa.binary()),
                                           batch.column("block").take(pa.array(usable))], names=["id", "label", "vector", "block"])
        yield rows.take(pa.array(_first_of_each(rows.column("id").to_numpy(), rows.column("label").to_numpy(), packed)))


def _first_of_each(ids: np.ndarray, labels: np.ndarray, vectors: list[bytes]) -> np.ndarray:
    """Places of the distinct ids in rising order; of rows with one id, the least label and vector count."""
    order = np.argsort(ids, kind="stable")
    repeated = np.flatnonzero(ids[order][1:] == ids[order][:-1])
    if len(repeated):
        order = np.array(sorted(order.tolist(), key=lambda k: (ids[k], labels[k], vectors[k])))
    return order[np.concatenate(([True], ids[order][1:] != ids[order][:-1]))] if len(order) else order


class Block:
    """Rows as a matrix, in the order of their ids; shorter vectors are filled with zeros."""

    def __init__(self, table: pa.Table, width: int = 0):
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        vectors = table.column("vector").to_pylist()
        first = _first_of_each(ids, labels, vectors)
        self.ids, self.labels, self.order = ids[first], labels[first], first
        vectors = [vectors[k] for k in first.tolist()]
        self.width = max([width, *(len(v) // 8 for v in vectors)])
        self.matrix = np.frombuffer(b"".join(v.ljust(8 * self.width, b"\0") for v in vectors)).reshape(len(vectors), self.width)

    def length(self) -> float:
        """Largest Euclidean length of a row."""
        return float(np.sqrt(np.einsum("ij,ij->i", self.matrix, self.matrix).max(initial=0)))


def score_slices(anchors: Block, rows: Block):
    """(anchors, their scores with all rows) in slices of bounded size, as exact whole numbers."""
    width = max(anchors.width, rows.width)
    # No partial sum of a product exceeds the product of the lengths; 24 bits are exact in single precision.
    kind = np.float32 if anchors.length() * rows.length() < 1 << 24 else np.float64
    left, right = (np.pad(b.matrix, ((0, 0), (0, width - b.width))).astype(kind) for b in (anchors, rows))
    step = max(1, SCORES // max(1, len(right)))
    for k in range(0, len(left), step):
        yield slice(k, k + step), left[k:k + step] @ right.T


def best_columns(scores: np.ndarray, n: int):
    """Up to ``n`` times (rows, columns) of the best score left in each row, ties to the first; spoils ``scores``."""
    for _ in range(n):
        column = scores.argmax(axis=1)
        own = np.flatnonzero(scores[np.arange(len(scores)), column] > -np.inf)
        if not len(own):
            return
        yield own, column[own]
        scores[own, column[own]] = -np.inf


def _grid_task(find, names: list[str]):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [np.zeros((0, len(names)), dtype=np.int64)]
        if rows.num_rows and anchors.num_rows:
            out += find(Block(rows), Block(anchors), anchors)
        return pa.table({name: column for name, column in zip(names, np.concatenate(out).T)})
    return run


def _best_positives(n: int):
    def find(rows: Block, anchors: Block, _):
        for part, scores in score_slices(anchors, rows):
            unlike = (anchors.labels[part, None] != rows.labels) | (anchors.ids[part, None] == rows.ids)
            kept = np.where(unlike, -np.inf, scores)
            for own, column in best_columns(kept, n):
                yield np.stack((anchors.ids[part][own], rows.ids[column], scores[own, column].astype(np.int64)), axis=1)
    return _grid_task(find, ["anchor_id", "id", "score"])


def _best_negatives(n: int, least: int):
    def find(rows: Block, anchors: Block, table: pa.Table):
        bounds = table.column("bounds").take(pa.array(anchors.order)).to_pylist()
        bounds = np.array([b + [np.nan] * (max(map(len, bounds)) - len(b)) for b in bounds])
        for part, scores in score_slices(anchors, rows):
            alike = anchors.labels[part, None] == rows.labels
            scores[alike] = -np.inf
            for bound in bounds[part].T:  # no score is below or above a bound that is missing
                lowest = -(-least * bound // 100)  # whole, like the scores, so the comparison is exact
                inside = (scores <= bound[:, None].astype(scores.dtype)) & (scores >= lowest[:, None].astype(scores.dtype))
                some = np.flatnonzero(inside.any(axis=1))
                for own, column in best_columns(np.where(inside[some], scores[some], -np.inf), n):
                    own = some[own]
                    yield np.stack((anchors.ids[part][own], rows.ids[column], scores[own, column].astype(np.int64)), axis=1)
    return _grid_task(find, ["anchor_id", "id", "score"])


def over_grid(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int, task) -> DataFrame:
    """Run ``task`` on each pair of a block of rows and a block of anchors."""
    count = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    part = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n)).cast("int")
    tall = rows.withColumn("across", F.explode(count(anchor_blocks))).withColumn("down", F.pmod("block", F.lit(row_blocks)).cast("int"))
    wide = anchors.withColumn("down", F.explode(count(row_blocks))).withColumn("across", part(anchor_blocks))
    return (tall.groupBy("across", "down").cogroup(wide.groupBy("across", "down"))
            .applyInArrow(task, "anchor_id long, id long, score long"))


def fill_windows(negatives: int, least: int):
    """A pass over rows sorted by anchor, falling score, positives first, and id."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def run(batches):
        anchor, last, windows = None, None, []  # windows: [positive, its score, negatives so far]
        for batch in batches:
            out = []
            for key in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "negative", "id"))):
                if key == last:  # the same negative, found for two positives
                    continue
                last = key
                owner, score, negative, row = key
                if owner != anchor:
                    anchor, windows = owner, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and 100 * score >= least * w[1]]
                for window in windows:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], row, window[1], score))
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns)], names=names)
    return run


def mine_hard_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components count as floor(256 * x), and a score is the inner product, exact up
    to 2**53. An anchor's positives are its best ``positives`` other rows of the same
    label; for each, the best ``negatives`` rows of other labels are returned that
    score at least ``least`` per cent of the positive and no more than it. Ties go to
    the smaller id.

    Rows without an id, a label or a vector, or with a component that is null or not
    finite, take no part. Rows with one id count as one. Shorter vectors are filled
    with zeros. Other columns are not read; no rows, no anchors: an empty result.
    ``is_anchor`` is a condition on the columns of ``items``.
    """
    usable = items.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
               F.col(vector_col).cast("array<double>").alias("vector"), F.xxhash64(F.col(id_col).cast("long")).alias("block")]
    rows = usable.select(*columns).mapInArrow(whole_vectors, _ITEM)
    anchors = usable.where(is_anchor).select(*columns).mapInArrow(whole_vectors, _ITEM)
    n_rows, n_anchors = items.agg(F.count("*"), F.count_if(is_anchor)).first()
    cores = items.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-n_rows // BLOCK_ROWS), min(2 * cores, -(-n_rows // LEAST_ROWS)), 1)
    anchor_blocks = max(1, -(-n_anchors // BLOCK_ANCHORS))

    found = over_grid(rows, anchors, row_blocks, anchor_blocks, _best_positives(positives))
    # Each block hands on a few rows for an anchor, so its list is short.
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("falling"), "id"))), 1, positives)
    chosen = materialise(items.sparkSession, found.groupBy("anchor_id").agg(best.alias("best")), "positives")
    bounds = F.transform("best", lambda p: (-p["falling"]).cast("double"))
    bounded = anchors.join(chosen.select(F.col("anchor_id").alias("id"), bounds.alias("bounds")), "id")
    unlike = over_grid(rows, bounded, row_blocks, anchor_blocks, _best_negatives(negatives, least))
    pairs = (chosen.select("anchor_id", F.explode("best").alias("p")).select("anchor_id", (-F.col("p.falling")).alias("score"), F.lit(0).alias("negative"), "p.id")
             .union(unlike.select("anchor_id", "score", F.lit(1).alias("negative"), "id")))
    return (pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
            .mapInArrow(fill_windows(negatives, least),
                        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
