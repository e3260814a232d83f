"""Peeling of tiny clusters: cluster, remove callers of clusters with at most
``peel_max`` members, refit on the rest, until no cluster is that small.

Each round's labelled callers are checkpointed to the shared checkpoint folder
so the lineage does not grow with the rounds and a lost executor costs one
round, not the whole history. Scaling is fitted once, before the loop. The
only values that reach the driver are per-round label sizes (at most k rows).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.operators.clustering import KMeansSettings, fit_kmeans
from pumpwatch.operators.reports import small_cluster_labels
from pumpwatch.schema import PEEL_MAX
from pumpwatch.session import checkpoint_root

PEEL_COLUMNS = ["OP_ANI", "iteration", "kind", "prediction", "status"]


def _all_equal(points: DataFrame, features_col: str) -> bool:
    """True if fewer than two different vectors are left; stops at the first that differs."""
    arrays = points.select(vector_to_array(features_col).alias("_x"))
    first = arrays.first()
    return first is None or arrays.where(F.col("_x") != F.lit(first["_x"])).isEmpty()


def peel_rounds(points: DataFrame, settings: KMeansSettings, peel_max: int = PEEL_MAX,
                features_col: str = "standardized", max_rounds: int | None = None):
    """Run the loop; yield (iteration, labelled callers, removed callers or None, model) per fit.

    Returns the final status through ``StopIteration.value``: 'stable' when no
    cluster is small any more, 'exhausted' when fewer than two distinct
    callers remain to cluster, 'round_limit' when ``max_rounds`` is reached.
    """
    checkpoint_root(points.sparkSession)
    current = points.select("OP_ANI", features_col)
    iteration = 1
    while True:
        if _all_equal(current, features_col):
            return "exhausted"
        model = fit_kmeans(current, settings, features_col)
        labelled = (model.transform(current)
                    .select("OP_ANI", features_col, F.col("prediction").cast("int").alias("prediction"))
                    .checkpoint(eager=True))
        small = small_cluster_labels(labelled, peel_max, inclusive=True)
        if small.limit(1).count() == 0:
            yield iteration, labelled, None, model
            return "stable"
        # At most k labels: bounded, safe to broadcast.
        removed = labelled.join(F.broadcast(small), "prediction", "left_semi")
        yield iteration, labelled, removed, model
        current = labelled.join(removed.select("OP_ANI"), "OP_ANI", "left_anti").select("OP_ANI", features_col)
        iteration += 1
        if max_rounds is not None and iteration > max_rounds:
            return "round_limit"


def peel_clusters(points: DataFrame, settings: KMeansSettings, peel_max: int = PEEL_MAX,
                  features_col: str = "standardized", max_rounds: int | None = None) -> DataFrame:
    """All rounds as rows: kind 'cluster' (label of round i) and 'removed' (old label, round i+1)."""
    parts = []
    gen = peel_rounds(points, settings, peel_max, features_col, max_rounds)
    status = None
    while True:
        try:
            iteration, labelled, removed, _ = next(gen)
        except StopIteration as stop:
            status = stop.value
            break
        parts.append(labelled.select("OP_ANI", F.lit(iteration).alias("iteration"),
                                     F.lit("cluster").alias("kind"), "prediction"))
        if removed is not None:
            parts.append(removed.select("OP_ANI", F.lit(iteration + 1).alias("iteration"),
                                        F.lit("removed").alias("kind"), "prediction"))
    spark = points.sparkSession
    if not parts:
        return spark.createDataFrame([], "OP_ANI bigint, iteration int, kind string, prediction int, status string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("OP_ANI", F.col("iteration").cast("int"), "kind", "prediction",
                      F.lit(status).alias("status"))
