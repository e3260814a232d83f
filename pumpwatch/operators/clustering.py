"""k-means on scaled caller vectors and the scores of a labelling.

Fitting uses Spark ML's ``KMeans`` (k-means|| initialisation, distributed
Lloyd iterations). Silhouette uses ``ClusteringEvaluator``, which needs only
per-cluster sums, so it is linear in the number of callers. Davies-Bouldin is
computed here from per-cluster aggregates; the final k x k step runs as array
expressions on the single row that holds the k centroids.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from pumpwatch.schema import FEATURE_COLUMNS, KMEANS_INIT_STEPS, KMEANS_MAX_ITER, KMEANS_SEED, KMEANS_TOL, PEEL_MAX


@dataclass
class KMeansSettings:
    """Settings of a fit.

    ``partitions`` is the number of parts into which the callers are dealt.
    Start centres are drawn part by part, so a fit depends on this number and
    the seed, and on nothing else about how the input is stored. Raise it on a
    cluster, to a few parts per core; each initialisation step runs two small
    jobs over all parts.
    """

    k: int = 2
    max_iter: int = KMEANS_MAX_ITER
    tol: float = KMEANS_TOL
    init_steps: int = KMEANS_INIT_STEPS
    seed: int = KMEANS_SEED
    init_mode: str = "k-means||"
    partitions: int = 8


def dealt(points: DataFrame, settings: KMeansSettings, features_col: str = "standardized") -> DataFrame:
    """The callers in ``settings.partitions`` parts, in an order that does not depend on how they are stored."""
    return points.select("OP_ANI", features_col).repartition(settings.partitions, "OP_ANI").sortWithinPartitions("OP_ANI")


def fit_dealt(parts: DataFrame, settings: KMeansSettings, features_col: str = "standardized") -> KMeansModel:
    """Fit on callers that are dealt (see :func:`dealt`).

    Each step of a fit passes over all callers. Spark ML holds their vectors ready
    for that, unless it is given a persisted table: then it decodes every row
    anew in each step, which takes some four times as long. A selection from a
    persisted table does not count as one.
    """
    return KMeans(k=settings.k, maxIter=settings.max_iter, tol=settings.tol,
                  initSteps=settings.init_steps, initMode=settings.init_mode,
                  seed=settings.seed, featuresCol=features_col,
                  distanceMeasure="euclidean", predictionCol="prediction").fit(parts.select(features_col))


def fit_kmeans(points: DataFrame, settings: KMeansSettings,
               features_col: str = "standardized") -> KMeansModel:
    return fit_dealt(dealt(points, settings, features_col), settings, features_col)


def kmeans_labels(model: KMeansModel, points: DataFrame) -> DataFrame:
    """``OP_ANI`` and ``prediction``: index of the nearest centre."""
    return model.transform(points).select("OP_ANI", F.col("prediction").cast("int").alias("prediction"))


def cluster_centres(model: KMeansModel, points: DataFrame) -> DataFrame:
    """One row per centre: ``prediction`` and ``centre`` (array<double>).

    The centres are the model's own k vectors; they are turned into a
    DataFrame through the session, not computed on the driver.
    """
    spark = points.sparkSession
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "prediction int, centre array<double>")


def silhouette(labelled: DataFrame, features_col: str = "standardized",
               prediction_col: str = "prediction") -> float:
    """Mean silhouette, squared Euclidean distance (Spark's ClusteringEvaluator)."""
    evaluator = ClusteringEvaluator(featuresCol=features_col, predictionCol=prediction_col,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(labelled))


def davies_bouldin(labelled: DataFrame, features_col: str = "standardized",
                   prediction_col: str = "prediction") -> DataFrame:
    """One row, ``davies_bouldin``, from the points' own centroids.

    c_i = mean of points labelled i; S_i = mean Euclidean distance to c_i;
    DB = mean_i max_{j != i} (S_i + S_j) / |c_i - c_j|, pairs with equal
    centroids ignored; 0 when every S_i or every centroid distance is 0.
    """
    pts = labelled.select(F.col(prediction_col).alias("_label"), F.col(features_col).alias("_v"))
    centroids = pts.groupBy("_label").agg(Summarizer.mean(F.col("_v")).alias("_c"))
    # k centroid rows: the size is bounded by k, so the broadcast is safe.
    spread = (pts.join(F.broadcast(centroids), "_label")
              .select("_label", vector_to_array("_v").alias("_x"), vector_to_array("_c").alias("_ca"))
              .select("_label", F.sqrt(F.aggregate(
                  F.zip_with("_x", "_ca", lambda a, b: (a - b) * (a - b)),
                  F.lit(0.0), lambda acc, v: acc + v)).alias("_d"))
              .groupBy("_label").agg(F.avg("_d").alias("_s")))
    per_label = (centroids.join(spread, "_label")
                 .select(F.struct(F.col("_label").alias("label"),
                                  vector_to_array("_c").alias("c"),
                                  F.col("_s").alias("s")).alias("_cl")))
    one = per_label.agg(F.collect_list("_cl").alias("_all"))

    def dist(ci, cj):
        return F.sqrt(F.aggregate(F.zip_with(ci, cj, lambda a, b: (a - b) * (a - b)),
                                  F.lit(0.0), lambda acc, v: acc + v))

    def worst_ratio(cl):
        others = F.filter("_all", lambda o: (o["label"] != cl["label"]) & (dist(cl["c"], o["c"]) > 0))
        ratios = F.transform(others, lambda o: (cl["s"] + o["s"]) / dist(cl["c"], o["c"]))
        return F.coalesce(F.array_max(ratios), F.lit(0.0))

    scored = one.select(F.transform("_all", worst_ratio).alias("_r"), "_all")
    db = F.aggregate("_r", F.lit(0.0), lambda acc, v: acc + v) / F.size("_r")
    all_zero_s = F.forall("_all", lambda o: o["s"] == 0)
    return scored.select(F.when(all_zero_s | (F.size("_r") == 0), F.lit(0.0))
                         .otherwise(db).alias("davies_bouldin"))


def training_cost(model: KMeansModel) -> float:
    return float(model.summary.trainingCost)


def cluster_quality(points: DataFrame, settings: KMeansSettings,
                    features_col: str = "standardized") -> DataFrame:
    """One row: k, callers clustered, training cost, silhouette, Davies-Bouldin."""
    return model_quality(fit_kmeans(points, settings, features_col), points, settings, features_col)


def model_quality(model: KMeansModel, points: DataFrame, settings: KMeansSettings,
                  features_col: str = "standardized") -> DataFrame:
    """The row of :func:`cluster_quality` for a model fitted on ``points``."""
    labelled = model.transform(points)
    sil = silhouette(labelled, features_col)
    db = davies_bouldin(labelled, features_col)
    return db.select(F.lit(settings.k).cast("int").alias("k"),
                     F.lit(points.count()).cast("bigint").alias("n_callers"),
                     F.lit(training_cost(model)).alias("training_cost"),
                     F.lit(sil).alias("silhouette"),
                     "davies_bouldin")


def k_sweep(points: DataFrame, settings: KMeansSettings, k_min: int = 2, k_max: int = 12,
            features_col: str = "standardized", parallelism: int = 4) -> DataFrame:
    """cluster_quality for every k in [k_min, k_max] on the same persisted input.

    A fit is a long row of short jobs that leave most of a cluster idle, so
    ``parallelism`` values of k are fitted at a time. Each k gives one row of
    scores; they are fetched so that the input can be released at the end.
    """
    spark = points.sparkSession
    parts = dealt(points, settings, features_col).persist(StorageLevel.MEMORY_AND_DISK)

    def score(k: int):
        own = replace(settings, k=k)
        return model_quality(fit_dealt(parts, own, features_col), parts, own, features_col).first()

    try:
        with ThreadPool(parallelism) as pool:
            scores = pool.map(inheritable_thread_target(spark)(score), range(k_min, k_max + 1), chunksize=1)
    finally:
        parts.unpersist()
    return spark.createDataFrame(
        scores, "k int, n_callers bigint, training_cost double, silhouette double, davies_bouldin double")


def nearest_centre_labels(points: DataFrame, centres: DataFrame,
                          features_col: str = "standardized") -> DataFrame:
    """Label each point with the nearest of given centres (ties to the lower index).

    ``centres`` has ``prediction`` and ``centre`` (array<double>). Like a fitted
    model, the centres are a handful of vectors: they are fetched once and
    compiled into the projection as literals, so the points are scanned once
    with no join.
    """
    bank = [(int(r["prediction"]), [float(x) for x in r["centre"]])
            for r in centres.orderBy("prediction").collect()]
    x = vector_to_array(features_col)
    scores = []
    for label, centre in bank:
        c = F.array(*[F.lit(v) for v in centre])
        d = F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                        lambda acc, v: acc + v)
        scores.append(F.struct(d.alias("d"), F.lit(label).alias("p")))
    best = F.array_min(F.array(*scores))
    return points.select("OP_ANI", best["p"].cast("int").alias("prediction"),
                         best["d"].alias("distance"))


def cluster_feature_profile(features: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How far each cluster's mean of each feature lies from that of all callers, in sample deviations.

    One row per cluster and feature: ``prediction, feature, mean, overall_mean,
    deviation``. The deviation is 0 for a feature that is the same for every caller.
    """
    names = columns or FEATURE_COLUMNS
    labelled = features.select("OP_ANI", *[F.col(c).cast("double").alias(c) for c in names]).join(labels.select("OP_ANI", "prediction"), "OP_ANI")
    means = labelled.groupBy("prediction").agg(*[F.avg(c).alias(c) for c in names]).unpivot("prediction", names, "feature", "mean")
    overall = labelled.agg(*[F.struct(F.avg(c).alias("mean"), F.when(F.min(c) < F.max(c), F.stddev_samp(c)).alias("spread")).alias(c) for c in names])
    spreads = overall.unpivot([], names, "feature", "all")  # one row for each feature
    deviation = F.coalesce((F.col("mean") - F.col("all.mean")) / F.col("all.spread"), F.lit(0.0))
    return means.join(F.broadcast(spreads), "feature").select(
        "prediction", "feature", "mean", F.col("all.mean").alias("overall_mean"),
        F.when(F.abs(deviation) < 1e-9, 0.0).otherwise(deviation).alias("deviation"))


def cluster_agreement(labels: DataFrame, peel_max: int = PEEL_MAX) -> DataFrame:
    """How alike several labellings of the same callers are; ``labels`` has (seed, OP_ANI, prediction).

    One row per pair of seeds: the adjusted Rand index (1: the same groups,
    whatever their numbers; about 0: no more alike than by chance), and the
    callers in clusters of at most ``peel_max`` under each and under both.
    """
    sizes = labels.groupBy("seed", "prediction").agg(F.count(F.lit(1)).alias("size"))
    side = lambda s: labels.join(F.broadcast(sizes), ["seed", "prediction"]).select(  # k rows for each seed
        "OP_ANI", F.col("seed").alias(f"seed_{s}"), F.col("prediction").alias(f"label_{s}"), F.col("size").alias(f"size_{s}"))
    both = side("a").join(side("b"), "OP_ANI").where("seed_a < seed_b")
    cells = both.groupBy("seed_a", "seed_b", "label_a", "label_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("n"))
    pairs = lambda n: n * (n - 1) / 2
    # Each cell carries its row's and column's pairs in proportion, so that they sum to those of whole rows and columns.
    share = lambda size: F.sum(F.col("n") * (F.col(size) - 1) / 2)
    small = lambda *which: F.sum(F.when(F.greatest(*which, F.lit(0)) <= peel_max, F.col("n")).otherwise(0))
    sums = cells.groupBy("seed_a", "seed_b").agg(
        F.sum("n").alias("n_callers"), F.sum(pairs(F.col("n"))).alias("s"), share("size_a").alias("a"), share("size_b").alias("b"),
        small("size_a").alias("small_a"), small("size_b").alias("small_b"), small("size_a", "size_b").alias("small_both"))
    chance = F.try_divide(F.col("a") * F.col("b"), pairs(F.col("n_callers")))
    scale = (F.col("a") + F.col("b")) / 2 - chance
    return sums.select("seed_a", "seed_b", "n_callers", F.coalesce(F.try_divide(F.col("s") - chance, scale), F.lit(1.0)).alias("ari"),
                       "small_a", "small_b", "small_both")
