"""Scaling, k-means, the scores of a labelling and the report rows, against direct computation.

The points and calls are made up for the tests.
"""

import threading
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from pumpwatch.operators import clustering, exclusions, reports, vectors
from pumpwatch.operators.clustering import KMeansSettings
from pumpwatch.plans.store import shared_table

SETTINGS = KMeansSettings(k=3, init_steps=5, max_iter=50)


@pytest.fixture(scope="module")
def places():
    random = np.random.default_rng(5)
    return np.concatenate([random.normal(centre, 1.0, (size, 4)) for centre, size in ((0, 60), (6, 30), (-9, 11))])


@pytest.fixture(scope="module")
def points(spark, places):
    return spark.createDataFrame([(k, Vectors.dense(x)) for k, x in enumerate(places.tolist())], ["OP_ANI", "standardized"])


def labelled(points, modulus=4):
    return points.selectExpr("OP_ANI", "standardized", f"cast(OP_ANI % {modulus} as int) as prediction")


def test_silhouette(points, places):
    labels = np.arange(len(places)) % 4
    squares = ((places[:, None] - places[None]) ** 2).sum(axis=2)
    scores = []
    for k, label in enumerate(labels):
        own = squares[k, labels == label].sum() / ((labels == label).sum() - 1)
        other = min(squares[k, labels == x].mean() for x in range(4) if x != label)
        scores.append((other - own) / max(own, other))
    assert clustering.silhouette(labelled(points)) == pytest.approx(np.mean(scores), abs=1e-9)


def test_davies_bouldin(points, places):
    labels = np.arange(len(places)) % 4
    centres = np.array([places[labels == x].mean(axis=0) for x in range(4)])
    spread = [np.linalg.norm(places[labels == x] - centres[x], axis=1).mean() for x in range(4)]
    worst = [max((spread[a] + spread[b]) / np.linalg.norm(centres[a] - centres[b]) for b in range(4) if b != a) for a in range(4)]
    assert clustering.davies_bouldin(labelled(points)).first()[0] == pytest.approx(np.mean(worst), rel=1e-9)


def plain_cost(places, k, seed):
    centres = places[np.random.default_rng(seed).choice(len(places), k, replace=False)]
    for _ in range(50):
        nearest = ((places[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([places[nearest == x].mean(axis=0) if (nearest == x).any() else centres[x] for x in range(k)])
    return ((places[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum()


def test_kmeans_labels_centres_and_cost(points, places):
    model = clustering.fit_kmeans(points, SETTINGS)
    centres = np.array([r["centre"] for r in clustering.cluster_centres(model, points).orderBy("prediction").collect()])
    distances = ((places[:, None] - centres[None]) ** 2).sum(axis=2)
    labels = {r["OP_ANI"]: r["prediction"] for r in clustering.kmeans_labels(model, points).collect()}
    assert [labels[k] for k in range(len(places))] == distances.argmin(axis=1).tolist()
    assert clustering.training_cost(model) <= 1.05 * min(plain_cost(places, 3, seed) for seed in range(10))
    given = clustering.nearest_centre_labels(points, clustering.cluster_centres(model, points))
    assert {r["OP_ANI"]: r["prediction"] for r in given.collect()} == labels


def test_fit_does_not_depend_on_how_the_points_are_stored(points):
    one, other = (clustering.fit_kmeans(points.repartition(n), SETTINGS) for n in (1, 7))
    assert np.array_equal(one.clusterCenters(), other.clusterCenters())


def test_sweep_has_a_row_for_each_k(points):
    rows = clustering.k_sweep(points, SETTINGS, 2, 4).orderBy("k").collect()
    assert [(r["k"], r["n_callers"]) for r in rows] == [(2, 101), (3, 101), (4, 101)]
    assert rows[0]["training_cost"] > rows[1]["training_cost"]
    assert max(rows, key=lambda r: r["silhouette"])["k"] == 3


def test_vectors_are_scaled_by_sample_deviation(spark):
    rows = [(1, 1.0, 5, 7.0), (2, None, 5, float("nan")), (3, 4.0, 5, 2.0)]
    features = spark.createDataFrame(rows, "OP_ANI long, a double, b int, c double")
    filled = np.array([[1.0, 5, 7], [0, 5, 0], [4, 5, 2]])
    plain = {r["OP_ANI"]: r["features"] for r in vectors.feature_vector(features, ["a", "b", "c"]).collect()}
    assert plain == {k + 1: row.tolist() for k, row in enumerate(filled)}
    deviation = filled.std(axis=0, ddof=1)
    scaled = {r["OP_ANI"]: r["standardized"].toArray() for r in vectors.feature_standardise(features, ["a", "b", "c"]).collect()}
    for k, row in enumerate(filled):
        assert scaled[k + 1] == pytest.approx(np.divide(row, deviation, out=np.zeros(3), where=deviation > 0))


def test_small_clusters_and_their_calls(spark):
    labels = spark.createDataFrame([(10, 0), (11, 0), (12, 0), (20, 1), (21, 1), (30, 2)], "OP_ANI long, prediction int")
    assert [tuple(r) for r in reports.cluster_sizes(labels).collect()] == [(2, 1), (1, 2), (0, 3)]
    chosen = reports.select_small_clusters(labels, 3)
    assert sorted(map(tuple, chosen.collect())) == [(20, 1), (21, 1), (30, 2)]
    assert reports.select_small_clusters(labels, None).count() == 6
    at = datetime(2022, 9, 1)
    calls = [("TIC", "X", at, " 20 ", "0912", 3.0), ("TIC", "X", at, " 20 ", "0912", 3.0), (None, None, None, "+30", None, 0.0),
             ("TIC", "X", at, "10", "0912", 3.0), ("TIC", "X", at, "anonymous", "0912", 3.0), ("TIC", "X", at, None, "0912", 3.0)]
    raw = spark.createDataFrame(calls, "op_name string, tp_name string, setup_time timestamp_ntz, op_ani string, "
                                       "called_number_in string, duration double")
    report = reports.fraud_report(raw, chosen, 4, "removed").collect()
    assert sorted((r["OP_ANI"], r["Duration"], r["prediction"], r["iteration"], r["kind"]) for r in report) == [
        (20, 3.0, 1, 4, "removed"), (20, 3.0, 1, 4, "removed"), (30, 0.0, 2, 4, "removed")]


def test_listed_callers_are_left_out(spark):
    listed = spark.createDataFrame([(1, " 989120000001 ", "manual", None), (2, "+989120000002", None, None), (3, "n/a", None, None)],
                                   "entry_id long, number string, reason string, added_at timestamp_ntz")
    callers = spark.createDataFrame([(989120000001,), (989120000002,), (989120000003,)], "OP_ANI long")
    assert [r[0] for r in exclusions.exclude_callers(callers, exclusions.exclusion_numbers(listed)).collect()] == [989120000003]


def test_shared_table_follows_a_change_of_its_input(spark, tmp_path):
    source = str(tmp_path / "numbers")
    spark.range(3).write.parquet(source)
    count = lambda: shared_table(spark, "numbers", source, lambda: spark.read.parquet(source)).count()
    assert (count(), count()) == (3, 3)
    spark.range(2).write.mode("append").parquet(source)
    assert count() == 5


def test_sweep_fits_several_k_at_a_time_with_the_same_scores(spark, monkeypatch):
    draw = np.random.default_rng(7)
    points = spark.createDataFrame([(k, Vectors.dense(*(draw.random(3) + 9 * (k % 3)))) for k in range(90)], ["OP_ANI", "standardized"])
    meet, fit = threading.Barrier(2), clustering.fit_dealt
    alone = [clustering.cluster_quality(points, replace(SETTINGS, k=k)).first() for k in (2, 3)]
    monkeypatch.setattr(clustering, "fit_dealt", lambda *a: (meet.wait(60), fit(*a))[1])  # fails unless two fits wait for each other
    swept = clustering.k_sweep(points, SETTINGS, 2, 3).orderBy("k").collect()
    assert all(tuple(a) == pytest.approx(tuple(b)) for a, b in zip(alone, swept, strict=True))


def test_a_fit_holds_the_vectors_itself(points, monkeypatch):
    """Given a persisted table, Spark ML would decode its rows in each step."""
    given, fit = [], clustering.KMeans.fit
    monkeypatch.setattr(clustering.KMeans, "fit", lambda self, rows: given.append(rows.storageLevel) or fit(self, rows))
    clustering.fit_kmeans(points, SETTINGS)
    persisted = clustering.dealt(points, SETTINGS).persist()
    clustering.fit_dealt(persisted, SETTINGS)
    persisted.unpersist()
    assert len(given) == 2 and not any(level.useMemory or level.useDisk for level in given)
