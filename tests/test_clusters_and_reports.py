"""Peeling and the report folder on small rows made up for the tests."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from pumpwatch.operators import reports
from pumpwatch.operators.clustering import KMeansSettings, cluster_agreement
from pumpwatch.operators.peel import peel_clusters
from pumpwatch.plans import screening
from pumpwatch.schema import FEATURE_COLUMNS

SETTINGS = KMeansSettings(k=2, init_steps=2, max_iter=20)
REPORT = ("OP_Name string, TP_Name string, Setup_Time timestamp_ntz, OP_ANI long, Called_Number_IN string, "
          "Duration double, prediction int, iteration int, kind string")


def points(spark, places):
    return spark.createDataFrame([(k, Vectors.dense(x, y)) for k, (x, y) in enumerate(places)], ["OP_ANI", "standardized"])


def test_peeling_removes_the_small_cluster_then_is_stable(spark):
    crowd = [(0.0, k % 3) for k in range(12)] + [(10.0, k % 3) for k in range(12)]
    rows = peel_clusters(points(spark, crowd + [(1000.0, 0.0)]), SETTINGS, peel_max=10).collect()
    assert [r["OP_ANI"] for r in rows if r["kind"] == "removed"] == [24]
    assert {r["status"] for r in rows} == {"stable"}
    second = {r["OP_ANI"]: r["prediction"] for r in rows if r["kind"] == "cluster" and r["iteration"] == 2}
    assert len({second[k] for k in range(12)}) == 1 and second[0] != second[12] and len(second) == 24


@pytest.mark.parametrize("places, fits", [([(0, 0), (5, 5), (9, 1)], 1), ([(1, 1)] * 4, 0), ([], 0)])
def test_peeling_ends_when_no_two_callers_differ(spark, places, fits):
    df = points(spark, places or [(0, 0)]).limit(len(places))
    rows = peel_clusters(df, SETTINGS, peel_max=10).collect()
    assert len({r["iteration"] for r in rows if r["kind"] == "cluster"}) == fits
    assert {r["status"] for r in rows} <= {"exhausted"}


def test_report_runs_stay_apart(spark, tmp_path):
    path = str(tmp_path / "report")

    def write(base, k, iteration, callers, hour):
        rows = [("TIC", None, datetime(2022, 9, 1), c, "", 1.5, 0, iteration, "cluster") for c in callers]
        reports.write_report(spark.createDataFrame(rows, REPORT), path, base, k, datetime(2022, 11, 1, hour))

    def stored():
        return sorted((r["base"], r["k"], r["iteration"], r["OP_ANI"]) for r in reports.read_report(spark, path).collect())

    write("a", 2, 1, [1, 2], 8)
    write("a", 2, 2, [3], 8)
    write("b", 5, 1, [7], 8)
    assert stored() == [("a", 2, 1, 1), ("a", 2, 1, 2), ("a", 2, 2, 3), ("b", 5, 1, 7)]
    write("b", 5, 1, [8], 8)  # the same run again
    write("a", 2, 1, [4], 9)  # a later run
    assert stored() == [("a", 2, 1, 1), ("a", 2, 1, 2), ("a", 2, 1, 4), ("a", 2, 2, 3), ("b", 5, 1, 8)]
    assert spark.read.parquet(path).count() == 5


def rand_index(a, b):
    """Adjusted Rand index by looking at all pairs."""
    pairs = [(a[i] == a[j], b[i] == b[j]) for i in range(len(a)) for j in range(i)]
    both, one, other = (sum(map(f, pairs)) for f in (all, lambda p: p[0], lambda p: p[1]))
    chance = one * other / len(pairs) if pairs else 0
    scale = (one + other) / 2 - chance
    return (both - chance) / scale if scale else 1.0


def test_agreement_of_labellings(spark):
    draw = random.Random(3)
    first = [draw.randrange(4) if k > 8 else 9 for k in range(60)]
    labellings = {1: first, 2: [7 - x if x < 9 else 0 for x in first], 3: [draw.randrange(3) for _ in first], 4: [5] * 60}
    rows = [(seed, caller, label) for seed, labels in labellings.items() for caller, label in enumerate(labels)]
    got = {(r["seed_a"], r["seed_b"]): r for r in cluster_agreement(spark.createDataFrame(rows, "seed int, OP_ANI long, prediction int")).collect()}
    assert len(got) == 6 and got[1, 2]["ari"] == 1.0
    small = {seed: {k for k, x in enumerate(labels) if labels.count(x) <= 10} for seed, labels in labellings.items()}
    for (a, b), r in got.items():
        assert r["ari"] == pytest.approx(rand_index(labellings[a], labellings[b]))
        assert (r["n_callers"], r["small_a"], r["small_b"], r["small_both"]) == (60, len(small[a]), len(small[b]), len(small[a] & small[b]))
    one = spark.createDataFrame([(1, 5, 0), (2, 5, 1)], "seed int, OP_ANI long, prediction int")
    assert cluster_agreement(one).first()["ari"] == 1.0


def test_kept_model_labels_later_callers(spark, tmp_path):
    """Later callers are scaled by the deviations of the earlier ones, and each gets its nearest centre."""
    draw = random.Random(4)
    features = lambda callers: spark.createDataFrame([(c, *[float(draw.randrange(9) + 50 * (c % 2) * (k % 3 == 0)) if k else 1.0 for k in range(67)])
                                                      for c in callers], ["OP_ANI", *FEATURE_COLUMNS])
    earlier, later = features(range(60)).persist(), features(range(100, 130)).persist()
    path = str(tmp_path / "model")
    screening.keep_model(earlier, spark.createDataFrame([(3,)], "number long"), path, SETTINGS)
    got = {r["OP_ANI"]: r for r in screening.label_with_model(spark, later, path).collect()}
    deviations = np.std([r[1:] for r in earlier.collect()], axis=0, ddof=1)
    scale = np.divide(1, deviations, out=np.zeros(67), where=deviations > 0)
    centres = {r["prediction"]: np.array(r["centre"]) for r in got.values()}
    assert len(got) == 30 and len(centres) == 2
    for row in later.collect():
        distances = {label: float(((np.array(row[1:]) * scale - centre) ** 2).sum()) for label, centre in centres.items()}
        own = got[row["OP_ANI"]]
        assert own["distance"] == pytest.approx(min(distances.values())) and own["distance"] == pytest.approx(distances[own["prediction"]])


def test_report_without_chosen_callers_reads_back_empty(spark, tmp_path):
    path = str(tmp_path / "report")
    for _ in range(2):  # the run and its repeat
        reports.write_report(spark.createDataFrame([], REPORT), path, "a", 2, datetime(2022, 11, 1, 8))
    back = reports.read_report(spark, path)
    assert back.columns == [*reports.REPORT_COLUMNS, "base", "k", "run_at"] and back.count() == 0
