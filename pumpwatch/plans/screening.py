"""Fraud screening jobs over a folder of tables (``call_records``, ``exclusion_list``).

Each public function takes ``(spark, folder)`` and returns a DataFrame. The
typed call table and the feature table are written once per session (see
:mod:`pumpwatch.plans.store`) and shared by the later jobs.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from uuid import uuid4

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.operators import calls, clean, clustering, drift, exclusions, features, number_ranges, peel, profiles, reports, vectors
from pumpwatch.operators.clustering import KMeansSettings
from pumpwatch.plans.store import materialise, shared_table
from pumpwatch.schema import FEATURE_COLUMNS, HOME_OPERATOR, PEEL_MAX, REPORT_MAX
from pumpwatch.session import scratch_path
from pumpwatch.sources.call_files import read_raw_calls
from pumpwatch.sources.tables import read_table, table_path


# ---------------------------------------------------------------- inputs
def raw_calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_records")


def typed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The typed call table of ``folder``, written once and read back."""
    return shared_table(spark, "typed_calls", table_path(folder, "call_records"),
                        lambda: clean.stored_call_clean(raw_calls(spark, folder)))


def profiled_calls(spark: SparkSession, folder: str) -> DataFrame:
    return clean.profiling_base(typed_calls(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The caller feature table of ``folder``, written once and read back."""
    return shared_table(spark, "caller_features", table_path(folder, "call_records"),
                        lambda: features.caller_features(profiled_calls(spark, folder)))


def listed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return exclusions.exclusion_numbers(read_table(spark, folder, "exclusion_list"))


def scaled_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled vectors of every caller of the feature table (scaler fitted on all of them)."""
    return shared_table(spark, "scaled_callers", table_path(folder, "call_records"),
                        lambda: vectors.feature_standardise(feature_table(spark, folder))
                        .select("OP_ANI", "standardized"))


def screened_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled vectors of the callers that are not on the exclusion list."""
    return exclusions.exclude_callers(scaled_callers(spark, folder), listed_numbers(spark, folder))


# ---------------------------------------------------------------- cleaning
def call_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Typed call table (written), one row per call id."""
    return typed_calls(spark, folder)


def measure_null_fill(spark: SparkSession, folder: str) -> DataFrame:
    return clean.measure_null_fill(raw_calls(spark, folder))


def call_time_shift(spark: SparkSession, folder: str) -> DataFrame:
    return clean.call_time_shift(typed_calls(spark, folder))


def number_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    return clean.number_text_parse(raw_calls(spark, folder))


def call_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined calls, written apart from the clean table and read back."""
    return materialise(spark, clean.call_quarantine(typed_calls(spark, folder)), "call_quarantine")


def file_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file arrival report, written with the run and read back."""
    return materialise(spark, clean.file_arrival_audit(raw_calls(spark, folder)), "file_arrival_audit")


def exclusion_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return listed_numbers(spark, folder)


# ---------------------------------------------------------------- profiles and per-call context
def callee_zero_profile(spark, folder):
    return profiles.callee_zero_profile(profiled_calls(spark, folder))


def caller_zero_profile(spark, folder):
    return profiles.caller_zero_profile(profiled_calls(spark, folder))


def callee_answered_profile(spark, folder):
    return profiles.callee_answered_profile(profiled_calls(spark, folder))


def call_edges(spark, folder):
    return profiles.call_edges(profiled_calls(spark, folder))


def caller_daily_totals(spark, folder):
    return profiles.caller_daily_totals(profiled_calls(spark, folder))


def top_callees_by_callers(spark, folder, n: int = 20):
    return profiles.top_callees_by_callers(profiled_calls(spark, folder), n)


def approx_caller_degree(spark, folder):
    return profiles.approx_caller_degree(profiled_calls(spark, folder))


def call_gaps(spark, folder):
    return calls.call_gaps(profiled_calls(spark, folder))


def call_day_windows(spark, folder):
    return calls.call_day_windows(profiled_calls(spark, folder))


def distinct_callees_per_call(spark, folder):
    return calls.distinct_callees_per_call(profiled_calls(spark, folder))


def call_enriched(spark, folder):
    return calls.call_enriched(profiled_calls(spark, folder))


def caller_peak_calls(spark, folder):
    return calls.caller_peak_calls(profiled_calls(spark, folder))


def missed_call_callbacks(spark, folder):
    return calls.missed_call_callbacks(profiled_calls(spark, folder))


def called_number_ranges(spark, folder, percent: float = 1):
    return number_ranges.called_number_ranges(typed_calls(spark, folder), percent)


def second_of_day(spark, folder):
    return calls.second_of_day(profiled_calls(spark, folder))


def hour_bucket_label(spark, folder):
    return calls.hour_bucket_label(profiled_calls(spark, folder))


# ---------------------------------------------------------------- features
def caller_features(spark, folder):
    """The feature table (written), OP_ANI + 67 features."""
    return feature_table(spark, folder)


def _family(names):
    def job(spark, folder):
        return feature_table(spark, folder).select("OP_ANI", *names)
    return job


caller_volume_degree_features = _family(features.VOLUME_DEGREE)
caller_duration_features = _family(features.DURATION)
caller_day_features = _family(features.DAY)
caller_received_features = _family(features.RECEIVED)
caller_gap_features = _family(features.GAP)
caller_money_features = _family(features.MONEY)
caller_time_of_day_features = _family(features.TIME_OF_DAY)
hour_bucket_profile = _family(features.HOUR_PROFILE)
digit_histogram = _family(features.DIGITS)
caller_zero_features = _family(features.ZERO)


def caller_feature_drift(spark, folder, split_date=None):
    """Per caller and feature: value before and after ``split_date`` (default: the middle date)."""
    base = profiled_calls(spark, folder)
    split = split_date or drift.middle_date(base)
    if split is None:
        split = datetime(1970, 1, 1).date()
    return drift.caller_feature_drift(base, split)


def night_traffic_callers(spark, folder, share: float = 0.5):
    feats = feature_table(spark, folder)
    night = F.col("Occupation_rate_1_7_sum") + F.col("Occupation_rate_22_0_sum")
    return (feats.where(night >= F.lit(share))
            .select("OP_ANI", night.alias("night_share"), "call_count", "Calls_per_hour_1_7_sum"))


def feature_vector(spark, folder):
    return vectors.feature_vector(feature_table(spark, folder))


def feature_standardise(spark, folder):
    """Each caller's features divided by their deviations over all callers."""
    return scaled_callers(spark, folder).select("OP_ANI", vector_to_array("standardized").alias("standardized"))


def vectors_from_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """From a folder of call text files to each caller's features, plain and standardised.

    The feature table is written to ``features`` under ``out_dir`` (default: a new folder under the checkpoint root).
    """
    out = (out_dir or scratch_path(spark, "vectors")).rstrip("/")
    typed = materialise(spark, clean.stored_call_clean(read_raw_calls(spark, path)), "typed_calls")
    features.caller_features(clean.profiling_base(typed)).write.parquet(f"{out}/features")
    scaled = vectors.feature_standardise(spark.read.parquet(f"{out}/features"))
    return scaled.select("OP_ANI", *[vector_to_array(c).alias(c) for c in ("features", "standardized")])


def exclude_callers(spark, folder):
    return exclusions.exclude_callers(feature_table(spark, folder), listed_numbers(spark, folder)).select(
        "OP_ANI", "call_count")


# ---------------------------------------------------------------- clustering
def _settings(k: int = 2, init_steps: int | None = None) -> KMeansSettings:
    s = KMeansSettings(k=k)
    if init_steps is not None:
        s.init_steps = init_steps
    return s


def kmeans_labels(spark, folder, k: int = 2):
    points = screened_callers(spark, folder)
    model = clustering.fit_kmeans(points, _settings(k))
    return clustering.kmeans_labels(model, points)


def cluster_centres(spark, folder, k: int = 2):
    points = screened_callers(spark, folder)
    model = clustering.fit_kmeans(points, _settings(k))
    return clustering.cluster_centres(model, points)


def cluster_quality(spark, folder, k: int = 2):
    return clustering.cluster_quality(screened_callers(spark, folder), _settings(k))


def k_sweep(spark, folder, k_min: int = 2, k_max: int = 12):
    return clustering.k_sweep(screened_callers(spark, folder), _settings(), k_min, k_max)


def peel_clusters(spark, folder, k: int = 2):
    return peel.peel_clusters(screened_callers(spark, folder), _settings(k))


def cluster_stability(spark, folder, k: int = 2, seeds=(1, 2, 3, 4, 5)):
    """Agreement of the labels that k-means gives under several seeds; the labels of all seeds are written first."""
    points = screened_callers(spark, folder)
    path = scratch_path(spark, "seed_labels")
    for seed in seeds:
        model = clustering.fit_kmeans(points, replace(_settings(k), seed=seed))
        clustering.kmeans_labels(model, points).write.parquet(f"{path}/seed={seed}")
    return clustering.cluster_agreement(spark.read.parquet(path))


def keep_model(earlier: DataFrame, listed: DataFrame, path: str, settings: KMeansSettings) -> None:
    """Fit scaling and clusters on a feature table and save both under ``path``.

    The deviations cover all callers, the clusters those that are not ``listed`` (column ``number``).
    """
    assembled = vectors.assemble(earlier)
    scaler = vectors.fit_scaler(assembled)
    points = exclusions.exclude_callers(scaler.transform(assembled), listed)
    scaler.save(f"{path}/scaling")
    clustering.fit_kmeans(points, settings).save(f"{path}/clusters")


def label_with_model(spark: SparkSession, later: DataFrame, path: str) -> DataFrame:
    """``OP_ANI, prediction, distance, centre`` of each caller by the model saved under ``path``, without fitting anything."""
    points = StandardScalerModel.load(f"{path}/scaling").transform(vectors.assemble(later))
    centres = clustering.cluster_centres(KMeansModel.load(f"{path}/clusters"), points)
    return clustering.nearest_centre_labels(points, centres).join(F.broadcast(centres), "prediction").select(  # k rows
        "OP_ANI", "prediction", "distance", "centre")


def screen_new_calls(spark, folder, split=None, k: int = 2):
    """Label the callers of calls from the date ``split`` on with a model of the earlier calls (default: half-way).

    Both periods are profiled from their own calls alone, and callers on the exclusion list get no label.
    """
    first, last = typed_calls(spark, folder).agg(F.min("start_date"), F.max("start_date")).first()
    split = split or first + (last - first) // 2
    base, listed = profiled_calls(spark, folder), listed_numbers(spark, folder)
    period = lambda name, rows: materialise(spark, features.caller_features(base.where(rows)), name)
    path = scratch_path(spark, "model")
    keep_model(period("earlier_features", F.col("start_date") < F.lit(split)), listed, path, _settings(k))
    later = exclusions.exclude_callers(period("later_features", F.col("start_date") >= F.lit(split)), listed)
    return label_with_model(spark, later, path)


def screen_month(base: DataFrame, listed: DataFrame, month: date, path: str, settings: KMeansSettings) -> None:
    """Cluster the callers of one calendar month by that month's calls alone; write their labels to its folder under ``path``.

    Screening a month again replaces its labels; those of other months stay as they are.
    """
    spark = base.sparkSession
    feats = materialise(spark, features.caller_features(base.where(F.trunc("start_date", "month") == F.lit(month))), "month_features")
    points = materialise(spark, exclusions.exclude_callers(vectors.feature_standardise(feats).select("OP_ANI", "standardized"), listed), "month_points")
    if points.select(vector_to_array("standardized")).distinct().limit(2).count() < 2:
        labels = points.select("OP_ANI", F.lit(0).alias("prediction"))
    else:
        labels = clustering.kmeans_labels(clustering.fit_kmeans(points, settings), points)
    labels.write.mode("overwrite").parquet(f"{path}/month={month}")


def read_history(spark: SparkSession, path: str, report_max: int = REPORT_MAX) -> DataFrame:
    """The labels under ``path`` with cluster sizes, whether a caller is flagged (in a cluster below ``report_max``), and in how many months so far."""
    labels = spark.read.schema("OP_ANI long, prediction int, month date").parquet(path)
    sizes = labels.groupBy("month", "prediction").agg(F.count(F.lit(1)).alias("cluster_size"))
    so_far = Window.partitionBy("OP_ANI").orderBy("month")  # one row for each month of a caller
    return (labels.join(F.broadcast(sizes), ["month", "prediction"])  # k rows for each month
            .withColumn("flagged", F.col("cluster_size") < report_max)
            .select("month", "OP_ANI", "prediction", "cluster_size", "flagged", F.sum(F.col("flagged").cast("long")).over(so_far).alias("months_flagged")))


def screening_history(spark, folder, k: int = 2, report_max: int = REPORT_MAX, out_dir: str | None = None, init_steps: int | None = None):
    """Screen every month of the calls on its own and return the history, kept under ``out_dir`` (default: a new folder)."""
    path = out_dir or scratch_path(spark, "history")
    base, listed = profiled_calls(spark, folder), listed_numbers(spark, folder)
    profiled = profiles.answered(base).where(F.col("op_name") == HOME_OPERATOR)  # only their callers have features
    for row in profiled.select(F.trunc("start_date", "month").alias("month")).distinct().orderBy("month").collect():
        screen_month(base, listed, row["month"], path, _settings(k, init_steps))
    return read_history(spark, path, report_max)


# ---------------------------------------------------------------- the whole run
def fraud_screening_run(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 2,
                        init_steps: int | None = None, report_max: int | None = REPORT_MAX,
                        peel_max: int = PEEL_MAX, base_name: str = "call_records",
                        run_at: datetime | None = None, calls: DataFrame | None = None) -> DataFrame:
    """Raw calls to partitioned reports; returns one metrics row per clustering round.

    The calls are those of ``call_records`` in ``folder``, or ``calls`` if given,
    such as :func:`pumpwatch.sources.call_files.read_raw_calls` reads from text files.

    Adds the report (partitioned by iteration and kind) to ``report`` under
    ``out_dir`` (default: a new folder under the checkpoint root), and puts
    ``typed_calls``, ``quarantine``, ``features`` and ``metrics`` in a new
    ``run-...`` folder there, so that earlier runs stay as they are.
    """
    root = (out_dir or scratch_path(spark, "screening")).rstrip("/")
    out = f"{root}/run-{uuid4().hex[:12]}"
    run_at = run_at or datetime.now()
    raw = calls if calls is not None else raw_calls(spark, folder)
    clean.stored_call_clean(raw).write.parquet(f"{out}/typed_calls")
    typed = spark.read.parquet(f"{out}/typed_calls")
    clean.call_quarantine(typed).write.parquet(f"{out}/quarantine")
    features.caller_features(clean.profiling_base(typed)).write.parquet(f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    scaled = vectors.feature_standardise(feats).select("OP_ANI", "standardized")
    points = exclusions.exclude_callers(scaled, listed_numbers(spark, folder))
    settings = _settings(k, init_steps)
    metrics = []
    status = None
    rounds = peel.peel_rounds(points, settings, peel_max)
    while True:
        try:
            iteration, labelled, removed, model = next(rounds)
        except StopIteration as stop:
            status = stop.value
            break
        chosen = reports.select_small_clusters(labelled, report_max)
        reports.write_report(reports.fraud_report(raw, chosen, iteration, "cluster"),
                             f"{root}/report", base_name, k, run_at)
        if removed is not None:
            reports.write_report(reports.fraud_report(raw, removed, iteration + 1, "removed"),
                                 f"{root}/report", base_name, k, run_at)
        sil = clustering.silhouette(labelled)
        db = clustering.davies_bouldin(labelled).first()[0]
        sizes = labelled.groupBy("prediction").count()
        n_removed = 0 if removed is None else removed.count()
        metrics.append((iteration, k, int(labelled.count()), clustering.training_cost(model), sil, float(db),
                        int(sizes.count()), int(n_removed)))
    rows = [m + (status,) for m in metrics]
    summary = spark.createDataFrame(
        rows, "iteration int, k int, n_callers bigint, training_cost double, silhouette double, davies_bouldin double, "
              "clusters int, removed bigint, status string")
    summary.write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")
