"""Cluster sizes, choice of clusters to report, and the call-level fraud report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.numbers import whole_number
from pumpwatch.schema import REPORT_MAX

REPORT_COLUMNS = ["OP_Name", "TP_Name", "Setup_Time", "OP_ANI", "Called_Number_IN", "Duration",
                  "prediction", "iteration", "kind"]

#: A written report; declared, since a folder whose runs chose no caller holds no file to learn it from.
REPORT_SCHEMA = ("OP_Name string, TP_Name string, Setup_Time timestamp_ntz, OP_ANI bigint, Called_Number_IN string, Duration double, "
                 "prediction int, base string, k int, run_at timestamp, run string, iteration int, kind string")


def stand_in_labels(features: DataFrame, modulus: int = 7) -> DataFrame:
    """Deterministic labels ``OP_ANI mod modulus`` (non-negative) for checks of the report steps."""
    return features.select("OP_ANI", F.pmod("OP_ANI", F.lit(modulus)).cast("int").alias("prediction"))


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Callers per label, smallest first (ties by label)."""
    return (labels.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("count", "prediction"))


def small_cluster_labels(labels: DataFrame, limit: int | None, inclusive: bool = False) -> DataFrame:
    sizes = labels.groupBy("prediction").agg(F.count(F.lit(1)).alias("_n"))
    if limit is None:
        return sizes.select("prediction")
    keep = (F.col("_n") <= limit) if inclusive else (F.col("_n") < limit)
    return sizes.where(keep).select("prediction")


def select_small_clusters(labels: DataFrame, report_max: int | None = REPORT_MAX) -> DataFrame:
    """Callers of clusters with fewer than ``report_max`` callers (None: every cluster).

    The chosen labels (at most k rows) are semi-joined back, so no label list
    travels through the driver.
    """
    chosen = small_cluster_labels(labels, report_max)
    # At most one row per label: bounded by k, safe to broadcast.
    return labels.join(F.broadcast(chosen), "prediction", "left_semi").select("OP_ANI", "prediction")


def fraud_report(raw: DataFrame, chosen: DataFrame, iteration: int = 1,
                 kind: str = "cluster") -> DataFrame:
    """Every raw call (repeats, any operator, any duration) of the chosen callers.

    ``chosen`` has ``OP_ANI`` and ``prediction``; it grows with the callers,
    so the join strategy is left to the planner (AQE splits a skewed caller).
    """
    calls = raw.select(
        F.col("op_name").alias("OP_Name"), F.col("tp_name").alias("TP_Name"),
        F.col("setup_time").alias("Setup_Time"), whole_number("op_ani").alias("OP_ANI"),
        F.col("called_number_in").alias("Called_Number_IN"), F.col("duration").alias("Duration"))
    joined = calls.join(chosen.select("OP_ANI", "prediction"), "OP_ANI", "inner")
    return joined.select(
        "OP_Name", "TP_Name", "Setup_Time", "OP_ANI", "Called_Number_IN", "Duration",
        F.col("prediction").cast("int").alias("prediction"),
        F.lit(iteration).cast("int").alias("iteration"), F.lit(kind).alias("kind"))


def partner_flagged_traffic(calls: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per transit partner, its answered calls and those of the ``flagged`` callers (distinct ``OP_ANI``), with duration and money.

    Partners are told apart by their exact names; null is one of them. Calls are
    summed by partner and caller first, so a busy caller meets its flag once.
    """
    money = ["op_price", "tp_price", "cost_in", "cost_out"]
    sums = calls.where(F.col("duration") > 0).groupBy("tp_name", "op_ani").agg(
        F.count(F.lit(1)).alias("calls"), *[F.sum(c).alias(c) for c in ["duration", *money]])
    marked = sums.join(flagged.select(F.col("OP_ANI").alias("op_ani"), F.lit(True).alias("is_flagged")), "op_ani", "left")
    of_flagged = lambda c: F.coalesce(F.sum(F.when(F.col("is_flagged"), F.col(c))), F.lit(0))
    return marked.groupBy("tp_name").agg(
        F.sum("calls").alias("calls"), F.sum("duration").alias("dur_sum"), of_flagged("calls").alias("flagged_calls"),
        of_flagged("duration").alias("flagged_dur_sum"), *[of_flagged(c).alias(f"flagged_{c}") for c in money])


def write_report(report: DataFrame, path: str, base: str, k: int, run_at) -> None:
    """Write ``report`` to its run's folder under ``path``, partitioned by iteration and kind.

    A run is known by ``base``, ``k`` and ``run_at``. Written again, it replaces its
    own partitions; other runs stay as they are, and any reader sees each row once.
    """
    (report.withColumn("base", F.lit(base)).withColumn("k", F.lit(k).cast("int"))
           .withColumn("run_at", F.lit(run_at).cast("timestamp"))
           .withColumn("run", F.concat_ws("-", F.lit(base), F.lit(k), F.date_format("run_at", "yyyyMMdd'T'HHmmss.SSSSSS")))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "iteration", "kind").parquet(path))


def read_report(spark, path: str) -> DataFrame:
    """Read a report folder back with its partition and run columns; runs stand side by side, and without any chosen caller there are no rows."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS, "base", "k", "run_at")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Over a ``labels`` relation (OP_ANI, prediction) and the raw ``call_records`` view.
CLUSTER_SIZES_SQL = "SELECT prediction, count(*) AS count FROM labels GROUP BY prediction"

SELECT_SMALL_CLUSTERS_SQL = """
SELECT OP_ANI, prediction FROM labels
WHERE prediction IN (SELECT prediction FROM labels GROUP BY prediction HAVING count(*) < 1000)
"""

FRAUD_REPORT_SQL = f"""
WITH chosen AS ({SELECT_SMALL_CLUSTERS_SQL})
SELECT r.op_name AS OP_Name, r.tp_name AS TP_Name, r.setup_time AS Setup_Time, c.OP_ANI,
       r.called_number_in AS Called_Number_IN, r.duration AS Duration, c.prediction,
       1 AS iteration, 'cluster' AS kind
FROM call_records r
JOIN chosen c ON CASE WHEN regexp_full_match(trim(r.op_ani), '[+-]?[0-9]+')
                      THEN TRY_CAST(trim(r.op_ani) AS BIGINT) END = c.OP_ANI
"""
