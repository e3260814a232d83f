"""Ordered scans over keys of any size, cut into slices that tasks share evenly.

A window over one key puts all of its rows into one task. Here the rows of busy keys
are cut by key and order together, so such a key spreads over many slices. A window
then covers a key within one slice only, and what a slice needs from earlier ones,
such as the last row or a running sum, comes from a small table with one row for each
key and slice. Keys that fit a task's share stay whole: their rows move only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.plans.store import materialise

#: Rows that a task sorts at once. They fit into its memory; more would go through its disk.
TASK_ROWS = 500_000


#: The slice of keys that are not cut.
WHOLE = -1


def _tasks(rows: DataFrame, count: int) -> int:
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // TASK_ROWS))


def tasks_for(rows: DataFrame) -> int:
    """Tasks for sorting ``rows``: as many as the session's shuffles have, or more where these would get over TASK_ROWS each."""
    return _tasks(rows, rows.count())


def busy_keys(rows: DataFrame, key: str) -> list:
    """Keys with more rows than a task's share; so there are fewer of them than tasks."""
    count = rows.count()
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return [r[0] for r in sizes.where((F.col("_rows") > count / _tasks(rows, count)) & F.col(key).isNotNull()).collect()]


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows`` by ``keys`` over :func:`tasks_for` tasks; left to Spark where the session's number will do."""
    count = tasks_for(rows)
    return rows.repartition(count, *keys) if count > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def in_slices(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``slice``: rows of a key in a lower slice come before those in a higher one.

    Only busy keys are cut. Their rows are written, because the bounds of the slices are drawn anew each time a plan runs.
    """
    busy = busy_keys(rows, key)
    if not busy:
        return rows.withColumn("slice", F.lit(WHOLE))
    is_busy = F.coalesce(F.col(key).isin(busy), F.lit(False))
    cut = rows.where(is_busy)
    cut = materialise(rows.sparkSession, cut.repartitionByRange(tasks_for(cut), key, *order).withColumn("slice", F.spark_partition_id()), "slices")
    return rows.where(~is_busy).withColumn("slice", F.lit(WHOLE)).unionByName(cut)


def with_earlier(sliced: DataFrame, key: str, summary: Column, earlier: str, total: bool = False) -> DataFrame:
    """Add column ``earlier``: the ``summary`` (an aggregate) of the key's slice before, or with ``total`` its sum over all before.

    Null in a key's first slice.
    """
    before = Window.partitionBy(key).orderBy("slice")
    per_slice = sliced.where(F.col("slice") != WHOLE).groupBy(key, "slice").agg(summary.alias("_own"))
    carried = F.sum("_own").over(before.rowsBetween(Window.unboundedPreceding, -1)) if total else F.lag("_own").over(before)
    # Only a key that goes on from one slice to the next has a row: at most one for each slice.
    handed_on = per_slice.select(key, "slice", carried.alias(earlier)).where(F.col(earlier).isNotNull())
    return sliced.join(F.broadcast(handed_on), [key, "slice"], "left")
