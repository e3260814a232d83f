"""Ranges of called numbers that draw many calls, as blocks of neighbouring numbers that can be barred together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.plans.store import materialise


def choose_ranges(covered: dict[str, int], least: float) -> list[str]:
    """Choose prefixes from the longest to the shortest that have ``least`` calls outside the longer ones chosen before.

    ``covered`` has the calls of every prefix with ``least`` calls or more.
    """
    left, chosen = dict(covered), []
    for prefix in sorted(covered, key=len, reverse=True):
        if left[prefix] >= least:
            chosen.append(prefix)
            for length in range(1, len(prefix)):
                left[prefix[:length]] -= left[prefix]
    return chosen


def called_number_ranges(calls: DataFrame, percent: float = 1) -> DataFrame:
    """``prefix, calls, callers, numbers, dur_sum`` of each range with at least ``percent`` per cent of the answered calls.

    A call counts in the longest range that covers its number only. Calls of
    unknown callers, without a start or to unknown numbers are left out.
    """
    if percent <= 0:
        raise ValueError("percent must be above 0")
    answered = calls.where((F.col("op_ani") > 0) & F.col("start_time").isNotNull() & (F.col("duration") > 0) & (F.col("called_number") > 0))
    pairs = materialise(calls.sparkSession, answered.groupBy(F.col("called_number").cast("string").alias("number"), "op_ani").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("dur_sum")), "called_pairs")
    least = (pairs.agg(F.sum("calls")).first()[0] or 0) * percent / 100
    prefixes = F.transform(F.sequence(F.lit(1), F.length("number")), lambda n: F.substring("number", F.lit(1), n))
    covered = (pairs.groupBy("number").agg(F.sum("calls").alias("calls")).select(F.explode(prefixes).alias("prefix"), "calls")
               .groupBy("prefix").agg(F.sum("calls").alias("calls")).where(F.col("calls") >= least))
    # At most 100 / percent prefixes of each length have so many calls, however many numbers there are.
    chosen = choose_ranges({row["prefix"]: row["calls"] for row in covered.collect()}, least)
    longest = F.lit(None).cast("string")
    for length in sorted({len(prefix) for prefix in chosen}):
        start = F.substring("number", 1, length)
        longest = F.when(start.isin([p for p in chosen if len(p) == length]), start).otherwise(longest)
    return (pairs.withColumn("prefix", longest).where("prefix is not null").groupBy("prefix").agg(
        F.sum("calls").alias("calls"), F.count_distinct("op_ani").alias("callers"), F.count_distinct("number").alias("numbers"),
        F.sum("dur_sum").alias("dur_sum")))
