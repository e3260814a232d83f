"""Roll-ups of profiled calls by caller, by callee and by caller-callee pair.

Each is a plain ``groupBy().agg()``: Spark aggregates partially before the
shuffle, so a number that makes or receives a large share of all calls costs
one partial row per task, not one task holding its calls. Distinct counts use
Spark's two-level distinct aggregation (first by key and counted value).
Input is :func:`pumpwatch.operators.clean.profiling_base`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pumpwatch.operators.clean import PROFILING_BASE_SQL



def is_answered() -> Column:
    return F.col("duration") > 0


def is_zero() -> Column:
    return F.col("duration") == 0


def std0(c: str | Column) -> Column:
    """Sample deviation, 0 where it is undefined (one value)."""
    return F.coalesce(F.stddev_samp(c), F.lit(0.0))


def answered(base: DataFrame) -> DataFrame:
    return base.where(is_answered())


def zero_calls(base: DataFrame) -> DataFrame:
    return base.where(is_zero())


def call_edges(base: DataFrame) -> DataFrame:
    """One row per (caller, callee) pair: zero calls, answered calls, answered duration."""
    return base.groupBy("op_ani", "called_number").agg(
        F.count_if(is_zero()).alias("n_zero"),
        F.count_if(is_answered()).alias("n_answered"),
        F.coalesce(F.sum(F.when(is_answered(), F.col("duration"))), F.lit(0.0)).alias("dur_sum"))


def callee_zero_profile(base: DataFrame) -> DataFrame:
    """Per callee: distinct callers and calls among its unanswered attempts."""
    return zero_calls(base).groupBy("called_number").agg(
        F.count_distinct("op_ani").alias("n_callers"),
        F.count(F.lit(1)).alias("n_calls"))


def caller_zero_profile(base: DataFrame) -> DataFrame:
    """Per caller: distinct callees and calls among its unanswered attempts."""
    return zero_calls(base).groupBy("op_ani").agg(
        F.count_distinct("called_number").alias("n_callees"),
        F.count(F.lit(1)).alias("n_calls"))


def callee_answered_profile(base: DataFrame) -> DataFrame:
    """Per callee: distinct callers, answered calls, duration sum/mean/sample deviation."""
    return answered(base).groupBy("called_number").agg(
        F.count_distinct("op_ani").alias("n_callers"),
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("duration").alias("dur_sum"),
        F.avg("duration").alias("dur_avg"),
        std0("duration").alias("dur_std"))


def caller_answered_degree(base: DataFrame) -> DataFrame:
    """Per caller: distinct callees of its answered calls (every operator)."""
    return answered(base).groupBy("op_ani").agg(
        F.count_distinct("called_number").alias("n_callees"))


def caller_daily_totals(base: DataFrame) -> DataFrame:
    """Per caller and UTC day: answered and zero calls, answered duration, distinct callees."""
    return base.groupBy("op_ani", "start_date").agg(
        F.count_if(is_answered()).alias("answered"),
        F.count_if(is_zero()).alias("zero"),
        F.coalesce(F.sum(F.when(is_answered(), F.col("duration"))), F.lit(0.0)).alias("dur_sum"),
        F.count_distinct("called_number").alias("callees"))


def top_callees_by_callers(base: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` callees reached by most distinct callers, with calls and duration.

    Spark plans ``orderBy().limit(n)`` as a per-task top-n merged once, so only
    ``n`` rows per task move.
    """
    per_callee = answered(base).groupBy("called_number").agg(
        F.count_distinct("op_ani").alias("callers"),
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration").alias("dur_sum"))
    order = [F.col("callers").desc(), F.col("calls").desc(), F.col("called_number").asc()]
    top = per_callee.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "called_number", "callers", "calls", "dur_sum")


def approx_caller_degree(base: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per caller: HyperLogLog++ estimate of distinct callees, exact answered calls.

    A sketch holds at most 2**``log2_size`` registers and stays small for callers
    with few callees, so the estimate avoids the shuffle by (caller, callee) of an exact distinct count.
    """
    return answered(base).groupBy("op_ani").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("called_number", log2_size)).cast("bigint").alias("callees_approx"),
        F.count(F.lit(1)).alias("calls"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CALLEE_ZERO_PROFILE_SQL = f"""
WITH {PROFILING_BASE_SQL}
SELECT called_number, count(DISTINCT op_ani) AS n_callers, count(*) AS n_calls
FROM base WHERE duration = 0 GROUP BY called_number
"""

CALLER_ZERO_PROFILE_SQL = f"""
WITH {PROFILING_BASE_SQL}
SELECT op_ani, count(DISTINCT called_number) AS n_callees, count(*) AS n_calls
FROM base WHERE duration = 0 GROUP BY op_ani
"""

CALLEE_ANSWERED_PROFILE_SQL = f"""
WITH {PROFILING_BASE_SQL}
SELECT called_number, count(DISTINCT op_ani) AS n_callers, count(*) AS n_calls, sum(duration) AS dur_sum,
       avg(duration) AS dur_avg, coalesce(stddev_samp(duration), 0) AS dur_std
FROM base WHERE duration > 0 GROUP BY called_number
"""

CALL_EDGES_SQL = f"""
WITH {PROFILING_BASE_SQL}
SELECT op_ani, called_number, count(*) FILTER (WHERE duration = 0) AS n_zero,
       count(*) FILTER (WHERE duration > 0) AS n_answered,
       coalesce(sum(duration) FILTER (WHERE duration > 0), 0) AS dur_sum
FROM base GROUP BY op_ani, called_number
"""

CALLER_DAILY_TOTALS_SQL = f"""
WITH {PROFILING_BASE_SQL}
SELECT op_ani, start_date, count(*) FILTER (WHERE duration > 0) AS answered,
       count(*) FILTER (WHERE duration = 0) AS zero,
       coalesce(sum(duration) FILTER (WHERE duration > 0), 0) AS dur_sum,
       count(DISTINCT called_number) AS callees
FROM base GROUP BY op_ani, start_date
"""

TOP_CALLEES_BY_CALLERS_SQL = f"""
WITH {PROFILING_BASE_SQL},
per AS (SELECT called_number, count(DISTINCT op_ani) AS callers, count(*) AS calls, sum(duration) AS dur_sum
        FROM base WHERE duration > 0 GROUP BY called_number)
SELECT CAST(row_number() OVER (ORDER BY callers DESC, calls DESC, called_number) AS INTEGER) AS rank,
       called_number, callers, calls, dur_sum
FROM per ORDER BY callers DESC, calls DESC, called_number LIMIT 20
"""
