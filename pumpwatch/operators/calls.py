"""Per-call context of answered calls: gaps, day windows and caller roll-ups.

A caller may make a large share of all calls, even on one day. The calls of such callers
are therefore scanned in slices of time (:mod:`pumpwatch.functions.slices`): each slice
learns the caller's last call before it. Sums per caller-day are aggregates, joined back.

Answered calls are those of :func:`pumpwatch.operators.clean.profiling_base`
with duration > 0, every operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.functions.bands import hour_band
from pumpwatch.functions.clock import epoch_seconds, utc_date, utc_hour, utc_second_of_day
from pumpwatch.functions.slices import in_slices, spread, with_earlier
from pumpwatch.operators.clean import PROFILING_BASE_SQL
from pumpwatch.operators import profiles
from pumpwatch.schema import HOME_OPERATOR


def sliced_calls(base: DataFrame) -> DataFrame:
    """Answered calls, those of busy callers in slices of time."""
    return in_slices(profiles.answered(base), "op_ani", ["start_time", "call_id"])


def with_gaps(calls: DataFrame) -> DataFrame:
    """Add gap and gap_day, seconds since the caller's previous call, to :func:`sliced_calls`; a caller's calls of one slice stay in one task."""
    scanned = with_earlier(spread(calls, "op_ani", "slice"), "op_ani", F.max("start_time"), "_handed_on")
    previous = F.coalesce(F.lag("start_time").over(Window.partitionBy("op_ani", "slice").orderBy("start_time", "call_id")), "_handed_on")
    gap = F.coalesce(epoch_seconds("start_time") - epoch_seconds("_previous"), F.lit(0)).cast("bigint")
    return (scanned.withColumn("_previous", previous).withColumn("gap", gap)
            .withColumn("gap_day", F.when(utc_date("_previous") == utc_date("start_time"), F.col("gap")).otherwise(F.lit(0).cast("bigint")))
            .drop("_previous", "_handed_on"))


def answered_context(base: DataFrame, operator: str = HOME_OPERATOR) -> DataFrame:
    """Answered calls with gap, gap_day, day_dur_sum, day_calls and caller_dur_sum.

    ``first_op_call_of_day`` marks the first call of ``operator`` on each
    caller-day (ordering start_time, then call_id), so active days of that
    operator are counted without a distinct aggregate.
    """
    calls = sliced_calls(base)
    place = F.struct("start_time", "call_id")
    days = calls.groupBy("op_ani", "start_date").agg(
        F.sum("duration").alias("day_dur_sum"), F.count(F.lit(1)).alias("day_calls"),
        F.min(F.when(F.col("op_name") == F.lit(operator), place)).alias("_first_op"))
    # One row for each active day of a caller.
    days = days.withColumn("caller_dur_sum", F.sum("day_dur_sum").over(Window.partitionBy("op_ani")))
    return (with_gaps(calls).join(days, ["op_ani", "start_date"])
            .withColumn("first_op_call_of_day", F.coalesce(place == F.col("_first_op"), F.lit(False)))
            .drop("_first_op", "slice"))


def caller_peak_calls(base: DataFrame) -> DataFrame:
    """``op_ani, peak_calls, peak_at``: the most answered calls of a caller at one instant, and the first such instant.

    A call runs from its start for its duration, rounded up to whole seconds, end
    excluded. Starts and ends are summed in the order of time.
    """
    start = F.unix_micros("start_time")
    end = start + F.ceil("duration").cast("bigint") * 1_000_000
    events = (profiles.answered(base).select("op_ani", F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias("e"))
        .groupBy("op_ani", "e.at").agg(F.sum("e.change").alias("change")))
    scanned = with_earlier(in_slices(events, "op_ani", ["at"]), "op_ani", F.sum("change"), "running_before", total=True)
    running = F.sum("change").over(Window.partitionBy("op_ani", "slice").orderBy("at")) + F.coalesce("running_before", F.lit(0))
    most = F.max(F.struct(F.col("running"), (-F.col("at")).alias("first")))
    return (scanned.select("op_ani", "at", running.alias("running")).groupBy("op_ani").agg(most.alias("most"))
            .select("op_ani", F.col("most.running").alias("peak_calls"), F.timestamp_micros(-F.col("most.first")).alias("peak_at")))


def missed_call_callbacks(base: DataFrame) -> DataFrame:
    """Per caller with unanswered attempts: how many of them the called numbers later returned, and those calls.

    An attempt is returned by any later answered call from its callee to its
    caller. So per pair of numbers only the first attempt and the last call back
    matter: an attempt before that call is returned, a call after that attempt
    returns one. No attempt is matched with single calls.
    """
    missed, back = profiles.is_zero(), profiles.is_answered()
    calls = base.select(
        F.when(missed, F.col("op_ani")).otherwise(F.col("called_number")).alias("owner"),
        F.when(missed, F.col("called_number")).otherwise(F.col("op_ani")).alias("other"), "start_time", "duration")
    pairs = calls.groupBy("owner", "other").agg(F.min(F.when(missed, F.col("start_time"))).alias("first_missed"),
                                                F.max(F.when(back, F.col("start_time"))).alias("last_back"))
    returned = missed & (F.col("start_time") < F.col("last_back"))
    returning = back & (F.col("start_time") > F.col("first_missed"))
    # Summed by pair first: a busy number has few rows left for the second sum.
    by_pair = calls.join(pairs.where("first_missed is not null"), ["owner", "other"]).groupBy("owner", "other").agg(
        F.count_if(missed).alias("missed"), F.count_if(returned).alias("returned"), F.count_if(returning).alias("back_calls"),
        F.sum(F.when(returning, F.col("duration")).otherwise(0.0)).alias("back_dur_sum"))
    return by_pair.groupBy(F.col("owner").alias("op_ani")).agg(
        F.sum("missed").alias("missed"), F.sum("returned").alias("returned"), F.count_if(F.col("back_calls") > 0).alias("numbers_back"),
        F.sum("back_calls").alias("back_calls"), F.sum("back_dur_sum").alias("back_dur_sum"))


def call_gaps(base: DataFrame) -> DataFrame:
    """Seconds since the caller's previous answered call, overall and within the UTC day."""
    return answered_context(base).select("call_id", "op_ani", "gap", "gap_day")


def call_day_windows(base: DataFrame) -> DataFrame:
    """Caller's total answered duration; duration sum and call count of the caller's day."""
    return answered_context(base).select("call_id", "op_ani", "caller_dur_sum", "day_dur_sum", "day_calls")


def distinct_callees_per_call(base: DataFrame) -> DataFrame:
    """Distinct callees reached by the call's caller with answered calls."""
    degree = profiles.caller_answered_degree(base)
    return profiles.answered(base).select("call_id", "op_ani").join(degree, "op_ani", "left").select(
        "call_id", "op_ani", F.coalesce("n_callees", F.lit(0)).cast("bigint").alias("n_callees"))


def second_of_day(base: DataFrame) -> DataFrame:
    """Second of the UTC day at which each answered call starts and ends."""
    return profiles.answered(base).select(
        "call_id",
        utc_second_of_day("start_time").alias("start_sec"),
        utc_second_of_day("end_time").alias("end_sec"))


def hour_bucket_label(base: DataFrame) -> DataFrame:
    """UTC hour band in which each answered call starts."""
    return profiles.answered(base).select("call_id", hour_band(utc_hour("start_time")).alias("hour_band"))


def caller_rollups(base: DataFrame) -> DataFrame:
    """Per caller: answered degree, roll-up as a callee, zero-call roll-ups both ways."""
    degree = profiles.caller_answered_degree(base)
    recv = profiles.callee_answered_profile(base).select(
        F.col("called_number").alias("op_ani"),
        F.col("n_callers").alias("recv_callers"), F.col("n_calls").alias("recv_calls"),
        F.col("dur_sum").alias("recv_dur_sum"), F.col("dur_avg").alias("recv_dur_avg"),
        F.col("dur_std").alias("recv_dur_std"))
    zero = profiles.caller_zero_profile(base).select(
        "op_ani", F.col("n_callees").alias("zero_callees"), F.col("n_calls").alias("zero_calls"))
    recv_zero = profiles.callee_zero_profile(base).select(
        F.col("called_number").alias("op_ani"),
        F.col("n_callers").alias("recv_zero_callers"), F.col("n_calls").alias("recv_zero_calls"))
    callers = degree
    for other in (recv, zero, recv_zero):
        callers = callers.join(other, "op_ani", "left")
    return callers


_ROLLUP_COUNTS = ["n_callees", "recv_callers", "recv_calls", "zero_callees", "zero_calls",
                  "recv_zero_callers", "recv_zero_calls"]
_ROLLUP_DOUBLES = ["recv_dur_sum", "recv_dur_avg", "recv_dur_std"]


def call_enriched(base: DataFrame) -> DataFrame:
    """Each answered call with its gaps, day windows and its caller's roll-ups (0 if none)."""
    ctx = answered_context(base)
    rolled = ctx.join(caller_rollups(base), "op_ani", "left")
    return rolled.select(
        "call_id", "op_ani", "gap", "gap_day", "day_dur_sum", "day_calls",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in _ROLLUP_COUNTS[:3]],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in _ROLLUP_DOUBLES],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in _ROLLUP_COUNTS[3:]])


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: Answered calls with caller-wide windows (no day split), as the plain statement of the rules.
CONTEXT_SQL = f"""
{PROFILING_BASE_SQL},
ans AS (SELECT * FROM base WHERE duration > 0),
ctx AS (
  SELECT *,
    coalesce(start_sec - lag(start_sec) OVER (PARTITION BY op_ani ORDER BY start_time, call_id), 0) AS gap,
    coalesce(start_sec - lag(start_sec) OVER (PARTITION BY op_ani, start_date ORDER BY start_time, call_id), 0) AS gap_day,
    sum(duration) OVER (PARTITION BY op_ani) AS caller_dur_sum,
    sum(duration) OVER (PARTITION BY op_ani, start_date) AS day_dur_sum,
    count(*) OVER (PARTITION BY op_ani, start_date) AS day_calls
  FROM ans),
degree AS (SELECT op_ani, count(DISTINCT called_number) AS n_callees FROM ans GROUP BY op_ani),
recv AS (SELECT called_number, count(DISTINCT op_ani) AS recv_callers, count(*) AS recv_calls,
                sum(duration) AS recv_dur_sum, avg(duration) AS recv_dur_avg,
                coalesce(stddev_samp(duration), 0) AS recv_dur_std FROM ans GROUP BY called_number),
zero AS (SELECT op_ani, count(DISTINCT called_number) AS zero_callees, count(*) AS zero_calls
         FROM base WHERE duration = 0 GROUP BY op_ani),
recv_zero AS (SELECT called_number, count(DISTINCT op_ani) AS recv_zero_callers, count(*) AS recv_zero_calls
              FROM base WHERE duration = 0 GROUP BY called_number),
enriched AS (
  SELECT ctx.*, coalesce(d.n_callees, 0) AS n_callees,
         coalesce(r.recv_callers, 0) AS recv_callers, coalesce(r.recv_calls, 0) AS recv_calls,
         coalesce(r.recv_dur_sum, 0) AS recv_dur_sum, coalesce(r.recv_dur_avg, 0) AS recv_dur_avg,
         coalesce(r.recv_dur_std, 0) AS recv_dur_std,
         coalesce(z.zero_callees, 0) AS zero_callees, coalesce(z.zero_calls, 0) AS zero_calls,
         coalesce(rz.recv_zero_callers, 0) AS recv_zero_callers, coalesce(rz.recv_zero_calls, 0) AS recv_zero_calls
  FROM ctx LEFT JOIN degree d ON ctx.op_ani = d.op_ani
           LEFT JOIN recv r ON ctx.op_ani = r.called_number
           LEFT JOIN zero z ON ctx.op_ani = z.op_ani
           LEFT JOIN recv_zero rz ON ctx.op_ani = rz.called_number)
"""

CALL_GAPS_SQL = f"WITH {CONTEXT_SQL} SELECT call_id, op_ani, gap, gap_day FROM ctx"

CALL_DAY_WINDOWS_SQL = f"WITH {CONTEXT_SQL} SELECT call_id, op_ani, caller_dur_sum, day_dur_sum, day_calls FROM ctx"

DISTINCT_CALLEES_PER_CALL_SQL = f"WITH {CONTEXT_SQL} SELECT call_id, op_ani, n_callees FROM enriched"

CALL_ENRICHED_SQL = f"""
WITH {CONTEXT_SQL}
SELECT call_id, op_ani, gap, gap_day, day_dur_sum, day_calls, n_callees, recv_callers, recv_calls,
       recv_dur_sum, recv_dur_avg, recv_dur_std, zero_callees, zero_calls, recv_zero_callers, recv_zero_calls
FROM enriched
"""

SECOND_OF_DAY_SQL = f"""
WITH {PROFILING_BASE_SQL}
SELECT call_id, start_sec - CAST(epoch(CAST(start_date AS TIMESTAMP)) AS BIGINT) AS start_sec,
       CAST(floor(epoch(end_time)) AS BIGINT) - CAST(epoch(CAST(end_date AS TIMESTAMP)) AS BIGINT) AS end_sec
FROM base WHERE duration > 0
"""

HOUR_BUCKET_LABEL_SQL = f"""
WITH {PROFILING_BASE_SQL}
SELECT call_id, CASE WHEN hour(start_time) BETWEEN 1 AND 7 THEN '1-7'
                     WHEN hour(start_time) BETWEEN 8 AND 9 THEN '8-9'
                     WHEN hour(start_time) BETWEEN 10 AND 13 THEN '10-13'
                     WHEN hour(start_time) BETWEEN 14 AND 19 THEN '14-19'
                     WHEN hour(start_time) BETWEEN 20 AND 21 THEN '20-21'
                     ELSE '22-0' END AS hour_band
FROM base WHERE duration > 0
"""

CALLER_PEAK_CALLS_SQL = f"""
WITH {PROFILING_BASE_SQL},
c AS (SELECT op_ani, epoch_us(start_time) AS s, epoch_us(start_time) + CAST(ceil(duration) AS BIGINT) * 1000000 AS e FROM base WHERE duration > 0),
running AS (SELECT a.op_ani, a.s, (SELECT count(*) FROM c b WHERE b.op_ani = a.op_ani AND b.s <= a.s AND b.e > a.s) AS n
            FROM (SELECT DISTINCT op_ani, s FROM c) a)
SELECT op_ani, max(n) AS peak_calls, make_timestamp(arg_min(s, (-n, s))) AS peak_at FROM running GROUP BY op_ani
"""

MISSED_CALL_CALLBACKS_SQL = f"""
WITH {PROFILING_BASE_SQL},
m AS (SELECT op_ani, called_number, start_time,
        EXISTS (SELECT 1 FROM base b WHERE b.duration > 0 AND b.op_ani = z.called_number AND b.called_number = z.op_ani
                AND b.start_time > z.start_time) AS returned
      FROM base z WHERE duration = 0),
k AS (SELECT b.called_number AS op_ani, b.op_ani AS number, b.duration FROM base b
      WHERE b.duration > 0 AND EXISTS (SELECT 1 FROM base z WHERE z.duration = 0 AND z.op_ani = b.called_number
                                       AND z.called_number = b.op_ani AND z.start_time < b.start_time)),
back AS (SELECT op_ani, count(DISTINCT number) AS numbers_back, count(*) AS back_calls, sum(duration) AS back_dur_sum FROM k GROUP BY op_ani)
SELECT m.op_ani, count(*) AS missed, count_if(returned) AS returned, coalesce(any_value(numbers_back), 0) AS numbers_back,
       coalesce(any_value(back_calls), 0) AS back_calls, coalesce(any_value(back_dur_sum), 0) AS back_dur_sum
FROM m LEFT JOIN back ON m.op_ani = back.op_ani GROUP BY m.op_ani
"""
