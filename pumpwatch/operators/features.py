"""The 67 caller features that feed fraud clustering.

Per-call context (gaps, day sums, calls per day, distinct callees) covers the
answered calls of every operator; the aggregates then keep the calls of the
home operator only. The aggregation runs once over per-call rows, while a
caller's calls still lie together, so the wide partial sums number little more than
the callers. What does not depend on the call row (days, degrees, received
calls, zero calls) is aggregated on its own and joined per caller afterwards,
which is the same result as joining it to every call first but moves one row
per caller instead of one per call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.functions.clock import utc_hour, utc_second_of_day
from pumpwatch.operators import calls as call_ops
from pumpwatch.operators import profiles
from pumpwatch.operators.profiles import std0
from pumpwatch.schema import COUNT_FEATURES, FEATURE_COLUMNS, HOME_OPERATOR, HOUR_BANDS

_MONEY = [("op_price", "OP_Price"), ("tp_price", "TP_Price"), ("cost_in", "Cost_IN"), ("cost_out", "Cost_OUT")]
_DIGITS = list("987654321")

VOLUME_DEGREE = ["Days_Spoken_Count", "call_count", "ANUMS_per_BNUM_count", "BNUMS_per_ANUM_count",
                 "Nrotations", "BNUMS_per_ANUM_All_count"]
DURATION = ["Duration_sum", "Duration_avg", "Duration_std", "Duration_max", "Duration_min"]
DAY = ["Duration_day_sum_avg", "Duration_day_sum_std", "Duration_day_sum_max", "Duration_day_sum_min",
       "Calls_per_day_count_avg"]
RECEIVED = ["Duration_B_A_SUM", "Duration_B_A_AVG", "Duration_B_A_STD"]
GAP = ["Start_Time_diff_sum", "Start_Time_diff_avg", "Start_Time_diff_std",
       "Start_Time_diff_day_sum", "Start_Time_diff_day_avg", "Start_Time_diff_day_std"]
MONEY = [f"{name}_{s}" for _, name in _MONEY for s in ("sum", "avg", "std")]
TIME_OF_DAY = ["start_hour_avg", "start_hour_std", "end_hour_avg", "end_hour_std"]
HOUR_PROFILE = ([f"Occupation_rate_{k}_sum" for k, _, _ in HOUR_BANDS]
                + [f"Calls_per_hour_{k}_sum" for k, _, _ in HOUR_BANDS])
ZERO = ["ANUMS_per_BNUM_zero_", "ANUMS_per_BNUM_All_count_zero_",
        "BNUMS_per_ANUM_zero_", "BNUMS_per_ANUM_All_count_zero_"]
DIGITS = [f"B_Continent_{d}_count" for d in _DIGITS] + ["B_Continent_None_count"]


def _call_aggregates() -> dict[str, Column]:
    """Aggregates over the home operator's answered calls, by feature name."""
    d = F.col("duration")
    start_sod = utc_second_of_day("start_time")
    end_sod = utc_second_of_day("end_time")
    hour = utc_hour("start_time")
    aggs: dict[str, Column] = {
        "call_count": F.count(F.lit(1)),
        "Duration_sum": F.sum(d), "Duration_avg": F.avg(d), "Duration_std": std0(d),
        "Duration_max": F.max(d), "Duration_min": F.min(d),
        "Start_Time_diff_sum": F.sum("gap"), "Start_Time_diff_avg": F.avg("gap"),
        "Start_Time_diff_std": std0("gap"),
        "Start_Time_diff_day_sum": F.sum("gap_day"), "Start_Time_diff_day_avg": F.avg("gap_day"),
        "Start_Time_diff_day_std": std0("gap_day"),
        "start_hour_avg": F.avg(start_sod), "start_hour_std": std0(start_sod),
        "end_hour_avg": F.coalesce(F.avg(end_sod), F.lit(0.0)), "end_hour_std": std0(end_sod),
    }
    for raw, name in _MONEY:
        aggs[f"{name}_sum"] = F.sum(raw)
        aggs[f"{name}_avg"] = F.avg(raw)
        aggs[f"{name}_std"] = std0(raw)
    for key, _, hours in HOUR_BANDS:
        inside = hour.isin(hours)
        aggs[f"Occupation_rate_{key}_sum"] = F.avg(F.when(inside, 1.0).otherwise(0.0))
        aggs[f"Calls_per_hour_{key}_sum"] = F.avg(F.when(inside, d).otherwise(0.0))
    for digit in _DIGITS:
        aggs[f"B_Continent_{digit}_count"] = F.count_if(F.col("b_digit") == digit)
    aggs["B_Continent_None_count"] = F.count_if(F.col("b_digit") == "0")
    return aggs


def _day_features(calls: DataFrame, operator: str) -> DataFrame:
    """Per caller: the features of its days with calls of ``operator``, each day weighted by their number.

    A day's sum and count cover the answered calls of every operator.
    """
    total, weight = F.col("day_dur_sum"), F.col("weight")
    days = calls.groupBy("op_ani", "start_date").agg(
        F.sum("duration").alias("day_dur_sum"), F.count(F.lit(1)).alias("day_calls"),
        F.count_if(F.col("op_name") == F.lit(operator)).alias("weight")).where(weight > 0)
    caller = Window.partitionBy("op_ani")  # one row for each active day of a caller
    days = days.withColumn("mean", F.sum(total * weight).over(caller) / F.sum(weight).over(caller))
    squares = F.sum(weight * (total - F.col("mean")) * (total - F.col("mean")))
    return days.groupBy("op_ani").agg(
        F.count(F.lit(1)).alias("Days_Spoken_Count"), F.max("mean").alias("Duration_day_sum_avg"),
        F.when(F.min(total) == F.max(total), 0.0).otherwise(F.sqrt(squares / (F.sum(weight) - 1))).alias("Duration_day_sum_std"),
        F.max(total).alias("Duration_day_sum_max"), F.min(total).alias("Duration_day_sum_min"),
        (F.sum(F.col("day_calls") * weight) / F.sum(weight)).alias("Calls_per_day_count_avg"))


#: Features taken from per-caller roll-ups: name -> (roll-up, its column).
_ROLLUP_FEATURES = {
    "ANUMS_per_BNUM_count": ("degree", "n_callees"),
    "BNUMS_per_ANUM_count": ("recv", "n_callers"),
    "BNUMS_per_ANUM_All_count": ("recv", "n_calls"),
    "Duration_B_A_SUM": ("recv", "dur_sum"),
    "Duration_B_A_AVG": ("recv", "dur_avg"),
    "Duration_B_A_STD": ("recv", "dur_std"),
    "ANUMS_per_BNUM_zero_": ("zero_out", "n_callees"),
    "ANUMS_per_BNUM_All_count_zero_": ("zero_out", "n_calls"),
    "BNUMS_per_ANUM_zero_": ("zero_in", "n_callers"),
    "BNUMS_per_ANUM_All_count_zero_": ("zero_in", "n_calls"),
}


def _rollup(base: DataFrame, name: str) -> DataFrame:
    if name == "degree":
        return profiles.caller_answered_degree(base)
    if name == "recv":
        return profiles.callee_answered_profile(base).withColumnRenamed("called_number", "op_ani")
    if name == "zero_out":
        return profiles.caller_zero_profile(base)
    if name == "zero_in":
        return profiles.callee_zero_profile(base).withColumnRenamed("called_number", "op_ani")
    raise ValueError(name)


def caller_features(base: DataFrame, columns: list[str] | None = None,
                    operator: str = HOME_OPERATOR) -> DataFrame:
    """``OP_ANI`` plus the requested features (default all 67, in table order).

    One row per caller with at least one answered call of ``operator``. Only the
    roll-ups a requested feature needs are computed and joined.
    """
    wanted = list(columns or FEATURE_COLUMNS)
    unknown = set(wanted) - set(FEATURE_COLUMNS)
    if unknown:
        raise ValueError(f"unknown features: {sorted(unknown)}")
    needs = set(wanted)
    if "Nrotations" in needs:
        needs |= {"ANUMS_per_BNUM_count", "BNUMS_per_ANUM_count"}
    call_aggs = _call_aggregates()
    chosen = [call_aggs[n].alias(n) for n in FEATURE_COLUMNS if n in needs and n in call_aggs]
    if not chosen:
        chosen = [F.count(F.lit(1)).alias("call_count")]
    days = [n for n in ("Days_Spoken_Count", *DAY) if n in needs]
    rows = profiles.answered(base)
    if days or needs & set(GAP):
        rows = call_ops.sliced_calls(base.drop("called_number", "tp_name", "setup_time", "end_date", "src_file"))
    calls = call_ops.with_gaps(rows) if needs & set(GAP) else rows
    table = calls.where(F.col("op_name") == F.lit(operator)).groupBy("op_ani").agg(*chosen)
    if days:
        table = table.join(_day_features(rows, operator).select("op_ani", *days), "op_ani")

    rollups = sorted({_ROLLUP_FEATURES[n][0] for n in needs if n in _ROLLUP_FEATURES})
    for name in rollups:
        cols = {_ROLLUP_FEATURES[n][1]: n for n in needs if _ROLLUP_FEATURES.get(n, ("",))[0] == name}
        side = _rollup(base, name).select("op_ani", *[F.col(c).alias(f) for c, f in cols.items()])
        table = table.join(side, "op_ani", "left")

    out = []
    for n in wanted:
        if n == "Nrotations":
            expr = F.abs(F.coalesce("ANUMS_per_BNUM_count", F.lit(0))
                         - F.coalesce("BNUMS_per_ANUM_count", F.lit(0)))
        else:
            expr = F.col(n)
        typed = (F.coalesce(expr, F.lit(0)).cast("bigint") if n in COUNT_FEATURES
                 else F.coalesce(expr.cast("double"), F.lit(0.0)))
        out.append(typed.alias(n))
    return table.select(F.col("op_ani").alias("OP_ANI"), *out)


def family(base: DataFrame, names: list[str], operator: str = HOME_OPERATOR) -> DataFrame:
    return caller_features(base, names, operator)


def night_traffic_callers(base: DataFrame, share: float = 0.5,
                          operator: str = HOME_OPERATOR) -> DataFrame:
    """Callers whose home-operator answered calls fall mostly in the night bands (1-7, 22-0)."""
    feats = caller_features(base, ["call_count", "Occupation_rate_1_7_sum",
                                   "Occupation_rate_22_0_sum", "Calls_per_hour_1_7_sum"], operator)
    night = F.col("Occupation_rate_1_7_sum") + F.col("Occupation_rate_22_0_sum")
    return (feats.where(night >= F.lit(share))
            .select("OP_ANI", night.alias("night_share"), "call_count", "Calls_per_hour_1_7_sum"))



# ---------------------------------------------------------------- reference SQL (DuckDB)


def _features_sql(operator: str = HOME_OPERATOR) -> str:
    sod_start = "start_sec - CAST(epoch(CAST(start_date AS TIMESTAMP)) AS BIGINT)"
    sod_end = "CAST(floor(epoch(end_time)) AS BIGINT) - CAST(epoch(CAST(end_date AS TIMESTAMP)) AS BIGINT)"
    e = {
        "Days_Spoken_Count": "count(DISTINCT start_date)",
        "call_count": "count(*)",
        "ANUMS_per_BNUM_count": "max(n_callees)",
        "BNUMS_per_ANUM_count": "max(recv_callers)",
        "Nrotations": "abs(max(n_callees) - max(recv_callers))",
        "BNUMS_per_ANUM_All_count": "max(recv_calls)",
        "Duration_sum": "sum(duration)", "Duration_avg": "avg(duration)",
        "Duration_std": "coalesce(stddev_samp(duration), 0)",
        "Duration_max": "max(duration)", "Duration_min": "min(duration)",
        "Duration_day_sum_avg": "avg(day_dur_sum)", "Duration_day_sum_std": "coalesce(stddev_samp(day_dur_sum), 0)",
        "Duration_day_sum_max": "max(day_dur_sum)", "Duration_day_sum_min": "min(day_dur_sum)",
        "Duration_B_A_SUM": "max(recv_dur_sum)", "Duration_B_A_AVG": "max(recv_dur_avg)",
        "Duration_B_A_STD": "max(recv_dur_std)",
        "Start_Time_diff_sum": "sum(gap)", "Start_Time_diff_avg": "avg(gap)",
        "Start_Time_diff_std": "coalesce(stddev_samp(gap), 0)",
        "Start_Time_diff_day_sum": "sum(gap_day)", "Start_Time_diff_day_avg": "avg(gap_day)",
        "Start_Time_diff_day_std": "coalesce(stddev_samp(gap_day), 0)",
        "Calls_per_day_count_avg": "avg(day_calls)",
        "start_hour_avg": f"avg({sod_start})", "start_hour_std": f"coalesce(stddev_samp({sod_start}), 0)",
        "end_hour_avg": f"coalesce(avg({sod_end}), 0)", "end_hour_std": f"coalesce(stddev_samp({sod_end}), 0)",
        "ANUMS_per_BNUM_zero_": "max(zero_callees)", "ANUMS_per_BNUM_All_count_zero_": "max(zero_calls)",
        "BNUMS_per_ANUM_zero_": "max(recv_zero_callers)", "BNUMS_per_ANUM_All_count_zero_": "max(recv_zero_calls)",
        "B_Continent_None_count": "count(*) FILTER (WHERE b_digit = '0')",
    }
    for raw, name in _MONEY:
        e[f"{name}_sum"] = f"sum({raw})"
        e[f"{name}_avg"] = f"avg({raw})"
        e[f"{name}_std"] = f"coalesce(stddev_samp({raw}), 0)"
    for key, _, hours in HOUR_BANDS:
        inside = f"hour(start_time) IN ({', '.join(str(h) for h in hours)})"
        e[f"Occupation_rate_{key}_sum"] = f"avg(CASE WHEN {inside} THEN 1.0 ELSE 0.0 END)"
        e[f"Calls_per_hour_{key}_sum"] = f"avg(CASE WHEN {inside} THEN duration ELSE 0.0 END)"
    for digit in _DIGITS:
        e[f"B_Continent_{digit}_count"] = f"count(*) FILTER (WHERE b_digit = '{digit}')"
    cols = ",\n       ".join(
        f"CAST({e[n]} AS {'BIGINT' if n in COUNT_FEATURES else 'DOUBLE'}) AS {n}" for n in FEATURE_COLUMNS)
    return (f"WITH {call_ops.CONTEXT_SQL}\nSELECT op_ani AS OP_ANI,\n       {cols}\n"
            f"FROM enriched WHERE op_name = '{operator}' GROUP BY op_ani")


#: All 67 features, stated per call (caller-wide windows, roll-ups joined to each call).
CALLER_FEATURES_SQL = _features_sql()


def feature_family_sql(names: list[str]) -> str:
    return f"WITH f AS ({CALLER_FEATURES_SQL}) SELECT OP_ANI, {', '.join(names)} FROM f"


CALLER_VOLUME_DEGREE_FEATURES_SQL = feature_family_sql(VOLUME_DEGREE)
CALLER_DURATION_FEATURES_SQL = feature_family_sql(DURATION)
CALLER_DAY_FEATURES_SQL = feature_family_sql(DAY)
CALLER_RECEIVED_FEATURES_SQL = feature_family_sql(RECEIVED)
CALLER_GAP_FEATURES_SQL = feature_family_sql(GAP)
CALLER_MONEY_FEATURES_SQL = feature_family_sql(MONEY)
CALLER_TIME_OF_DAY_FEATURES_SQL = feature_family_sql(TIME_OF_DAY)
HOUR_BUCKET_PROFILE_SQL = feature_family_sql(HOUR_PROFILE)
DIGIT_HISTOGRAM_SQL = feature_family_sql(DIGITS)
CALLER_ZERO_FEATURES_SQL = feature_family_sql(ZERO)

NIGHT_TRAFFIC_CALLERS_SQL = f"""
WITH f AS ({CALLER_FEATURES_SQL})
SELECT OP_ANI, Occupation_rate_1_7_sum + Occupation_rate_22_0_sum AS night_share, call_count,
       Calls_per_hour_1_7_sum
FROM f WHERE Occupation_rate_1_7_sum + Occupation_rate_22_0_sum >= 0.5
"""
