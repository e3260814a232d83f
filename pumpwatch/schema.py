"""Names, constants and feature order shared across the jobs."""

from __future__ import annotations

#: Operator whose subscribers are profiled (exact text, case and blanks matter).
HOME_OPERATOR = "TIC"

#: Time zone of the switch clocks; raw times are wall-clock times of this zone.
SWITCH_ZONE = "Asia/Tehran"

#: Columns of the raw call table as stored (Parquet, lower case).
RAW_COLUMNS = [
    "call_id", "op_ani", "op_name", "tp_name", "called_number", "called_number_in",
    "setup_time", "start_time", "end_time", "duration", "op_price", "tp_price",
    "cost_in", "cost_out", "src_file",
]

#: Measures that are filled with 0 where missing or NaN.
MEASURES = ["duration", "op_price", "tp_price", "cost_in", "cost_out"]

#: UTC hour bands of the time-of-day profile, inclusive; the last wraps midnight.
HOUR_BANDS = [
    ("1_7", "1-7", [1, 2, 3, 4, 5, 6, 7]),
    ("8_9", "8-9", [8, 9]),
    ("10_13", "10-13", [10, 11, 12, 13]),
    ("14_19", "14-19", [14, 15, 16, 17, 18, 19]),
    ("20_21", "20-21", [20, 21]),
    ("22_0", "22-0", [22, 23, 0]),
]

#: The 67 caller features, in the order of the feature table and vector.
FEATURE_COLUMNS = [
    "Days_Spoken_Count", "call_count",
    "ANUMS_per_BNUM_count", "BNUMS_per_ANUM_count", "Nrotations", "BNUMS_per_ANUM_All_count",
    "Duration_sum", "Duration_avg", "Duration_std", "Duration_max", "Duration_min",
    "Duration_day_sum_avg", "Duration_day_sum_std", "Duration_day_sum_max", "Duration_day_sum_min",
    "Duration_B_A_SUM", "Duration_B_A_AVG", "Duration_B_A_STD",
    "Start_Time_diff_sum", "Start_Time_diff_avg", "Start_Time_diff_std",
    "Start_Time_diff_day_sum", "Start_Time_diff_day_avg", "Start_Time_diff_day_std",
    "OP_Price_sum", "OP_Price_avg", "OP_Price_std",
    "TP_Price_sum", "TP_Price_avg", "TP_Price_std",
    "Cost_IN_sum", "Cost_IN_avg", "Cost_IN_std",
    "Cost_OUT_sum", "Cost_OUT_avg", "Cost_OUT_std",
    "Calls_per_day_count_avg",
    "start_hour_avg", "start_hour_std", "end_hour_avg", "end_hour_std",
    "Occupation_rate_1_7_sum", "Calls_per_hour_1_7_sum",
    "Occupation_rate_8_9_sum", "Calls_per_hour_8_9_sum",
    "Occupation_rate_10_13_sum", "Calls_per_hour_10_13_sum",
    "Occupation_rate_14_19_sum", "Calls_per_hour_14_19_sum",
    "Occupation_rate_20_21_sum", "Calls_per_hour_20_21_sum",
    "Occupation_rate_22_0_sum", "Calls_per_hour_22_0_sum",
    "ANUMS_per_BNUM_zero_", "ANUMS_per_BNUM_All_count_zero_",
    "BNUMS_per_ANUM_zero_", "BNUMS_per_ANUM_All_count_zero_",
    "B_Continent_9_count", "B_Continent_8_count", "B_Continent_7_count",
    "B_Continent_6_count", "B_Continent_5_count", "B_Continent_4_count",
    "B_Continent_3_count", "B_Continent_2_count", "B_Continent_1_count",
    "B_Continent_None_count",
]

#: Features that are counts (bigint); all others are doubles.
COUNT_FEATURES = {
    "Days_Spoken_Count", "call_count", "ANUMS_per_BNUM_count", "BNUMS_per_ANUM_count",
    "Nrotations", "BNUMS_per_ANUM_All_count",
    "ANUMS_per_BNUM_zero_", "ANUMS_per_BNUM_All_count_zero_",
    "BNUMS_per_ANUM_zero_", "BNUMS_per_ANUM_All_count_zero_",
} | {f"B_Continent_{d}_count" for d in list("987654321") + ["None"]}

#: k-means settings of the screening job.
KMEANS_MAX_ITER = 5000
KMEANS_TOL = 0.001
KMEANS_INIT_STEPS = 150
KMEANS_SEED = 42

#: Cluster-size limits: report clusters below REPORT_MAX, peel those up to PEEL_MAX.
REPORT_MAX = 1000
PEEL_MAX = 10
