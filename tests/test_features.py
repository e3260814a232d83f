"""The 67 caller features: reference SQL on the folders, hand-made rows for the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pumpwatch.functions import slices
from pumpwatch.operators import clean, features
from pumpwatch.schema import FEATURE_COLUMNS
from pumpwatch.sources.tables import read_table
from tests.reference import assert_same


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_caller_features_match_sql(spark, folder):
    base = clean.profiling_base(clean.call_clean(read_table(spark, folder, "call_records")))
    got = features.caller_features(base)
    assert got.columns == ["OP_ANI"] + FEATURE_COLUMNS
    assert_same(got, features.CALLER_FEATURES_SQL, folder, key=["OP_ANI"], rtol=1e-6)


def test_family_matches_full_table(spark, sf01):
    base = clean.profiling_base(clean.call_clean(read_table(spark, sf01, "call_records"))).persist()
    full = features.caller_features(base).select("OP_ANI", *features.GAP)
    part = features.caller_features(base, features.GAP)
    assert sorted(full.collect()) == sorted(part.collect())
    base.unpersist()


SCHEMA = ("call_id long, op_ani string, op_name string, tp_name string, called_number string, "
          "called_number_in string, setup_time timestamp_ntz, start_time timestamp_ntz, "
          "end_time timestamp_ntz, duration double, op_price double, tp_price double, "
          "cost_in double, cost_out double, src_file string")


def _row(i, caller, callee, start, dur, op="TIC"):
    end = start + dt.timedelta(seconds=max(dur or 0, 0)) if start else None
    return (i, caller, op, "X", callee, callee, start, start, end, dur, 1.0, 1.0, 1.0, 1.0, "cdr_sw1_20220905.csv")


def _features(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA)
    return {r["OP_ANI"]: r for r in features.caller_features(clean.profiling_base(clean.call_clean(raw))).collect()}


def test_hand_made_rules(spark):
    d = dt.datetime(2022, 9, 5, 10, 0, 0)      # 05:30 UTC
    rows = [
        _row(1, "1", "500", d, 10.0),                                    # one answered call
        _row(2, "2", "501", d, 5.0), _row(3, "2", "502", d + dt.timedelta(seconds=60), 5.0),
        _row(4, "2", "503", d + dt.timedelta(seconds=90), 5.0),           # gaps 0, 60, 30
        _row(5, "3", "504", d, 5.0), _row(6, "3", "505", d + dt.timedelta(seconds=10), 5.0, "OTHER"),
        _row(7, "3", "506", d + dt.timedelta(seconds=20), 5.0),           # TIC, OTHER, TIC
        _row(8, "4", "507", d, 0.0),                                      # only zero calls
        _row(9, "5", "508", d, None), _row(10, "5", "509", d, 3.0),       # null duration = zero call
        _row(11, "6", "510", d, -4.0),                                    # negative: neither
        _row(12, "7", None, d, 3.0),                                      # null callee
        _row(13, "8", "0", d, 3.0),                                       # callee 0
        _row(14, "anonymous", "511", d, 3.0), _row(15, None, "511", d, 3.0),
        _row(16, "0", "511", d, 3.0), _row(17, "-9", "511", d, 3.0),
        _row(18, "9", "512", d, 5.0), _row(19, "9", "513", d + dt.timedelta(hours=1), 7.0),
        _row(20, "9", "514", d + dt.timedelta(days=1), 9.0),              # day sums 12, 12, 9
        _row(21, "11", "515", dt.datetime(2021, 7, 1, 12, 0, 0), 5.0),    # 07:30 UTC in band 1-7
        _row(22, "20", "12", d, 4.0), _row(23, "21", "12", d, 6.0), _row(24, "22", "12", d, 0.0),
        _row(25, "12", "516", d, 1.0),
    ]
    f = _features(spark, rows)
    one = f[1]
    assert one["call_count"] == 1 and one["Duration_std"] == 0 and one["Start_Time_diff_sum"] == 0
    assert f[2]["Start_Time_diff_avg"] == pytest.approx(30.0)
    assert f[3]["call_count"] == 2 and f[3]["Start_Time_diff_sum"] == 10 and f[3]["ANUMS_per_BNUM_count"] == 3
    assert 4 not in f and 6 not in f
    assert f[5]["ANUMS_per_BNUM_zero_"] == 1 and f[5]["call_count"] == 1
    assert f[7]["ANUMS_per_BNUM_count"] == 1 and sum(f[7][f"B_Continent_{x}_count"] for x in "123456789") == 0
    assert f[7]["B_Continent_None_count"] == 0
    assert f[8]["B_Continent_None_count"] == 1
    assert f[9]["Duration_day_sum_avg"] == pytest.approx(11.0) and f[9]["Days_Spoken_Count"] == 2
    assert f[11]["Occupation_rate_1_7_sum"] == 1.0 and f[11]["start_hour_avg"] == 7.5 * 3600
    assert f[12]["BNUMS_per_ANUM_count"] == 2 and f[12]["BNUMS_per_ANUM_zero_"] == 1
    assert f[12]["BNUMS_per_ANUM_All_count"] == 2 and f[12]["Duration_B_A_SUM"] == 10.0
    assert set(f) == {1, 2, 3, 5, 7, 8, 9, 11, 12, 20, 21}


def test_midnight_call_wraps(spark):
    late = dt.datetime(2022, 9, 6, 4, 29, 59)   # 23:59:59 UTC (+4:30 before 22 September)
    rows = [(1, "10", "TIC", "X", "5", "5", late, late, late + dt.timedelta(seconds=2), 2.0,
             0.0, 0.0, 0.0, 0.0, "cdr_sw1_20220906.csv")]
    f = _features(spark, rows)[10]
    assert f["start_hour_avg"] == 86399 and f["end_hour_avg"] == 1


def test_shares_sum_to_one(spark, sf01):
    base = clean.profiling_base(clean.call_clean(read_table(spark, sf01, "call_records")))
    f = features.caller_features(base, features.HOUR_PROFILE[:6] + ["call_count"])
    total = sum(F.col(c) for c in features.HOUR_PROFILE[:6])
    assert f.where(F.abs(total - 1) > 1e-9).count() == 0


def test_large_tables_are_dealt_over_more_tasks(spark, monkeypatch):
    """No task has more rows to sort than fit into memory, and the features stay the same."""
    start = dt.datetime(2022, 9, 5, 10, 0, 0)
    rows = [_row(i, str(1 + i % 7), str(500 + i % 11), start + dt.timedelta(minutes=37 * i), float(i % 5), "TIC" if i % 3 else "OTHER") for i in range(200)]
    before = _features(spark, rows)
    monkeypatch.setattr(slices, "TASK_ROWS", 10)
    typed = clean.call_clean(spark.createDataFrame(rows, SCHEMA))
    assert typed.rdd.getNumPartitions() == 20
    after = _features(spark, rows)
    assert set(after) == set(before) and all(tuple(after[c]) == pytest.approx(tuple(before[c])) for c in before)
