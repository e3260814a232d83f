"""Ordered scans over calls: gaps, peaks and calls back, on made-up calls of a busy caller and on the data folders."""

import datetime as dt
import math
import random

import pytest

from pumpwatch.functions.clock import file_date
from pumpwatch.functions.slices import WHOLE, in_slices
from pumpwatch.operators import calls, clean
from pumpwatch.sources.tables import read_table
from tests.reference import assert_same

SCHEMA = "call_id long, op_ani long, called_number long, op_name string, start_time timestamp, start_date date, duration double"
DAY = dt.datetime(2022, 9, 5, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def made_up(spark):
    """Half of all calls come from one caller, most of them on one day; many start at the same time."""
    draw = random.Random(9)
    rows = []
    for k in range(3000):
        caller = 1 if k % 2 else draw.randrange(1, 12)
        start = DAY + dt.timedelta(seconds=draw.choice([draw.randrange(40_000), 86_390]), microseconds=draw.choice([0, 0, 500_000]), days=draw.choice([0, 0, 0, 1]))
        rows.append((k, caller, draw.randrange(12), draw.choice(["TIC", "X", None]), start, start.date(), draw.choice([0.0, 0.5, 30.0, 600.0])))
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_gaps_and_day_sums_of_a_busy_caller(made_up):
    rows, base = made_up
    got = {r["call_id"]: r for r in calls.answered_context(base).collect()}
    assert len(got) == sum(r[6] > 0 for r in rows)
    for caller in {r[1] for r in rows}:
        own = sorted((r[4], r[0], r) for r in rows if r[1] == caller and r[6] > 0)
        for before, (start, call, row) in zip([None, *own], own):
            gap = math.floor(start.timestamp()) - math.floor(before[0].timestamp()) if before else 0
            day = [r for _, _, r in own if r[5] == row[5]]
            first = next((r[0] for r in day if r[3] == "TIC"), None)
            g = got[call]
            assert (g["gap"], g["gap_day"]) == (gap, gap if before and before[2][5] == row[5] else 0)
            assert (g["day_calls"], g["day_dur_sum"], g["first_op_call_of_day"]) == (len(day), sum(r[6] for r in day), call == first)
            assert g["caller_dur_sum"] == sum(r[6] for _, _, r in own)


def test_only_busy_callers_are_cut(spark):
    """A caller that fits a task's share stays whole, so its calls are neither written nor dealt out once more."""
    rows = spark.range(4000).selectExpr("if(id % 2 = 0, 0, id) AS caller", "id AS at")
    sliced = in_slices(rows, "caller", ["at"]).groupBy("caller").agg({"slice": "max", "at": "count"}).collect()
    assert len(sliced) == 2001 and sum(r["count(at)"] for r in sliced) == 4000
    assert all((r["max(slice)"] > 1) if r["caller"] == 0 else (r["max(slice)"] == WHOLE) for r in sliced)


def test_peak_of_running_calls(made_up, spark):
    rows, base = made_up
    got = {r["op_ani"]: (r["peak_calls"], r["peak_at"].astimezone(dt.timezone.utc)) for r in calls.caller_peak_calls(base).collect()}
    for caller in {r[1] for r in rows}:
        own = [(r[4], r[4] + dt.timedelta(seconds=math.ceil(r[6]))) for r in rows if r[1] == caller and r[6] > 0]
        running = [(sum(s <= at < e for s, e in own), at) for at, _ in own]
        most = max(n for n, _ in running)
        assert got[caller] == (most, min(at for n, at in running if n == most))
    assert calls.caller_peak_calls(base.limit(0)).count() == 0


def test_returned_attempts(made_up):
    rows, base = made_up
    got = {r["op_ani"]: tuple(r)[1:] for r in calls.missed_call_callbacks(base).collect()}
    want = {}
    for caller in {r[1] for r in rows if r[6] == 0}:
        missed = [r for r in rows if r[1] == caller and r[6] == 0]
        back = [r for r in rows if r[2] == caller and r[6] > 0 and any(m[2] == r[1] and m[4] < r[4] for m in missed)]
        returned = sum(any(b[1] == m[2] and b[4] > m[4] for b in back) for m in missed)
        want[caller] = (len(missed), returned, len({b[1] for b in back}), len(back), sum(b[6] for b in back))
    assert got == want


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_same_as_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    base = clean.profiling_base(clean.call_clean(read_table(spark, folder, "call_records")))
    assert_same(calls.missed_call_callbacks(base), calls.MISSED_CALL_CALLBACKS_SQL, folder)
    assert_same(calls.caller_peak_calls(base), calls.CALLER_PEAK_CALLS_SQL, folder)
    assert_same(calls.call_gaps(base), calls.CALL_GAPS_SQL, folder)


def test_file_name_whose_digits_are_no_date(spark):
    names = spark.createDataFrame([("cdr_12345678.csv",), ("cdr_20220905.csv",), ("cdr.csv",), (None,)], "n string")
    assert [r[0] for r in names.select(file_date("n")).collect()] == [None, dt.date(2022, 9, 5), None, None]
