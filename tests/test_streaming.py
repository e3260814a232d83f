"""Upserted call table, call file ingest, running caller totals and the work-list stream.

Small raw call rows are built here (made up for the tests); each case is
checked against the batch job over the same rows: the table must equal
call_clean, the totals the totals of that table, whatever the batching,
order, stops and reruns.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pumpwatch.operators import clean
from pumpwatch.plans import ingest_jobs
from pumpwatch.streaming.call_table import CallTable
from pumpwatch.streaming.caller_totals import caller_totals
from pumpwatch.streaming.ingest import ingest_call_files

RAW_DDL = ("call_id bigint, op_ani string, op_name string, tp_name string, called_number string, "
           "called_number_in string, setup_time timestamp_ntz, start_time timestamp_ntz, "
           "end_time timestamp_ntz, duration double, op_price double, tp_price double, "
           "cost_in double, cost_out double, src_file string")


def _t(day, hour, minute=0):
    return dt.datetime(2022, 9, day, hour, minute)


def _row(call_id, ani, callee, day, hour, duration, src, price=1.0):
    start = _t(day, hour) if hour is not None else None
    end = _t(day, hour, 5) if hour is not None else None
    return (call_id, ani, "TIC", "TIC", callee, None, start, start, end, duration, price, 0.5,
            None, float("nan"), src)


ROWS = [
    _row(1, "989100000001", "989120000001", 1, 10, 30.0, "sw_20220901.csv"),
    _row(2, "989100000001", "989120000002", 1, 11, 0.0, "sw_20220901.csv"),
    _row(3, "989100000002", "anonymous", 1, 12, 12.0, "sw_20220901.csv"),
    # call 1 resent the next day with a new caller and an earlier start: it replaces the first copy
    _row(1, "989100000003", "989120000001", 1, 9, 31.0, "sw_20220902.csv"),
    # two copies of call 4 in one file: merged column by column
    _row(4, "989100000002", "989120000003", 2, 8, None, "sw_20220902.csv", price=2.0),
    _row(4, "989100000002", "989120000003", 2, 8, 40.0, "sw_20220902.csv", price=None),
    _row(5, " 0 ", "989120000004", 2, 9, 5.0, "sw_20220902.csv"),
    _row(6, "989100000004", "989120000004", 2, None, -3.0, "sw_20220902.csv"),
    # a late call (dated days before its file) and a resend of call 2 that zeroes it again
    _row(7, "989100000001", "989120000009", 1, 23, 7.0, "sw_20220905.csv"),
    _row(2, "989100000002", "989120000002", 1, 11, 0.0, "sw_20220905.csv"),
    _row(None, "989100000005", "1", 3, 1, 1.0, "sw_20220905.csv"),
    # the latest start of caller ..02 (call 3) is withdrawn by a resend with a negative duration
    _row(3, "989100000002", "anonymous", 1, 12, -1.0, "sw_20220906.csv"),
]

FILES = ["sw_20220901.csv", "sw_20220902.csv", "sw_20220905.csv", "sw_20220906.csv"]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_DDL)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="pumpwatch-stream-test-")


def _rows(df):
    return sorted(repr(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in df.collect())


def _same(a, b):
    assert a.columns == b.columns
    assert _rows(a) == _rows(b)


def _land(raw, landing, files):
    for f in files:
        raw.where(F.col("src_file") == f).coalesce(1).write.parquet(f"{landing}/{f}")


@pytest.mark.parametrize("per_batch", [1, 3])
def test_file_batches_equal_call_clean(spark, raw, root, per_batch):
    _land(raw, f"{root}/landing", FILES)
    table = CallTable(spark, f"{root}/table")
    assert ingest_call_files(spark, f"{root}/landing", raw.schema, table, per_batch) == -(-len(FILES) // per_batch)
    _same(table.read(), clean.call_clean(raw))


def test_restart_resumes_and_rerun_changes_nothing(spark, raw, root):
    _land(raw, f"{root}/landing", FILES)
    ingest = lambda **limits: ingest_call_files(spark, f"{root}/landing", raw.schema, CallTable(spark, f"{root}/table"), **limits)
    assert ingest(max_batches=2) == 2
    seen = raw.where(F.col("src_file").isin(FILES[:2]))
    _same(CallTable(spark, f"{root}/table").read(), clean.call_clean(seen))
    assert CallTable(spark, f"{root}/table").taken_files() == set(FILES[:2])
    assert ingest() == 2
    assert ingest() == 0
    table = CallTable(spark, f"{root}/table")
    assert table.rows.read().count() == len(ROWS)
    _same(table.read(), clean.call_clean(raw))
    first, last = (spark.read.schema(table.arrivals.schema).parquet(path) for path in table.arrivals.folders().values())
    _same(first, clean.file_arrival_audit(seen))
    _same(last, clean.file_arrival_audit(raw))


def test_stop_before_files_are_recorded(spark, raw, root):
    _land(raw, f"{root}/landing", FILES)
    table = CallTable(spark, f"{root}/table")
    # rows written and attempt unfinished, files not recorded; the restarted job uses other batches
    table.rows.add("stopped", clean.convert_rows(raw.where(F.col("src_file").isin(FILES[:3]))))
    raw.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/table/rows/half/attempt")
    assert "half" not in table.rows.folders()
    assert ingest_call_files(spark, f"{root}/landing", raw.schema, table, 2) == 2
    _same(table.read(), clean.call_clean(raw))


def test_stream_restart_reads_only_new_files(spark, raw, root):
    landing = f"{root}/landing"
    _land(raw, landing, FILES[:2])
    first = ingest_jobs.call_stream_ingest(spark, landing, root=f"{root}/job", files_per_trigger=1)
    _same(first, clean.call_clean(raw.where(F.col("src_file").isin(FILES[:2]))))
    _land(raw, landing, FILES[2:])
    # the same job started again over the same checkpoint picks up only the new files
    again = ingest_jobs.call_stream_ingest(spark, landing, root=f"{root}/job", files_per_trigger=1)
    _same(again, clean.call_clean(raw))
    assert spark.read.parquet(f"{root}/job/rows").count() == len(ROWS)


def test_stream_totals_after_each_file(spark, raw, root):
    landing = f"{root}/landing"
    for i, f in enumerate(FILES):
        _land(raw, landing, [f])
        got = ingest_jobs.call_stream_caller_totals(spark, landing, root=f"{root}/job")
        _same(got, caller_totals(clean.call_clean(raw.where(F.col("src_file").isin(FILES[:i + 1])))))
    rows = {r["op_ani"]: r for r in got.collect()}
    # call 3 became negative: caller ..02 keeps call 4 and call 2
    assert rows[989100000002]["answered"] == 1 and rows[989100000002]["zero"] == 1
    assert rows[989100000002]["dur_sum"] == 40.0 and rows[989100000003]["dur_sum"] == 31.0
    assert 989100000004 not in rows and 0 not in rows
