"""Typed call table and row-level conversions against reference SQL and inline rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pumpwatch.functions.clock import utc_date, utc_hour, utc_second_of_day, wall_to_utc
from pumpwatch.functions.numbers import first_digit, whole_number
from pumpwatch.operators import clean
from pumpwatch.sources.tables import read_table
from tests.reference import assert_same


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_call_clean_matches_sql(spark, folder):
    got = clean.call_clean(read_table(spark, folder, "call_records"))
    assert_same(got, clean.CALL_CLEAN_SQL, folder, key=["call_id"])


def test_stored_calls_match_sql(spark, folder):
    got = clean.stored_call_clean(read_table(spark, folder, "call_records"))
    assert_same(got, clean.CALL_CLEAN_SQL, folder, key=["call_id"])


def test_one_row_per_call_id(spark, folder):
    raw = read_table(spark, folder, "call_records")
    got = clean.call_clean(raw)
    assert got.count() == raw.select("call_id").distinct().count()


def test_measure_null_fill_matches_sql(spark, folder):
    got = clean.measure_null_fill(read_table(spark, folder, "call_records"))
    assert_same(got, clean.MEASURE_NULL_FILL_SQL, folder)


def test_number_text_parse_matches_sql(spark, folder):
    got = clean.number_text_parse(read_table(spark, folder, "call_records"))
    assert_same(got, clean.NUMBER_TEXT_PARSE_SQL, folder, key=["text"])


def test_quarantine_matches_sql(spark, folder):
    got = clean.call_quarantine(clean.call_clean(read_table(spark, folder, "call_records")))
    assert_same(got, clean.CALL_QUARANTINE_SQL, folder, key=["call_id"])


def test_file_arrival_audit_matches_sql(spark, folder):
    got = clean.file_arrival_audit(read_table(spark, folder, "call_records"))
    assert_same(got, clean.FILE_ARRIVAL_AUDIT_SQL, folder, key=["src_file"])


def test_number_parsing_rules(spark):
    texts = [" 989100000001 ", "+989100000002", "-5", "0", "00", "anonymous", "", "-", "unknown",
             "99999999999999999999", "12a", None, "0012"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["n"], r["d"]) for r in
           df.select("t", whole_number("t").alias("n"), first_digit(whole_number("t")).alias("d")).collect()}
    assert got[" 989100000001 "] == (989100000001, "9")
    assert got["+989100000002"] == (989100000002, "9")
    assert got["-5"] == (-5, "5")
    assert got["0"] == (0, "0") and got["00"] == (0, "0") and got["0012"] == (12, "1")
    for bad in ["anonymous", "", "-", "unknown", "99999999999999999999", "12a", None]:
        assert got[bad] == (None, None)


def test_zone_shift_rules_and_session_zone_independence(spark):
    rows = [(dt.datetime(2022, 9, 1, 0, 11, 8),),        # +4:30 in summer
            (dt.datetime(2022, 9, 21, 23, 30, 0),),      # repeated hour: earlier offset +4:30
            (dt.datetime(2022, 9, 22, 0, 30, 0),),       # after the change: +3:30
            (dt.datetime(2022, 3, 22, 0, 30, 0),),       # skipped hour: moves forward
            (dt.datetime(2022, 10, 1, 3, 0, 0, 500000),)]
    df = spark.createDataFrame(rows, "w timestamp_ntz")
    expect = [1661974868, 1663786800, 1663794000, 1647896400, 1664580600]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = df.select(F.unix_seconds(wall_to_utc("w", "Asia/Tehran")).alias("s"),
                            utc_date(wall_to_utc("w", "Asia/Tehran")).alias("d"),
                            utc_hour(wall_to_utc("w", "Asia/Tehran")).alias("h"),
                            utc_second_of_day(wall_to_utc("w", "Asia/Tehran")).alias("sod")).collect()
            assert [r["s"] for r in out] == expect
            assert out[0]["d"] == dt.date(2022, 8, 31) and out[0]["h"] == 19
            assert out[0]["sod"] == 19 * 3600 + 41 * 60 + 8
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_repeats_keep_latest_file_and_merge_columns(spark):
    schema = ("call_id long, op_ani string, op_name string, tp_name string, called_number string, "
              "called_number_in string, setup_time timestamp_ntz, start_time timestamp_ntz, "
              "end_time timestamp_ntz, duration double, op_price double, tp_price double, "
              "cost_in double, cost_out double, src_file string")
    t = dt.datetime(2022, 9, 5, 10, 0, 0)
    rows = [
        # a re-read in the same file: missing fields differ between the copies
        (1, "989100000001", "TIC", None, "0912", None, t, t, t, 30.0, None, 1.0, None, 2.0, "cdr_sw1_20220905.csv"),
        (1, "989100000001", None, "X", "0912", "09", t, t, t, None, 5.0, float("nan"), 1.0, None, "cdr_sw1_20220905.csv"),
        # a correction in a later file replaces earlier copies
        (2, "989100000002", "TIC", "X", "1", "1", t, t, t, 10.0, 1.0, 1.0, 1.0, 1.0, "cdr_sw2_20220905.csv"),
        (2, "989100000002", "TIC", "X", "1", "1", t, t, t, 4.0, 1.0, 1.0, 1.0, 1.0, "cdr_sw2_20220907.csv"),
    ]
    got = {r["call_id"]: r for r in clean.call_clean(spark.createDataFrame(rows, schema)).collect()}
    one = got[1]
    assert (one["op_name"], one["tp_name"], one["called_number"]) == ("TIC", "X", 912)
    assert (one["duration"], one["op_price"], one["tp_price"], one["cost_in"], one["cost_out"]) == (30.0, 5.0, 1.0, 1.0, 2.0)
    assert got[2]["duration"] == 4.0 and got[2]["src_file"] == "cdr_sw2_20220907.csv"


def test_only_rows_of_repeated_calls_move(spark, monkeypatch):
    draw = F.when(F.col("id") % 50 == 7, 7).when(F.col("id") % 50 == 8, None).otherwise(F.col("id"))
    text = lambda name: F.lit("989100000001").alias(name)
    time = lambda name: F.lit("2022-09-05 10:00:00").cast("timestamp_ntz").alias(name)
    raw = spark.range(0, 400, 1, 4).select(
        draw.alias("call_id"), text("op_ani"), text("called_number"), F.lit("TIC").alias("op_name"), F.lit("X").alias("tp_name"),
        *[time(c) for c in ("setup_time", "start_time", "end_time")], F.col("id").cast("double").alias("duration"),
        *[F.lit(1.0).alias(c) for c in ("op_price", "tp_price", "cost_in", "cost_out")], F.lit("cdr_sw1_20220905.csv").alias("src_file"))
    got = [(r["call_id"], r["duration"]) for r in clean.stored_call_clean(raw).collect()]
    once = [(k, float(k)) for k in range(400) if k % 50 not in (7, 8)]
    assert [x for x in got if x[0] not in (7, None)] == once  # in the order in which they are read
    assert sorted(x for x in got if x[0] == 7) == [(7, 357.0)] and [x for x in got if x[0] is None] == [(None, 358.0)]
    monkeypatch.setattr(clean, "SENT_IDS", 0)
    assert {(r["call_id"], r["duration"]) for r in clean.stored_call_clean(raw).collect()} == set(got)
