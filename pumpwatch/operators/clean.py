"""Raw call rows -> one typed call per call id.

Row-level conversions (number parsing, measure filling, zone shift) are
narrow projections. Resolving repeats is the one wide step: rows are
clustered by ``call_id`` once; a window keeps the copies of the latest file
date and an aggregate on the same clustering merges them column by column
(greatest non-null value), so no second shuffle is planned. Few calls come
more than once as a rule; of stored tables, only their rows take that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.functions.clock import file_date, utc_date, wall_date, wall_to_utc
from pumpwatch.functions.numbers import first_digit, whole_number
from pumpwatch.functions.slices import spread
from pumpwatch.plans.store import materialise
from pumpwatch.schema import MEASURES, SWITCH_ZONE

#: Repeated call ids that are sent to every task (some 40 bytes each); with more of them, all rows are clustered.
SENT_IDS = 3_000_000

#: Columns and order of the typed call table.
CLEAN_COLUMNS = [
    "call_id", "op_ani", "called_number", "op_name", "tp_name", "setup_time",
    "start_time", "end_time", "start_date", "end_date", "duration", "op_price",
    "tp_price", "cost_in", "cost_out", "src_file",
]


def zero_fill(c: str):
    """NULL and NaN -> 0, every other value (negatives too) kept."""
    return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c)


def measure_null_fill(raw: DataFrame) -> DataFrame:
    """Every raw row, measures with NULL/NaN replaced by 0."""
    return raw.select("call_id", "src_file", *[zero_fill(c) for c in MEASURES])


def convert_rows(raw: DataFrame, zone: str = SWITCH_ZONE) -> DataFrame:
    """Row-level typing of raw calls; keeps every row and adds ``file_date``."""
    return raw.select(
        "call_id",
        whole_number("op_ani").alias("op_ani"),
        whole_number("called_number").alias("called_number"),
        "op_name", "tp_name", "setup_time",
        wall_to_utc("start_time", zone).alias("start_time"),
        wall_to_utc("end_time", zone).alias("end_time"),
        *[zero_fill(c) for c in MEASURES],
        "src_file",
        file_date("src_file").alias("file_date"),
    )


def resolve_repeats(converted: DataFrame) -> DataFrame:
    """One row per call_id from converted rows (see :func:`convert_rows`).

    Copies in the file with the latest date are kept; when several remain,
    each column takes its greatest non-null value among them.
    """
    latest = F.max("file_date").over(Window.partitionBy("call_id"))
    kept = (spread(converted, "call_id").withColumn("_latest", latest)
            .where((F.col("file_date") == F.col("_latest")) | F.col("_latest").isNull()))
    merged = kept.groupBy("call_id").agg(
        *[F.max(c).alias(c) for c in CLEAN_COLUMNS
          if c not in ("call_id", "start_date", "end_date")])
    return _with_dates(merged)


def _with_dates(calls: DataFrame) -> DataFrame:
    return calls.select(
        *[(utc_date("start_time") if c == "start_date"
           else utc_date("end_time") if c == "end_date"
           else F.col(c)).alias(c) for c in CLEAN_COLUMNS])


def call_clean(raw: DataFrame, zone: str = SWITCH_ZONE) -> DataFrame:
    """Typed call table: numbers parsed, measures filled, UTC times, repeats resolved."""
    return resolve_repeats(convert_rows(raw, zone))


def stored_call_clean(raw: DataFrame, zone: str = SWITCH_ZONE) -> DataFrame:
    """The table of :func:`call_clean` for stored calls, which can be read more than once.

    The ids of calls that come more than once are found and written first. Rows of
    all other calls stay where they are read.
    """
    converted = convert_rows(raw, zone)
    ids = raw.groupBy("call_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1 and call_id is not null")
    repeated = materialise(raw.sparkSession, ids.select("call_id"), "repeated_calls")
    if repeated.count() > SENT_IDS:
        return resolve_repeats(converted)
    again = converted.join(F.broadcast(repeated), "call_id", "left_semi")
    # Rows without an id are one call.
    again = again.unionByName(converted.where("call_id is null"))
    once = converted.where("call_id is not null").join(F.broadcast(repeated), "call_id", "left_anti")
    return _with_dates(once).unionByName(resolve_repeats(again))


def call_time_shift(clean: DataFrame) -> DataFrame:
    """UTC start/end instants and dates of each typed call."""
    return clean.select("call_id", F.col("start_time").alias("start_utc"),
                        F.col("end_time").alias("end_utc"), "start_date", "end_date")


def number_text_parse(raw: DataFrame) -> DataFrame:
    """Every distinct caller or callee text -> number and first digit."""
    texts = (raw.select(F.col("op_ani").alias("text"))
             .unionByName(raw.select(F.col("called_number").alias("text")))
             .where(F.col("text").isNotNull())
             .distinct())
    parsed = texts.withColumn("number", whole_number("text"))
    return parsed.withColumn("first_digit", first_digit("number"))


def quarantine_reason():
    return (F.when(F.col("op_ani").isNull() | (F.col("op_ani") <= 0), F.lit("bad_caller"))
             .when(F.col("start_time").isNull(), F.lit("no_start"))
             .when(F.col("duration") < 0, F.lit("negative_duration")))


def call_quarantine(clean: DataFrame) -> DataFrame:
    """Typed calls unusable for profiling, with the first reason that applies."""
    return (clean.select("call_id", "src_file", quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def profiling_base(clean: DataFrame) -> DataFrame:
    """Typed calls usable for profiling: valid caller, known start, duration >= 0.

    A NULL callee counts as callee 0 in degree counts; ``b_digit`` (first digit
    of the callee) is taken before that fill, so a NULL callee has no digit.
    """
    return (clean.where((F.col("op_ani") > 0) & F.col("start_time").isNotNull()
                        & (F.col("duration") >= 0))
            .withColumn("b_digit", first_digit("called_number"))
            .withColumn("called_number", F.coalesce(F.col("called_number"), F.lit(0).cast("bigint"))))


def file_arrival_audit(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct calls, late calls and calls resent from an earlier file."""
    rows = raw.select(
        "src_file", "call_id", file_date("src_file").alias("file_date"),
        (wall_date("start_time") < file_date("src_file")).alias("_late"))
    per_file_call = rows.groupBy("src_file", "file_date", "call_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.coalesce("_late", F.lit(False))).alias("_late"))
    first_seen = F.min("file_date").over(Window.partitionBy("call_id"))
    flagged = per_file_call.withColumn("_resent", first_seen < F.col("file_date"))
    return flagged.groupBy("src_file", "file_date").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if("_late").alias("late_calls"),
        F.count_if("_resent").alias("resent_calls"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the same results over the raw ``call_records``
# view, used by the tests. Instants are naive UTC timestamps. DuckDB reads a
# repeated wall time with the later offset, so the earlier of the readings at
# w and w - 1 hour (plus one hour) is taken: the zone's shifts are one hour.

def _utc_sql(c: str, zone: str = SWITCH_ZONE) -> str:
    return (f"make_timestamp(least(epoch_us(timezone('{zone}', {c})), "
            f"epoch_us(timezone('{zone}', {c} - INTERVAL 1 HOUR)) + 3600000000))")


def _number_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


def _fill_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"


CALL_CLEAN_SQL = f"""
WITH conv AS (
  SELECT call_id, {_number_sql('op_ani')} AS op_ani, {_number_sql('called_number')} AS called_number,
         op_name, tp_name, setup_time,
         {_utc_sql('start_time')} AS start_time, {_utc_sql('end_time')} AS end_time,
         {_fill_sql('duration')} AS duration, {_fill_sql('op_price')} AS op_price,
         {_fill_sql('tp_price')} AS tp_price, {_fill_sql('cost_in')} AS cost_in,
         {_fill_sql('cost_out')} AS cost_out, src_file,
         CAST(try_strptime(regexp_extract(src_file, '(\\d{{8}})\\D*$', 1), '%Y%m%d') AS DATE) AS file_date
  FROM call_records),
latest AS (SELECT *, max(file_date) OVER (PARTITION BY call_id) AS latest_date FROM conv)
SELECT call_id, max(op_ani) AS op_ani, max(called_number) AS called_number, max(op_name) AS op_name,
       max(tp_name) AS tp_name, max(setup_time) AS setup_time, max(start_time) AS start_time,
       max(end_time) AS end_time, CAST(max(start_time) AS DATE) AS start_date,
       CAST(max(end_time) AS DATE) AS end_date, max(duration) AS duration, max(op_price) AS op_price,
       max(tp_price) AS tp_price, max(cost_in) AS cost_in, max(cost_out) AS cost_out,
       max(src_file) AS src_file
FROM latest WHERE file_date = latest_date OR latest_date IS NULL
GROUP BY call_id
"""

#: Profiled calls: valid caller, known start, duration >= 0; callee NULL -> 0, digit before the fill.
PROFILING_BASE_SQL = f"""
clean AS ({CALL_CLEAN_SQL}),
base AS (
  SELECT * REPLACE (coalesce(called_number, 0) AS called_number),
         substr(replace(CAST(called_number AS VARCHAR), '-', ''), 1, 1) AS b_digit,
         CAST(floor(epoch(start_time)) AS BIGINT) AS start_sec
  FROM clean WHERE op_ani > 0 AND start_time IS NOT NULL AND duration >= 0)
"""

MEASURE_NULL_FILL_SQL = f"""
SELECT call_id, src_file, {_fill_sql('duration')} AS duration, {_fill_sql('op_price')} AS op_price,
       {_fill_sql('tp_price')} AS tp_price, {_fill_sql('cost_in')} AS cost_in, {_fill_sql('cost_out')} AS cost_out
FROM call_records
"""

CALL_TIME_SHIFT_SQL = f"""
WITH clean AS ({CALL_CLEAN_SQL})
SELECT call_id, start_time AS start_utc, end_time AS end_utc, start_date, end_date FROM clean
"""

NUMBER_TEXT_PARSE_SQL = f"""
WITH texts AS (SELECT op_ani AS text FROM call_records UNION SELECT called_number FROM call_records),
parsed AS (SELECT text, {_number_sql('text')} AS number FROM texts WHERE text IS NOT NULL)
SELECT text, number, substr(replace(CAST(number AS VARCHAR), '-', ''), 1, 1) AS first_digit FROM parsed
"""

CALL_QUARANTINE_SQL = f"""
WITH clean AS ({CALL_CLEAN_SQL})
SELECT call_id, src_file,
       CASE WHEN op_ani IS NULL OR op_ani <= 0 THEN 'bad_caller'
            WHEN start_time IS NULL THEN 'no_start'
            WHEN duration < 0 THEN 'negative_duration' END AS reason
FROM clean
WHERE op_ani IS NULL OR op_ani <= 0 OR start_time IS NULL OR duration < 0
"""

FILE_ARRIVAL_AUDIT_SQL = """
WITH r AS (
  SELECT src_file, call_id, start_time,
         CAST(try_strptime(regexp_extract(src_file, '(\\d{8})\\D*$', 1), '%Y%m%d') AS DATE) AS file_date
  FROM call_records),
firsts AS (SELECT call_id, min(file_date) AS first_date FROM r GROUP BY call_id)
SELECT src_file, any_value(file_date) AS file_date, count(*) AS rows, count(DISTINCT r.call_id) AS calls,
       count(DISTINCT CASE WHEN CAST(start_time AS DATE) < file_date THEN r.call_id END) AS late_calls,
       count(DISTINCT CASE WHEN f.first_date < file_date THEN r.call_id END) AS resent_calls
FROM r JOIN firsts f USING (call_id)
GROUP BY src_file
"""
