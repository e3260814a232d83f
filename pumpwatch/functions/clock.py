"""Clock arithmetic that does not depend on the session time zone.

Raw switch times are wall-clock ``timestamp_ntz`` values of the switch zone.
They become UTC instants by the zone's rules (daylight saving included; a
repeated wall time takes the earlier offset, a skipped one moves forward).
UTC dates, hours and seconds of day are derived from epoch seconds, so the
results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_to_utc(wall: Column | str, zone: str) -> Column:
    """Wall-clock time of ``zone`` (timestamp_ntz) -> UTC instant (timestamp)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(wall))
    return F.to_utc_timestamp(F.timestamp_micros(micros), zone)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of an instant (fractions dropped)."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_second_of_day(ts: Column | str) -> Column:
    """Whole seconds since UTC midnight of the instant's own date, 0..86399."""
    return F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour 0..23 of an instant."""
    return F.floor(utc_second_of_day(ts) / 3600).cast("int")


def wall_date(wall: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp_ntz."""
    return F.to_date(_col(wall))


def file_date(src_file: Column | str) -> Column:
    """Date written as yyyymmdd in a call file name (last 8-digit run), else NULL, also if the digits are no date."""
    digits = F.regexp_extract(_col(src_file), r"(\d{8})\D*$", 1)
    return F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")).cast("date")
