"""UTC hour bands of the time-of-day profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpwatch.schema import HOUR_BANDS


def hour_band(hour: Column) -> Column:
    """Band label ('1-7', ..., '22-0') of an hour 0..23."""
    expr = None
    for _, label, hours in HOUR_BANDS:
        expr = (F.when(hour.isin(hours), F.lit(label)) if expr is None
                else expr.when(hour.isin(hours), F.lit(label)))
    return expr
