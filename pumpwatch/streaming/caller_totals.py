"""Totals per caller that stay in step with the typed call table.

They are added up from the calls as read, so a repeat replaces what an earlier
copy counted, and the latest start falls back when its call is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def caller_totals(calls: DataFrame) -> DataFrame:
    """Answered and zero calls, answered duration and latest start of each valid caller."""
    return calls.where((F.col("op_ani") > 0) & (F.col("duration") >= 0)).groupBy("op_ani").agg(
        F.count_if(F.col("duration") > 0).alias("answered"),
        F.count_if(F.col("duration") == 0).alias("zero"),
        F.sum("duration").alias("dur_sum"),
        F.max("start_time").alias("last_start"))
