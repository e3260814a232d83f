"""Change of each caller's profile between two periods.

A number whose behaviour shifts — a quiet subscriber line that starts a burst
of short international calls, say — keeps ordinary totals over a long window
but shows up when its features over an earlier and a later period are set
side by side. Both profiles come from the same feature job
(:func:`pumpwatch.operators.features.caller_features`) over the calls of each
period; the result is long, one row per caller and feature, so the largest
changes can be ranked with an ordinary sort or filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.operators.features import caller_features
from pumpwatch.schema import FEATURE_COLUMNS


def _wide(features: DataFrame, period: str) -> DataFrame:
    return features.select("OP_ANI", F.struct(*[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]).alias(period))


def caller_feature_drift(base: DataFrame, split_date) -> DataFrame:
    """``OP_ANI, feature, before, after, change, rel_change`` for callers profiled in either period.

    ``base`` is the profiled call table; calls starting before ``split_date``
    (a UTC date) form the earlier period, the others the later one. A caller
    without calls in a period has NULL there, which ``change`` takes as 0.
    ``rel_change`` is the change over the absolute earlier value, NULL when
    that is 0 or NULL.
    """
    split = F.lit(split_date).cast("date")
    before = _wide(caller_features(base.where(F.col("start_date") < split)), "before")
    after = _wide(caller_features(base.where(F.col("start_date") >= split)), "after")
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col("before")[c].alias("before"), F.col("after")[c].alias("after"))
                      for c in FEATURE_COLUMNS])
    both = before.join(after, "OP_ANI", "full_outer").select("OP_ANI", F.inline(pairs))
    change = F.coalesce("after", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))
    return both.select(
        "OP_ANI", "feature", "before", "after", change.alias("change"),
        F.when(F.col("before") != 0, change / F.abs(F.col("before"))).alias("rel_change"))


def middle_date(base: DataFrame):
    """Date halfway between the first and last UTC call dates (one aggregate row)."""
    row = base.agg(F.min("start_date").alias("lo"), F.max("start_date").alias("hi")).first()
    if row["lo"] is None:
        return None
    return row["lo"] + (row["hi"] - row["lo"]) / 2
