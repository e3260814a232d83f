"""Feature drift between two periods, checked against direct counts per period."""

import datetime as dt

from pyspark.sql import functions as F

from pumpwatch.operators import clean, drift
from pumpwatch.schema import FEATURE_COLUMNS, HOME_OPERATOR
from pumpwatch.sources.tables import read_table


def _answered_calls(base, keep):
    return (base.where(keep & (F.col("duration") > 0) & (F.col("op_name") == HOME_OPERATOR))
            .groupBy(F.col("op_ani").alias("OP_ANI")).agg(F.count(F.lit(1)).cast("double").alias("n")))


def test_drift_against_direct_counts(spark, sf01):
    base = clean.profiling_base(clean.call_clean(read_table(spark, sf01, "call_records")))
    split = drift.middle_date(base)
    assert isinstance(split, dt.date)
    got = drift.caller_feature_drift(base, split).cache()
    split_col = F.lit(split).cast("date")
    before = _answered_calls(base, F.col("start_date") < split_col)
    after = _answered_calls(base, F.col("start_date") >= split_col)
    both = before.join(after.withColumnRenamed("n", "m"), "OP_ANI", "full_outer")
    assert got.count() == both.count() * len(FEATURE_COLUMNS)
    counts = got.where(F.col("feature") == "call_count").join(both, "OP_ANI", "full_outer")
    same = F.col("before").eqNullSafe(F.col("n")) & F.col("after").eqNullSafe(F.col("m"))
    assert counts.where(~same).count() == 0
    value = lambda name: F.coalesce(name, F.lit(0.0))
    bad = got.where(F.abs(F.col("change") - (value("after") - value("before"))) > 1e-9)
    assert bad.count() == 0
    assert got.where((F.col("before") == 0) & F.col("rel_change").isNotNull()).count() == 0
    got.unpersist()
