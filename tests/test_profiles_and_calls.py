"""Roll-ups and per-call context against reference SQL on the data folders."""

import pytest

from pumpwatch.operators import calls, clean, profiles
from pumpwatch.sources.tables import read_table
from tests.reference import assert_same


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def base(spark, folder):
    typed = clean.call_clean(read_table(spark, folder, "call_records")).persist()
    yield clean.profiling_base(typed)
    typed.unpersist()


CASES = [
    (profiles.callee_zero_profile, profiles.CALLEE_ZERO_PROFILE_SQL, ["called_number"]),
    (profiles.caller_zero_profile, profiles.CALLER_ZERO_PROFILE_SQL, ["op_ani"]),
    (profiles.callee_answered_profile, profiles.CALLEE_ANSWERED_PROFILE_SQL, ["called_number"]),
    (profiles.call_edges, profiles.CALL_EDGES_SQL, ["op_ani", "called_number"]),
    (profiles.caller_daily_totals, profiles.CALLER_DAILY_TOTALS_SQL, ["op_ani", "start_date"]),
    (profiles.top_callees_by_callers, profiles.TOP_CALLEES_BY_CALLERS_SQL, ["rank"]),
    (calls.call_gaps, calls.CALL_GAPS_SQL, ["call_id"]),
    (calls.call_day_windows, calls.CALL_DAY_WINDOWS_SQL, ["call_id"]),
    (calls.distinct_callees_per_call, calls.DISTINCT_CALLEES_PER_CALL_SQL, ["call_id"]),
    (calls.call_enriched, calls.CALL_ENRICHED_SQL, ["call_id"]),
    (calls.second_of_day, calls.SECOND_OF_DAY_SQL, ["call_id"]),
    (calls.hour_bucket_label, calls.HOUR_BUCKET_LABEL_SQL, ["call_id"]),
]


@pytest.mark.parametrize("op,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(base, folder, op, sql, key):
    assert_same(op(base), sql, folder, key=key)


def test_approx_degree_within_bounds(base):
    approx = profiles.approx_caller_degree(base)
    exact = profiles.caller_answered_degree(base)
    rows = approx.join(exact, "op_ani").collect()
    errs = [abs(r["callees_approx"] - r["n_callees"]) / r["n_callees"] for r in rows]
    assert errs and max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    answered = profiles.answered(base).groupBy("op_ani").count()
    assert {(r["op_ani"], r["calls"]) for r in approx.collect()} == {(r["op_ani"], r["count"]) for r in answered.collect()}
