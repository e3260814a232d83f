"""Number ranges, traffic of flagged callers, cluster profiles and the monthly history, on made-up rows."""

import datetime as dt
import random
from collections import Counter
from statistics import mean, stdev

import pytest

from pumpwatch.operators import clustering, number_ranges, reports
from pumpwatch.plans import screening

CALLS = "op_ani long, called_number long, start_time timestamp, duration double"
AT = dt.datetime(2022, 9, 5, tzinfo=dt.timezone.utc)


def ranges_by_rule(rows, percent):
    """The rule as stated: go through all prefixes by falling length, each taking the calls that are left to it."""
    left = [(str(r[1]), r) for r in rows if (r[0] or 0) > 0 and (r[1] or 0) > 0 and r[2] and (r[3] or 0) > 0]
    total, out = len(left), {}
    for length in range(19, 0, -1):
        counts = Counter(n[:length] for n, _ in left if len(n) >= length)
        for prefix in (p for p, n in counts.items() if n * 100 >= percent * total):
            own = [r for n, r in left if n.startswith(prefix)]
            out[prefix] = (len(own), len({r[0] for r in own}), len({r[1] for r in own}), sum(r[3] for r in own))
        left = [(n, r) for n, r in left if n[:length] not in out or len(n) < length]
    return out


@pytest.mark.parametrize("percent", [50, 20, 7, 1])
def test_ranges_take_calls_from_the_longest_prefix_down(spark, percent):
    draw = random.Random(3)
    numbers = [draw.choice(["8821", "8835", "98", "9"]) + str(draw.randrange(10 ** draw.randrange(1, 5))) for _ in range(80)]
    rows = [(draw.randrange(1, 9), int(draw.choice(numbers[:5] if k % 3 else numbers)), AT, float(draw.randrange(1, 50))) for k in range(600)]
    rows += [(None, 8821, AT, 1.0), (0, 8821, AT, 1.0), (1, None, AT, 1.0), (1, 0, AT, 1.0), (1, 8821, None, 1.0), (1, 8821, AT, 0.0), (1, 8821, AT, None)]
    got = number_ranges.called_number_ranges(spark.createDataFrame(rows, CALLS), percent).collect()
    assert len(got) == len({r["prefix"] for r in got})
    assert {r["prefix"]: tuple(r)[1:] for r in got} == ranges_by_rule(rows, percent)


def test_range_at_exactly_the_share_and_no_calls(spark):
    rows = [(1, n, AT, 2.0) for n in [8821] * 5 + [8835] * 3 + [8840] * 2]
    calls = spark.createDataFrame(rows, CALLS)
    assert {(r["prefix"], r["calls"]) for r in number_ranges.called_number_ranges(calls, 50).collect()} == {("8821", 5), ("88", 5)}
    assert number_ranges.called_number_ranges(calls.limit(0)).count() == 0


def test_traffic_of_flagged_callers_by_partner(spark):
    rows = [("A", 7, 10.0, 1.0), ("A", 7, 5.0, 2.0), ("A", 8, 1.0, 4.0), ("A ", 8, 1.0, 1.0), (None, 7, 2.0, 3.0), (None, None, 2.0, 3.0), ("B", 7, 0.0, 9.0)]
    calls = spark.createDataFrame([(*r, r[3], r[3], r[3]) for r in rows],
                                  "tp_name string, op_ani long, duration double, op_price double, tp_price double, cost_in double, cost_out double")
    got = reports.partner_flagged_traffic(calls, spark.createDataFrame([(7,), (9,)], "OP_ANI long")).collect()
    assert {tuple(r) for r in got} == {("A", 3, 16.0, 2, 15.0, 3.0, 3.0, 3.0, 3.0), ("A ", 1, 1.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
                                       (None, 2, 4.0, 1, 2.0, 3.0, 3.0, 3.0, 3.0)}


def test_profile_of_clusters(spark):
    draw = random.Random(5)
    rows = [(k, draw.randrange(3), draw.randrange(90), draw.random(), 0.1) for k in range(60)]
    table = spark.createDataFrame(rows, "OP_ANI long, prediction int, a long, b double, same double")
    got = {(r["prediction"], r["feature"]): tuple(r)[2:] for r in clustering.cluster_feature_profile(table.drop("prediction"), table, ["a", "b", "same"]).collect()}
    assert len(got) == 9
    for (label, name), values in got.items():
        every = [r[{"a": 2, "b": 3, "same": 4}[name]] for r in rows]
        own = mean(v for v, r in zip(every, rows) if r[1] == label)
        assert values == pytest.approx((own, mean(every), 0 if name == "same" else (own - mean(every)) / stdev(every)))


def test_months_are_screened_on_their_own(spark, data_root, tmp_path):
    folder, path = f"{data_root}/sf0.001", str(tmp_path / "history")
    rows = screening.screening_history(spark, folder, report_max=20, out_dir=path, init_steps=2).collect()
    assert rows and len({(r["month"], r["OP_ANI"]) for r in rows}) == len(rows)
    sizes = Counter((r["month"], r["prediction"]) for r in rows)
    for r in rows:
        assert r["cluster_size"] == sizes[r["month"], r["prediction"]] and r["flagged"] == (r["cluster_size"] < 20)
        assert r["months_flagged"] == sum(o["flagged"] for o in rows if o["OP_ANI"] == r["OP_ANI"] and o["month"] <= r["month"])
    last = max(r["month"] for r in rows)
    base, listed = screening.profiled_calls(spark, folder), screening.listed_numbers(spark, folder)
    screening.screen_month(base, listed, last, path, clustering.KMeansSettings(k=3, init_steps=2))
    again = set(screening.read_history(spark, path, 20).where(f"month < '{last}'").collect())
    assert again == {r for r in rows if r["month"] < last}
