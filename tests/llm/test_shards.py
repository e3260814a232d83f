from pyspark.sql import functions as F

from pumpwatch.llm.shards import assign_shards, least_loaded


def placed(df):
    return df.select("row.*", F.col("shard").alias("its_shard"), F.col("slot").alias("its_slot")).toPandas()


def test_even_shards_keep_groups_and_number_rows(table):
    rows = [(k, 1 + k * 37 % 900, k // 3 if k % 5 else 10_000) for k in range(3000)] + [(None, 5, 1), (7, 5, 2), (7, 5, 2)]
    got = placed(assign_shards(table(rows, "doc_id long, size long, group long"), 4))
    assert sorted(zip(got["doc_id"].fillna(-1), got["size"], got["group"])) == sorted((-1 if k is None else k, n, g) for k, n, g in rows)
    assert got.groupby("group")["its_shard"].nunique().max() == 1
    sums = got.groupby("its_shard")["size"].sum()
    assert sums.max() - sums.min() < 0.01 * sums.max()
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("its_shard")["its_slot"])


def test_same_as_scheduling_every_group_directly(table):
    """With fewer groups than bundles the loads are those of the plain rule."""
    sizes = {group: 1 + group * group * 7919 % 5000 for group in range(40)}
    got = placed(assign_shards(table([(group, size, group) for group, size in sizes.items()], "doc_id long, size long, group long"), 3))
    loads = [0, 0, 0]
    for size in sorted(sizes.values(), reverse=True):
        loads[loads.index(min(loads))] += size
    assert sorted(got.groupby("its_shard")["size"].sum()) == sorted(loads)


def test_rows_without_group_or_size_and_other_columns(table):
    rows = [(k, 10, None) for k in range(30)] + [(1, None, 5), (2, None, None), (None, None, None)]
    got = placed(assign_shards(table(rows, "doc_id long, size long, group long", wide=["bundle", "offset", "cell", "shard", "own", "row"]), 3))
    assert len(got) == len(rows) and (got["shard"] == "x").all() and got["its_shard"].nunique() == 3
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("its_shard")["its_slot"])


def test_no_rows(table):
    assert assign_shards(table([], "doc_id long, size long, group long"), 4).count() == 0


def test_largest_first():
    assert least_loaded([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
