"""Links and groups against a comparison of all pairs. Texts are made up for the tests."""

import random
import re

import pytest

from pumpwatch.llm import similar_texts
from pumpwatch.llm.similar_texts import first_of_each_group, part_tokens, similar_text_groups, size_classes
from pumpwatch.llm.words import shingle_sets

SCHEMA = "doc_id long, text string"


def shingles(text, size):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_pairs(rows, size, part, whole):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and whole * common >= part * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    first = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            first[g] = min(doc, first.get(g, doc))
    return sorted(((doc, len(s), first.get(g) if s else doc) for (doc, _), s, g in zip(rows, sets, group)), key=str)


def near_copies(seed, families=12):
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["É", "ß", "日本"]
    passage = draw.choices(vocabulary, k=30)
    rows, doc = [], 0
    for _ in range(families):
        text = draw.choices(vocabulary, k=draw.choice([3, 5, 12, 40, 150, 600])) + passage * draw.choice([0, 1])
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(text)
            for _ in range(draw.choice([0, 0, 1, 2, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((doc, draw.choice([" ", "\n", " \t"]).join(copy)))
            doc += 1
    return rows


@pytest.mark.parametrize("size, part, whole", [(4, 85, 100), (5, 80, 100)])
def test_groups_match_all_pairs(table, size, part, whole):
    rows = near_copies(size) + [(9000, None), (9001, ""), (9002, " \n"), (9003, "One"), (9004, "one"), (None, "one"), (9003, "One")]
    got = similar_text_groups(table(rows, SCHEMA, wide=["node", "ROW"]), size, part, whole)
    assert sorted(((r["id"], r["n"], r["first_id"]) for r in got.collect()), key=str) == groups_by_pairs(rows, size, part, whole)


def test_no_rows(table):
    assert similar_text_groups(table([], SCHEMA)).count() == 0


def test_first_of_each_group_keeps_columns(table):
    text = " ".join(f"w{k}" for k in range(60))
    docs = table([(3, text), (2, text + " end"), (5, "other words"), (6, None), (7, "")], SCHEMA, wide=["component"])
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 6, 7]


def test_linked_sets_share_a_token():
    import pyarrow as pa

    draw = random.Random(5)
    for size in (7, 8, 14, 30, 90, 400):
        for _ in range(40):
            words = [f"a{draw.random()}" for _ in range(size)]
            other = words[:]
            while True:  # as many changes as a link allows
                trial = other[:]
                trial[draw.randrange(size)] = f"b{draw.random()}"
                if 100 * len(set(trial) & set(words)) < 85 * len(set(trial) | set(words)):
                    break
                other = trial
            a, b = shingle_sets(pa.array([" ".join(words), " ".join(other)]), 1)
            tokens = lambda s: {(k, t) for k, own in part_tokens(s, 85, 100) for t in own.tolist()}
            assert words == other or tokens(a) & tokens(b)


def test_linked_sizes_are_in_neighbouring_classes():
    starts, _, _ = size_classes(85, 100)
    for size in range(1, 3000):
        largest = size * 100 // 85
        a, b = (next(k for k in range(len(starts)) if starts[k + 1] > n) for n in (size, largest))
        assert b - a in (0, 1)


def test_leaves_asked_by_many_are_opened_in_passes(table, monkeypatch):
    """However many copies of the sets the leaves need, a pass sends each set about once."""
    passes, write = [], similar_texts.materialise
    monkeypatch.setattr(similar_texts, "LEAF_QUERIES", 1)
    monkeypatch.setattr(similar_texts, "materialise", lambda spark, df, name: (passes.append(name), write(spark, df, name))[1])
    rows = near_copies(8)
    got = similar_text_groups(table(rows, SCHEMA), 4, 85, 100)
    assert sorted(((r["id"], r["n"], r["first_id"]) for r in got.collect()), key=str) == groups_by_pairs(rows, 4, 85, 100)
    assert passes.count("leaf-pairs") > 1


def test_repeated_rows_stay_once(table):
    docs = table([(1, "one two"), (1, "one two"), (1, "three"), (2, None), (2, None), (None, ""), (None, "")], SCHEMA)
    assert sorted(map(str, first_of_each_group(docs).collect())) == sorted(map(str, docs.distinct().collect()))
