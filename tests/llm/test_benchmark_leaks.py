"""Texts and benchmark items are made up for the tests."""

import random
import re

import numpy as np
import pytest

from pumpwatch.llm import benchmark_leaks
from pumpwatch.llm.benchmark_leaks import FMIndex, cut_passages, find_passages

SCHEMA, ITEMS = "doc_id long, text string", "item_id string, text string"


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(rows, items, window=10):
    out = []
    for doc, text in rows:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            length = min(window, len(item))
            phrases = {tuple(item[k:k + length]) for k in range(len(item) - length + 1)} if length else ()
            for k in range(len(own) - length + 1):
                if tuple(own[k:k + length]) in phrases:
                    hit.update(range(k, k + length))
                    names.add(name or "")
        out.append((doc, len(own), len(hit), sorted(names)))
    return sorted(out, key=str)


@pytest.fixture
def corpus():
    draw = random.Random(3)
    vocabulary = ["a", "B", "über", "x1", "yy", "z"]
    items = [(str(k), " ".join(draw.choices(vocabulary, k=draw.choice([2, 9, 10, 14, 25])))) for k in range(12)]
    items += [("none", None), ("empty", "-- !"), (None, "no name"), ("0", items[0][1])]
    rows = [(k, "; ".join(draw.choices(vocabulary, k=30) + [draw.choice(items)[1] or ""] + draw.choices(vocabulary, k=9))) for k in range(80)]
    return rows + [(90, None), (91, ""), (92, "... "), (93, items[3][1]), (93, items[3][1]), (None, items[4][1]), (94, "no name")], items


def test_matches_direct_search(table, corpus, monkeypatch):
    rows, items = corpus
    for size in (benchmark_leaks.PHRASE_BYTES, 60):  # in one pass and in several
        monkeypatch.setattr(benchmark_leaks, "PHRASE_BYTES", size)
        got = find_passages(table(rows, SCHEMA, wide=["spans", "items"]), table(items, ITEMS))
        assert sorted(((r["id"], r["n_words"], sum(b - a for a, b in r["spans"]), list(r["items"])) for r in got.collect()),
                      key=str) == expected(rows, items)


def test_cut_leaves_no_passage(table, corpus):
    rows, items = corpus
    docs, benchmark = table(rows, SCHEMA, wide=["stays"]), table(items, ITEMS)
    cut = cut_passages(docs, benchmark)
    assert cut.columns == docs.columns
    left = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert not any(n for _, _, n, _ in expected(list(left.items()), items))
    clean = {doc: text for (doc, text) in rows if not expected([(doc, text)], items)[0][2]}
    assert clean.items() <= left.items() and 93 not in left


def test_empty_tables(table, corpus):
    assert find_passages(table([], SCHEMA), table(corpus[1], ITEMS)).count() == 0
    assert find_passages(table(corpus[0], SCHEMA), table([], ITEMS)).where("size(items) > 0").count() == 0


def test_index_counts_and_places():
    draw = np.random.default_rng(2)
    sequence = np.append(draw.integers(0, 4, 400), 0)
    index = FMIndex(sequence, 4)
    phrases = draw.integers(1, 4, (30, 3))
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high):
        places = [k for k in range(len(sequence) - 2) if (sequence[k:k + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == places
