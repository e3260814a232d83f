"""Texts are made up for the tests."""

import random

from pumpwatch.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string"
SPACE = " \t\n\v\f\r"


def expected(rows):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    order = lambda doc: (doc is None, doc or 0)
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), order(doc)), order(doc))
    keep = lambda doc, line: len(key(line)) < 10 or order(doc) == first[key(line)]
    return sorted(((doc, None if text is None else "\n".join(x for x in text.split("\n") if keep(doc, x))) for doc, text in rows), key=str)


def check(table, rows):
    docs = table(rows, SCHEMA, wide=["keep", "row"])
    got = drop_repeated_lines(docs)
    assert sorted(((r["doc"]["doc_id"], r["kept"]) for r in got.collect()), key=str) == expected(rows)


def test_small_and_odd_rows(table):
    check(table, [(2, "Shared line one\nown\nshared LINE one "), (1, "\tshared line one\nshared line one\nshort"), (3, "short\nÉÉÉÉÉÉÉÉÉ"),
                  (4, "ÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ"), (5, "ÉÉÉÉÉÉÉÉÉÉ\nééééééééééé"), (6, None), (7, ""), (8, "\n\n"),
                  (None, "shared line one\nonly without an id"), (None, "only without an id"), (3, "short\nÉÉÉÉÉÉÉÉÉ")])


def test_line_in_every_document_over_many_partitions(table, spark):
    draw = random.Random(1)
    common = [f"a line that stands in many places {k}" for k in range(5)]
    rows = [(doc, "\n".join(draw.choices(common, k=draw.randrange(12)) + [f"own line number {doc}"])) for doc in range(600)]
    check(table, rows)


def test_no_rows(table):
    assert drop_repeated_lines(table([], SCHEMA)).count() == 0
