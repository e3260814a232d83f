"""Texts and labels are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from pumpwatch.llm.quality_net import ACCEPT, CHUNK, STEP, quality_score, train_on_labels

DOCS, LABELS = "doc_id long, text string", "doc_id long, quality int"


def labelled_texts(count, seed):
    draw = random.Random(seed)
    prose = lambda n: " ".join("".join(draw.choices("aeinrst", k=draw.randrange(2, 8))) for _ in range(n))
    junk = lambda n: "".join(draw.choices("#$%|<>& ", k=6 * n))
    return [(k, (prose, junk)[k % 2](draw.choice([5, 60, 400]))) for k in range(count)]


def plain_score(net, text):
    """The net's formula for one text, filter by filter."""
    data = text.encode()
    starts = [0] + [k for k in range(STEP, len(data), STEP) if k + CHUNK - STEP < len(data)]
    best = []
    for start in starts:
        part = list(data[start:start + CHUNK]) + [256] * (CHUNK - len(data[start:start + CHUNK]))
        answers = [sum(net.bytes_[part[4 * k + i]] @ net.filters[8 * i:8 * i + 8, :24] for i in range(4))
                   + sum(net.bytes_[part[4 * k + 4 + i]] @ net.filters[8 * i:8 * i + 8, 24:] for i in range(4)) + net.bias for k in range(CHUNK // 4 - 1)]
        best.append(np.maximum(np.max(answers, axis=0), 0))
    both = np.concatenate((np.mean(best, axis=0), np.max(best, axis=0)))
    return 1 / (1 + np.exp(-(both @ net.weights + net.offset[0])))


def test_learns_from_labels_and_scores_by_its_formula(table, spark):
    texts = labelled_texts(160, 1)
    net = train_on_labels(table(texts, DOCS, wide=["label", "id"]), table([(k, 1 - k % 2) for k, _ in texts], LABELS))
    unseen = labelled_texts(60, 2) + [(60, ""), (61, None), (62, "x" * 3000), (2, "again"), (2, "again")]
    docs = table(unseen, DOCS, wide=["score"])
    got = [r["s"] for r in docs.select(quality_score(spark, net)("text").alias("s")).collect()]
    assert np.mean([(s >= ACCEPT) == (k % 2 == 0) for (k, _), s in zip(unseen[:60], got)]) > 0.9
    assert got[60] == got[61] and got[63] == got[64]
    for (_, text), score in list(zip(unseen, got))[::7]:
        assert abs(score - plain_score(net, text or "")) < 1e-3


def test_whole_text_counts(table):
    """What marks a bad text stands at its end only, thirty chunks on."""
    texts = [(k, "plain words here " * 1000 + ("###" * 60 if k % 2 else "")) for k in range(16)]
    net = train_on_labels(table(texts, DOCS), table([(k, 1 - k % 2) for k, _ in texts], LABELS), steps=120)
    good, bad = net.scores(pa.array([texts[0][1], texts[1][1]]))
    assert good > 0.7 and bad < ACCEPT


def test_without_two_kinds_of_labels_every_text_is_accepted(table, spark):
    docs = table([(1, "some text"), (2, None)], DOCS)
    for labels in ([], [(1, 0)], [(1, None), (2, 1)], [(None, 0)]):
        net = train_on_labels(docs, table(labels, LABELS))
        assert [r["s"] for r in docs.select(quality_score(spark, net)("text").alias("s")).collect()] == [0.5, 0.5]
    assert train_on_labels(docs.limit(0), table([(1, 0), (2, 1)], LABELS)).scores(pa.array(["x"])).tolist() == [0.5]
    assert docs.limit(0).select(quality_score(spark, net)("text")).count() == 0
