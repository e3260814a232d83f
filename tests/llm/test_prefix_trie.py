"""Conversations are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from pumpwatch.llm import prefix_trie
from pumpwatch.llm.prefix_trie import Parentheses, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows, turnless=()):
    """Every beginning of every conversation, by direct count."""
    paths = {c: [] for c in turnless}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths.setdefault(conv, []).append((role or "", text or ""))
    nodes = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(tuple(path[:depth]), []).append(conv)
    out = []
    for path, convs in nodes.items():
        under = [p for p in nodes if p[:len(path)] == path]
        inner = {p[:-1] for p in nodes if p}
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in under if p)
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(path))))
        out.append((min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in under),
                    sum(p not in inner for p in under), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def check(table, rows, turnless=()):
    turns = table(rows, SCHEMA, wide=["node", "t", "depth"])
    got = conversation_trie(turns, table([(c,) for c in turnless], "conv_id long") if turnless else None)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, turnless)


def random_turns(seed, convs, texts=3, longest=6):
    draw = random.Random(seed)
    return [(conv, turn, draw.choice(["user", "assistant"]), " ".join(["word"] * draw.randrange(texts)))
            for conv in draw.sample(range(1000, 9000), convs) for turn in range(draw.randrange(1, longest))]


def test_every_close_is_found():
    draw = random.Random(1)
    for _ in range(300):
        opening, depth = [], 0
        while len(opening) < 60 or depth:
            up = depth == 0 or len(opening) < 60 and draw.random() < 0.55
            opening.append(up)
            depth += 1 if up else -1
        stack, match = [], {}
        for place, up in enumerate(opening):
            if up:
                stack.append(place)
            else:
                match[stack.pop()] = place
        assert Parentheses(np.array(opening)).closes().tolist() == [match[k] for k in sorted(match)]


@pytest.mark.parametrize("shard_turns", [1, 40, 500_000])
def test_equals_direct_count(table, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    check(table, random_turns(shard_turns, 250))


def test_many_copies_and_shared_first_turns(table, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LISTED_IDS", 7)
    same = [(conv, turn, "user", text) for conv in range(400) for turn, text in enumerate(["one common turn", "and a second"])]
    longer = [(conv, 2, "assistant", f"answer {conv % 5}") for conv in range(0, 400, 3)]
    check(table, same + longer + random_turns(2, 60, texts=2))


def test_nulls_repeats_and_conversations_without_turns(table):
    rows = [(1, None, None, None), (1, 0, "user", "hi there"), (2, 0, "", ""), (2, 1, "user", "hi there"), (3, 0, "user", "a"), (3, 0, "user", "a"),
            (None, 0, "user", "a"), (4, 5, "user", "a"), (5, 0, "user:", "a"), (6, 0, "user", ":a")]
    check(table, rows, turnless=[9, 8, 4])
    check(table, [], turnless=[7])


def test_very_long_conversation(table):
    draw = random.Random(4)
    turns = [(draw.choice("ab"), "x") for _ in range(700)]
    check(table, [(conv, turn, role, text) for conv, cut in ((5, 700), (3, 650), (4, 650)) for turn, (role, text) in enumerate(turns[:cut])])


def test_no_rows(table):
    assert conversation_trie(table([], SCHEMA)).count() == 0
