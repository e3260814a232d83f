"""Texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from pumpwatch.llm import packing
from pumpwatch.llm.packing import difference_partition, pack_documents, pack_pieces
from pumpwatch.llm.words import kept, lean


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(table, tokenizer_file):
    from tokenizers import Tokenizer

    draw = random.Random(4)
    pieces = ["don't", "Über", "12.5%", "<|endoftext|>", "e\u0301", "日本語", "a\u00a0b", "ΑΣ", "\t", "\n\n", "zqxv"]
    rows = [(k, " ".join(draw.choices(pieces, k=draw.choice([1, 30, 400, 2000])))) for k in range(60)] + [(70, None), (71, ""), (72, " ")]
    packed = pack_documents(table(rows, "doc_id long, text string", wide=["ids"]), tokenizer_file, end_id=2, capacity=512).collect()
    direct = Tokenizer.from_file(tokenizer_file)
    found, windows = {}, {}
    for r in sorted(packed, key=lambda r: (r["id"], r["start"])):
        own = found.setdefault(r["id"], [])
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(own) and r["length"] == len(ids)
        own += ids
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found == {doc: direct.encode(text or "", add_special_tokens=False).ids + [2] for doc, text in rows}
    for places in windows.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512


def test_few_words_are_remembered(tokenizer_file, monkeypatch):
    """Rare words are forgotten, frequent ones are not, and the ids stay right."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 100)
    monkeypatch.setattr(packing, "ENCODE_BYTES", 300)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    learnt = []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda hashes, words: learnt.extend(words) or learn(hashes, words))
    texts = [f"often met words rare{k} seldom{k * k} once{k + 7}x" for k in range(400)]
    direct = Tokenizer.from_file(tokenizer_file)
    for text, ids in zip(texts, encoder.encode(pa.array(texts), 2), strict=True):
        assert ids.tolist() == direct.encode(text, add_special_tokens=False).ids + [2]
        assert len(encoder.known) <= 100
    assert learnt.count(b"often") == 1 and len(learnt) == 3 + 3 * 400


def test_no_rows(table, tokenizer_file):
    assert pack_documents(table([], "doc_id long, text string"), tokenizer_file, end_id=2).count() == 0


def test_partition_is_even_and_whole():
    draw = random.Random(2)
    sizes = [draw.randrange(1, 4096) for _ in range(900)]
    parts = difference_partition(sizes, 150)
    sums = [sum(sizes[k] for k in part) for part in parts]
    assert sorted(k for part in parts for k in part) == list(range(900)) and max(sums) - min(sums) < 0.1 * max(sums)
    windows = pack_pieces(sizes, 4096)
    assert len(windows) == -(-sum(sizes) // 4096) and all(sum(n for _, _, n in own) <= 4096 for own in windows)
    assert difference_partition([], 0) == [] and pack_pieces([], 8) == []


def test_known_words_go_when_other_work_starts():
    known = kept(dict)
    assert list(lean(iter, keep=True)([1, 2])) == [1, 2] and kept(dict) is known
    assert list(lean(iter)([1, 2])) == [1, 2] and kept(dict) is not known
