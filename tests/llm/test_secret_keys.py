"""All keys and passwords here are made up for the tests."""

import hashlib
import random
import re
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from pumpwatch.llm.secret_keys import BASE58, BASE62, find_secrets, secret_spans

BASE = [("assign", r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]


def expected(text):
    """Plain search of the whole text with each pattern."""
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern, group, least) in enumerate(BASE)
             for m in re.finditer(pattern.encode(), (text or "").encode("utf-32-le").decode("utf-32-le").translate(ONE_BYTE).encode("latin-1"))
             if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


class _OneByte(dict):
    """Stands any character beyond ASCII for one byte, so that places are code points."""

    def __missing__(self, code):
        return code if code < 128 else 255


ONE_BYTE = _OneByte()


def found(texts):
    return [[(s["kind"], s["start"], s["end"]) for s in spans] for spans in find_secrets(pa.array(texts, pa.string())).to_pylist()]


def with_crc(prefix, body):
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = chr(BASE62[digit]) + digits
    return prefix + body + digits


def test_random_texts_equal_a_plain_search():
    draw = random.Random(3)
    parts = ["password", "PassWd", "secret", "toKen", "token", "api_key", "APIKEY", "apI-key", "AKIA", "akia", " ", "  ", ":", "=", "'", '"', "é", "日本",
             "\n", "0123456789abcdef", "deadbeef", "f", "0", "AKIAABCDEFGHIJKL", "hunter2hunter2", "a.b-c/d+e=", "Z" * 9, "😀", "secretoken"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(4000)] + [None, ""]
    # Texts that follow each other without a gap: none may read on into the next.
    texts += ["0123456789abcdef" * 1, "0123456789abcdef" * 2, "f" * 31, "f" * 32, "f" * 33, "tok", "en=abcdefgh", "x" * 7 + "a" * 40]
    got = found(texts)
    for text, spans in zip(texts, got):
        assert spans == expected(text), text


def test_very_long_text():
    text = "é word " * 400_000 + "token = abcdefgh1 " + "e" * 3_000_000
    assert found([text, "secret:12345678"]) == [expected(text), [("assign", 0, 15)]]


def test_tokens_with_checksums():
    good = with_crc("ghp_", "abcdefghijABCDEFGHIJ0123456789")
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    value, key = int.from_bytes(payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4], "big"), b""
    while value:
        value, digit = divmod(value, 58)
        key = BASE58[digit:digit + 1] + key
    wallet = key.decode()
    npm = with_crc("npm_", "A" * 30)
    assert wallet.startswith("xprv") and len(wallet) == 111
    assert found([f"é {good}", good[:-1] + "!", good[:-2] + "00", f"{npm},{wallet}", wallet[:-1] + "1", wallet + "a"]) == [
        [("github", 2, 42)], [], [], [("npm", 0, 40), ("wallet", 41, 152)], [], []]


def test_rows_nulls_repeats_and_other_columns(table):
    rows = [(1, "secret=abcdefgh"), (1, "secret=abcdefgh"), (None, None), (2, "")]
    docs = table(rows, "doc_id long, text string", wide=["spans", "kind", "start"])
    got = docs.select("*", F.size(secret_spans(F.col("text"))).alias("n")).collect()
    assert sorted((r["doc_id"] or 0, r["n"], r["kind"]) for r in got) == [(0, 0, "x"), (1, 1, "x"), (1, 1, "x"), (2, 0, "x")]
    assert docs.limit(0).select(secret_spans(F.col("text"))).count() == 0
