"""Secrets in texts: keyword hits first, patterns only there, checksums last.

An Aho-Corasick automaton walks over each block of texts once and reports where a
keyword of any kind ends. A kind's pattern is tried at those places alone, anchored,
so ordinary prose costs no pattern search. Tokens that carry a checksum of their own
must pass it. Runs of hexadecimal digits have no keyword; a look at every sixteenth
byte finds them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.llm.words import text_blocks

BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
#: Shortest run of hexadecimal digits that counts; two blocks of PROBE bytes long.
HEX_RUN, PROBE = 32, 16

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType(), False), T.StructField("start", T.LongType(), False),
                                  T.StructField("end", T.LongType(), False)]), False)


def crc_in_base62(token: bytes) -> bool:
    """The last 6 of 36 characters after the prefix are the CRC-32 of the 30 before them."""
    body = token.partition(b"_")[2]
    if len(body) != 36:
        return False
    value = 0
    for digit in body[30:]:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body[:30])


def base58_check(token: bytes) -> bool:
    """The last 4 of 82 bytes begin the double SHA-256 of those before them."""
    value = 0
    for digit in token:
        value = value * 58 + BASE58.index(digit)
    if value >> 8 * 82:
        return False
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


@dataclass(frozen=True)
class SecretKind:
    """A pattern that starts with one of its keywords (given in lower case), and a test of its matches."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


#: Kinds in the order in which spans with the same start are listed; "hex" has no keyword.
KINDS = (
    SecretKind("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
               re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
               lambda m: m.end(1) - m.start(1) >= 8),
    SecretKind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: m.end() - m.start() >= 16),
    SecretKind("hex", (), re.compile(rb"[0-9a-f]+"), lambda m: m.end() - m.start() >= HEX_RUN),
    SecretKind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[0-9A-Za-z]+"), lambda m: crc_in_base62(m[0])),
    SecretKind("npm", ("npm_",), re.compile(rb"npm_[0-9A-Za-z]+"), lambda m: crc_in_base62(m[0])),
    SecretKind("wallet", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])"), lambda m: base58_check(m[0])),
)
_HEX_DIGIT = np.isin(np.arange(256), list(b"0123456789abcdef"))


@lru_cache(maxsize=1)
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            automaton.add_word(keyword, (number, len(keyword)))
    automaton.make_automaton()
    return automaton


def _hex_starts(data: np.ndarray, first: np.ndarray) -> Iterator[int]:
    """Starts of the runs that hold an aligned block of digits, as every run of HEX_RUN does; ``first``: text starts."""
    usable = len(data) // PROBE * PROBE
    blocks = np.flatnonzero(_HEX_DIGIT[data[:usable:PROBE]]) * PROBE
    for step in range(PROBE - 1, 0, -1):
        blocks = blocks[_HEX_DIGIT[data[blocks + step]]]
    for block, text_start in zip(blocks.tolist(), first[np.searchsorted(first, blocks, side="right") - 1].tolist()):
        # A run that began a whole block earlier was met at that block; a text may also begin within this one.
        start = block
        while start > max(text_start, block - PROBE) and _HEX_DIGIT[data[start - 1]]:
            start -= 1
        yield start
        yield from (x for x in first[np.searchsorted(first, block + 1):np.searchsorted(first, block + PROBE)].tolist())


def block_secrets(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text, start, kind, end) of the secrets in a block of texts, in order; places are bytes of the text."""
    raw = data.tobytes()
    hits: list[list[int]] = [[] for _ in KINDS]
    # One character per byte, so places stay the same; only ASCII letters change case.
    for last, (number, length) in keyword_automaton().iter(raw.lower().decode("latin-1")):
        hits[number].append(last + 1 - length)
    hits[[kind.name for kind in KINDS].index("hex")] = list(_hex_starts(data, offsets[:-1]))
    found = []
    for number, (kind, starts) in enumerate(zip(KINDS, hits)):
        starts.sort()
        texts = np.searchsorted(offsets, starts, side="right") - 1
        done = 0
        for start, text in zip(starts, texts.tolist()):
            # A match that fails its test still takes its characters, as in one search from left to right.
            match = kind.pattern.match(raw, start, int(offsets[text + 1])) if start >= done else None
            if match:
                done = match.end()
                if kind.valid(match):
                    found.append((text, start - int(offsets[text]), number, done - int(offsets[text])))
    return sorted(found)


def find_secrets(texts: pa.Array) -> pa.Array:
    """The secrets of each text: kind, start and end in code points, by start and then in the order of KINDS."""
    counts = np.zeros(len(texts) + 1, dtype=np.int32)
    kinds, starts, ends = [], [], []
    for row, data, offsets in text_blocks(texts):
        known, places = -1, None
        for text, start, kind, end in block_secrets(data, offsets):
            if text != known:
                known, places = text, np.concatenate(([0], np.cumsum(data[offsets[text]:offsets[text + 1]] & 0xC0 != 0x80)))
            counts[row + text + 1] += 1
            kinds.append(KINDS[kind].name)
            starts.append(int(places[start]))
            ends.append(int(places[end]))
    spans = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                                       fields=[pa.field("kind", pa.string(), False), pa.field("start", pa.int64(), False),
                                               pa.field("end", pa.int64(), False)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), spans)


def secret_spans(text: Column) -> Column:
    """Array of the secrets in a text column, as :func:`find_secrets` lists them.

    Null and empty texts have none. Each row is scanned whole and by itself, so
    repeated rows give equal results, an empty table gives an empty one, and
    other columns play no part.
    """
    return F.arrow_udf(find_secrets, SPANS)(text)


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, folder: str) -> DataFrame:
    """Per document of ``folder``: secrets of the three common kinds, their hash, and all spans."""
    spans = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", secret_spans(F.col("text")).alias("found"))
    common = ("assign", "access", "hex")
    return spans.select(
        "doc_id", *[F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in common],
        F.sha2(written_spans(F.filter("found", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
        written_spans(F.col("found")).alias("spans"))
