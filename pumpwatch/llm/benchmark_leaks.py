"""Benchmark passages in training texts, found with an FM-index per shard of texts.

A task takes its texts in shards of bounded size. A shard is written as numbers:
each word that the benchmark uses has its own, and stretches that are too short
for any test phrase are left out. A Burrows-Wheeler transform, a wavelet matrix
for ranks and sampled suffix positions make up the index; all test phrases are
searched backwards at once, located, and their spans merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.words import ALPHANUMERIC, hashed_words, lean, text_blocks

#: Words in a test phrase.
WINDOW = 10
#: Every so many-th text position is kept in the index.
SAMPLE = 8
#: Bytes of benchmark texts searched in one pass; more make further passes.
PHRASE_BYTES = 16_000_000


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bit vector with counts per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            counts = np.concatenate(([0], np.cumsum(ones))).astype(np.int64)
            self.levels.append((bit, ones, counts, len(symbols) - int(counts[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each of ``symbols`` occurs before the place in ``ends``."""
        starts = np.zeros_like(ends)
        for bit, _, counts, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            starts = np.where(one, zeros + counts[starts], starts - counts[starts])
            ends = np.where(one, zeros + counts[ends], ends - counts[ends])
        return ends - starts


class FMIndex:
    """Searchable transform of a sequence of numbers in which 0 separates stretches."""

    def __init__(self, sequence: np.ndarray, alphabet: int):
        order = _suffix_order(sequence)
        self.size = len(sequence)
        self.last = sequence[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=alphabet))))
        self.ranks = WaveletMatrix(self.last, max(1, int(alphabet - 1).bit_length()))
        # The first place of a stretch is kept too, so that no walk crosses a separator.
        self.sampled = np.where((order % SAMPLE == 0) | (self.last == 0), order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the transform that start with each phrase (one per line): first and end."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size, dtype=np.int64)
        for symbols in phrases.T[::-1]:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            own = symbols[open_]
            low[open_] = self.first[own] + self.ranks.rank(own, low[open_])
            high[open_] = self.first[own] + self.ranks.rank(own, high[open_])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of each row of the transform."""
        places, steps = self.sampled[rows], np.zeros(len(rows), dtype=np.int64)
        rows = rows.copy()
        while len(walking := np.flatnonzero(places < 0)):
            symbols = self.last[rows[walking]]
            rows[walking] = self.first[symbols] + self.ranks.rank(symbols, rows[walking])
            steps[walking] += 1
            places[walking] = self.sampled[rows[walking]]
        return places + steps


def _suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Order of the suffixes, by doubling; separators differ from each other and end a comparison."""
    n = len(sequence)
    breaks = np.flatnonzero(sequence == 0)
    rank = sequence.astype(np.int64) + len(breaks)
    rank[breaks] = np.arange(len(breaks))
    width = 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[:max(0, n - width)] = rank[width:] + 1
        key = rank * (n + len(breaks) + int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


@dataclass
class Phrases:
    """Test phrases of some benchmark items, as word numbers; sent to the tasks."""

    vocabulary: np.ndarray  # sorted hashes of the words used; a word's number is its place + 1
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]  # names of the items that hold each phrase

    @classmethod
    def of(cls, names: list[str], texts: list[str | None], window: int) -> Phrases:
        words = []
        for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            hashes, bounds, _, _ = hashed_words(data, offsets, ALPHANUMERIC)
            words += np.split(hashes, bounds[1:-1])
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        holders: dict[int, dict[bytes, set[str]]] = {}
        for name, item in zip(names, words):
            codes = np.searchsorted(vocabulary, item).astype(np.int64) + 1
            length = min(window, len(codes))
            for k in range(len(codes) - length + 1 if length else 0):
                holders.setdefault(length, {}).setdefault(codes[k:k + length].tobytes(), set()).add(name)
        return cls(vocabulary, {n: np.frombuffer(b"".join(x), np.int64).reshape(-1, n) for n, x in holders.items()},
                   {n: [sorted(names) for names in x.values()] for n, x in holders.items()})

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """For a shard's words: which are inside an occurrence, and the items found per text."""
        hit, items = np.zeros(len(hashes) + 1, dtype=np.int64), {}
        if not self.by_length or not len(hashes):
            return hit[:-1] > 0, items
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == hashes
        # Stretches of known words within one text, at least as long as the shortest phrase.
        edge = np.zeros(len(hashes) + 1, dtype=bool)
        edge[bounds] = True
        starts = np.flatnonzero(known & (edge[:-1] | np.concatenate(([True], ~known[:-1]))))
        ends = np.flatnonzero(known & (edge[1:] | np.concatenate((~known[1:], [True])))) + 1
        long = ends - starts >= min(self.by_length)
        starts, lengths = starts[long], (ends - starts)[long]
        if not len(starts):
            return hit[:-1] > 0, items
        before = np.cumsum(lengths + 1) - lengths - 1  # each stretch is followed by a separator
        source = np.arange(int((lengths + 1).sum())) + np.repeat(starts - before, lengths + 1)
        sequence = np.append(place + 1, 0)[source]
        sequence[before + lengths] = 0
        index = FMIndex(sequence, len(self.vocabulary) + 1)
        for length, phrases in self.by_length.items():
            low, high = index.search(phrases)
            counts = high - low
            which = np.repeat(np.arange(len(phrases)), counts)
            rows = np.arange(len(which)) + np.repeat(low - np.cumsum(counts) + counts, counts)
            places = source[index.locate(rows)]
            np.add.at(hit, places, 1)
            np.add.at(hit, places + length, -1)
            texts = np.searchsorted(bounds, places, side="right") - 1
            for text, phrase in np.unique(np.stack((texts, which)), axis=1).T.tolist():
                items.setdefault(text, set()).update(self.items[length][phrase])
        return np.cumsum(hit[:-1]) > 0, items


def phrase_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """Read the benchmark in blocks of bounded size."""
    names, texts, held = [], [], 0
    for row in benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col)).toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "")
        if held >= PHRASE_BYTES:
            yield Phrases.of(names, texts, window)
            names, texts, held = [], [], 0
    yield Phrases.of(names, texts, window)


def _shards(texts: pa.Array) -> Iterator[tuple]:
    for row, data, offsets in text_blocks(texts):
        yield row, data, offsets, *hashed_words(data, offsets, ALPHANUMERIC)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return (id, n_words, spans, items) per document.

    ``spans`` are the merged stretches [first word, end) that lie inside any
    ``window``-word phrase of an item (an item of fewer words is one phrase);
    ``items`` the items found. Words are runs of ASCII letters, digits and
    non-ASCII characters, A-Z lower-cased. Null and empty texts have none.
    Repeated rows are searched each; extra columns are not read.
    """
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("array() :: array<array<long>>").alias("spans"), F.expr("array() :: array<string>").alias("items"))
    schema = found.schema
    for phrases in phrase_blocks(benchmark, item_col, item_text_col, window):
        found = found.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(phrases)), schema)
    return found.drop("text")


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def _searcher(phrases):
    def search(batches):
        for batch in batches:
            counts, spans, items = [], batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for row, _, _, hashes, bounds, _, _ in _shards(batch.column("text")):
                counts += np.diff(bounds).tolist()
                hit, found = phrases.value.find(hashes, bounds)
                for text, names in found.items():
                    own = np.concatenate(([0], hit[bounds[text]:bounds[text + 1]], [0]))
                    edges = np.flatnonzero(np.diff(own)).reshape(-1, 2).tolist()
                    spans[row + text] = _merged(spans[row + text] + edges)
                    items[row + text] = sorted(names.union(items[row + text]))
            columns = {"n_words": counts, "spans": spans, "items": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else batch.column(f.name) for f in batch.schema],
                schema=batch.schema)
    return lean(search)


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return ``docs`` with the found passages cut out of their texts.

    A text is searched again after a cut, until none is left; a document that
    keeps no word is dropped, documents without a passage stay as they are.
    """
    rest = F.struct("*").withField(text_col, F.lit(None).cast(docs.schema[text_col].dataType))  # the text travels once
    wrapped = docs.select(rest.alias("doc"), F.col(text_col).alias("text"), F.lit(True).alias("stays"))
    schema = wrapped.schema
    for phrases in phrase_blocks(benchmark, item_col, item_text_col, window):
        wrapped = wrapped.mapInArrow(_cutter(docs.sparkSession.sparkContext.broadcast(phrases)), schema)
    kept = wrapped.where("stays").select(F.col("doc").withField(text_col, F.col("text")).alias("doc"))
    return kept.select("doc.*")


def _cutter(phrases):
    def cut(batches):
        for batch in batches:
            texts, stays = batch.column("text"), batch.column("stays").to_pylist()
            changed = dict(_without_passages(texts, phrases.value))
            if changed:
                texts = texts.to_pylist()
                for row, (text, words) in changed.items():
                    texts[row], stays[row] = text, stays[row] and words > 0
                texts = pa.array(texts, batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), texts, pa.array(stays)], schema=batch.schema)
    return lean(cut)


def _without_passages(texts: pa.Array, phrases: Phrases) -> Iterator[tuple[int, tuple[str, int]]]:
    """(row, (text, words left)) of the texts that held a passage."""
    for row, data, offsets, hashes, bounds, starts, ends in _shards(texts):
        hit, found = phrases.find(hashes, bounds)
        for text in sorted(found):
            first, end = offsets[text], offsets[text + 1]
            own = slice(bounds[text], bounds[text + 1])
            edges = np.diff(np.concatenate(([0], hit[own], [0])))
            pieces, at = [], first
            for a, b in zip(starts[own][np.flatnonzero(edges[:-1] == 1)], ends[own][np.flatnonzero(edges[1:] == -1)]):
                pieces.append(data[at:a].tobytes())
                at = b
            left = b"".join([*pieces, data[at:end].tobytes()]).decode()
            again = dict(_without_passages(pa.array([left]), phrases))
            yield row + text, again.get(0, (left, int((~hit[own]).sum())))


def leaked_passages(spark, folder: str) -> DataFrame:
    """Per document of ``folder``: words, words inside benchmark phrases, and the items they come from."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return find_passages(docs, benchmark).select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
