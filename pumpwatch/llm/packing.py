"""Tokenised documents packed into training sequences by Karmarkar-Karp differencing.

Full windows are cut off long documents. What remains is packed in blocks: the
multiway differencing method merges partial partitions, the fullest windows of
one with the emptiest of the other, until one partition of near equal windows is
left. The number of windows rises until none is over capacity; documents are then
cut only to fill the room that is left.
"""

from __future__ import annotations

import heapq
import os
from bisect import insort
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.words import NOT_SPACE, hashed_words, kept, lean, text_blocks

#: Remainders of documents that are packed together.
BLOCK_PIECES = 1500
#: Words whose ids a worker remembers (about 15 MB), and words that it encodes at once (each takes about a kilobyte meanwhile).
REMEMBERED_WORDS, ENCODED_WORDS = 400_000, 4_000
#: Bytes of text whose words are looked up together; this takes some thirty times their size.
ENCODE_BYTES = 250_000
#: Sequences in a batch of results.
SENT_SEQUENCES = 100


class WordEncoder:
    """Token ids of texts for a tokenizer that works on each word between white space alone.

    The words met before are known by 64-bit hashes, in sorted order, so a word
    takes some 20 bytes besides its ids. When they are too many, those that were
    met once are forgotten: most words are rare, and a few make up most of a text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known, self.again = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool)
        self.starts, self.counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the known words at ``places``, one word after the other, and where each word's begin, with the total."""
        counts = self.counts[places]
        before = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        return self.ids[np.arange(before[-1]) + np.repeat(self.starts[places] - before[:-1], counts)], before

    def forget(self) -> None:
        """Keep the words that were met again since the last time, or none if these would fill more than half of the room."""
        kept = np.flatnonzero(self.again)
        if len(kept) > REMEMBERED_WORDS // 2:
            kept = kept[:0]
        self.ids, before = self.ids_of(kept)
        self.known, self.starts, self.counts, self.again = self.known[kept], before[:-1], self.counts[kept], np.zeros(len(kept), dtype=bool)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words; ``hashes`` is sorted."""
        ids, counts = [self.ids], []
        for k in range(0, len(words), ENCODED_WORDS):
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words[k:k + ENCODED_WORDS]], add_special_tokens=False)
            own = [e.ids for e in encoded]
            counts.append(np.fromiter(map(len, own), np.int32, len(own)))
            ids.append(np.fromiter(chain.from_iterable(own), np.uint32, int(counts[-1].sum())))
        lengths = np.concatenate(counts)
        starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
        at = np.searchsorted(self.known, hashes)
        self.known, self.starts, self.counts, self.again = (np.insert(old, at, new) for old, new in (
            (self.known, hashes), (self.starts, starts), (self.counts, lengths), (self.again, False)))
        self.ids = np.concatenate(ids)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Ids of each text, with ``end_id`` after them; null texts are empty."""
        for _, data, offsets in text_blocks(texts, ENCODE_BYTES):
            hashes, bounds, starts, ends = hashed_words(data, offsets, NOT_SPACE, exact_case=True)
            distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) + len(distinct) > REMEMBERED_WORDS:
                self.forget()
            new = ~np.isin(distinct, self.known, assume_unique=True)
            self.again[np.searchsorted(self.known, distinct[~new])] = True
            if new.any():
                raw, places = data.tobytes(), first[new]
                self.learn(distinct[new], [raw[a:b] for a, b in zip(starts[places].tolist(), ends[places].tolist())])
            ids, before = self.ids_of(np.searchsorted(self.known, distinct)[word])
            for a, b in zip(before[bounds[:-1]].tolist(), before[bounds[1:]].tolist()):
                yield np.append(ids[a:b], np.uint32(end_id))


def difference_partition(sizes: list[int], windows: int) -> list[list[int]]:
    """Partition the items into ``windows`` lists with near equal sums (Karmarkar-Karp).

    A partial partition keeps only its windows in use, as (-sum, items), fullest
    first; the one with the largest spread of sums is merged with the next.
    """
    fullest = itemgetter(0)
    heap = [(-size, k, [(-size, [k])]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(one) < len(other):
            one, other = other, one
        free = windows - len(one)
        changed = other[:free]
        for size, items in other[free:]:  # the fullest windows of one meet the emptiest of the other
            own_size, own_items = one.pop()
            changed.append((own_size + size, own_items + items))
        for window in changed:
            insort(one, window, key=fullest)
        lowest = one[-1][0] if len(one) == windows else 0
        heapq.heappush(heap, (one[0][0] - lowest, count, one))
        count += 1
    return [items for _, items in heap[0][2]] if heap else []


def pack_pieces(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) that hold every item; each item is at most ``capacity`` long.

    The number of windows rises until none is over capacity. The emptiest are
    then taken apart again, as far as the others have room for their items, cut
    where a window is full.
    """
    least = windows = -(-sum(sizes) // capacity)
    while True:
        parts = difference_partition(sizes, windows)
        loads = [sum(sizes[item] for item in items) for items in parts]
        excess = sum(max(0, load - capacity) for load in loads)
        if not excess:
            break
        windows += -(-excess // capacity)
    order = sorted(range(len(parts)), key=lambda k: -loads[k])
    packed = [[(item, 0, sizes[item]) for item in parts[k]] for k in order[:least]]
    rooms = [capacity - loads[k] for k in order[:least]]
    k = 0
    for item in (item for spare in order[least:] for item in parts[spare]):
        start = 0
        while start < sizes[item]:
            while not rooms[k]:
                k += 1
            taken = min(rooms[k], sizes[item] - start)
            packed[k].append((item, start, taken))
            rooms[k] -= taken
            start += taken
    return packed


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, start, length, ids, doc_tokens, sequence_id, offset) per piece of a document.

    ``ids`` holds little-endian unsigned 32-bit token ids. Every document ends in
    ``end_id``, so null and empty texts are one token. Sequences are filled
    within a task, so at most one per block of documents is left partly empty.
    Repeated rows are packed each; extra columns are not read. The tokenizer
    must treat the words between white space independently.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches):
        encoder = kept(WordEncoder, tokenizer.value)  # with the words that earlier tasks have met
        sequence = TaskContext.get().partitionId() << 40

        def emit(windows):
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for (name, ids), start, length in window:
                    out.append((name, start, length, ids[start:start + length].tobytes(), len(ids), sequence, offset))
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(column, types[k]) for k, column in enumerate(zip(*out))], names=names)

        def blocks():
            full, rest = [], []
            for batch in batches:
                types[0] = batch.schema.field("id").type
                for name, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text"), end_id)):
                    cut = len(ids) // capacity * capacity
                    full += [[((name, ids), start, capacity)] for start in range(0, cut, capacity)]
                    if cut < len(ids):
                        rest.append(((name, ids), cut))
                    if len(rest) >= BLOCK_PIECES or len(full) >= BLOCK_PIECES:
                        yield full, rest
                        full, rest = [], []
            yield full, rest

        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for full, rest in blocks():
            packed = pack_pieces([len(doc[1]) - cut for doc, cut in rest], capacity)
            windows = full + [[(rest[k][0], rest[k][1] + start, length) for k, start, length in own] for own in packed]
            for k in range(0, len(windows), SENT_SEQUENCES):
                yield emit(windows[k:k + SENT_SEQUENCES])

    return rows.mapInArrow(lean(pack, keep=True), f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def document_sequences(spark, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents of ``folder`` into sequences of at most 4096 tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names; its id 2 ends each document.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path, end_id=2).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
