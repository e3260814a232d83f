"""Removal of lines that several documents share, keeping the first document's.

Line hashes are range-partitioned and sorted by hash, document and position, so
one pass over each partition sees a line's first document first and marks the
others. The range key holds the document too: a line found in a third of all
documents spreads over many partitions, and only the first document of each
partition's last line is handed on to the next ones. What returns to a document
is a compressed bitmap of the lines to keep, never text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.llm.words import lean, release_memory
from pumpwatch.plans.store import materialise

#: Shorter lines (code points, after trimming) are never dropped.
MIN_LINE = 10
#: Texts whose lines are held at once.
SPLIT_ROWS = 1000
_LAST = (1 << 63) - 1


def _row_key(id_col: str, text_col: str):
    return F.xxhash64(F.col(id_col), F.col(text_col))


def line_hashes(docs: DataFrame, id_col: str, text_col: str, min_line: int) -> DataFrame:
    """(high, low, id, row, place) of every line long enough to count."""

    def split(batches):
        for batch in (whole.slice(k, SPLIT_ROWS) for whole in batches for k in range(0, whole.num_rows, SPLIT_ROWS)):
            high, low, rows, places = [], [], [], []
            for k, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for place, line in enumerate((text or b"").split(b"\n")):
                    line = line.strip()
                    if len(line) < min_line or len(line) < 4 * min_line and len(line.decode()) < min_line:
                        continue
                    code = xxhash.xxh3_128_intdigest(line.lower())
                    high.append(code >> 64)
                    low.append(code & 0xFFFFFFFFFFFFFFFF)
                    rows.append(k)
                    places.append(place)
            rows = pa.array(rows, pa.int64())
            signed = lambda x: pa.array(np.array(x, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [signed(high), signed(low), batch.column("id").take(rows), batch.column("row").take(rows),
                 pa.array(places, pa.int64())], names=["high", "low", "id", "row", "place"])

    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"), _row_key(id_col, text_col).alias("row"),
                       F.col(text_col).alias("text")).mapInArrow(lean(split), "high long, low long, id long, row long, place long")


def _mark_later(batches):
    """Stream a sorted partition; yield the lines to drop and what other partitions must know.

    kind 0: a line to drop. kind 1: a line of this partition's first hash and
    first document, to drop if an earlier partition holds the hash. kind 2: the
    partition's last hash with its first document here.
    """
    current, first, opening = None, 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, ids = (batch.column(c).to_numpy() for c in ("high", "low", "id"))
        new = np.concatenate(([current != (high[0], low[0])], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
        starts = np.flatnonzero(new)
        run = np.cumsum(new) - 1  # -1: the run of the batch before goes on
        firsts = np.append(ids[starts], first)[run]
        head = np.zeros(len(ids), dtype=bool)
        if opening:
            head = run == (0 if current is None else -1)
            opening = bool(head.all())
        kind = np.where(ids > firsts, 0, np.where(head, 1, -1))
        chosen = np.flatnonzero(kind >= 0)
        current, first = (high[-1], low[-1]), firsts[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind[chosen]), *(batch.column(c).take(pa.array(chosen)) for c in ("high", "low", "id", "row", "place"))],
            names=["kind", "high", "low", "id", "row", "place"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (2, *current, first, 0, 0)],
                                         names=["kind", "high", "low", "id", "row", "place"])


def _bitmaps(batches):
    for batch in batches:
        maps = []
        for places in batch.column("places").to_pylist():
            keep = np.ones(max(places) // 8 * 8 + 8, dtype=bool)
            keep[places] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pc.list_value_length(batch.column("places")).cast(pa.int64()),
                                          pa.array(maps, pa.binary())], names=["row", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_line: int = MIN_LINE) -> DataFrame:
    """(row, n_dropped, keep) of the documents that lose lines.

    ``row`` is the hash of id and text; ``keep`` a zlib-compressed bitmap over
    the lines up to the last one dropped, in whole bytes. A line is compared trimmed of ASCII
    white space and with A-Z lower-cased.
    """
    spark = docs.sparkSession
    lines = materialise(spark, line_hashes(docs, id_col, text_col, min_line), "line-hashes")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = materialise(
        spark, lines.repartitionByRange(partitions, "high", "low", "id").sortWithinPartitions("high", "low", "id", "row", "place")
                    .mapInArrow(lean(_mark_later), "kind long, high long, low long, id long, row long, place long"), "later-lines")
    # One row per partition at most, so small enough to broadcast.
    holders = marked.where("kind = 2").groupBy("high", "low").agg(F.min("id").alias("holder"))
    late = (marked.where("kind = 1").join(F.broadcast(holders), ["high", "low"]).where("holder < id"))
    return (marked.where("kind = 0").select("row", "place").union(late.select("row", "place"))
            .groupBy("row").agg(F.collect_set("place").alias("places"))
            .mapInArrow(lean(_bitmaps), "row long, n_dropped long, keep binary"))


def kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    """Texts without the lines that their bitmaps leave out."""
    out = []
    for lines, bits in zip((x.as_py() for x in text), (x.as_py() for x in keep)):
        if bits is not None:
            lines = lines.split("\n")
            flags = np.unpackbits(np.frombuffer(zlib.decompress(bits), dtype=np.uint8)).tolist()
            flags = flags[:len(lines)] + [1] * (len(lines) - len(flags))
            lines = "\n".join(line for line, flag in zip(lines, flags) if flag)
        out.append(lines)
    texts = pa.array(out, pa.string())
    del out
    release_memory()
    return texts


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_line: int = MIN_LINE) -> DataFrame:
    """Return (doc, kept, n_dropped): each row as a struct with its text after removal.

    A line of ``min_line`` or more code points found in two or more documents
    stays only in the one with the smallest id, there as often as it stands.
    Rows with equal ids are one document; rows without an id come last,
    together. Null texts stay null. Columns of any name pass through in ``doc``.
    """
    rows = docs.select(F.struct("*").alias("doc"), _row_key(id_col, text_col).alias("row"))
    maps = keep_bitmaps(docs, id_col, text_col, min_line).hint("shuffle_hash")
    text = F.col("doc").getField(text_col)
    return (rows.join(maps, "row", "left")
            .select("doc", F.when(F.col("keep").isNull(), text).otherwise(F.arrow_udf(kept_lines, T.StringType())(text, "keep")).alias("kept"),
                    F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")))


def line_repeats(spark, folder: str) -> DataFrame:
    """Per document: its lines, how many are dropped, and the hash of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return drop_repeated_lines(docs).select(
        "doc.doc_id", (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long").alias("n_lines"),
        "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
