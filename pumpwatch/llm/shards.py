"""Even shards by longest-processing-time scheduling of groups that stay together."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.plans.store import materialise

#: Bundles of small groups for each shard; also bounds the groups placed one by one.
BUNDLES_PER_SHARD = 256
#: Cells of rows in each shard that are numbered independently.
CELLS = 1024


def least_loaded(items: Iterable[tuple[int, object]], shards: int) -> dict[object, int]:
    """Give each (size, key) to the least loaded shard, largest first."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, key in sorted(items, key=lambda item: (-item[0], item[1])):
        load, shard = heapq.heappop(heap)
        placed[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, shards: int, size_col: str = "size", group_col: str = "group") -> DataFrame:
    """Return (row, shard, slot): each row as a struct with its place; the shards' sums of sizes come out near equal.

    Rows of a group (long) share a shard. Groups above a ``BUNDLES_PER_SHARD *
    shards``-th of all bytes, of which there can be no more than that number,
    are scheduled on their own; the others by bundles of groups, so what reaches
    the driver has a fixed bound at any size. ``slot`` numbers a shard's rows
    without gaps from 0.

    A row without a group stays with its exact copies only, one without a size
    counts as empty, and repeated rows get a slot each. Columns of any name pass
    through in ``row``. No rows: an empty table.
    """
    spark = rows.sparkSession
    bundles = BUNDLES_PER_SHARD * shards
    code = F.xxhash64(*rows.columns)
    keyed = rows.select(F.struct("*").alias("row"), F.coalesce(F.col(size_col), F.lit(0)).alias("bytes"),
                        F.coalesce(F.col(group_col), code).alias("own"), F.pmod(code, F.lit(CELLS)).alias("cell"))
    keyed = keyed.withColumn("bundle", F.pmod("own", F.lit(bundles)))
    total = keyed.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") > total // bundles
    sizes = (keyed.groupBy("own", "bundle").agg(F.sum("bytes").alias("bytes"))
             .groupBy(large.alias("large"), F.when(large, F.col("own")).otherwise(F.col("bundle")).alias("key"))
             .agg(F.sum("bytes").alias("bytes")).collect())
    placed = least_loaded(((r["bytes"], (r["large"], r["key"])) for r in sizes), shards)
    table = lambda which, key, name: F.broadcast(spark.createDataFrame(
        [(k, shard) for (is_large, k), shard in placed.items() if is_large == which], f"{key} long, {name} int"))
    placed_rows = (keyed.join(table(True, "own", "alone"), "own", "left").join(table(False, "bundle", "bundled"), "bundle", "left")
                   .select("row", "cell", F.coalesce("alone", "bundled").alias("shard")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed_rows.groupBy("shard", "cell").count()
               .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "cell").orderBy("row")
    return (placed_rows.join(F.broadcast(offsets), ["shard", "cell"])  # CELLS rows for each shard
            .select("row", "shard", (F.col("offset") + F.row_number().over(within) - 1).alias("slot")))


def document_shards(spark, folder: str, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes; equal texts share one."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"))
    return assign_shards(materialise(spark, docs, "text-sizes"), shards).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
