"""Intermediate tables written once per session to the shared checkpoint folder.

Writing the typed call table and the feature table cuts the lineage: later
jobs scan compact Parquet (column-pruned, filters pushed down) instead of
re-running the cleaning shuffle in every branch of their plans, and a lost
executor costs a re-read, not a recomputation from the raw files.
"""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.session import scratch_path

_WRITTEN: dict[tuple[str, str, str, str], str] = {}


def materialise(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back."""
    path = scratch_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished work deleted now.

    Spark deletes them once the driver has collected the plans that made them,
    which may take half an hour. A job with many rounds calls this between them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def files_state(spark: SparkSession, path: str) -> str:
    """Hash of the names, lengths and times of the files under ``path``; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]}:{found[1]}"


def shared_table(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build, write and remember table ``name``; later calls read it back while the files of ``source`` stay the same."""
    key = (spark.sparkContext.applicationId, name, source, files_state(spark, source))
    path = _WRITTEN.get(key)
    if path is None:
        path = scratch_path(spark, name)
        build().write.mode("errorifexists").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)
