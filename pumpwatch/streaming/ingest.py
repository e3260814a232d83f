"""Call files into the typed call table: in batches of files, or as an unbounded stream."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pumpwatch.operators.clean import convert_rows
from pumpwatch.streaming.call_table import CallTable


def arrived_files(spark: SparkSession, landing: str) -> dict[str, str]:
    """Name -> path of the call files (or folders of one file's parts) under ``landing``, by date in the name, then name."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    paths = {status.getPath().getName(): status.getPath().toString() for status in listed}

    def order(name: str):
        date = re.search(r"(\d{8})\D*$", name)
        return date is None, date and date[1], name

    return {name: paths[name] for name in sorted((n for n in paths if n[0] not in "._"), key=order)}


def read_landed(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Raw call rows of the given files only."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)


def ingest_call_files(spark: SparkSession, landing: str, schema: T.StructType, table: CallTable,
                      files_per_batch: int = 1, max_batches: int | None = None) -> int:
    """Add the files under ``landing`` that ``table`` lacks, batch by batch; returns the number of batches.

    ``max_batches`` stops early; calling again goes on after the last recorded
    file. Each batch reads its own files only. The arrival report, which
    compares all files taken so far, is kept once per run.
    """
    files, taken = arrived_files(spark, landing), table.taken_files()
    pending = [name for name in files if name not in taken]
    batches = [pending[i:i + files_per_batch] for i in range(0, len(pending), files_per_batch)][:max_batches]
    for names in batches:
        table.add_files(names, read_landed(spark, [files[name] for name in names], schema))
    present = [files[name] for name in files if name in taken.union(*batches)]
    if present:
        table.keep_arrivals(len(present), read_landed(spark, present, schema))
    return len(batches)


def call_row_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Raw call rows of the Parquet files landing under ``landing``, as a stream.

    No watermark is set: late rows are never dropped.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def stream_typed_calls(rows: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Start the stream that types raw call rows and appends each once to ``folder``; readers resolve repeats.

    With ``available_now`` it takes what has landed and stops; otherwise it runs until stopped.
    """
    writer = convert_rows(rows).writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
