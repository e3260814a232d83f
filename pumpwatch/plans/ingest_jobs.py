"""Incremental and streaming jobs: call files into the typed call table, running
caller totals, and the work list as a stream.

Each job keeps its tables under a new folder of the shared checkpoint root
(see :func:`pumpwatch.session.scratch_path`) unless given one; given the same
folder again, a job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.operators.clean import resolve_repeats
from pumpwatch.session import scratch_path
from pumpwatch.sources.tables import read_table
from pumpwatch.streaming.call_table import CallTable
from pumpwatch.streaming.caller_totals import caller_totals
from pumpwatch.streaming.ingest import call_row_stream, ingest_call_files, stream_typed_calls
from pumpwatch.streaming.worklist_stream import WorkListTables, request_stream, stream_work_list


def landed_schema(spark: SparkSession, landing: str):
    """Schema of the Parquet files already under ``landing`` (any folder depth)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(landing).schema


def call_incremental_ingest(spark: SparkSession, landing: str, files_per_batch: int = 32,
                            root: str | None = None) -> DataFrame:
    """Typed call table built from the call files under ``landing``, a batch of files at a time."""
    table = CallTable(spark, root or scratch_path(spark, "call_table"))
    ingest_call_files(spark, landing, landed_schema(spark, landing), table, files_per_batch)
    return table.read()


def call_stream_ingest(spark: SparkSession, landing: str, root: str | None = None,
                       files_per_trigger: int = 32) -> DataFrame:
    """Typed call table kept by a stream over the raw call files landing under ``landing``.

    Reads what has landed (``availableNow``) and returns the table.
    """
    root = root or scratch_path(spark, "call_stream")
    rows = call_row_stream(spark, landing, landed_schema(spark, landing), files_per_trigger)
    stream_typed_calls(rows, f"{root}/rows", f"{root}/_stream").awaitTermination()
    return resolve_repeats(spark.read.parquet(f"{root}/rows"))


def call_stream_caller_totals(spark: SparkSession, landing: str, root: str | None = None,
                              files_per_trigger: int = 32) -> DataFrame:
    """Caller totals over the call table that :func:`call_stream_ingest` keeps, current after every batch."""
    return caller_totals(call_stream_ingest(spark, landing, root, files_per_trigger))


def worklist_tables(spark: SparkSession, folder: str, root: str) -> WorkListTables:
    """Work-list tables under ``root`` over the registry and catalogue tables of ``folder``."""
    return WorkListTables(spark, root, *[read_table(spark, folder, n) for n in
                                         ("seen_urls", "playlists", "playlist_entries", "videos",
                                          "video_formats")])


def worklist_stream(spark: SparkSession, folder: str, landing: str, root: str | None = None) -> DataFrame:
    """Apply the request batches landing under ``landing``; returns the appended URLs.

    The registry (:meth:`WorkListTables.registry`) and the plan
    (:meth:`WorkListTables.plan`) are kept under ``root``.
    """
    root = root or scratch_path(spark, "worklist_stream")
    tables = worklist_tables(spark, folder, root)
    schema = read_table(spark, folder, "url_requests").schema
    query = stream_work_list(request_stream(spark, landing, schema), tables, f"{root}/_stream")
    query.awaitTermination()
    return tables.new_urls()
