"""The work list processed batch by batch as a stream.

Request batches are applied in order, those that have arrived together in one
pass. The registry as it stood before them (the stored lines plus every line
appended by earlier arrivals) and the requests before each one decide which URLs
are seen, by the same rule as
:func:`pumpwatch.operators.worklist.registry_seen`; the unseen URLs are
appended to the registry, numbered on from its last line, and the plan rows
are appended to the plan table. Because an earlier request is either appended or
contained in a line already, this gives the same seen flags, registry and plan
as one run over all requests. A pass reads the whole registry and catalogue, so
its cost hardly depends on how many batches it takes.

Both tables grow by one folder per arrival, whose names sort in that order.
An arrival reads the registry without its own folder and later ones, so a restart
between the two tables, or a replayed stream batch, appends no URL and no plan
row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.functions.numbering import consecutive_numbers
from pumpwatch.operators import videos as vid
from pumpwatch.operators import worklist as wl
from pumpwatch.streaming.batches import BatchTable

#: Request files that the stream applies in one pass.
FILES_PER_TRIGGER = 500

APPENDED_ROW = "line_no long, url string, added_at timestamp_ntz, req_id long"

PLAN_ROW = ("req_id long, position int, video_url string, folder string, file_name string, itag int, height int, "
            "stream_url string")


class WorkListTables:
    """Registry additions and plan rows under ``root``, next to the stored registry."""

    def __init__(self, spark: SparkSession, root: str, seen_urls: DataFrame, playlists: DataFrame,
                 entries: DataFrame, videos: DataFrame, formats: DataFrame, cap: int = 1080):
        root = root.rstrip("/")
        self.spark = spark
        self.seen_urls = seen_urls.select("line_no", "url", "added_at")
        self.catalogue = (playlists, entries, videos, formats)
        self.cap = cap
        self.appended = BatchTable(spark, f"{root}/registry_added", APPENDED_ROW)
        self.planned = BatchTable(spark, f"{root}/plan", PLAN_ROW)

    def registry(self, before: str | None = None) -> DataFrame:
        """Registry lines (``line_no, url, added_at``): stored ones, then appended ones (by arrivals before ``before`` only)."""
        added = self.appended.read(before).select("line_no", "url", "added_at")
        return self.seen_urls.unionByName(added)

    def new_urls(self) -> DataFrame:
        """Appended URLs with the request that added them."""
        return self.appended.read().select("req_id", "url")

    def plan(self) -> DataFrame:
        return self.planned.read()

    def apply_all(self, requests: DataFrame, arrival: int = 0) -> None:
        """Apply all batches of ``requests``, once for each ``arrival``. Request ids follow the order of batches."""
        name = f"{arrival:012d}"
        before = self.registry(name)
        if name not in self.appended.folders():
            new = wl.url_registry_new(requests, before).join(requests.select("req_id", "requested_at"), "req_id")
            last = before.agg(F.max("line_no")).first()[0] or 0
            numbered = consecutive_numbers(new, ["req_id"], "line_no", start=int(last) + 1)
            self.appended.add(name, numbered.select("line_no", "url", F.col("requested_at").alias("added_at"), "req_id"))
        if name not in self.planned.folders():
            self.planned.add(name, vid.download_plan(requests, before, *self.catalogue, cap=self.cap))


def request_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Work-list requests landing as Parquet files under ``landing``, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def stream_work_list(requests: DataFrame, tables: WorkListTables, checkpoint: str,
                     available_now: bool = True):
    """Start the stream that applies arriving request batches to ``tables``."""
    def apply(micro: DataFrame, micro_id: int) -> None:
        tables.apply_all(micro, micro_id)

    writer = requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
