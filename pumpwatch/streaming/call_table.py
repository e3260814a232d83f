"""The typed call table, added to batch by batch and resolved when it is read.

A batch is typed row by row and written without a shuffle. Reading keeps one row
per call id by the rule of :func:`pumpwatch.operators.clean.resolve_repeats`:
copies of the latest file date win, merged column by column to the greatest
value. That rule depends neither on order nor on how often a row was written, so
the table equals ``call_clean`` over all rows seen, late and resent ones included.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.operators.clean import convert_rows, file_arrival_audit, resolve_repeats
from pumpwatch.streaming.batches import BatchTable

#: Columns of a typed row before repeats are resolved.
TYPED_ROW = ("call_id long, op_ani long, called_number long, op_name string, tp_name string, setup_time timestamp_ntz, "
             "start_time timestamp, end_time timestamp, duration double, op_price double, tp_price double, "
             "cost_in double, cost_out double, src_file string, file_date date")

AUDIT_ROW = "src_file string, file_date date, rows long, calls long, late_calls long, resent_calls long"


class CallTable:
    """Typed calls under ``root``, with the files they came from and an arrival report per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = BatchTable(spark, f"{root}/rows", TYPED_ROW)
        self.files = BatchTable(spark, f"{root}/files", "file string")
        self.arrivals = BatchTable(spark, f"{root}/arrivals", AUDIT_ROW)

    def taken_files(self) -> set[str]:
        """Names of the files in the table."""
        return {row["file"] for row in self.files.read().collect()}

    def add_files(self, files: list[str], raw: DataFrame) -> None:
        """Add the raw rows of ``files``, then record the files."""
        batch = hashlib.sha1("\n".join(files).encode()).hexdigest()
        self.rows.add(batch, convert_rows(raw))
        self.files.add(batch, self.spark.createDataFrame([(name,) for name in files], "file string").coalesce(1))

    def keep_arrivals(self, files: int, raw: DataFrame) -> None:
        """Keep the arrival report over the ``files`` files taken so far, whose rows are ``raw``."""
        self.arrivals.add(f"{files:012d}", file_arrival_audit(raw))

    def read(self) -> DataFrame:
        """One row per call id."""
        return resolve_repeats(self.rows.read())
