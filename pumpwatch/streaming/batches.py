"""Parquet tables that grow by one folder per batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchTable:
    """A table under ``root`` to which each batch is added once.

    Every attempt writes to a folder of its own. Only attempts with Spark's
    ``_SUCCESS`` file are read, so a batch that stopped halfway is simply added
    again, and a batch that is there stays as it is. ``schema`` is a DDL string.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def folders(self) -> dict[str, str]:
        """Batch name -> its folder (a listing, no data is read)."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/*/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        paths = sorted(status.getPath().getParent().toString() for status in found or [])
        return {path.split("/")[-2]: path for path in paths}

    def add(self, batch: str, rows: DataFrame) -> bool:
        """Write ``rows`` as ``batch``; False if it is there already."""
        if batch in self.folders():
            return False
        rows.write.parquet(f"{self.root}/{batch}/{uuid.uuid4().hex}")
        return True

    def read(self, before: str | None = None) -> DataFrame:
        """Rows of all batches, or of those whose names sort before ``before``."""
        paths = [path for batch, path in self.folders().items() if before is None or batch < before]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
