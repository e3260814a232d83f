"""Raw call files: ';'-separated text with a header row and blanks in names.

The schema is declared, never inferred: inference reads the data twice and,
with a date format set, turns times into dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Header of a call file as the switches write it.
CALL_FILE_HEADER = [
    "Call ID", "OP ANI", "OP Name", "TP Name", "Called Number", "Called Number IN",
    "Setup Time", "Start Time", "End Time", "Duration", "OP Price", "TP Price",
    "Cost IN", "Cost OUT",
]

_TYPES = {
    "Call ID": T.LongType(),
    "Setup Time": T.TimestampNTZType(), "Start Time": T.TimestampNTZType(),
    "End Time": T.TimestampNTZType(),
    "Duration": T.DoubleType(), "OP Price": T.DoubleType(), "TP Price": T.DoubleType(),
    "Cost IN": T.DoubleType(), "Cost OUT": T.DoubleType(),
}

#: Stands for a missing value when reading, so that a quoted empty text stays a text.
NO_VALUE = "\u0001"

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def normalise_name(name: str) -> str:
    """Header name -> column name: blanks become '_'."""
    return name.replace(" ", "_")


#: Declared schema of the text file, under the header names.
CALL_FILE_SCHEMA = T.StructType([
    T.StructField(h, _TYPES.get(h, T.StringType()), True) for h in CALL_FILE_HEADER
])

#: Raw table column -> call file header.
RAW_TO_HEADER = {
    "call_id": "Call ID", "op_ani": "OP ANI", "op_name": "OP Name", "tp_name": "TP Name",
    "called_number": "Called Number", "called_number_in": "Called Number IN",
    "setup_time": "Setup Time", "start_time": "Start Time", "end_time": "End Time",
    "duration": "Duration", "op_price": "OP Price", "tp_price": "TP Price",
    "cost_in": "Cost IN", "cost_out": "Cost OUT",
}


def _reader(spark: SparkSession, schema: T.StructType):
    return (spark.read.schema(schema)
            .option("header", True).option("sep", ";")
            .option("timestampNTZFormat", TIME_FORMAT)
            .option("nanValue", "NaN").option("nullValue", NO_VALUE).option("emptyValue", "")
            .option("mode", "PERMISSIVE"))


def read_call_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one call file, a folder of them or a glob into typed rows.

    Column names have blanks replaced by '_'. Partition folders such as
    ``src_file=<name>/`` come through as extra columns.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = _reader(spark, CALL_FILE_SCHEMA).csv(paths)
    return df.toDF(*[normalise_name(c) for c in df.columns])


def read_raw_calls(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Call files as raw call rows, with the columns of ``call_records``.

    ``src_file`` is the partition folder ``src_file=<name>`` that a row lies in,
    or else the name of its file.
    """
    df = _reader(spark, CALL_FILE_SCHEMA).csv(path)
    source = F.col("src_file") if "src_file" in df.columns else F.col("_metadata.file_name")
    return df.select(*[F.col(h).alias(c) for c, h in RAW_TO_HEADER.items()], source.alias("src_file"))


def to_call_file_rows(raw: DataFrame) -> DataFrame:
    """Raw table rows -> columns named as in a call file (src_file kept for the layout)."""
    return raw.select(*[F.col(c).alias(h) for c, h in RAW_TO_HEADER.items()], "src_file")


def write_call_files(raw: DataFrame, path: str) -> None:
    """Write raw rows as call files, one folder ``src_file=<name>`` per source file."""
    rows = to_call_file_rows(raw)
    (rows.repartition("src_file").write.mode("overwrite")
         .partitionBy("src_file")
         .option("header", True).option("sep", ";")
         .option("timestampNTZFormat", TIME_FORMAT)
         .option("nullValue", "").option("emptyValue", "\"\"")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
