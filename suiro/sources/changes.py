"""Landed change-feed CSV files: writing drops and reading them back.

A drop is a folder named by its landing time (``yyyyMMddHHmmss``) holding
CSV files with a header; the folder name is the drop's ``source_file``.  Every field is text.  The CSV dialect quotes with
``"`` and doubles embedded quotes, keeps leading and trailing spaces, and
allows line breaks inside quoted fields, so any text survives a round trip
(an empty string reads back as null).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from suiro.operators.cdc import RAW_CHANGE_COLUMNS
from suiro.sources import tables

CHANGE_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_CHANGE_COLUMNS])
LANDED_SCHEMA = StructType(CHANGE_SCHEMA.fields + [StructField("source_file", StringType())])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def drop_name(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%d%H%M%S")


def write_drop(df: DataFrame, landing_dir: str, as_of: dt.datetime) -> str:
    """Write ``df``'s change columns as a new drop named by ``as_of``.

    Fails when that drop already exists: a drop is never replaced.
    Returns the drop folder.
    """
    path = f"{landing_dir.rstrip('/')}/{drop_name(as_of)}"
    if tables.exists(df.sparkSession, path):
        raise FileExistsError(f"drop {path} already exists")
    df.select(*RAW_CHANGE_COLUMNS).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_drops(spark: SparkSession, path: str, schema: StructType = CHANGE_SCHEMA) -> DataFrame:
    """Batch read of landed CSV files with a declared all-text schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def drop_of_file(path: Column) -> Column:
    """The drop a landed file belongs to: its folder name, without a
    ``source_file=`` prefix (folders written by partitioning on that column)."""
    folder = F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)
    return F.regexp_replace(folder, r"^source_file=", "")


def stream_drops(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Landed CSV files under ``landing_dir`` (any depth) as a stream.

    Every file is read once per checkpoint with the declared all-text
    schema; ``source_file`` is the drop (folder) the file landed in.
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA).options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stream = reader.csv(landing_dir)
    return stream.select(*RAW_CHANGE_COLUMNS, drop_of_file(F.col("_metadata.file_path")).alias("source_file"))
