"""Named Parquet tables under a root folder: scan, create, overwrite, append.

A table ``name`` under ``root`` lives at ``{root}/{name}.parquet`` for the
landed inputs, and at ``{root}/{name}`` for tables the pipelines store.
Scans select only the requested columns so the Parquet reader prunes the
rest; filters applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from suiro.session import work_dir


def scan(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the landed table ``name`` (``{root}/{name}.parquet``)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as it names it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small text file."""
    fs, jpath = file_system(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _home(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/suiro/tables/{name}"


def publish(df: DataFrame, name: str) -> DataFrame:
    """Replace the stored table ``name`` with ``df`` and return the stored rows.

    Writes a new version first and then moves the table's pointer, so later
    jobs, in this session or another with the same shared folder, read either
    the old rows or the new ones.  Earlier versions stay for readers that
    still use them.
    """
    spark = df.sparkSession
    path = f"{_home(spark, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    write_marker(spark, f"{_home(spark, name)}/_current", path)
    return spark.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, name: str) -> DataFrame:
    """The stored table ``name`` as last published; fails if it never was."""
    return spark.read.parquet(read_text(spark, f"{_home(spark, name)}/_current"))


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty typed table at ``path`` unless one is there; return it."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows.

    ``df`` must not read from ``path`` itself; pipelines that derive a new
    state from the old one write it to a new folder instead.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return spark.read.parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Add ``df``'s rows to the table at ``path`` as new files only."""
    df.write.mode("append").parquet(path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file, such as a table's pointer or a committed batch.

    The text goes to a new file that then takes the marker's place, so a
    reader finds the old text or the new one, never an empty file.
    """
    jvm = spark.sparkContext._jvm
    fs, target = file_system(spark, path)
    written = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(written, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(written), fs.makeQualified(target), options)
