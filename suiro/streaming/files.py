"""Append newly landed files to a raw table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from suiro.sources.changes import LANDED_SCHEMA, stream_drops


def ingest_change_files(
    spark: SparkSession, landing_dir: str, raw_path: str, checkpoint: str, stream: DataFrame | None = None
) -> None:
    """Drain landed change files into the raw table (append) and stop.

    The checkpoint records which files were read, so a rerun appends only
    files that landed since, and a restart after a stop resumes there.  Making
    a stream lists the whole folder, so a caller that ingests again and again
    can give the ``stream_drops`` of the folder that it made the first time.
    """
    stream = stream_drops(spark, landing_dir) if stream is None else stream
    query = (
        stream.writeStream.format("parquet")
        .option("path", raw_path)
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table as written by :func:`ingest_change_files`."""
    return spark.read.schema(LANDED_SCHEMA).parquet(raw_path)


def apply_raw_stream(spark: SparkSession, raw_path: str, checkpoint: str, apply_batch) -> None:
    """Stream rows appended to the raw table into ``apply_batch(df, batch_id)``."""
    stream = spark.readStream.schema(LANDED_SCHEMA).parquet(raw_path)
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
