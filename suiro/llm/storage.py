"""Intermediate tables in the shared folder, and row selection by decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suiro.session import run_dir


RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, release: bool = False) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation, and gives the
    optimizer the table's true size.  ``release`` has Spark free the disk space
    of the shuffles behind ``df`` as soon as it is written.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"llm-{name}")
    before = spark.conf.get(RELEASE, "false")
    spark.conf.set(RELEASE, str(release or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str):
    """A 64-bit key of a document row; null ids and texts have keys too."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def keep_rows(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose id and ``row_key`` are in ``chosen`` (columns ``id``, ``key``).

    A row repeated with the same id and text comes back once.
    """
    keyed = docs.withColumn("__key", row_key(id_col, text_col))
    picked = chosen.select(F.col("id").alias("__id"), F.col("key").alias("__picked")).distinct()
    return (
        keyed.join(picked, (F.col("__key") == F.col("__picked")) & keyed[id_col].eqNullSafe(F.col("__id")), "left_semi")
        .dropDuplicates(["__key", id_col])
        .drop("__key")
    )
