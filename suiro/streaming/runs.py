"""Figures of refresh runs: what each month's landed files brought.

A run takes the files whose names start with the same year and month.  Its
figures are stored with every batch that holds some of its files, before that
batch is committed.  So a run that was stopped and resumed counts each file
once, and a refresh that finds nothing new changes no figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suiro.operators import cdc
from suiro.operators.quality import passes


def run_name() -> Column:
    """The year and month that a row's ``source_file`` starts with; a shorter name stands whole."""
    return F.substring("source_file", 1, 6).alias("run")


def file_figures(changes: DataFrame) -> DataFrame:
    """Per run and file its lines, and those that fail each clean rule after passing the rules before it."""
    passed, rejected = F.lit(True), []
    for name, rule in cdc.clean_rules():
        rejected.append(F.count_if(passed & ~passes(rule)).alias(f"{name}_rejected"))
        passed = passed & passes(rule)
    return changes.groupBy(run_name(), "source_file").agg(F.count(F.lit(1)).alias("rows_appended"), *rejected)


def run_figures(files: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per run, from the ``file_figures`` and clean changes of all its batches (numbered ``v``).

    ``keys_touched`` counts the distinct ids of changes that can be applied,
    whether or not they changed the user's row.  ``first_batch`` tells where
    the run's files begin.
    """
    sums = files.groupBy("run").agg(
        F.count_distinct("source_file").alias("files"),
        *[F.sum(c).alias(c) for c in files.columns if c == "rows_appended" or c.endswith("_rejected")],
        F.min("v").cast("long").alias("first_batch"),
    )
    usable = clean.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    keys = usable.groupBy(run_name()).agg(F.count_distinct("id").alias("keys_touched"))
    return sums.join(keys, "run", "left").fillna(0, ["keys_touched"])
