"""Landed forecast responses: validation and unpacking of parallel arrays.

A response holds a half-open hourly axis ``[time, time_end)`` with step
``interval`` (epoch seconds) and one array per variable, aligned with the
axis.  Responses belong to a location by ``location_index``.  Unpacking is
a generator expression per row (``inline`` over a ``transform``), so it
runs in the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = ("temperature_2m", "rain")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Identical landed rows count once; (fetched_at, location_index) identifies a row."""
    return responses.dropDuplicates(["fetched_at", "location_index"])


def axis_length() -> Column:
    """Number of axis steps: ceil((time_end - time) / interval), 0 when empty."""
    span = F.col("time_end") - F.col("time")
    steps = F.ceil(F.try_divide(span, F.col("interval")))
    return F.when(F.col("time_end") <= F.col("time"), F.lit(0)).otherwise(
        F.when(F.col("interval") > 0, steps)
    ).cast("bigint")


def with_verdict(responses: DataFrame, locations: DataFrame, values: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """Each distinct response with its location name, axis length and verdict.

    Verdicts, first that applies: ``empty_axis``, ``unknown_location``,
    ``length_mismatch`` (an array differs from the axis length), ``ok``.
    """
    loc = locations.select("location_index", F.col("name").alias("location"))
    rs = distinct_responses(responses).join(loc, "location_index", "left").withColumn("_len", axis_length())
    mismatch = F.lit(False)
    for v in values:
        mismatch = mismatch | F.coalesce(F.size(v).cast("bigint") != F.col("_len"), F.lit(True))
    verdict = (
        F.when(F.col("time_end") <= F.col("time"), F.lit("empty_axis"))
        .when(F.col("location").isNull(), F.lit("unknown_location"))
        .when(mismatch, F.lit("length_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return rs.withColumn("verdict", verdict)


def rejected(values: tuple[str, ...] = VALUE_COLUMNS) -> Column:
    """Whether a checked response can't be used: its location is unknown, or an array misses the axis length."""
    fits = F.col("location").isNotNull()
    for v in values:
        fits = fits & F.coalesce(F.size(v).cast("bigint") == F.col("_len"), F.lit(False))
    return ~fits


def response_quality(checked: DataFrame) -> DataFrame:
    """Responses and axis hours per verdict."""
    return checked.groupBy("verdict").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.coalesce(F.col("_len"), F.lit(0))).cast("bigint").alias("hours"),
    )


def unpack(checked: DataFrame, values: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """Hourly rows ``(fetched_at, timestamp, location, values...)`` of ``ok`` responses.

    NaN values become null.
    """
    ok = checked.where(F.col("verdict") == "ok")
    steps = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("_len") - 1),
        lambda k: F.struct(
            F.timestamp_seconds(F.col("time") + k * F.col("interval")).alias("timestamp"),
            *[nan_to_null(F.get(F.col(v), k.cast("int"))).alias(v) for v in values],
        ),
    )
    return ok.select("fetched_at", "location", F.inline(steps)).select(
        "fetched_at", "timestamp", "location", *values
    )
