"""Scalar expressions and small sources on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from suiro.functions import timefn
from suiro.sources import forecasts


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_local_date_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 20, 14, 59, 59),), (dt.datetime(2024, 1, 20, 15, 0, 0),)], "ts timestamp")
    got = [r[0] for r in df.select(timefn.local_date("ts")).collect()]
    assert got == [dt.date(2024, 1, 20), dt.date(2024, 1, 21)]


def test_report_day_modes():
    as_of = dt.datetime(2024, 1, 20, 18)
    assert timefn.report_day(as_of, "utc") == dt.date(2024, 1, 20)
    assert timefn.report_day(as_of, "local") == dt.date(2024, 1, 21)


def test_age_band_ignores_month_and_day(spark):
    assert one(spark, timefn.age_band(F.col("v").cast("date"), dt.datetime(2024, 1, 20)), "1994-12-31") == 30


def test_iso_to_epoch(spark):
    cases = {
        "2024-01-02T03:04:05+09:00": 1704132245,
        "2024-01-01T18:04:05Z": 1704132245,
        "2024-01-01T18:04:05": 1704132245,
        "2024-01-01T18:04:05.999Z": 1704132245,
        "2024-01-01 18:04:05": None,
        "昨日": None,
        "": None,
        None: None,
    }
    for text, want in cases.items():
        assert one(spark, timefn.iso_to_epoch(F.col("v")), text) == want, text


def test_epoch_to_iso(spark):
    assert one(spark, timefn.epoch_to_iso(F.col("v")), 1704132245, "v bigint") == "2024-01-01T18:04:05"


def test_time_axis_and_lengths(spark):
    # Made-up forecast responses, one per verdict.
    locations = spark.createDataFrame([(0, "L")], "location_index bigint, name string")
    responses = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1), 0, 0, 7200, 3600, [1.0, float("nan")], [0.0, 0.5]),
            (dt.datetime(2024, 1, 2), 0, 0, 0, 3600, [], []),
            (dt.datetime(2024, 1, 3), 0, 0, 7200, 3600, [1.0], [0.0, 0.5]),
            (dt.datetime(2024, 1, 4), 9, 0, 3600, 3600, [1.0], [0.0]),
        ],
        "fetched_at timestamp, location_index bigint, time bigint, time_end bigint, interval bigint, "
        "temperature_2m array<float>, rain array<float>",
    )
    checked = forecasts.with_verdict(responses, locations)
    verdicts = {r["fetched_at"].day: r["verdict"] for r in checked.collect()}
    assert verdicts == {1: "ok", 2: "empty_axis", 3: "length_mismatch", 4: "unknown_location"}
    rows = sorted(forecasts.unpack(checked).collect(), key=lambda r: r["timestamp"])
    assert [(r["timestamp"], r["temperature_2m"], r["rain"]) for r in rows] == [
        (dt.datetime(1970, 1, 1, 0), 1.0, 0.0),
        (dt.datetime(1970, 1, 1, 1), None, 0.5),
    ]
