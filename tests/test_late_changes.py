"""What late changes do: restated reports, and deleted users that stay erased."""

from __future__ import annotations

import datetime as dt

from suiro.operators import cdc
from suiro.plans import erasure, restatement
from suiro.plans.common import AS_OF
from suiro.sources import tables


def changes(spark, rows):
    """Made-up change lines: (type, id, time, location, landing file)."""
    columns = [*cdc.RAW_CHANGE_COLUMNS, "source_file"]
    listed = [dict.fromkeys(columns) | dict(zip(("change_type", "id", "timestamp", "location", "source_file"), r, strict=True)) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in listed], ", ".join(f"{c} string" for c in columns))


def restated(spark, rows):
    typed = cdc.anonymize(cdc.clean_changes(changes(spark, rows), keep_extra=True), AS_OF)
    found = restatement.restated_counts(typed, dt.date(2024, 1, 1), dt.date(2024, 1, 5)).collect()
    return {(r.date.day, r.location): (r.published_users, r.restated_users) for r in found}


def test_a_late_move_restates_both_places_until_it_lands(spark):
    rows = [
        ("INSERT", "a", "2024-01-01T01:00:00", "X", "20240101020000.csv"),
        ("INSERT", "b", "2024-01-01T01:00:00", "X", "20240101020000.csv"),
        ("UPDATE", "a", "2024-01-02T15:00:00", "Y", "20240104150000.csv"),  # happens and lands exactly as a day ends
    ]
    assert restated(spark, rows) == {(2, "X"): (2, 1), (2, "Y"): (0, 1), (3, "X"): (2, 1), (3, "Y"): (0, 1)}
    assert restated(spark, rows + rows) == restated(spark, rows)


def test_changes_that_land_in_time_or_change_nothing_restate_nothing(spark):
    rows = [
        ("INSERT", "a", "2024-01-01T01:00:00", None, "20240101020000.csv"),
        ("UPDATE", "a", "2024-01-03T01:00:00", "Y", "20240103020000.csv"),
        ("UPDATE", "a", "2024-01-02T20:00:00", "Z", "20240103030000.csv"),  # older than what is known by then
        ("DELETE", "a", "2024-01-04T01:00:00", None, "20240104020000.csv"),
    ]
    assert restated(spark, rows) == {}
    late = ("DELETE", "a", "2024-01-01T02:00:00", None, "20240102160000.csv")
    assert restated(spark, [*rows, late]) == {(1, None): (1, 0), (2, None): (1, 0)}


def test_an_erased_user_stays_erased(spark):
    rows = [
        ("INSERT", "a", "2024-01-01T01:00:00", "X", "1"),
        ("DELETE", "a", "2024-01-03T01:00:00", None, "2"),
        ("INSERT", "b", "2024-01-01T01:00:00", "X", "1"),
        ("NOOP", None, None, "X", "1"),
    ]
    log = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "user_id string, n int")

    def run(raw, log, markers):
        report = erasure.erase_stored(spark, {"changes": (raw, "id"), "searches": (log, "user_id")}, markers)
        return [tuple(r)[:1] + tuple(r)[2:] for r in report.collect()]

    def stored():
        return [tables.published(spark, name) for name in ("retained_changes", "retained_searches", erasure.MARKERS)]

    assert run(changes(spark, rows), log, spark.createDataFrame([], erasure.MARKER_SCHEMA)) == [("a", 2, 2)]
    assert sorted(r.n for r in stored()[1].collect()) == [3, 4] and stored()[0].count() == 2
    assert run(*stored()) == []  # a second run removes nothing
    raw, log, markers = stored()
    late = changes(spark, [("UPDATE", "a", "2024-01-02T01:00:00", "Z", "3")])
    assert run(raw.unionByName(late), log, markers) == [("a", 1, 0)]
    raw, log, markers = stored()
    newer = changes(spark, [("INSERT", "a", "2024-01-05T01:00:00", "Z", "4")])
    assert run(raw.unionByName(newer), log, markers) == [] and stored()[0].count() == 3 and stored()[2].count() == 0
