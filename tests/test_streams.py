"""Streams on small hand-built drops: exactly-once ingestion, restarts, replays."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from suiro.operators import cdc
from suiro.plans import users
from suiro.session import run_dir
from suiro.sources.changes import CHANGE_SCHEMA, read_drops, stream_drops, write_drop
from suiro.streaming.changes import ChangeApplier
from suiro.streaming.files import ingest_change_files, read_raw

AS_OF = dt.datetime(2024, 3, 31, 18)


def changes(spark, rows):
    # Made-up change rows, including padding, quotes, commas and a line break.
    return spark.createDataFrame(
        [(ct, i, ts, "1990-01-01", "女性", ' 姓, "引用" ', "名\n二行", loc, "科学") for ct, i, ts, loc in rows],
        CHANGE_SCHEMA,
    )


def test_drop_round_trip_and_no_overwrite(spark):
    landing = f"{run_dir(spark, 'test_drops')}/landing"
    df = changes(spark, [("INSERT", "a", "2024-01-01T00:00:00", "東京　"), ("UPDATE", "a", "", None)])
    path = write_drop(df, landing, AS_OF)
    assert path.endswith("/20240331180000")
    back = read_drops(spark, path)
    want = Counter(tuple(None if v == "" else v for v in r) for r in df.collect())
    assert Counter(tuple(r) for r in back.collect()) == want
    try:
        write_drop(df, landing, AS_OF)
        raise AssertionError("a drop was replaced")
    except FileExistsError:
        pass


def test_file_ingest_is_exactly_once_across_restarts(spark):
    base = run_dir(spark, "test_ingest")
    landing, raw, ck = f"{base}/landing", f"{base}/raw", f"{base}/ck"
    first = changes(spark, [("INSERT", "a", "2024-01-01T00:00:00", "X"), ("INSERT", "b", "2024-01-01T00:00:01", "Y")])
    second = changes(spark, [("UPDATE", "a", "2024-01-02T00:00:00", "Z")])
    write_drop(first, landing, dt.datetime(2024, 1, 1))
    ingest_change_files(spark, landing, raw, ck)
    ingest_change_files(spark, landing, raw, ck)  # rerun with nothing new
    write_drop(second, landing, dt.datetime(2024, 1, 2))
    ingest_change_files(spark, landing, raw, ck)  # restart picks up only the new drop
    assert read_raw(spark, raw).count() == 3


def test_refresh_equals_batch(spark):
    base = run_dir(spark, "test_refresh")
    landing = f"{base}/landing"
    rows_1 = [("INSERT", "a", "2024-01-01T00:00:00", "X"), ("UPDATE", "a", "2024-01-03T00:00:00", "Z"), ("DELETE", "b", "2024-01-04T00:00:00", None)]
    rows_2 = [("UPDATE", "a", "2024-01-02T00:00:00", "Y"), ("INSERT", "b", "2024-01-01T00:00:00", "X"), ("NOOP", "c", "2024-01-01T00:00:00", "X")]
    write_drop(changes(spark, rows_1), landing, dt.datetime(2024, 1, 5))
    users.refresh_from_landing(spark, landing, base, AS_OF)
    write_drop(changes(spark, rows_2), landing, dt.datetime(2024, 1, 6))
    applier = users.refresh_from_landing(spark, landing, base, AS_OF)
    everything = changes(spark, rows_1 + rows_2)
    assert sorted(map(tuple, applier.table("users").collect())) == sorted(
        map(tuple, cdc.apply_scd1(cdc.clean_changes(everything)).collect())
    )
    history = cdc.apply_scd2(cdc.anonymize(cdc.clean_changes(everything), AS_OF))
    assert sorted(map(tuple, applier.table("users_anonymized").collect())) == sorted(map(tuple, history.collect()))
    assert applier.table("users_cdc_clean").count() == 5
    metrics = applier.table("change_metrics").where("rule = 'valid_change_type'")
    assert sorted((r["checked"], r["failed"]) for r in metrics.collect()) == [(3, 0), (3, 1)]


def test_refresh_runs_count_each_file_once(spark, monkeypatch):
    base = run_dir(spark, "test_runs")
    landing = f"{base}/landing"

    def figures(applier):
        return {r.run: tuple(r)[1:] for r in applier.table("refresh_runs").select("run", "files", "rows_appended", "valid_change_type_rejected", "null_key_or_sequence_rejected", "keys_touched").collect()}

    # Made-up changes: a bad type without an id, a missing id, a bad time and a repeated line.
    day = "2024-01-01T00:00:00"
    january = [("INSERT", "a", day, "X"), ("INSERT", "a", day, "X"), ("NOOP", None, day, "X"), ("UPDATE", None, day, "X")]
    write_drop(changes(spark, january), landing, dt.datetime(2024, 1, 5))
    first = users.refresh_from_landing(spark, landing, base, AS_OF)
    assert figures(first) == {"202401": (1, 4, 1, 1, 1)}
    # the month's run goes on with a second file, while the next month's first one has landed too
    write_drop(changes(spark, [("DELETE", "a", day, "X"), ("INSERT", "b", day, "X")]), landing, dt.datetime(2024, 1, 6))
    write_drop(changes(spark, [("INSERT", "a", "soon", "X")]), landing, dt.datetime(2024, 2, 1))
    want = {"202401": (2, 6, 1, 1, 2), "202402": (1, 1, 0, 1, 0)}
    assert figures(users.refresh_from_landing(spark, landing, base, AS_OF)) == want
    assert figures(users.refresh_from_landing(spark, landing, base, AS_OF)) == want  # nothing new
    # a stop before the commit leaves files of a batch that its replay counts again, once
    applier = ChangeApplier(spark, f"{base}/state", AS_OF, count_runs=True)
    late = changes(spark, [("INSERT", "c", day, "X")]).withColumn("source_file", F.lit("20240107000000"))
    number = applier.state.latest() + 1
    with monkeypatch.context() as stopped:
        stopped.setattr(applier.state, "commit", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            applier.apply(late, number)
    applier.apply(late, number)
    assert figures(applier) == want | {"202401": (3, 7, 1, 1, 3)}


def test_one_stream_serves_later_ingests(spark):
    # Made-up changes that land in two drops after the stream of the folder was made.
    base = run_dir(spark, "test_one_stream")
    landing, raw = f"{base}/landing", f"{base}/raw"
    write_drop(changes(spark, [("INSERT", "a", "2024-01-01T00:00:00", "X")]), landing, AS_OF)
    stream = stream_drops(spark, landing)
    for day in (0, 1, 1):
        if day == 1 and read_raw(spark, raw).count() == 1:
            write_drop(changes(spark, [("INSERT", "b", "2024-01-01T00:00:00", "X")]), landing, AS_OF + dt.timedelta(1))
        ingest_change_files(spark, landing, raw, f"{base}/_checkpoint", stream)
    assert sorted(r.id for r in read_raw(spark, raw).collect()) == ["a", "b"]
