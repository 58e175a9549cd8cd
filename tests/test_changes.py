"""Change application on small hand-built feeds (SCD1, SCD2, incremental)."""

from __future__ import annotations

import datetime as dt

import pytest

from suiro.operators import cdc
from suiro.session import run_dir
from suiro.sources.changes import LANDED_SCHEMA
from suiro.streaming.changes import ChangeApplier

AS_OF = dt.datetime(2024, 3, 31, 18)


def change(ct, key, seq, location, source_file="f1"):
    ts = None if seq is None else f"2024-01-0{seq}T00:00:00"
    return (ct, key, ts, "1994-12-31", "女性", "姓", "名", location, "科学", source_file)


# Made-up change feed.  Each batch: (change_type, id, sequence day, location).
# Batch 2 arrives late.
BATCH_1 = [
    ("INSERT", "a", 1, "X"), ("UPDATE", "a", 3, "Z"),
    ("INSERT", "b", 1, "X"), ("DELETE", "b", 4, None),
    ("INSERT", "c", 1, "X"), ("DELETE", "c", 2, None),
    ("INSERT", "d", 1, "X"),
    ("insert", "e", 1, "X"), (None, "e", 2, "X"),
    ("INSERT", "g", 1, "X"), ("UPDATE", "g", 2, "Y"),
]
BATCH_2 = [
    ("UPDATE", "a", 2, "Y"),
    ("UPDATE", "b", 2, "Y"),
    ("INSERT", "c", 5, "Y"),
    ("UPDATE", "d", 3, None),
    ("DELETE", "f", 2, None),
    ("DELETE", "g", 2, None),
]


def frame(spark, rows, source_file):
    schema = LANDED_SCHEMA
    return spark.createDataFrame([change(*r, source_file=source_file) for r in rows], schema)


@pytest.fixture(scope="module")
def feed(spark):
    return frame(spark, BATCH_1, "f1").unionByName(frame(spark, BATCH_2, "f2"))


def day(n):
    return None if n is None else dt.datetime(2024, 1, n)


def test_scd1_golden(feed):
    current = cdc.apply_scd1(cdc.clean_changes(feed))
    got = {r["id"]: r["location"] for r in current.collect()}
    assert got == {"a": "Z", "c": "Y", "d": None}


def test_scd2_golden(feed):
    history = cdc.apply_scd2(cdc.anonymize(cdc.clean_changes(feed), AS_OF))
    got = sorted((r["id"], r["__START_AT"], r["__END_AT"], r["location"]) for r in history.collect())
    assert got == sorted(
        [
            ("a", day(1), day(2), "X"), ("a", day(2), day(3), "Y"), ("a", day(3), None, "Z"),
            ("b", day(1), day(2), "X"), ("b", day(2), day(4), "Y"),
            ("c", day(1), day(2), "X"), ("c", day(5), None, "Y"),
            ("d", day(1), day(3), "X"), ("d", day(3), None, None),
            ("g", day(1), day(2), "X"),
        ]
    )
    # Month and day are ignored: born 1994-12-31 is in band 30 in 2024.
    assert {r["generations"] for r in history.collect()} == {30}


def test_open_versions_equal_current_rows(feed):
    clean = cdc.clean_changes(feed)
    open_ids = {r["id"] for r in cdc.current_rows(cdc.apply_scd2(cdc.anonymize(clean, AS_OF))).collect()}
    assert open_ids == {r["id"] for r in cdc.apply_scd1(clean).collect()}


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_incremental_equals_one_shot(spark, feed, order):
    batches = {1: frame(spark, BATCH_1, "f1"), 2: frame(spark, BATCH_2, "f2")}
    applier = ChangeApplier(spark, run_dir(spark, "test_incremental"), AS_OF, bucket_seconds=86_400)
    for batch_id, which in enumerate(order):
        applier.apply(batches[which], batch_id)
    applier.apply(batches[order[-1]], len(order) - 1)  # replay after a restart: skipped
    one_shot = cdc.apply_scd2(cdc.anonymize(cdc.clean_changes(feed), AS_OF))
    assert sorted(map(tuple, applier.table("users_anonymized").collect())) == sorted(map(tuple, one_shot.collect()))
    assert sorted(map(tuple, applier.table("users").collect())) == sorted(
        map(tuple, cdc.apply_scd1(cdc.clean_changes(feed)).collect())
    )


def test_bucketed_next_matches_plain_lead(spark):
    # Made-up sequence: one hot key spread over many buckets plus sparse keys.
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 37 % 100_000).alias("t"),
    ).dropDuplicates(["k", "t"])
    got = cdc.next_in_sequence(rows, ["k"], "t", "nxt", bucket_seconds=600)
    want = rows.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_quality_rules_and_quarantine(spark):
    # Made-up rows, one per quality rule outcome.
    rows = [
        ("INSERT", "a", "2024-01-01T00:00:00", "1990-01-01"),
        (" UPDATE", "a", "2024-01-01T00:00:00", "1990-01-01"),
        (None, "a", "2024-01-01T00:00:00", "1990-01-01"),
        ("UPDATE", None, "2024-01-01T00:00:00", "1990-01-01"),
        ("DELETE", "b", "yesterday", None),
        ("DELETE", "b", "", None),
        ("INSERT", "c", "2024-01-02 03:04:05.123456", "19900115"),
    ]
    df = spark.createDataFrame([(*r, "x", "y", "z", "l", "n", "f") for r in rows], LANDED_SCHEMA)
    metrics = {r["rule"]: (r["checked"], r["failed"]) for r in cdc.change_metrics(df).collect()}
    assert metrics == {"valid_change_type": (7, 2), "null_key_or_sequence": (5, 3)}
    reasons = sorted(r["reason"] for r in cdc.change_quarantine(df).collect())
    assert reasons == ["bad_change_type", "bad_change_type", "bad_timestamp", "bad_timestamp", "null_id"]
    clean = {r["id"]: r for r in cdc.clean_changes(df).where("id = 'c'").collect()}
    assert clean["c"]["timestamp"] == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert clean["c"]["date_of_birth"] is None


def test_small_batch_rewrites_only_its_bucket(spark, feed):
    applier = ChangeApplier(spark, run_dir(spark, "test_buckets"), AS_OF, bucket_seconds=86_400, buckets=16)
    applier.apply(feed, 0)
    before = applier.state.manifest()
    applier.apply(frame(spark, [("UPDATE", "a", 6, "W")], "f3"), 1)
    after = applier.state.manifest()
    for table in ChangeApplier.STATE_TABLES:
        changed = {b for b, v in after[table].items() if before[table].get(b) != v}
        assert len(changed) == 1, table
    current = {r["id"]: r["location"] for r in applier.table("users").collect()}
    assert current["a"] == "W" and current["c"] == "Y"


def test_population_counts_sub_second_after_boundary(spark):
    # Made-up versions around the 2024-01-02 00:00 UTC boundary.
    hist = spark.createDataFrame(
        [
            ("p", dt.datetime(2024, 1, 2, 0, 0, 0), None, "X"),
            ("q", dt.datetime(2024, 1, 2, 0, 0, 0, 500_000), None, "X"),
            ("r", dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2, 0, 0, 0, 1), "X"),
            ("s", dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2, 0, 0, 0), "X"),
        ],
        "id string, __START_AT timestamp, __END_AT timestamp, location string",
    )
    pop = cdc.population_by_boundary(hist, "location", dt.datetime(2024, 1, 2), 2)
    got = {r["_boundary_index"]: r["count"] for r in pop.collect()}
    assert got == {0: 2, 1: 2}


def test_a_batch_shuffles_stored_rows_once_per_table(spark, monkeypatch):
    # Made-up changes of a few users, in two batches.
    applier = ChangeApplier(spark, run_dir(spark, "test_shuffles"), AS_OF, buckets=4)
    write, shuffles = applier.state.write, {}

    def counted(table, df, version, buckets):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffles[table] = plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")
        return write(table, df, version, buckets)

    monkeypatch.setattr(applier.state, "write", counted)
    for day in (2, 1):
        rows = [("INSERT", f"u{n}", f"2024-01-0{day}T00:00:00", "1990-01-01", *"abcde") for n in range(9)]
        applier.apply(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cdc.RAW_CHANGE_COLUMNS)), 2 - day)
    assert shuffles == {"users_state": 1, "users_anonymized_log": 1}
    assert applier.table("users_anonymized").count() == 18 and applier.table("users").count() == 9


def test_users_and_history_are_stored_once(spark):
    # Made-up changes: one user stays, one is deleted.
    base = run_dir(spark, "test_stored_once")
    applier = ChangeApplier(spark, base, AS_OF, buckets=2)
    rows = [("INSERT", "a", 1), ("UPDATE", "a", 2), ("INSERT", "b", 1), ("DELETE", "b", 3)]
    changes = [(kind, i, f"2024-01-0{day}T00:00:00", "1990-01-01", *"abcde") for kind, i, day in rows]
    applier.apply(spark.createDataFrame(changes, ", ".join(f"{c} string" for c in cdc.RAW_CHANGE_COLUMNS)), 0)
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{base}/state")
    assert stored.count() == 2 + 4  # the last change of each user, and every change
    assert [r["id"] for r in applier.table("users").collect()] == ["a"]
    history = {(r["id"], r["__START_AT"].day, r["__END_AT"] and r["__END_AT"].day) for r in applier.table("users_anonymized").collect()}
    assert history == {("a", 1, 2), ("a", 2, None), ("b", 1, 3)}
