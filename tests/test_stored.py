"""Stored tables and state that outlive the job that wrote them."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from suiro.operators import cdc
from suiro.plans import search, users
from suiro.session import run_dir
from suiro.sources import tables
from suiro.streaming.changes import ChangeApplier

AS_OF = dt.datetime(2024, 3, 31, 18)


def test_a_later_job_reads_the_last_published_rows(spark):
    first = tables.publish(spark.range(3), "test_numbers")
    second = tables.publish(spark.range(5), "test_numbers")
    assert tables.published(spark, "test_numbers").count() == second.count() == 5
    assert first.count() == 3  # readers of the old version keep it


def test_state_keeps_its_bucket_count(spark):
    # Made-up changes; the second batch is older than the first.
    columns = "change_type string, id string, timestamp string, location string"

    def changes(rows):
        df = spark.createDataFrame(rows, columns)
        for c in cdc.RAW_CHANGE_COLUMNS:
            if c not in df.columns:
                df = df.selectExpr("*", f"CAST(NULL AS STRING) AS {c}")
        return df.select(*cdc.RAW_CHANGE_COLUMNS)

    base = run_dir(spark, "test_bucket_count")
    ids = [f"id{i}" for i in range(12)]
    ChangeApplier(spark, base, AS_OF, buckets=1).apply(changes([("INSERT", i, "2024-02-02T00:00:00", "new") for i in ids]), 0)
    later = ChangeApplier(spark, base, AS_OF, buckets=4)
    later.apply(changes([("INSERT", i, "2024-01-01T00:00:00", "old") for i in ids]), 1)
    assert sorted((r.id, r.location) for r in later.table("users").collect()) == sorted((i, "new") for i in ids)


def test_dropped_changes_are_counted_and_the_rule_reaches_the_scan(spark, sf001):
    from pyspark.sql import Observation

    seen = Observation("valid_change_type")
    kept = users.users_cdc_clean(spark, sf001, seen).count()
    assert seen.get["checked"] - seen.get["dropped"] == kept
    users.users_cdc_clean(spark, sf001)
    (stored,) = tables.published(spark, "users_cdc_clean_counts").collect()
    assert (stored.checked, stored.failed) == (seen.get["checked"], seen.get["dropped"])
    plan = users.users_current_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "In(change_type" in plan.split("PushedFilters")[1]


def test_learned_recommendations_replace_the_stored_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = search.news_recommendations_hosted_model(spark, root).collect()
    assert len(rows) == users.users_history_frame(spark, root).count()
    assert tables.published(spark, "news_recommendations").count() == len(rows)
    assert all(r.result is None or len(json.loads(r.result)) <= 3 for r in rows) and any(r.result for r in rows)


def test_a_drop_is_never_replaced(spark):
    from suiro.sources.changes import write_drop

    landing = f"{run_dir(spark, 'test_drop')}/landing"
    rows = spark.createDataFrame([("INSERT",) * 9], list(cdc.RAW_CHANGE_COLUMNS))
    write_drop(rows, landing, AS_OF)
    with pytest.raises(FileExistsError):
        write_drop(rows, landing, AS_OF)
