"""Physical-plan properties: pushdown into scans, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from suiro.operators import cdc
from suiro.plans import search, users, weather


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_day_range_reaches_the_scan(spark, sf001):
    plan = plan_of(weather.weather_today(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters" in scan and "GreaterThanOrEqual(timestamp" in scan and "LessThan(timestamp" in scan


def test_recency_cutoff_reaches_the_scan(spark, sf001):
    plan = plan_of(search.recent_items(spark, sf001))
    assert "GreaterThan(published_at,1711648800)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(cdc.scd2_log(users.users_cdc_anonymized(spark, sf001)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "last_name" not in scan and "first_name" not in scan and "source_file" not in scan


def test_history_reads_the_feed_once_and_filters_in_the_scan(spark, sf001):
    plan = plan_of(cdc.scd2_log(users.users_cdc_anonymized(spark, sf001)))
    assert plan.count("FileScan parquet") == 1 and "In(change_type" in plan
    after = users.users_history_frame(spark, sf001)
    assert not any("user_changes" in path for path in after.inputFiles())


@pytest.mark.parametrize(
    "job",
    [
        users.users_history_frame,
        users.late_change_report,
        weather.daily_stats_adhoc,
        weather.weather_merge_upsert,
        search.title_popularity_hits,
        search.query_demand,
    ],
)
def test_no_row_at_a_time_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_knn_runs_as_arrow_batches(spark, sf001):
    plan = plan_of(search.knn_join(spark, sf001))
    assert "FlatMapCoGroupsInPandas" in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "job,partial",
    [
        (users.users_current_frame, "partial_max(struct("),
        (users.approx_distinct_users_per_location, "partial_approx_count_distinct"),
        (search.title_popularity_hits, "partial_count"),
    ],
)
def test_keyed_reductions_combine_before_the_shuffle(spark, sf001, job, partial):
    plan = plan_of(job(spark, sf001))
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert first_exchange >= 0 and partial in plan[first_exchange:]
