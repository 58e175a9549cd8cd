"""Which published user counts late changes have made wrong.

A change has two times: when it happened and when its file landed.  A report
published at the end of a day knew what had happened and landed by then; the
report as known now goes by what had happened alone.  A change therefore
counts from one boundary on in each of the two.  Per user, what counts from
the same boundary is reduced to its winner first, so a user costs at most one
row per boundary, however many changes there are, and no history is rebuilt
day by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from suiro.functions.timefn import epoch_seconds, local_day_bounds
from suiro.operators import cdc
from suiro.plans import users
from suiro.plans.common import AS_OF
from suiro.session import run_dir
from suiro.sources import tables

STEP = 86_400


def happened_by(first: dt.datetime) -> Column:
    """The number of the first boundary at or after the change's own time."""
    return F.greatest(F.lit(0), F.ceil((F.unix_micros("timestamp") - epoch_seconds(first) * 1_000_000) / (STEP * 1_000_000))).cast("int")


def landed_by(first: dt.datetime, count: int) -> Column:
    """The number of the first boundary by which the change's file had landed; ``count`` if none."""
    ends = [(first + dt.timedelta(seconds=STEP * i)).strftime("%Y%m%d%H%M%S") for i in range(count)]
    landed = F.substring("source_file", 1, 14)
    return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < landed))


def moves(changes: DataFrame, since: str, count: int, name: str) -> DataFrame:
    """``(location, boundary, name)``: users that a location gains or loses from a boundary on."""
    winner = F.max(F.struct("timestamp", "_deleted", *cdc.ANON_PAYLOAD))
    steps = changes.where(F.col(since) < count).groupBy("id", F.col(since).alias("boundary")).agg(winner.alias("last"))
    by_user = Window.partitionBy("id").orderBy("boundary")
    states = steps.select(
        F.max("last").over(by_user).alias("state"), "boundary", F.coalesce(F.lead("boundary").over(by_user), F.lit(count)).alias("until")
    ).where(~F.col("state._deleted"))
    both = F.array(F.struct(F.col("boundary"), F.lit(1).alias("n")), F.struct(F.col("until").alias("boundary"), F.lit(-1).alias("n")))
    return states.select(F.col("state.location").alias("location"), F.explode(both).alias("move")).select(
        "location", "move.boundary", F.col("move.n").alias(name)
    )


def restated_counts(changes: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Days and locations whose number of users at the day's end differs between then and now.

    ``changes`` are anonymized changes with their ``source_file``, whose name
    begins with its landing time.  Days are Tokyo's.
    """
    first, count = local_day_bounds(first_day)[1], (last_day - first_day).days + 1
    known = changes.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "id", "timestamp", (F.col("change_type") == "DELETE").alias("_deleted"), *cdc.ANON_PAYLOAD,
        happened_by(first).alias("_now"), F.greatest(happened_by(first), landed_by(first, count)).alias("_then"),
    )
    # stored, because both counts read it
    known = tables.overwrite(known, f"{run_dir(changes.sparkSession, 'restatement')}/changes")
    then = moves(known, "_then", count, "then").withColumn("now", F.lit(0))
    now = moves(known, "_now", count, "now").withColumn("then", F.lit(0))
    sums = then.unionByName(now).where(F.col("boundary") < count).groupBy("location", "boundary").agg(F.sum("then").alias("then"), F.sum("now").alias("now"))
    by_place = Window.partitionBy("location").orderBy("boundary")
    totals = sums.select(
        "location",
        "boundary",
        (F.coalesce(F.lead("boundary").over(by_place), F.lit(count)) - 1).alias("last"),
        F.sum("then").over(by_place).alias("published_users"),
        F.sum("now").over(by_place).alias("restated_users"),
    )
    days = totals.where("published_users <> restated_users").withColumn("day", F.explode(F.sequence("boundary", "last")))
    return days.select(F.date_add(F.lit(first_day), "day").alias("date"), "location", "published_users", "restated_users")


def report_restatement(
    spark: SparkSession, root: str, first_day: dt.date = dt.date(2024, 1, 1), last_day: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """The daily user counts that changes landing late have made wrong."""
    changes = cdc.anonymize(cdc.clean_changes(users.changes_raw(spark, root), keep_extra=True), AS_OF)
    return restated_counts(changes, first_day, last_day)


# Reference SQL (DuckDB, session zone UTC), used by the tests: every day anew.
REPORT_RESTATEMENT_SQL = (
    "WITH " + users.CLEAN_CHANGES_CTE + r""",
days AS (SELECT CAST(d AS DATE) AS date, d + INTERVAL 15 HOURS AS t
         FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) AS r(d)),
known AS (
  SELECT *, CAST(floor((2024 - year(date_of_birth)) / 10) * 10 AS BIGINT) AS generations
  FROM clean WHERE id IS NOT NULL AND timestamp IS NOT NULL),
seen AS (
  SELECT date, late, known.*
  FROM days JOIN known ON timestamp <= t, (VALUES (false), (true)) AS v(late)
  WHERE late OR source_file[1:14] <= strftime(t, '%Y%m%d%H%M%S')),
states AS (
  SELECT *, row_number() OVER (
    PARTITION BY date, late, id
    ORDER BY timestamp DESC, (change_type = 'DELETE') DESC, generations DESC NULLS LAST, gender DESC NULLS LAST,
             location DESC NULLS LAST, news_category DESC NULLS LAST) AS rn
  FROM seen),
counts AS (
  SELECT date, location, count(*) FILTER (WHERE NOT late) AS published_users, count(*) FILTER (WHERE late) AS restated_users
  FROM states WHERE rn = 1 AND change_type <> 'DELETE' GROUP BY date, location)
SELECT * FROM counts WHERE published_users <> restated_users"""
)
