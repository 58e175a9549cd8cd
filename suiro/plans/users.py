"""User jobs: change feed -> clean -> SCD1 ``users`` and SCD2 ``users_anonymized``.

The feed is the landed change rows (all text).  Batch jobs here compute
each table from the whole feed; :mod:`suiro.streaming.changes` maintains the
same tables incrementally and must give the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from suiro.functions.text import profile_query
from suiro.functions.timefn import ts_lit
from suiro.operators import cdc
from suiro.plans.common import AS_OF, POINT_IN_TIME
from suiro.session import pin_utc, run_dir
from suiro.sources import tables

def changes_raw(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return tables.scan(spark, root, "user_changes")


def clean_frame(spark: SparkSession, root: str) -> DataFrame:
    return cdc.clean_changes(changes_raw(spark, root))


def users_cdc_clean(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """Typed change rows that pass ``valid_change_type``; repeats kept.

    How many rows the rule checked and failed is published as
    ``users_cdc_clean_counts``.  Pass an ``Observation`` to count them while
    the result is computed instead, without a pass of their own.
    """
    if observation is None:
        counts = cdc.change_metrics(changes_raw(spark, root)).where(F.col("rule") == "valid_change_type")
        tables.publish(counts, "users_cdc_clean_counts")
    return cdc.clean_changes(changes_raw(spark, root), observation=observation)


def change_expectation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows checked and rejected by each rule of the clean stage."""
    return cdc.change_metrics(changes_raw(spark, root))


def change_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that cannot be applied, with the reason; stored as a table."""
    quarantined = cdc.change_quarantine(changes_raw(spark, root))
    return tables.publish(quarantined, "users_cdc_quarantine")


def users_cdc_anonymized(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Clean changes without names and birth date, with the age band."""
    return cdc.anonymize(clean_frame(spark, root), as_of)


def users_state(spark: SparkSession, root: str) -> DataFrame:
    """SCD1 state of the whole feed, tombstones included."""
    return cdc.scd1_state(clean_frame(spark, root))


def users_current_frame(spark: SparkSession, root: str) -> DataFrame:
    return cdc.scd1_current(users_state(spark, root))


def users_current(spark: SparkSession, root: str) -> DataFrame:
    """The SCD1 ``users`` table: latest live row per id, stored with its tombstones."""
    base = run_dir(spark, "users")
    state = tables.overwrite(users_state(spark, root), f"{base}/users_state")
    return tables.overwrite(cdc.scd1_current(state), f"{base}/users")


def history_log(spark: SparkSession, root: str, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The deduplicated change log, stored below ``base``.

    Finding each version's end reads the log twice; stored, it costs one pass
    over the feed.
    """
    return tables.overwrite(cdc.scd2_log(users_cdc_anonymized(spark, root, as_of)), f"{base}/users_anonymized_log")


def users_history_frame(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return cdc.scd2_history(history_log(spark, root, run_dir(spark, "users"), as_of))


def users_history(spark: SparkSession, root: str) -> DataFrame:
    """The SCD2 ``users_anonymized`` table, stored with its deduplicated change log."""
    base = run_dir(spark, "users")
    return tables.overwrite(cdc.scd2_history(history_log(spark, root, base)), f"{base}/users_anonymized")


def users_current_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of the history: the users current at the end of the feed."""
    return cdc.current_rows(users_history_frame(spark, root)).drop("__END_AT")


def users_as_of(spark: SparkSession, root: str, at: dt.datetime = POINT_IN_TIME) -> DataFrame:
    """Each user's version valid at ``at`` (point-in-time view)."""
    return users_history_frame(spark, root).where(cdc.valid_at(None, ts_lit(at))).drop("__END_AT")


def count_by_location(users: DataFrame) -> DataFrame:
    return users.groupBy("location").agg(F.count(F.lit(1)).alias("user_count"))


def user_locations(spark: SparkSession, root: str) -> DataFrame:
    """Current users per location, from the open SCD2 versions."""
    return count_by_location(cdc.current_rows(users_history_frame(spark, root)))


def user_locations_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Current users per location, from the SCD1 table."""
    return count_by_location(users_current_frame(spark, root))


def category_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How preferred categories change between consecutive versions of a user.

    Consecutive versions are matched by an equi-join on (id, end = start), so
    no per-user ordering is needed.
    """
    hist = users_history_frame(spark, root)
    prev = hist.select("id", F.col("__END_AT").alias("_t"), F.col("news_category").alias("from_category"))
    nxt = hist.select("id", F.col("__START_AT").alias("_t"), F.col("news_category").alias("to_category"))
    pairs = prev.where(F.col("_t").isNotNull()).join(nxt, ["id", "_t"])
    return (
        pairs.where(~F.col("from_category").eqNullSafe(F.col("to_category")))
        .groupBy("from_category", "to_category")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows older than a change of the same id in an earlier file.

    The running maximum is taken over one pre-aggregated row per
    (id, file), so a hot id costs one row per file, not one per change.
    """
    clean = cdc.clean_changes(changes_raw(spark, root), keep_extra=True).where(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull()
    )
    # Stored, because both the maxima and the counts read it.
    clean = tables.overwrite(clean.select("id", "timestamp", "source_file"), f"{run_dir(spark, 'users')}/change_times")
    per_file = clean.groupBy("id", "source_file").agg(F.max("timestamp").alias("_max"))
    w = Window.partitionBy("id").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_file.select("id", "source_file", F.max("_max").over(w).alias("_earlier_max"))
    return (
        clean.join(earlier, ["id", "source_file"], "left")
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("timestamp") < F.col("_earlier_max")).cast("bigint").alias("late_rows"),
        )
    )


def location_population_daily(
    spark: SparkSession,
    root: str,
    first_day: dt.date = dt.date(2024, 1, 1),
    last_day: dt.date = dt.date(2024, 3, 31),
) -> DataFrame:
    """Users living in each location at the end of every UTC day."""
    n = (last_day - first_day).days + 1
    first_boundary = dt.datetime.combine(first_day + dt.timedelta(days=1), dt.time())
    pop = cdc.population_by_boundary(users_history_frame(spark, root), "location", first_boundary, n)
    return pop.select(
        F.date_add(F.lit(first_day), F.col("_boundary_index")).alias("day"),
        "location",
        F.col("count").alias("users"),
    )


def approx_distinct_users_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users seen per location, estimated with HyperLogLog++ (1% rsd)."""
    return (
        clean_frame(spark, root)
        .groupBy("location")
        .agg(F.approx_count_distinct("id", rsd=0.01).cast("double").alias("users"))
    )


def profile_query_text(spark: SparkSession, root: str) -> DataFrame:
    """Search text of every user version: band+代, gender, location, category."""
    hist = users_history_frame(spark, root)
    return hist.select(F.col("id").alias("user_id"), profile_query().alias("query"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables registered as views by name), used by
# the tests to check the DataFrame jobs above.

CLEAN_CHANGES_CTE = r"""
clean AS (
  SELECT change_type, id,
    CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$')
         THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS timestamp,
    CASE WHEN regexp_matches(date_of_birth, '^\d{4}-\d{2}-\d{2}$')
         THEN try_cast(date_of_birth AS DATE) END AS date_of_birth,
    gender, last_name, first_name, location, news_category, source_file
  FROM user_changes
  WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE')
)"""

HISTORY_CTE = (
    CLEAN_CHANGES_CTE
    + r""",
anon AS (
  SELECT change_type, id, timestamp,
    CAST(floor((2024 - year(date_of_birth)) / 10) * 10 AS BIGINT) AS generations,
    gender, location, news_category
  FROM clean
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, timestamp
      ORDER BY (change_type = 'DELETE') DESC, generations DESC NULLS LAST, gender DESC NULLS LAST,
               location DESC NULLS LAST, news_category DESC NULLS LAST) AS rn
    FROM anon WHERE id IS NOT NULL AND timestamp IS NOT NULL)
  WHERE rn = 1
),
history AS (
  SELECT id, timestamp, generations, gender, location, news_category,
         timestamp AS __START_AT, __END_AT
  FROM (SELECT *, lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS __END_AT FROM kept)
  WHERE change_type <> 'DELETE'
)"""
)

CURRENT_CTE = (
    CLEAN_CHANGES_CTE
    + r""",
current_users AS (
  SELECT id, timestamp, date_of_birth, gender, last_name, first_name, location, news_category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY timestamp DESC, (change_type = 'DELETE') DESC, date_of_birth DESC NULLS LAST,
               gender DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST,
               location DESC NULLS LAST, news_category DESC NULLS LAST) AS rn
    FROM clean WHERE id IS NOT NULL AND timestamp IS NOT NULL)
  WHERE rn = 1 AND change_type <> 'DELETE'
)"""
)

USERS_CDC_CLEAN_SQL = (
    "WITH " + CLEAN_CHANGES_CTE + """
SELECT change_type, id, timestamp, date_of_birth, gender, last_name, first_name, location, news_category
FROM clean"""
)

CHANGE_EXPECTATION_METRICS_SQL = r"""
SELECT 'valid_change_type' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE change_type IS NULL OR change_type NOT IN ('INSERT', 'UPDATE', 'DELETE')) AS failed
FROM user_changes
UNION ALL
SELECT 'null_key_or_sequence', count(*),
       count(*) FILTER (WHERE id IS NULL OR NOT coalesce(regexp_matches(timestamp,
         '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$'), false)
         OR try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) IS NULL)
FROM user_changes WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE')"""

USERS_CURRENT_SQL = "WITH " + CURRENT_CTE + "\nSELECT * FROM current_users"

USERS_HISTORY_SQL = "WITH " + HISTORY_CTE + "\nSELECT * FROM history"

USERS_CURRENT_FROM_HISTORY_SQL = (
    "WITH " + HISTORY_CTE + """
SELECT id, timestamp, generations, gender, location, news_category, __START_AT FROM history WHERE __END_AT IS NULL"""
)

USERS_AS_OF_SQL = (
    "WITH " + HISTORY_CTE + """
SELECT id, timestamp, generations, gender, location, news_category, __START_AT FROM history
WHERE __START_AT <= TIMESTAMP '2024-03-01 00:00:00'
  AND (__END_AT IS NULL OR __END_AT > TIMESTAMP '2024-03-01 00:00:00')"""
)

USER_LOCATIONS_SQL = (
    "WITH " + HISTORY_CTE + """
SELECT location, count(*) AS user_count FROM history WHERE __END_AT IS NULL GROUP BY location"""
)

USER_LOCATIONS_SCD1_SQL = (
    "WITH " + CURRENT_CTE + """
SELECT location, count(*) AS user_count FROM current_users GROUP BY location"""
)

CATEGORY_TRANSITIONS_SQL = (
    "WITH " + HISTORY_CTE + """
SELECT a.news_category AS from_category, b.news_category AS to_category, count(*) AS transitions
FROM history a JOIN history b ON a.id = b.id AND a.__END_AT = b.__START_AT
WHERE a.news_category IS DISTINCT FROM b.news_category
GROUP BY 1, 2"""
)

LATE_CHANGE_REPORT_SQL = (
    "WITH " + CLEAN_CHANGES_CTE + """,
considered AS (SELECT id, timestamp, source_file FROM clean WHERE id IS NOT NULL AND timestamp IS NOT NULL),
per_file AS (SELECT id, source_file, max(timestamp) AS mx FROM considered GROUP BY 1, 2),
earlier AS (
  SELECT id, source_file,
         max(mx) OVER (PARTITION BY id ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS em
  FROM per_file)
SELECT c.source_file, count(*) AS rows, count(*) FILTER (WHERE c.timestamp < e.em) AS late_rows
FROM considered c JOIN earlier e USING (id, source_file)
GROUP BY c.source_file"""
)

LOCATION_POPULATION_DAILY_SQL = (
    "WITH " + HISTORY_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day, d + INTERVAL 1 DAY AS t
         FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) AS r(d))
SELECT day, location, count(*) AS users
FROM days JOIN history ON __START_AT <= t AND (__END_AT IS NULL OR __END_AT > t)
GROUP BY day, location"""
)

PROFILE_QUERY_TEXT_SQL = (
    "WITH " + HISTORY_CTE + """
SELECT id AS user_id, concat_ws(' ', CAST(generations AS VARCHAR) || '代', gender, location, news_category) AS query
FROM history"""
)


# ------------------------------------------------------------------ incremental


def state_buckets(change_rows: int) -> int:
    """Key buckets for new incremental state: about a million change rows each."""
    return max(1, -(-change_rows // 1_000_000))


def refresh_from_landing(
    spark: SparkSession,
    landing_dir: str,
    base: str,
    as_of: dt.datetime = AS_OF,
    buckets: int = 64,
    stream: DataFrame | None = None,
):
    """One refresh run: new landed files -> raw -> clean, SCD1 and SCD2 tables.

    Every stage keeps its own checkpoint under ``base``, so calling this
    again processes only files that landed since, and a rerun with nothing
    new changes nothing.  Returns the :class:`ChangeApplier` for reading
    the maintained tables.  ``stream`` is as for ``ingest_change_files``.
    """
    from suiro.streaming.changes import ChangeApplier
    from suiro.streaming.files import apply_raw_stream, ingest_change_files

    pin_utc(spark)
    raw_path = f"{base}/users_cdc_raw"
    ingest_change_files(spark, landing_dir, raw_path, f"{base}/_checkpoints/users_cdc_raw", stream)
    applier = ChangeApplier(spark, f"{base}/state", as_of, buckets=buckets, count_runs=True)
    apply_raw_stream(spark, raw_path, f"{base}/_checkpoints/apply_changes", applier.apply)
    return applier


def users_scd_incremental(spark: SparkSession, root: str, batches: int = 8) -> DataFrame:
    """Maintain the history batch by batch from change files taken in name order.

    Files are ranked by name in Spark and grouped into ``batches`` runs of
    consecutive names (a batch may hold several files); each run is applied
    as one micro-batch against the stored state.  The last batch is then
    replayed, as after a restart, and must change nothing.  The result equals
    the one-shot history.
    """
    from suiro.operators.ranking import global_row_number
    from suiro.streaming.changes import ChangeApplier

    raw = changes_raw(spark, root)
    names = raw.select("source_file").where("source_file IS NOT NULL").distinct()
    files = global_row_number(names, [F.col("source_file")], "_rank")
    per_batch = max(1, -(-files.count() // max(1, batches)))
    firsts = sorted(r.source_file.encode() for r in files.where((F.col("_rank") - 1) % per_batch == 0).collect())
    begun = F.filter(F.array(*[F.lit(name.decode()) for name in firsts]), lambda first: first <= F.col("source_file"))
    base = run_dir(spark, "users_incremental")
    assigned = f"{base}/assigned"
    raw.withColumn("_batch", F.size(begun) - 1).write.partitionBy("_batch").parquet(assigned, compression="zstd")
    applier = ChangeApplier(spark, base, AS_OF, buckets=state_buckets(raw.count()))
    for batch_id in [*range(len(firsts)), *range(len(firsts))[-1:]]:
        applier.apply(spark.read.schema(raw.schema).parquet(f"{assigned}/_batch={batch_id}"), batch_id)
    return applier.table("users_anonymized")


def land_change_batch(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write the change rows as a new CSV drop named by ``as_of`` and read it back."""
    from suiro.sources.changes import CHANGE_SCHEMA, read_drops, write_drop

    landing = f"{run_dir(spark, 'users_landing')}/landing"
    path = write_drop(changes_raw(spark, root), landing, as_of)
    return read_drops(spark, path, CHANGE_SCHEMA)


USERS_CDC_ANONYMIZED_SQL = (
    "WITH " + CLEAN_CHANGES_CTE + """
SELECT change_type, id, timestamp, CAST(floor((2024 - year(date_of_birth)) / 10) * 10 AS BIGINT) AS generations,
       gender, location, news_category
FROM clean"""
)

CHANGE_QUARANTINE_SQL = r"""
SELECT *, CASE
    WHEN change_type IS NULL OR change_type NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_change_type'
    WHEN id IS NULL THEN 'null_id'
    ELSE 'bad_timestamp' END AS reason
FROM user_changes
WHERE change_type IS NULL OR change_type NOT IN ('INSERT', 'UPDATE', 'DELETE') OR id IS NULL
   OR NOT coalesce(regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$'), false)
   OR try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) IS NULL"""
