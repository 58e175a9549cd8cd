"""Weather jobs: forecasts -> merged hourly table -> Tokyo-day report.

The stored table has one row per (timestamp, location) hour.  Reports date
rows by their Tokyo calendar day; the report day itself is, by default,
the UTC date of ``as_of`` (how existing reports compute "today"), or
Tokyo's date with ``day='local'``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType, TimestampType

from suiro.functions.timefn import local_date, local_day_bounds, report_day, ts_lit
from suiro.operators import cdc, merge
from suiro.plans import users
from suiro.plans.common import AS_OF, REPORT_TZ
from suiro.session import lasting_dir, pin_utc
from suiro.sources import forecasts, tables
from suiro.streaming.weather import WeatherMerger

WEATHER_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("location", StringType()),
        StructField("temperature_2m", FloatType()),
        StructField("rain", FloatType()),
    ]
)
KEYS = ("timestamp", "location")
VALUES = ("temperature_2m", "rain")


def weather_table(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return tables.scan(spark, root, "weather_hourly")


def to_daily(weather: DataFrame, tz: str = REPORT_TZ) -> DataFrame:
    """``(date, location, temp, rain)`` with the local date and NaN as null."""
    return weather.select(
        local_date("timestamp", tz).alias("date"),
        "location",
        forecasts.nan_to_null(F.col("temperature_2m")).alias("temp"),
        "rain",
    )


def rows_of_day(weather: DataFrame, day: dt.date, tz: str = REPORT_TZ) -> DataFrame:
    """Daily rows of local ``day``; the UTC range filter reaches the Parquet scan."""
    start, end = local_day_bounds(day, tz)
    in_range = weather.where((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))
    return to_daily(in_range, tz).where(F.col("date") == F.lit(day))


def temperature_stats(daily: DataFrame, by: list[str]) -> DataFrame:
    """min/max temperature (float) and mean rounded half away from zero to 2 places."""
    return daily.groupBy(*by).agg(
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.round(F.avg("temp"), 2).alias("temp_avg"),
    )


def daily_weather_local(spark: SparkSession, root: str) -> DataFrame:
    """Every stored weather row dated by its Tokyo calendar day."""
    return to_daily(weather_table(spark, root))


def weather_today(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, day: str = "utc") -> DataFrame:
    """Weather rows of the report day."""
    return rows_of_day(weather_table(spark, root), report_day(as_of, day, REPORT_TZ))


def daily_weather_stats_frame(weather: DataFrame, as_of: dt.datetime = AS_OF, day: str = "utc") -> DataFrame:
    today = rows_of_day(weather, report_day(as_of, day, REPORT_TZ))
    stats = today.groupBy("location").agg(
        F.max("date").alias("date"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.round(F.avg("temp"), 2).alias("temp_avg"),
    )
    return stats.select("date", "location", "temp_min", "temp_max", "temp_avg")


def daily_weather_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, max and mean temperature per location for the report day."""
    return daily_weather_stats_frame(weather_table(spark, root))


def _attach_counts(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join on location: weather without users gets a null count."""
    return stats.join(counts, "location", "left").select(
        "date", "location", "temp_min", "temp_max", "temp_avg", F.col("user_count").cast("bigint")
    )


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored daily report from weather and the SCD2 user history."""
    history = users.users_history_frame(spark, root)
    counts = users.count_by_location(cdc.current_rows(history))
    report = _attach_counts(daily_weather_stats_frame(weather_table(spark, root)), counts)
    return tables.publish(report, "daily_stats")


def daily_stats_adhoc(spark: SparkSession, root: str) -> DataFrame:
    """The same report as one query over the SCD1 users; nothing stored."""
    counts = users.count_by_location(users.users_current_frame(spark, root))
    return _attach_counts(daily_weather_stats_frame(weather_table(spark, root)), counts)


def daily_stats_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The report for every Tokyo day in the data, users counted at each day's end.

    User counts at the daily boundaries come from a sweep over version start
    and end events (see :func:`suiro.operators.cdc.population_by_boundary`).
    """
    daily = to_daily(weather_table(spark, root))
    stats = temperature_stats(daily, ["date", "location"])
    span = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if span["lo"] is None:
        return stats.withColumn("user_count", F.lit(None).cast("bigint")).select(
            "date", "location", "temp_min", "temp_max", "temp_avg", "user_count"
        )
    first_day, last_day = span["lo"], span["hi"]
    first_boundary = local_day_bounds(first_day, REPORT_TZ)[1]
    n = (last_day - first_day).days + 1
    pop = cdc.population_by_boundary(users.users_history_frame(spark, root), "location", first_boundary, n)
    counts = pop.select(
        F.date_add(F.lit(first_day), F.col("_boundary_index")).alias("date"),
        "location",
        F.col("count").alias("user_count"),
    )
    return stats.join(counts, ["date", "location"], "left").select(
        "date", "location", "temp_min", "temp_max", "temp_avg", "user_count"
    )


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of hourly temperature per location."""
    w = weather_table(spark, root)
    valid = forecasts.nan_to_null(F.col("temperature_2m"))
    q = F.percentile_approx(valid, [0.5, 0.9], 10_000)
    return w.groupBy("location").agg(q.alias("_q")).select(
        "location", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def weather_data_gaps(
    spark: SparkSession,
    root: str,
    first_day: dt.date = dt.date(2024, 1, 1),
    last_day: dt.date = dt.date(2024, 3, 31),
) -> DataFrame:
    """Hours missing per location and UTC day (each distinct on-the-hour row counts once)."""
    w = weather_table(spark, root)
    start = dt.datetime.combine(first_day, dt.time())
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    on_hour = F.date_trunc("hour", "timestamp") == F.col("timestamp")
    present = (
        w.where((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)) & on_hour)
        .select("location", F.to_date("timestamp").alias("day"), "timestamp")
        .groupBy("location", "day")
        .agg(F.count_distinct("timestamp").alias("_n"))
    )
    days = w.select("location").distinct().select(
        "location", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    )
    return (
        days.join(present, ["location", "day"], "left")
        .select("location", "day", (F.lit(24) - F.coalesce("_n", F.lit(0))).cast("int").alias("missing_hours"))
        .where(F.col("missing_hours") > 0)
    )


# ----------------------------------------------------------------- forecasts


def checked_responses(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return forecasts.with_verdict(tables.scan(spark, root, "forecast_responses"), tables.scan(spark, root, "locations"))


def forecast_response_quality(spark: SparkSession, root: str) -> DataFrame:
    """Responses and hours per verdict; rejected responses kept for inspection."""
    checked = checked_responses(spark, root)
    tables.publish(checked.where(F.col("verdict") != "ok"), "forecast_rejects")
    return forecasts.response_quality(checked)


def unpack_forecast_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of every usable forecast response."""
    return forecasts.unpack(checked_responses(spark, root))


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each (location, hour) forecast was revised across runs."""
    rows = unpack_forecast_series(spark, root)
    t = F.col("temperature_2m")
    return rows.groupBy("location", "timestamp").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.min(F.struct("fetched_at", t))["temperature_2m"].alias("first_temp"),
        F.max(F.struct("fetched_at", t))["temperature_2m"].alias("last_temp"),
        (F.max(t.cast("double")) - F.min(t.cast("double"))).alias("temp_spread"),
    )


def forecast_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Forecast accuracy by lead time: mean absolute temperature error per location.

    Every unpacked forecast row is compared with the stored hour of the same
    (timestamp, location); ``lead_hours`` is how many whole hours before the
    hour the forecast was fetched (negative for hours already past).  Stored
    duplicates are averaged first, so each hour has one reference value;
    pairs with a null on either side are left out.
    """
    rows = unpack_forecast_series(spark, root).where(F.col("temperature_2m").isNotNull())
    stored = (
        weather_table(spark, root)
        .select("timestamp", "location", forecasts.nan_to_null(F.col("temperature_2m")).alias("_t"))
        .groupBy("timestamp", "location")
        .agg(F.avg("_t").alias("_observed"))
        .where(F.col("_observed").isNotNull())
    )
    lead = F.floor((F.unix_seconds("timestamp") - F.unix_seconds("fetched_at")) / F.lit(3600)).cast("int")
    paired = rows.join(stored, ["timestamp", "location"]).withColumn("lead_hours", lead)
    err = F.abs(F.col("temperature_2m").cast("double") - F.col("_observed"))
    return paired.groupBy("location", "lead_hours").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.round(F.avg(err), 4).alias("mean_abs_error"),
        F.round(F.max(err), 4).alias("max_abs_error"),
    )


def latest_forecasts(rows: DataFrame) -> DataFrame:
    """Per (timestamp, location) the row of the latest run."""
    return merge.first_per_key(
        rows.withColumn("_neg", -F.unix_micros("fetched_at")), list(KEYS), ["_neg"]
    ).drop("_neg")


def weather_merge_upsert(spark: SparkSession, root: str, changed: str = "all") -> DataFrame:
    """One conditional upsert of the newest forecast per hour into the weather table."""
    source = latest_forecasts(unpack_forecast_series(spark, root))
    return merge.merge_upsert(weather_table(spark, root), source, KEYS, VALUES, changed)


def weather_merge_any(spark: SparkSession, root: str) -> DataFrame:
    """The upsert with the repaired, null-safe 'either value changed' condition."""
    return weather_merge_upsert(spark, root, changed="any")


def weather_merge_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, updated and affected rows of the weather upsert, stored for later jobs."""
    counts = merge.merge_counts(weather_merge_upsert(spark, root))
    return tables.publish(counts, "weather_merge_metrics")


def merged_forecasts(spark: SparkSession, root: str, home: str | None = None) -> WeatherMerger:
    """The stored weather table of ``root`` after merging the forecast responses not merged before.

    The table, the responses applied and their counts are kept in ``home``, by
    default a folder of the shared work folder that belongs to ``root``.  The
    first call starts from the landed weather; every call rewrites only the
    days that new responses cover.
    """
    pin_utc(spark)
    home = home or lasting_dir(spark, "weather_flow", root)
    initial = spark.createDataFrame([], WEATHER_SCHEMA).unionByName(weather_table(spark, root))
    merger = WeatherMerger(spark, home, tables.scan(spark, root, "locations"), initial)
    merger.apply(tables.scan(spark, root, "forecast_responses"), merger.state.latest())
    return merger


def weather_ingest_merge(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Merge every usable forecast response, run by run, into the weather table.

    A response is applied once, however often it is handed in.
    """
    return merged_forecasts(spark, root, home).current()


def weather_merge_runs(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """What each landed forecast response inserted, updated or had rejected when it was merged."""
    return merged_forecasts(spark, root, home).runs()


def seed_locations(spark: SparkSession, root: str) -> DataFrame:
    """Write the forecast locations as the ``locations`` table, replacing it."""
    pin_utc(spark)
    return tables.publish(tables.scan(spark, root, "locations", ["location_index", "name", "lat", "lon"]), "locations")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, session zone UTC), used by the tests.

DAILY_WEATHER_CTE = """
daily AS (
  SELECT CAST(timezone('Asia/Tokyo', timestamp) AS DATE) AS date, location,
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temp, rain
  FROM weather_hourly
)"""

DAILY_WEATHER_LOCAL_SQL = "WITH " + DAILY_WEATHER_CTE + "\nSELECT * FROM daily"

WEATHER_TODAY_SQL = "WITH " + DAILY_WEATHER_CTE + "\nSELECT * FROM daily WHERE date = DATE '2024-03-31'"

DAILY_WEATHER_STATS_CTE = (
    DAILY_WEATHER_CTE
    + """,
stats AS (
  SELECT max(date) AS date, location, min(temp) AS temp_min, max(temp) AS temp_max,
         round(CAST(CAST(avg(temp) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS temp_avg
  FROM daily WHERE date = DATE '2024-03-31' GROUP BY location
)"""
)

DAILY_WEATHER_STATS_SQL = "WITH " + DAILY_WEATHER_STATS_CTE + "\nSELECT * FROM stats"

DAILY_STATS_SQL = (
    "WITH "
    + DAILY_WEATHER_STATS_CTE
    + ""","""
    + users.HISTORY_CTE
    + """,
counts AS (SELECT location, count(*) AS user_count FROM history WHERE __END_AT IS NULL GROUP BY location)
SELECT s.date, s.location, s.temp_min, s.temp_max, s.temp_avg, c.user_count
FROM stats s LEFT JOIN counts c ON s.location = c.location"""
)

DAILY_STATS_ADHOC_SQL = (
    "WITH "
    + DAILY_WEATHER_STATS_CTE
    + ","
    + users.CURRENT_CTE
    + """,
counts AS (SELECT location, count(*) AS user_count FROM current_users GROUP BY location)
SELECT s.date, s.location, s.temp_min, s.temp_max, s.temp_avg, c.user_count
FROM stats s LEFT JOIN counts c ON s.location = c.location"""
)

DAILY_STATS_BACKFILL_SQL = (
    "WITH "
    + DAILY_WEATHER_CTE
    + ","
    + users.HISTORY_CTE
    + """,
stats AS (
  SELECT date, location, min(temp) AS temp_min, max(temp) AS temp_max,
         round(CAST(CAST(avg(temp) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS temp_avg,
         timezone('Asia/Tokyo', CAST(date + 1 AS TIMESTAMP)) AS t
  FROM daily GROUP BY date, location
),
counts AS (
  SELECT s.date, s.location, count(*) AS user_count
  FROM stats s JOIN history h ON h.location = s.location
   AND timezone('UTC', h.__START_AT) <= s.t AND (h.__END_AT IS NULL OR timezone('UTC', h.__END_AT) > s.t)
  GROUP BY 1, 2
)
SELECT s.date, s.location, s.temp_min, s.temp_max, s.temp_avg, c.user_count
FROM stats s LEFT JOIN counts c USING (date, location)"""
)

WEATHER_DATA_GAPS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) AS r(d)),
locs AS (SELECT DISTINCT location FROM weather_hourly),
present AS (
  SELECT location, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(DISTINCT timestamp) AS n
  FROM weather_hourly WHERE date_trunc('hour', timezone('UTC', timestamp)) = timezone('UTC', timestamp) GROUP BY 1, 2)
SELECT l.location, d.day, CAST(24 - coalesce(p.n, 0) AS INTEGER) AS missing_hours
FROM locs l CROSS JOIN days d LEFT JOIN present p ON p.location = l.location AND p.day = d.day
WHERE 24 - coalesce(p.n, 0) > 0"""

UNPACK_FORECAST_SERIES_CTE = """
responses AS (SELECT DISTINCT ON (fetched_at, location_index) * FROM forecast_responses),
checked AS (
  SELECT r.*, l.name AS location,
         CASE WHEN time_end > time THEN CAST(ceil((time_end - time) / interval) AS BIGINT) ELSE 0 END AS n
  FROM responses r LEFT JOIN locations l USING (location_index)
),
unpacked AS (
  SELECT fetched_at, to_timestamp(time + k * interval) AS timestamp, location,
         CASE WHEN isnan(temperature_2m[k + 1]) THEN NULL ELSE temperature_2m[k + 1] END AS temperature_2m,
         CASE WHEN isnan(rain[k + 1]) THEN NULL ELSE rain[k + 1] END AS rain
  FROM checked, range(n) AS r(k)
  WHERE time_end > time AND location IS NOT NULL AND len(temperature_2m) = n AND len(rain) = n
)"""

UNPACK_FORECAST_SERIES_SQL = "WITH " + UNPACK_FORECAST_SERIES_CTE + "\nSELECT * FROM unpacked"

FORECAST_REVISIONS_SQL = (
    "WITH "
    + UNPACK_FORECAST_SERIES_CTE
    + """
SELECT location, timestamp, count(*) AS forecasts,
       arg_min_null(temperature_2m, fetched_at) AS first_temp,
       arg_max_null(temperature_2m, fetched_at) AS last_temp,
       max(temperature_2m)::DOUBLE - min(temperature_2m)::DOUBLE AS temp_spread
FROM unpacked GROUP BY location, timestamp"""
)

WEATHER_MERGE_UPSERT_SQL = (
    "WITH "
    + UNPACK_FORECAST_SERIES_CTE
    + """,
latest AS (SELECT DISTINCT ON (timestamp, location) * FROM unpacked ORDER BY timestamp, location, fetched_at DESC),
matched AS (
  SELECT w.timestamp, w.location, w.temperature_2m AS t0, w.rain AS r0, s.temperature_2m AS t1, s.rain AS r1,
         s.location IS NOT NULL AS hit
  FROM weather_hourly w LEFT JOIN latest s ON s.timestamp = w.timestamp AND s.location = w.location
)
SELECT timestamp, location,
       CASE WHEN upd THEN t1 ELSE t0 END AS temperature_2m,
       CASE WHEN upd THEN r1 ELSE r0 END AS rain,
       CASE WHEN upd THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT *, coalesce(hit AND t0 IS NOT NULL AND t1 IS NOT NULL AND r0 IS NOT NULL AND r1 IS NOT NULL
                         AND (isnan(t0) OR t0 <> t1) AND (isnan(r0) OR r0 <> r1), false) AS upd FROM matched)
UNION ALL
SELECT s.timestamp, s.location, s.temperature_2m, s.rain, 'inserted'
FROM latest s ANTI JOIN weather_hourly w ON s.timestamp = w.timestamp AND s.location = w.location"""
)

FORECAST_RESPONSE_QUALITY_SQL = """
WITH responses AS (SELECT DISTINCT ON (fetched_at, location_index) * FROM forecast_responses),
checked AS (
  SELECT CASE WHEN time_end > time THEN CAST(ceil((time_end - time) / interval) AS BIGINT) ELSE 0 END AS n,
         CASE WHEN time_end <= time THEN 'empty_axis'
              WHEN l.name IS NULL THEN 'unknown_location'
              WHEN len(temperature_2m) <> CAST(ceil((time_end - time) / interval) AS BIGINT)
                OR len(rain) <> CAST(ceil((time_end - time) / interval) AS BIGINT) THEN 'length_mismatch'
              ELSE 'ok' END AS verdict
  FROM responses r LEFT JOIN locations l USING (location_index))
SELECT verdict, count(*) AS responses, CAST(sum(n) AS BIGINT) AS hours FROM checked GROUP BY verdict"""

WEATHER_MERGE_ANY_SQL = (
    "WITH "
    + UNPACK_FORECAST_SERIES_CTE
    + """,
latest AS (SELECT DISTINCT ON (timestamp, location) * FROM unpacked ORDER BY timestamp, location, fetched_at DESC),
matched AS (
  SELECT w.timestamp, w.location, w.temperature_2m AS t0, w.rain AS r0, s.temperature_2m AS t1, s.rain AS r1,
         s.location IS NOT NULL AS hit
  FROM weather_hourly w LEFT JOIN latest s ON s.timestamp = w.timestamp AND s.location = w.location
)
SELECT timestamp, location,
       CASE WHEN upd THEN t1 ELSE t0 END AS temperature_2m,
       CASE WHEN upd THEN r1 ELSE r0 END AS rain,
       CASE WHEN upd THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT *, hit AND (t0 IS DISTINCT FROM t1 OR r0 IS DISTINCT FROM r1) AS upd FROM matched)
UNION ALL
SELECT s.timestamp, s.location, s.temperature_2m, s.rain, 'inserted'
FROM latest s ANTI JOIN weather_hourly w ON s.timestamp = w.timestamp AND s.location = w.location"""
)

WEATHER_MERGE_METRICS_SQL = (
    "WITH merged AS ("
    + WEATHER_MERGE_UPSERT_SQL
    + """)
SELECT count(*) FILTER (WHERE action = 'inserted') AS num_inserted_rows,
       count(*) FILTER (WHERE action = 'updated') AS num_updated_rows,
       count(*) FILTER (WHERE action <> 'unchanged') AS num_affected_rows
FROM merged"""
)

FORECAST_ERROR_BY_LEAD_SQL = (
    "WITH "
    + UNPACK_FORECAST_SERIES_CTE
    + """,
stored AS (
  SELECT timestamp, location, avg(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END) AS observed
  FROM weather_hourly GROUP BY timestamp, location),
paired AS (
  SELECT u.location, CAST(floor((epoch(u.timestamp) - epoch(u.fetched_at)) / 3600) AS INTEGER) AS lead_hours,
         abs(CAST(u.temperature_2m AS DOUBLE) - s.observed) AS err
  FROM unpacked u JOIN stored s ON s.timestamp = u.timestamp AND s.location = u.location
  WHERE u.temperature_2m IS NOT NULL AND s.observed IS NOT NULL)
SELECT location, lead_hours, count(*) AS forecasts,
       round(CAST(CAST(avg(err) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS mean_abs_error,
       round(CAST(CAST(max(err) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS max_abs_error
FROM paired GROUP BY location, lead_hours"""
)
