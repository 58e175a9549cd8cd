"""Erasure of deleted users from every stored table that holds their id.

What stays of an erased user is a marker: the id and when it was deleted.
Markers count as deletions in later runs.  An older change that lands late is
therefore removed as well, and only a newer one brings the user back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.operators import cdc
from suiro.plans import users
from suiro.session import checkpointed, pin_utc
from suiro.sources import tables

MARKERS = "deletion_markers"
MARKER_SCHEMA = "id string, deleted_at timestamp"


def deleted_users(changes: DataFrame, markers: DataFrame) -> DataFrame:
    """``(id, deleted_at)`` of users whose last change, or a marker, is a deletion; ``changes`` are raw."""
    known = cdc.clean_changes(changes).select("id", "timestamp", "change_type")
    marked = markers.select("id", F.col("deleted_at").alias("timestamp"), F.lit("DELETE").alias("change_type"))
    state = cdc.scd1_state(known.unionByName(marked), payload=())
    return state.where("_deleted").select("id", F.col("timestamp").alias("deleted_at"))


def erase(held: Mapping[str, tuple[DataFrame, str]], deleted: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows to keep of each table, and how many go, per erased user.

    ``held`` maps a name to a table and its column of user ids.  Rows without
    an id stay.  The report has ``deleted``'s columns and one count per name,
    for users that any row is removed of.
    """
    kept, removed = {}, []
    for name, (table, column) in held.items():
        kept[name] = table.join(deleted.select(F.col("id").alias("_erased")), F.col(column) == F.col("_erased"), "left_anti")
        counts = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        removed.append(counts.select("id", F.lit(name).alias("name"), "rows"))
    rows = removed[0]
    for more in removed[1:]:
        rows = rows.unionAll(more)
    sums = [F.coalesce(F.sum(F.when(F.col("name") == name, F.col("rows"))), F.lit(0)).alias(name) for name in held]
    return kept, deleted.join(rows.groupBy("id").agg(*sums), "id")


def erase_stored(spark: SparkSession, held: Mapping[str, tuple[DataFrame, str]], markers: DataFrame) -> DataFrame:
    """Erase deleted users from ``held``, whose table ``changes`` tells who they are, and return the report.

    Each table is published as ``retained_<name>``, and all markers as
    ``deletion_markers``.  The tables read and earlier publications still hold
    the rows: their owner drops them once nobody reads them.
    """
    deleted = checkpointed(deleted_users(held["changes"][0], markers))
    kept, report = erase(held, deleted)
    report = checkpointed(report)
    for name, rows in kept.items():
        tables.publish(rows, f"retained_{name}")
    # a user who has come back since has no marker any more
    tables.publish(deleted, MARKERS)
    return report


def erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase deleted users from changes, history, search log and recommendation log, and count what goes."""
    pin_utc(spark)
    held = {
        "changes": (users.changes_raw(spark, root), "id"),
        "versions": (users.users_history_frame(spark, root), "id"),
        "searches": (tables.scan(spark, root, "search_requests"), "user_id"),
        "recommendations": (tables.scan(spark, root, "recommendation_log"), "user_id"),
    }
    return erase_stored(spark, held, spark.createDataFrame([], MARKER_SCHEMA))


# Reference SQL (DuckDB, session zone UTC), used by the tests.
ERASE_DELETED_USERS_SQL = (
    "WITH " + users.HISTORY_CTE + """,
gone AS (
  SELECT id, max(timestamp) AS deleted_at FROM kept GROUP BY id
  HAVING arg_max(change_type, timestamp) = 'DELETE')
SELECT id, deleted_at,
       (SELECT count(*) FROM user_changes c WHERE c.id = gone.id) AS changes,
       (SELECT count(*) FROM history h WHERE h.id = gone.id) AS versions,
       (SELECT count(*) FROM search_requests s WHERE s.user_id = gone.id) AS searches,
       (SELECT count(*) FROM recommendation_log r WHERE r.user_id = gone.id) AS recommendations
FROM gone"""
)
