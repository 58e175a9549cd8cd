"""Change-data-capture: clean a change feed and apply it as SCD type 1 or 2.

Semantics (sequence decides, never arrival):

* Changes carry a key (``id``), a sequence (``timestamp``) and a type
  (``INSERT``/``UPDATE``/``DELETE``).  INSERT and UPDATE replace the whole
  row; nulls overwrite.
* SCD1: per key the change with the greatest sequence wins; a winning
  DELETE removes the key.  The state keeps deletes as tombstones so that a
  late, older change can never revive a deleted key.
* SCD2: one change is kept per (key, sequence); each kept non-DELETE change
  is a version valid from its sequence to the key's next kept change.

Both are computed with keyed aggregations rather than windows over whole
keys: ``max(struct(...))`` is combined map-side, so a key holding a large
share of all rows never lands whole in one task.  The "next change" of
SCD2 is found within time buckets, and only one row per (key, bucket) is
ordered per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suiro.functions.timefn import age_band, parse_iso_date, parse_utc_timestamp
from suiro.operators.quality import expect_or_drop, passes, quarantine, rule_metrics

CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")
RAW_CHANGE_COLUMNS = (
    "change_type",
    "id",
    "timestamp",
    "date_of_birth",
    "gender",
    "last_name",
    "first_name",
    "location",
    "news_category",
)
USER_PAYLOAD = ("date_of_birth", "gender", "last_name", "first_name", "location", "news_category")
ANON_PAYLOAD = ("generations", "gender", "location", "news_category")


def valid_change_type() -> Column:
    """The ``valid_change_type`` rule: exactly INSERT, UPDATE or DELETE."""
    return F.col("change_type").isin(*CHANGE_TYPES)


def clean_rules() -> list[tuple[str, Column]]:
    """Quality rules of the clean stage, in the order they are applied."""
    return [
        ("valid_change_type", valid_change_type()),
        (
            "null_key_or_sequence",
            F.col("id").isNotNull() & parse_utc_timestamp("timestamp").isNotNull(),
        ),
    ]


def cast_changes(raw: DataFrame) -> DataFrame:
    """Type the raw all-text columns: UTC sequence timestamp and birth date."""
    return raw.select(
        "change_type",
        "id",
        parse_utc_timestamp("timestamp").alias("timestamp"),
        parse_iso_date("date_of_birth").alias("date_of_birth"),
        "gender",
        "last_name",
        "first_name",
        "location",
        "news_category",
        *[c for c in raw.columns if c not in RAW_CHANGE_COLUMNS],
    )


def clean_changes(raw: DataFrame, keep_extra: bool = False, observation=None) -> DataFrame:
    """Drop rows failing ``valid_change_type`` and cast the typed columns.

    Extra columns (such as ``source_file``) are kept only with ``keep_extra``.
    With a :class:`pyspark.sql.Observation`, the rows checked and dropped by
    the rule are recorded while the data flows (``checked``, ``dropped``).
    """
    if observation is not None:
        raw = raw.observe(
            observation,
            F.count(F.lit(1)).alias("checked"),
            F.count_if(~passes(valid_change_type())).alias("dropped"),
        )
    kept = expect_or_drop(raw, {"valid_change_type": valid_change_type()})
    typed = cast_changes(kept)
    return typed if keep_extra else typed.select(*RAW_CHANGE_COLUMNS)


def change_metrics(raw: DataFrame) -> DataFrame:
    """Rows checked and failed by each rule of the clean stage."""
    return rule_metrics(raw, clean_rules())


def quarantine_rules() -> list[tuple[str, Column]]:
    """Why a change row cannot be applied, in the order the reasons are given."""
    return [
        ("bad_change_type", valid_change_type()),
        ("null_id", F.col("id").isNotNull()),
        ("bad_timestamp", parse_utc_timestamp("timestamp").isNotNull()),
    ]


def change_quarantine(raw: DataFrame) -> DataFrame:
    """Raw change rows that cannot be applied, with the first failing reason.

    An unparsable birth date alone does not quarantine a row.
    """
    return quarantine(raw, quarantine_rules(), "reason")


def anonymize(clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Drop names and birth date; add the ``generations`` age band; keep ``id``."""
    return clean.select(
        "change_type",
        "id",
        "timestamp",
        age_band("date_of_birth", as_of).alias("generations"),
        "gender",
        "location",
        "news_category",
        *[c for c in clean.columns if c not in RAW_CHANGE_COLUMNS],
    )


def _applicable(changes: DataFrame, key: str, sequence: str) -> DataFrame:
    return changes.where(F.col(key).isNotNull() & F.col(sequence).isNotNull())


def sequenced(
    changes: DataFrame,
    payload: Sequence[str],
    key: str = "id",
    sequence: str = "timestamp",
    delete_when: Column | None = None,
) -> DataFrame:
    """Changes that have a key and a sequence, as ``key``, ``sequence``, ``_deleted`` and ``payload``."""
    deleted = delete_when if delete_when is not None else (F.col("change_type") == "DELETE")
    return _applicable(changes, key, sequence).select(
        key, sequence, F.coalesce(deleted, F.lit(False)).alias("_deleted"), *payload
    )


def greatest_row(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` the row whose other columns, compared in their order with nulls lowest, are greatest.

    ``max`` of a struct implements exactly that order and is combined
    map-side, so hot keys cost one row per task.
    """
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_w")).select(*keys, *[f"_w.{c}" for c in others])


# --------------------------------------------------------------------- SCD1


def scd1_state(
    changes: DataFrame,
    key: str = "id",
    sequence: str = "timestamp",
    payload: Sequence[str] = USER_PAYLOAD,
    delete_when: Column | None = None,
) -> DataFrame:
    """The winning change per key, tombstones included (``_deleted`` flag).

    Ordering: greatest sequence; on ties DELETE first; then the greatest
    payload tuple with nulls lowest.
    """
    return greatest_row(sequenced(changes, payload, key, sequence, delete_when), [key])


def merge_scd1_state(state: DataFrame, more: DataFrame, key: str = "id", sequence: str = "timestamp") -> DataFrame:
    """Combine two SCD1 states (for example the stored one and a new batch's)."""
    payload = [c for c in state.columns if c not in (key, sequence, "_deleted")]
    return greatest_row(state.unionByName(more).select(key, sequence, "_deleted", *payload), [key])


def scd1_current(state: DataFrame) -> DataFrame:
    """Live rows of an SCD1 state: tombstones hidden."""
    return state.where(~F.col("_deleted")).drop("_deleted")


def apply_scd1(changes: DataFrame, **kwargs) -> DataFrame:
    """Apply a change feed as SCD type 1: the latest live row per key."""
    return scd1_current(scd1_state(changes, **kwargs))


# --------------------------------------------------------------------- SCD2


def scd2_log(
    changes: DataFrame,
    key: str = "id",
    sequence: str = "timestamp",
    payload: Sequence[str] = ANON_PAYLOAD,
    delete_when: Column | None = None,
) -> DataFrame:
    """The deduplicated change log: one kept change per (key, sequence).

    DELETE is kept first, else the greatest payload tuple (nulls lowest).
    Deletes stay in the log so that late changes can split intervals.
    """
    return greatest_row(sequenced(changes, payload, key, sequence, delete_when), [key, sequence])


def merge_scd2_log(log: DataFrame, more: DataFrame, key: str = "id", sequence: str = "timestamp") -> DataFrame:
    """Combine two deduplicated change logs with the same keep-one rule."""
    payload = [c for c in log.columns if c not in (key, sequence, "_deleted")]
    return greatest_row(log.unionByName(more).select(key, sequence, "_deleted", *payload), [key, sequence])


def next_in_sequence(
    df: DataFrame, keys: Sequence[str], sequence: str, out: str = "_next", bucket_seconds: int = 60
) -> DataFrame:
    """Add ``out``: the next greater ``sequence`` value of the same key.

    Rows must be unique per (keys, sequence).  A window ordered over a whole
    key would put a hot key into one task, so the sequence axis is cut into
    buckets: the next value inside a bucket comes from a window over
    (key, bucket), and the last row of a bucket takes the first value of the
    key's next non-empty bucket, found by ordering only one row per
    (key, bucket).
    """
    keys = list(keys)
    bucket = F.floor(F.unix_micros(F.col(sequence)) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    with_bucket = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(sequence)
    within = with_bucket.withColumn("_next_in", F.lead(sequence).over(inner))
    firsts = with_bucket.groupBy(*keys, "_bucket").agg(F.min(sequence).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    following = firsts.select(*keys, "_bucket", F.lead("_first").over(across).alias("_next_bucket"))
    return (
        within.join(following, [*keys, "_bucket"], "left")
        .withColumn(out, F.coalesce("_next_in", "_next_bucket"))
        .drop("_bucket", "_next_in", "_next_bucket")
    )


def scd2_history(log: DataFrame, key: str = "id", sequence: str = "timestamp", bucket_seconds: int = 60) -> DataFrame:
    """Versions from a deduplicated change log: ``[__START_AT, __END_AT)``.

    Each kept non-DELETE change is one version ending at the key's next kept
    change of any type (null when it is the last), so a DELETE closes the
    open version and leaves a gap until the next insert.
    """
    return versions(next_in_sequence(log, [key], sequence, "__END_AT", bucket_seconds), key, sequence)


def versions(log: DataFrame, key: str = "id", sequence: str = "timestamp") -> DataFrame:
    """The versions in a change log whose rows know the key's next change (``__END_AT``)."""
    payload = [c for c in log.columns if c not in (key, sequence, "_deleted", "__END_AT")]
    return log.where(~F.col("_deleted")).select(
        key,
        sequence,
        *payload,
        F.col(sequence).alias("__START_AT"),
        "__END_AT",
    )


def apply_scd2(changes: DataFrame, key: str = "id", sequence: str = "timestamp", **kwargs) -> DataFrame:
    """Apply a change feed as SCD type 2 (one row per version)."""
    bucket_seconds = kwargs.pop("bucket_seconds", 60)
    return scd2_history(scd2_log(changes, key, sequence, **kwargs), key, sequence, bucket_seconds)


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of an SCD2 history (``__END_AT`` is null)."""
    return history.where(F.col("__END_AT").isNull())


def valid_at(history: DataFrame | None, at: Column) -> Column:
    """Predicate: the version is valid at instant ``at``."""
    return (F.col("__START_AT") <= at) & (F.col("__END_AT").isNull() | (F.col("__END_AT") > at))


def population_by_boundary(
    history: DataFrame,
    group_col: str,
    first_boundary: dt.datetime,
    n_boundaries: int,
    step_seconds: int = 86_400,
) -> DataFrame:
    """Number of versions per group valid at each boundary instant.

    Boundaries are ``first_boundary + i * step`` for ``i`` in
    ``[0, n_boundaries)``.  Instead of testing every version against every
    boundary, each version adds +1 at its start and -1 at its end; events are
    summed per (group, first boundary at or after them) and accumulated along
    the boundaries.  Returns ``(_boundary_index, group_col, count)`` for
    every boundary with a non-zero count.
    """
    from suiro.functions.timefn import epoch_seconds

    t0 = epoch_seconds(first_boundary) * 1_000_000
    step = step_seconds * 1_000_000
    # Microsecond instants: a change a fraction of a second after a boundary
    # belongs to the next one.
    events = history.select(
        F.col(group_col),
        F.explode(
            F.array(
                F.struct(F.unix_micros("__START_AT").alias("t"), F.lit(1).alias("d")),
                F.struct(F.unix_micros("__END_AT").alias("t"), F.lit(-1).alias("d")),
            )
        ).alias("e"),
    ).where(F.col("e.t").isNotNull())
    idx = F.greatest(F.lit(0), F.ceil((F.col("e.t") - F.lit(t0)) / F.lit(step))).cast("int")
    per_step = (
        events.withColumn("_i", idx)
        .where(F.col("_i") < n_boundaries)
        .groupBy(group_col, "_i")
        .agg(F.sum("e.d").alias("_delta"))
    )
    w = Window.partitionBy(group_col).orderBy("_i")
    running = per_step.select(
        group_col,
        "_i",
        F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
        F.coalesce(F.lead("_i").over(w), F.lit(n_boundaries)).alias("_until"),
    )
    return running.where(F.col("count") != 0).select(
        F.explode(F.sequence(F.col("_i"), F.col("_until") - 1)).alias("_boundary_index"),
        group_col,
        F.col("count").cast("bigint").alias("count"),
    )
