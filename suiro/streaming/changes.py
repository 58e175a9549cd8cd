"""Incremental change application: raw change files -> clean -> SCD1 / SCD2.

``ChangeApplier.apply(batch, batch_id)`` is a ``foreachBatch`` function.
Per batch it writes the clean and anonymized changes under the batch id,
merges the batch's changes into the stored SCD1 state (tombstones kept) and
into the stored change log, in which each change knows the next of its key.
The current users and the history are the rows of the two that aren't
deletes; they are read from there and not stored a second time.  State is
split into key buckets (:class:`suiro.streaming.state.BucketedState`), so a
batch reads and rewrites only the buckets of the ids it carries.  Stored rows are shuffled once per
batch and table: merging, ordering and writing all happen within a bucket.

Every merge is a ``max`` over (sequence, delete flag, payload), which is
associative and commutative, so the final tables do not depend on how
changes were split into batches or in which order the batches came.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from suiro.operators import cdc
from suiro.sources import tables
from suiro.streaming import runs
from suiro.streaming.state import BucketedState


class ChangeApplier:
    """Maintains users_cdc_clean, users_cdc_anonymized, users (SCD1) and users_anonymized (SCD2)."""

    STATE_TABLES = ("users_state", "users_anonymized_log")
    #: Tables that are the live rows of a state table, with the step that takes them from it.
    LIVE_ROWS = {"users": ("users_state", cdc.scd1_current), "users_anonymized": ("users_anonymized_log", cdc.versions)}
    APPEND_TABLES = ("users_cdc_clean", "users_cdc_anonymized", "change_metrics")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.datetime,
        bucket_seconds: int = 60,
        buckets: int = 64,
        count_runs: bool = False,
    ):
        """``count_runs`` keeps the table ``refresh_runs``; batches then need their ``source_file``.

        ``bucket_seconds`` has no effect: changes are ordered within their key bucket.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = BucketedState(spark, f"{self.root}/state", "id", buckets)
        self.as_of = as_of
        self.count_runs = count_runs

    def _merged(self, table: str, rows: DataFrame, keys: list[str], buckets: list[int]) -> DataFrame:
        """The stored rows of ``buckets`` and ``rows``, the greatest per ``keys``, with their bucket."""
        stored = self.state.read(table, rows.schema, buckets)
        return cdc.greatest_row(self.state.dealt(stored.unionByName(rows), buckets), ["_kb", *keys])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of raw change rows (all text, optionally with ``source_file``)."""
        if self.state.is_committed(batch_id):
            return
        # Rows checked and rejected by each clean-stage rule, per batch.
        tables.overwrite(
            cdc.change_metrics(batch).withColumn("batch_id", F.lit(batch_id)), f"{self.root}/change_metrics/v={batch_id}"
        )
        clean = tables.overwrite(cdc.clean_changes(batch, keep_extra=True), f"{self.root}/users_cdc_clean/v={batch_id}")
        if self.count_runs:
            self._count_runs(batch, batch_id)
        anon = tables.overwrite(cdc.anonymize(clean, self.as_of), f"{self.root}/users_cdc_anonymized/v={batch_id}")
        people = cdc.sequenced(clean, cdc.USER_PAYLOAD)
        buckets = self.state.touched_buckets(people)
        if buckets:
            self.state.write("users_state", self._merged("users_state", people, ["id"], buckets), batch_id, buckets)
            log = self._merged("users_anonymized_log", cdc.sequenced(anon, cdc.ANON_PAYLOAD), ["id", "timestamp"], buckets)
            following = F.lead("timestamp").over(Window.partitionBy("_kb", "id").orderBy("timestamp"))
            self.state.write("users_anonymized_log", log.withColumn("__END_AT", following), batch_id, buckets)
        self.state.commit(batch_id)

    def _count_runs(self, batch: DataFrame, batch_id: int) -> None:
        """Store the figures of all runs as of this batch; only runs with files in it are counted anew."""
        here = tables.overwrite(runs.file_figures(batch), f"{self.root}/file_figures/v={batch_id}").select("run").distinct()
        first, others = batch_id, None
        latest = self.state.latest()
        if latest is not None:
            before = self.spark.read.parquet(f"{self.root}/refresh_runs/v={latest}")
            started = before.join(here, "run", "left_semi").agg(F.min("first_batch")).first()[0]
            first = batch_id if started is None else started
            others = before.join(here, "run", "left_anti")

        def since(name: str) -> DataFrame:
            return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("v").between(first, batch_id))

        clean = since("users_cdc_clean").withColumn("run", runs.run_name())
        counted = runs.run_figures(since("file_figures").join(here, "run", "left_semi"), clean.join(here, "run", "left_semi"))
        everything = counted if others is None else others.unionByName(counted)
        everything.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/refresh_runs/v={batch_id}")

    def table(self, name: str) -> DataFrame:
        """The newest committed contents of a maintained table."""
        version = self.state.latest()
        if version is None:
            raise ValueError("no batch has been applied yet")
        if name == "refresh_runs":
            return self.spark.read.parquet(f"{self.root}/refresh_runs/v={version}").drop("first_batch")
        if name in self.APPEND_TABLES:
            stored = self.spark.read.parquet(f"{self.root}/{name}")
            return stored.where(F.col("v") <= version).drop("v")
        source, live = self.LIVE_ROWS.get(name, (name, lambda rows: rows))
        held = self.state.manifest(version).get(source, {})
        paths = [f"{self.state.root}/{source}/v={v}/_kb={b}" for b, v in held.items() if v is not None]
        if not paths:
            raise ValueError(f"{name} is empty")
        return live(self.spark.read.parquet(*paths))
