"""Session helpers: a tuned local session for tests and the shared work folder.

Stored tables, stream checkpoints and lineage cuts go under the folder the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session; only when it is unset (a bare local session) does
:func:`work_dir` create a private folder and register it.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "suiro") -> SparkSession:
    """A session configured the way the pipelines expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """All instants in the pipelines are UTC; dates are derived explicitly."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, a session on one machine gets a private folder,
    registered as its checkpoint directory; a cluster session fails, because
    its executors would not share such a folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="suiro-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share state by accident."""
    return f"{work_dir(spark)}/suiro/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps what it remembers of the tables below ``root`` between runs."""
    return f"{work_dir(spark)}/suiro/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def checkpointed(df):
    """Cut ``df``'s lineage with a reliable checkpoint under the work folder.

    Used where one derived table feeds several branches of a job, so it is
    computed once and survives the loss of the executors that computed it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()
