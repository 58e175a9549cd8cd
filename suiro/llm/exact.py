"""Exact duplicates by merging sorted runs of text digests up a tree.

Every document joins one of ``runs`` runs by a hash of its id.  A run holds,
sorted by digest, one entry per distinct text: the identifier that stays, and
how many rows it stands for.  In each round, groups of ``fan_in`` runs
exchange their entries and merge them, until one run is left.  The winners
then go back down the same tree.  A text that fills a third of the table is
therefore one entry per run after the first round, and no join meets more
than a run's share of its copies.  Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.llm.storage import keep_rows, row_key, stored
from suiro.sources.tables import scan

TEXT = ["sha", "bytes"]


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalize=lambda text: text,
    runs: int = 256,
    fan_in: int = 16,
) -> DataFrame:
    """One row per document with the document that stands for its text.

    Columns: ``id_col``, ``keep_id``, ``group_size`` (rows with that text),
    ``kept``, ``text_sha256`` and ``key`` (see :func:`suiro.llm.storage.row_key`).

    ``normalize`` maps the text column to what is compared.  Texts are equal
    when SHA-256 and byte length both agree at every merge.  A null text
    counts as empty.  ``keep`` is ``smallest`` or ``largest`` identifier; a
    null identifier stays only if its group has no other.  Of rows repeated
    with the same identifier and text, exactly one is kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce(normalize(F.col(text_col)), F.lit(""))
    entries = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(F.sha2(text, 256)).alias("sha"),
            F.octet_length(text).alias("bytes"),
            row_key(id_col, text_col).alias("key"),
            F.monotonically_increasing_id().alias("row"),
            F.pmod(F.xxhash64(id_col, F.monotonically_increasing_id()), F.lit(runs)).cast("int").alias("run"),
        ),
        "digests",
    )
    levels = [_merge(entries.withColumn("n", F.lit(1)), F.col("run"), best)]
    width = runs
    while width > 1:
        width = -(-width // fan_in)
        levels.append(_merge(levels[-1], F.floor(F.col("run") / fan_in).cast("int"), best))
    winners = levels.pop()
    while levels:
        below = levels.pop().select(*TEXT, F.col("run").alias("child"), F.floor(F.col("run") / fan_in).cast("int").alias("run"))
        winners = below.join(winners, [*TEXT, "run"]).select(*TEXT, F.col("child").alias("run"), "id", "n")
    winners = winners.withColumnRenamed("id", "keep_id").withColumnRenamed("n", "group_size")
    placed = entries.join(winners, [*TEXT, "run"])
    # rows repeated with the kept identifier: the first of them stays
    repeats = placed.where(F.col("id").eqNullSafe(F.col("keep_id"))).groupBy(*TEXT).agg(F.min("row").alias("kept_row"))
    return placed.join(repeats.select(F.col("kept_row").alias("row"), F.lit(True).alias("first")), "row", "left").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce("first", F.lit(False)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
        "key",
    )


def _merge(entries: DataFrame, group: Column, best) -> DataFrame:
    """Merge the runs that fall into one group; each merged run is stored sorted by digest."""
    merged = entries.groupBy(*TEXT, group.alias("run")).agg(best("id").alias("id"), F.sum("n").alias("n"))
    return stored(merged.sortWithinPartitions("run", *TEXT), "runs")


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each text; all columns stay."""
    found = exact_duplicates(docs, **options)
    names = {k: options[k] for k in ("id_col", "text_col") if k in options}
    chosen = found.where("kept").select(F.col(names.get("id_col", "doc_id")).alias("id"), "key")
    return keep_rows(docs, chosen, **names)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among the stored documents; the largest id of each text stays."""
    docs = scan(spark, root, "documents", ["doc_id", "text"])
    return exact_duplicates(docs, keep="largest").drop("key")


DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
