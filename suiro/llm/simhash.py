"""Near duplicates by 64-bit SimHash fingerprints, compared exactly in tiles.

A fingerprint bit is the majority of that bit over the hashes of all word
shingles.  Distinct fingerprints are dealt into tiles by their population
count.  Two fingerprints within ``radius`` bits have counts within ``radius``
of each other, so only such tiles meet; each meeting is one group compared
with NumPy exclusive-or and bit counts.  A meeting returns a spanning forest
of its links, never all pairs, and the forests join into components on Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.llm.components import connected_components
from suiro.llm.storage import keep_rows, row_key, stored
from suiro.sources.tables import scan

SEED = 42
BLOCK = 1 << 14


def fingerprint(text: str | None, words: int = 4) -> int:
    """The unsigned 64-bit fingerprint of one text.

    A-Z are lower-cased and words are split at ASCII white space.  A text of
    fewer than ``words`` words is one shingle; one without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(tokens) - width + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``(id, key, fp)`` per document; ``fp`` is the fingerprint as a signed 64-bit number."""
    source = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(found.view(np.int64))], ["id", "key", "fp"]
            )

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(of, f"id {id_type}, key bigint, fp bigint")


def forest(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` bits that span the components of two tiles (or of one, if ``right`` is None)."""
    points = left if right is None else np.concatenate([left, right])
    shift = 0 if right is None else len(left)
    other = points[shift:]
    parent = np.arange(len(points))
    kept: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(0, len(left), 64):
        rows = left[i : i + 64, None]
        for j in range(i if right is None else 0, len(other), 2048):
            near = np.bitwise_count(rows ^ other[None, j : j + 2048]) <= radius
            if not near.any():
                continue
            a, b = np.nonzero(near)
            a, b = a + i, b + j + shift
            apart = parent[a] != parent[b]
            merged = False
            for x, y in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
                rx, ry = root(x), root(y)
                if rx != ry:
                    parent[max(rx, ry)] = min(rx, ry)
                    kept.append((x, y))
                    merged = True
            while merged:
                above = parent[parent]
                merged = not np.array_equal(above, parent)
                parent = above
    pairs = np.array(kept, np.int64).reshape(-1, 2)
    return points[pairs[:, 0]], points[pairs[:, 1]]


def near_links(points: DataFrame, radius: int = 4, tile_rows: int = 1 << 17) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs of distinct ``fp`` within ``radius`` bits.

    Tiles hold about ``tile_rows`` fingerprints, which bounds a task's memory.
    """
    counted = points.select("fp", F.bit_count("fp").alias("ones"))
    sizes = dict(counted.groupBy("ones").count().collect())  # at most 65 rows
    split = F.array(*(F.lit(-(-sizes.get(c, 0) // tile_rows)) for c in range(65)))
    tiled = counted.withColumn("part", F.pmod(F.xxhash64("fp"), F.get(split, F.col("ones"))).cast("int"))
    meetings = (
        tiled.withColumn("near", F.explode(F.expr(f"sequence(greatest(0, ones - {radius}), least(64, ones + {radius}))")))
        .withColumn("parts", F.get(split, F.col("near")))
        .where("parts > 0")
        .withColumn("near_part", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(
            "fp",
            F.expr("ones * 4294967296 + part").alias("own"),
            F.expr("near * 4294967296 + near_part").alias("met"),
        )
        .select("fp", "own", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fp"].to_numpy(np.int64).view(np.uint64)
        if group["low"].iat[0] == group["high"].iat[0]:
            a, b = forest(values, None, radius)
        else:
            first = (group["own"] == group["low"]).to_numpy()
            a, b = forest(values[first], values[~first], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return meetings.groupBy("low", "high").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``, ``root`` and ``key``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest identifier reachable over links, the
    document's own included, and ``root`` the smallest fingerprint.  Null and blank texts have fingerprint 0 and link
    like any other.  Null identifiers count only where a component has no other.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    points = stored(prints.groupBy("fp").agg(F.min("id").alias("id")), "points")
    roots = connected_components(near_links(points, radius))
    rooted = points.join(roots, points["fp"] == roots["node"], "left").select(
        "fp", "id", F.coalesce("root", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = stored(rooted.join(least, "root").select("fp", "component_id", "root"), "classes")
    return prints.join(classes, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
        "root",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, words, radius)
    first = found.where(F.col(id_col).eqNullSafe(F.col("component_id")))
    chosen = first.groupBy("root").agg(F.min(F.struct(F.col(id_col).alias("id"), "key")).alias("row"))
    return keep_rows(docs, chosen.select("row.*"), id_col, text_col)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among the stored documents."""
    return near_duplicates(scan(spark, root, "documents", ["doc_id", "text"])).drop("root", "key")
