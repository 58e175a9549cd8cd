"""Whitened embeddings from an exact, bit-sliced covariance.

Entries become whole numbers.  Each dimension is shifted to start at zero and
cut into bit planes, packed across rows into 64-bit words.  The number of ones
that two planes share, weighted by their places, adds up to the exact
cross-product of two dimensions, however many rows there are and in whatever
order tasks finish.  The driver gets these sums alone: their number depends on
the dimensions, not on the rows.  They are centred as whole numbers, so no
digits cancel, before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.sources.tables import scan

SCALE, OFFSET = 64, 1_000_000
FARTHEST = float(1 << 62)
BLOCK_ROWS = 1 << 13


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, x)``: which vectors have ``size`` finite entries, and those as ``floor(64 c) + 1000000``."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    scaled = np.floor(entries * SCALE)
    usable = (np.abs(scaled) < FARTHEST).all(axis=1)  # false for null, NaN and infinite entries
    return rows[usable], scaled[usable].astype(np.int64) + OFFSET


def bit_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """Words ``[plane, dimension, word]`` holding each plane of each column of ``x`` across its rows."""
    planes = x.T[None, :, :] >> np.arange(bits)[:, None, None] & 1
    packed = np.packbits(planes.astype(np.uint8), axis=2)
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def add_cross_products(sums: np.ndarray, planes: np.ndarray) -> None:
    """Add to ``sums[place, i, j]`` the ones that planes of dimensions i and j share, by the sum of their places."""
    for p, left in enumerate(planes):
        for q, right in enumerate(planes):
            for i, words in enumerate(left):
                sums[p + q, i] += np.bitwise_count(words & right).sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into components; sums are exact."""

    rows: int
    sums: list[int]
    directions: np.ndarray  # one column per component, divided by the root of its eigenvalue
    explained: np.ndarray


def fit(vectors: DataFrame, vector_col: str, size: int, components: int) -> Whitening:
    """Directions of largest variance over all usable vectors; those without variance are left out."""
    source = vectors.select(vector_col)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = whole_vectors(batch.column(0), size)
            if len(x):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(size)), pa.array(x.min(axis=0)), pa.array(x.max(axis=0))], ["place", "low", "high"]
                )

    bounds = source.mapInArrow(ranges, "place bigint, low bigint, high bigint").groupBy("place")
    found = sorted(bounds.agg(F.min("low").alias("low"), F.max("high").alias("high")).collect())
    if not found:
        return Whitening(0, [0] * size, np.zeros((size, 0)), np.zeros(0))
    # a last dimension of ones gives the sums and the number of rows
    low = np.array([r.low for r in found])
    bits = max(1, max(r.high - r.low for r in found).bit_length())

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * bits - 1, size + 1, size + 1), np.int64)
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                _, x = whole_vectors(batch.column(0).slice(first, BLOCK_ROWS), size)
                add_cross_products(sums, bit_planes(np.pad(x - low, ((0, 0), (0, 1)), constant_values=1), bits))
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "ones"])

    shared = source.mapInArrow(products, "place bigint, ones bigint").groupBy("place").agg(F.sum("ones").alias("ones"))
    scatter = np.zeros((size + 1) ** 2, object)
    for place, ones in shared.toLocalIterator():
        scatter[place % len(scatter)] += ones << place // len(scatter)
    scatter = scatter.reshape(size + 1, size + 1)
    rows, sums = scatter[size, size], scatter[size, :size]
    centred = rows * scatter[:size, :size] - np.outer(sums, sums)
    covariance = np.array([[value / rows**2 for value in line] for line in centred])
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    kept = values > max(values[0], 0) * size * np.finfo(float).eps
    values, directions = values[kept], directions[:, kept]
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(len(values))]
    trace = sum(centred[i, i] for i in range(size)) / rows**2
    totals = [int(s) + rows * int(start) for s, start in zip(sums, low, strict=True)]
    return Whitening(rows, totals, directions * np.sign(largest) / np.sqrt(values), values / trace if trace else values)


def project(vectors: DataFrame, model: Whitening, id_col: str, vector_col: str) -> DataFrame:
    """``id_col``, ``deviation`` and ``whitened`` (an array) per usable vector."""
    size = len(model.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(model)  # size x components numbers

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sums = np.array(model.sums, object)
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                rows, x = whole_vectors(part.column(1), size)
                away = x.astype(object) * model.rows - sums  # exact at any number of rows
                whitened = (away.astype(np.float64) / max(model.rows, 1)) @ model.directions
                deviation = [value if value < 10**38 else None for value in (away * away).sum(axis=1).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows)),
                        pa.array(deviation, pa.decimal128(38, 0)),
                        pa.array(list(whitened), pa.list_(pa.float64())),
                    ],
                    ["id", "deviation", "whitened"],
                )

    source = vectors.select(F.col(id_col).alias("id"), vector_col)
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(of, f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", id_col)


def identity_error(projected: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened rows departs from the identity."""
    count = model.directions.shape[1]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, count))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, count)  # centred already
            sums += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count * count)), pa.array(sums.ravel())], ["place", "total"])

    totals = projected.select("whitened").mapInArrow(of, "place bigint, total double").groupBy("place").agg(F.sum("total"))
    found = np.zeros(count * count)
    for place, total in totals.toLocalIterator():
        found[place] = total / model.rows
    return float(np.abs(found.reshape(count, count) - np.eye(count)).max(initial=0))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """Whitened components of every usable vector, one row each.

    Columns: ``id_col``, ``component`` (from 1, by falling variance), ``n``
    (vectors fitted), ``deviation`` (sum over dimensions of ``(n x - S)^2``, S
    being the sum of x), ``whitened``, ``explained`` (share of the variance)
    and ``identity_error``.  Vectors count as often as they occur.  A vector is
    left out if it is null, holds an entry that is null, NaN or beyond 2^56, or
    differs in length from most others (of lengths equally common, the longest
    counts).  A deviation of more than 38 digits is null.
    Directions without variance have no component, so equal vectors, or one
    alone, give no rows; nor does an empty table.
    """
    lengths = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 1
    model = fit(vectors, vector_col, size, components)
    projected = project(vectors, model, id_col, vector_col)
    error = identity_error(projected, model) if model.directions.size else 0.0
    explained = F.array(*map(F.lit, model.explained.tolist())) if len(model.explained) else F.array().cast("array<double>")
    return projected.select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_col,
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every stored embedding; a deviation beyond 64 bits is null."""
    found = whiten(scan(spark, root, "embeddings", ["vec_id", "embedding"]))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
