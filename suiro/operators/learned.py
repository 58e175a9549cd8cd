"""A linear map from a text's character pairs to stored vectors of a learned embedding model.

The model itself can't be called from a job, but its vectors of many texts are
stored.  Ridge regression over hashed counts of character pairs gives texts
without a stored vector a place in the same space.  Tasks sum the normal
equations, whose size is fixed, and one task solves their total.  (Not the
driver: in a Python process that has started a JVM, a solver that uses several
threads can wait for ever; Spark gives the solver in a task one thread.)
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 512
RIDGE = 0.1


def pair_counts(texts: list[str | None]) -> np.ndarray:
    """One row per text: its hashed pairs of characters scaled to unit length, then a constant 1."""
    found = np.zeros((len(texts), BUCKETS + 1))
    for row, text in zip(found, texts, strict=True):
        for i in range(len(text or "") - 1):
            row[zlib.crc32(text[i : i + 2].encode("utf-8", "surrogatepass")) % BUCKETS] += 1
    found /= np.maximum(np.sqrt((found * found).sum(1)), 1.0)[:, None]
    found[:, BUCKETS] = 1
    return found


def fit(known: DataFrame, text_col: str, vector_col: str) -> np.ndarray | None:
    """The map learned from texts with a vector, ``BUCKETS + 1`` rows by dimensions; None without any."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                x = pair_counts(part.column(0).to_pylist())
                y = np.array(part.column(1).to_pylist(), np.float64)
                here = x.T @ np.hstack([x, y])
                total = here if total is None else total + here
        if total is not None:
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "value"])

    usable = known.where(F.col(text_col).isNotNull() & F.col(vector_col).isNotNull()).select(text_col, vector_col)
    first = usable.first()
    if first is None:
        return None
    dimensions = len(first[1])

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS + 1, BUCKETS + 1 + dimensions))
        for batch in batches:
            total.ravel()[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
        weights = np.linalg.solve(total[:, : BUCKETS + 1] + RIDGE * np.eye(BUCKETS + 1), total[:, BUCKETS + 1 :])
        yield pa.RecordBatch.from_arrays([pa.array(list(weights))], ["weights"])

    summed = usable.mapInArrow(sums, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    rows = summed.repartition(1).mapInArrow(solved, "weights array<double>").toArrow()
    return np.array(rows["weights"].to_pylist())


def embed(df: DataFrame, text_col: str, weights: np.ndarray | None, out: str = "mapped") -> DataFrame:
    """``df`` with a unit vector per text in ``out``; null for texts of fewer than two characters."""
    kind = "array<float>"
    if weights is None:
        return df.withColumn(out, F.lit(None).cast(kind))
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shared = df.sparkSession.sparkContext.broadcast(weights)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                texts = part.column(text_col).to_pylist()
                found = pair_counts(texts) @ shared.value
                found /= np.maximum(np.sqrt((found * found).sum(1)), 1e-12)[:, None]
                vectors = [v if len(t or "") > 1 else None for t, v in zip(texts, found.astype(np.float32), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vectors, pa.list_(pa.float32()))], [*part.schema.names, out])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(of, f"{fields}, `{out}` {kind}")
