"""Quality scores from supervised subword embeddings.

Every word, word pair and character trigram of a text has a learned vector,
found by a hash.  A document is the average of its vectors; a softmax over
that average gives the probability of each class.  NumPy stochastic gradient
descent learns vectors and output weights from a bounded sample of labelled
documents.  Scoring is linear in the average, so each slot's contribution to
each class is computed once and a text only sums up its slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.llm.buffers import row_ranges, run_hashes, text_buffer
from suiro.sources.tables import scan

BITS = 16
SIZE = 1 << BITS
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0x100000001B3)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def slots(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(owner, slot, rows)`` for groups of texts: the feature slots and the row each belongs to."""
    data, offsets = text_buffer(column)
    for a, b in row_ranges(offsets, 1 << 20, 1 << 12):
        raw = data[offsets[a] : offsets[b]]
        bounds = offsets[a : b + 1] - offsets[a]
        owner = np.repeat(np.arange(b - a, dtype=np.int32), np.diff(bounds))
        text = raw.astype(np.uint32)
        grams = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
        whole = owner[:-2] == owner[2:]
        # words: runs without white space that don't cross into the next text
        solid = ~SPACE[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[bounds] = True
        first = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]])))
        last = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
        words = run_hashes(raw, first, last)
        owners = owner[first]
        pairs = (words[:-1] * BASE + words[1:])[owners[:-1] == owners[1:]]
        hashed = [(h * MIX >> np.uint64(64 - BITS)).astype(np.int64) for h in (words, pairs)]
        yield (
            np.concatenate([owner[:-2][whole], owners, owners[:-1][owners[:-1] == owners[1:]]]),
            np.concatenate([grams[whole].astype(np.int64), *hashed]),
            b - a,
        )


@dataclass(frozen=True)
class QualityModel:
    """What each slot adds to the score of each class, and the scores of an empty text."""

    weights: np.ndarray
    bias: np.ndarray


def train(
    samples: list[tuple[np.ndarray, np.ndarray]],
    classes: np.ndarray,
    n_classes: int = 2,
    dimensions: int = 16,
    epochs: int = 8,
    rate: float = 0.3,
    seed: int = 7,
) -> QualityModel:
    """Learn from ``samples``, the distinct slots of each document with their shares of it.

    Without samples every class is equally likely.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (SIZE, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, n_classes), np.float32), np.zeros(n_classes, np.float32)
    steps = epochs * len(samples)
    order = np.concatenate([random.permutation(len(samples)) for _ in range(epochs)]) if samples else []
    for step, i in enumerate(order):
        slot, share = samples[i]
        speed = np.float32(rate * (1 - step / steps))
        hidden = share @ vectors[slot]
        error = np.exp((z := hidden @ output + bias) - z.max())
        error /= error.sum()
        error[classes[i]] -= 1
        back = output @ error
        output -= speed * np.outer(hidden, error)
        bias -= speed * error
        # shares are small, so steps of the vectors are scaled up to those of one typical slot
        vectors[slot] -= speed * np.outer(share / np.sqrt(share @ share + 1e-12), back)
    return QualityModel(vectors @ output, bias)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_documents: int = 6000,
) -> QualityModel:
    """Learn from at most ``most_documents`` labelled documents, those first by a hash of their identifier.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1).  Null labels, null
    identifiers and labels without a document are left out; of several labels
    for one document the largest counts.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).cast("int").alias("__label"))
    drawn = known.orderBy(F.xxhash64("__id"), "__id").limit(most_documents)
    chosen = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(F.broadcast(drawn), "__id")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for owner, slot, rows in slots(batch.column(0)):
                counted, times = np.unique(owner.astype(np.int64) * SIZE + slot, return_counts=True)
                ends = np.searchsorted(counted, np.arange(rows + 1) * SIZE)
                found = [(counted[a:b] % SIZE, times[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1)[first : first + rows],
                        pa.array([s.astype(np.uint16).tobytes() for s, _ in found]),
                        pa.array([(t / max(1, t.sum())).astype(np.float32).tobytes() for _, t in found]),
                    ],
                    ["label", "slots", "shares"],
                )
                first += rows

    rows = chosen.select("__text", "__label").mapInArrow(of, "label int, slots binary, shares binary")
    classes, samples = [], []
    for label, slot, share in rows.toLocalIterator():
        classes.append(label)
        samples.append((np.frombuffer(slot, np.uint16).astype(np.int64), np.frombuffer(share, np.float32)))
    return train(samples, np.array(classes, int))


def text_scores(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of label 1 of each text."""
    gain = (model.weights[:, 1] - model.weights[:, 0]).astype(np.float64)
    start = float(model.bias[1] - model.bias[0])
    scores = [np.zeros(0)]
    for owner, slot, rows in slots(column):
        sums = np.bincount(owner, gain[slot], rows)
        scores.append(1 / (1 + np.exp(-start - sums / np.maximum(1, np.bincount(owner, minlength=rows)))))
    return np.concatenate(scores)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (probability of label 1) per document.

    Null and empty texts have no features and get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SIZE x classes floats

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_scores(batch.column(1), shared.value))], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(of, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def fifth(id_col: str = "doc_id") -> Column:
    """Whether a document is in the fifth that no label is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 0, F.lit(False))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` without rows scored below ``least`` by a model learned from their own labels.

    Every row is judged by itself, so equal rows stay or go together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels.where(~fifth()), text_col=text_col))
    place = docs.columns.index(text_col)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch.column(place), shared.value) >= least))

    return docs.mapInArrow(of, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every stored document, learned from labels outside a held-out fifth."""
    docs = scan(spark, root, "documents", ["doc_id", "text"])
    model = fit(docs, scan(spark, root, "labels", ["doc_id", "quality"]).where(~fifth()))
    return score(docs, model).select(
        "doc_id", fifth().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
