"""Language of a text by the nearest of several clustered centroids.

A text becomes the TF-IDF vector of its hashed byte n-grams, scaled to unit
length.  Document frequencies cover every training text.  Each language has a
few centroids, clustered by cosine from a bounded sample of its texts, so a
language written in several styles keeps them apart.  A text goes to the
nearest centroid's language, and is rejected when it lies farther from it
than nearly all training texts of that language do from theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.llm.buffers import row_ranges, text_buffer
from suiro.sources.tables import scan

BITS = 13
SIZE = 1 << BITS
# A-Z to a-z; ASCII control characters, digits and punctuation to spaces; other bytes stay.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint32)
LETTER = np.array([c in range(65, 91) or c in range(97, 123) for c in range(256)])
ANY_LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids (one per row), the language of each, its least similarity, and n-gram weights."""

    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray
    idf: np.ndarray


def ngram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed byte trigrams (rows: texts) for consecutive groups of texts."""
    data, offsets = text_buffer(column)
    for a, b in row_ranges(offsets, 1 << 20, 64):
        text = FOLD[data[offsets[a] : offsets[b]]]
        owner = np.repeat(np.arange(b - a), np.diff(offsets[a : b + 1]))
        grams = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
        whole = owner[:-2] == owner[2:]
        slots = owner[:-2][whole] * SIZE + grams[whole]
        yield np.bincount(slots, minlength=(b - a) * SIZE).reshape(b - a, SIZE)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors of n-gram counts; a text without n-grams is all zeros."""
    weighted = np.sqrt(counts, dtype=np.float32) * idf
    length = np.sqrt(np.einsum("ij,ij->i", weighted, weighted))
    return weighted / np.maximum(length, 1e-9)[:, None]


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each hashed n-gram occurs, and how many texts there are."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(SIZE, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for counts in ngram_counts(batch.column(0)):
                found += (counts > 0).sum(axis=0)
        slots = np.concatenate([np.flatnonzero(found), [-1]])
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.append(found[slots[:-1]], texts))], ["slot", "n"])

    rows = docs.select(text_col).mapInArrow(of, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    totals = dict(rows.collect())  # at most SIZE + 1 rows
    texts = totals.pop(-1, 0)
    frequencies = np.zeros(SIZE, np.int64)
    frequencies[list(totals)] = list(totals.values())
    return frequencies, texts


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` unit centroids of unit vectors by spherical k-means, begun from far-apart points."""
    centers = points[:1]
    while len(centers) < min(k, len(points)):
        nearest = (points @ centers.T).max(axis=1)
        if nearest.min() > 0.999:
            break
        centers = np.vstack([centers, points[nearest.argmin()]])
    for _ in range(rounds):
        own = (points @ centers.T).argmax(axis=1)
        sums = np.array([points[own == i].sum(axis=0) for i in np.unique(own)])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
    return centers


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 400,
    clusters: int = 4,
) -> LanguageModel:
    """Learn from the texts with a language.

    N-gram weights come from every such text, centroids from about
    ``per_language`` texts of each language, chosen by a hash of the identifier.
    Without a labelled text that holds letters the model knows no language.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw")
    )
    frequencies, texts = document_frequencies(known)
    idf = np.log((1 + texts) / (1 + frequencies)).astype(np.float32) + 1
    shares = known.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30) < F.col("share")
    # One row per language, as in the model itself; texts of a frequent language stay where they are.
    sample = known.join(F.broadcast(shares), "lang").where(drawn).select("text", "lang")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (r for counts in ngram_counts(batch.column(0)) for r in vectors(counts, idf).astype(np.float16))
            for i, row in enumerate(rows):
                yield pa.RecordBatch.from_arrays([batch.column(1)[i : i + 1], pa.array([row.tobytes()])], ["lang", "vector"])

    by_language: dict[str, list[np.ndarray]] = {}
    for lang, vector in sample.mapInArrow(of, "lang string, vector binary").toLocalIterator():
        by_language.setdefault(lang, []).append(np.frombuffer(vector, np.float16))
    centroids, languages, least = [np.zeros((0, SIZE), np.float32)], [], []
    for lang, points in sorted(by_language.items()):
        matrix = np.array(points, np.float32)
        found = cluster(matrix, clusters)
        centroids.append(found)
        languages += [lang] * len(found)
        least += [float(np.quantile((matrix @ found.T).max(axis=1), 0.002))] * len(found)
    return LanguageModel(np.vstack(centroids), languages, np.array(least), idf)


def detect(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected`` per document.

    A null text, or one without letters, gives ``und``, score 0 and is
    rejected; so does every text if the model knows no language.  A rejected
    text with letters keeps the nearest language in ``lang_pred``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # clusters x SIZE floats per language

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            column, nearest, scores = batch.column(1), [], []
            for counts in ngram_counts(column):
                if known.languages:
                    near = vectors(counts, known.idf) @ known.centroids.T
                    nearest.append(near.argmax(axis=1))
                    scores.append(near.max(axis=1))
                else:
                    nearest.append(np.zeros(len(counts), int))
                    scores.append(np.zeros(len(counts)))
            nearest, scores = np.concatenate([*nearest, []]).astype(int), np.clip(np.concatenate([*scores, []]), 0.0, 1.0)
            spoken = _lettered(column) & bool(known.languages)
            nearest[~spoken], scores[~spoken] = len(known.languages), 0.0
            far = scores < np.append(known.least, 2.0)[nearest]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[nearest], pa.string()), pa.array(scores, pa.float64()), pa.array(far)],
                ["id", "lang_pred", "score", "rejected"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(of, f"id {id_type}, lang_pred string, score double, rejected boolean")
    return found.withColumnRenamed("id", id_col)


def _lettered(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    data, offsets = text_buffer(column)
    latin = np.concatenate([[0], np.cumsum(LETTER[data[offsets[0] : offsets[-1]]])])
    found = np.diff(latin[offsets - offsets[0]]) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = ANY_LETTER.search(column[int(i)].as_py()) is not None
    return found


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every stored document, learned from those outside a held-out quarter."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = scan(spark, root, "documents", ["doc_id", "text", "lang"])
    model = fit(docs.where(~held_out))
    found = detect(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
