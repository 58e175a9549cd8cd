"""Removal of text that repeats within or across documents.

A passage repeats if it has ``min_words`` words or more in common with an
earlier place, compared in lower case whatever white space is between them.
Where sentences and lines begin plays no part in finding it.  Of equal texts
the first stays and the others go whole.  In the texts left, every window of
``min_words`` words is hashed; of equal windows the one in the first document,
at the first word, stays whole, and the words of all others are cut out.

A first pass sends five bytes per window and finds, as a bit set of bounded
size, which hashes may occur twice.  Only windows with such a hash are grouped
with their places, and only the windows to cut travel back to the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.llm.buffers import run_hashes
from suiro.llm.storage import row_key, stored
from suiro.llm.suffixes import MIX, Cover, bounded, repeated_ranks, text_key
from suiro.sources.tables import scan

WORD = re.compile(r"\S+")
# the same words for Java's regular expressions
ANY_WORD = r"(?U)[^\s\x1c-\x1f]+"
SENTENCE_END = re.compile(r"[.!?]$")
GROUPED = 1 << 20


class Windows(Cover):
    """Runs of ``words`` words, ranked by hash, in texts of ``size`` bytes altogether."""

    def __init__(self, words: int, size: int):
        super().__init__(words, size)
        self.words = words

    def found(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(row, start, rank, steady)`` of the windows of a group of texts; ``start`` counts words.

        ``steady`` marks the inside of one word said over and over, which would
        otherwise repeat itself at every word.
        """
        rows, counts, waiting, size = [], [], [], 0
        for row, text in enumerate(column):
            words = (text.as_py() or "").lower().split()
            if len(words) < self.words:
                continue
            rows.append(row)
            counts.append(len(words))
            waiting.append(" ".join(words).encode("utf-8", "surrogatepass"))
            size += len(waiting[-1])
            if size >= GROUPED:
                yield self.hashed(rows, counts, waiting)
                rows, counts, waiting, size = [], [], [], 0
        if waiting:
            yield self.hashed(rows, counts, waiting)

    def hashed(self, rows: list[int], counts: list[int], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What ``found`` returns, from texts whose words have one space between them."""
        text = np.frombuffer(b" ".join(texts), np.uint8)
        gaps = np.flatnonzero(text == ord(" "))
        first, last = np.append(0, gaps + 1), np.append(gaps, len(text))
        start = np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
        whole = np.flatnonzero(start <= np.repeat(counts, counts) - self.words)
        start = start[whole]
        rank = run_hashes(text, first[whole], last[whole + self.words - 1]) * MIX
        steady = (start > 0) & (rank == np.roll(rank, 1))
        return np.repeat(rows, np.array(counts) - self.words + 1), start, rank, steady

    def ranks(self, column: pa.Array) -> Iterator[tuple[None, None, np.ndarray, np.ndarray]]:
        for _, start, rank, _ in self.found(column):
            yield None, None, start, rank


def candidate_windows(texts: DataFrame, size: int) -> DataFrame:
    """``(id, key, start, hash, steady)`` of the windows whose hash may occur twice in ``texts``."""
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("bigint")), F.lit(0))).first()[0]
    windows = Windows(size, total)
    known = texts.sparkSession.sparkContext.broadcast(repeated_ranks(texts.select("text"), windows))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, rank, steady in windows.found(batch.column(2)):
                bit = windows.bit(rank)
                again = known.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0
                rows = pa.array(row[again])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array(start[again].astype(np.int32)),
                        pa.array(rank[again].view(np.int64)),
                        pa.array(steady[again]),
                    ],
                    ["id", "key", "start", "hash", "steady"],
                )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "key", "text").mapInArrow(of, f"id {id_type}, key bigint, start int, hash bigint, steady boolean")


def repeated_windows(texts: DataFrame, min_words: int = 8) -> DataFrame:
    """``(key, start, first)`` for every window that repeats an earlier one of ``texts`` (``id, key, text``).

    ``first`` is the place of the one that stays.  Earlier means a smaller
    identifier (null first), then a smaller word number.  Within a document,
    windows that overlap don't repeat each other.
    """
    found = stored(candidate_windows(texts, min_words), "windows")
    places = F.struct("id", "key", "start")
    firsts = found.groupBy("hash").agg(F.min(places).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    inside = (F.col("start") >= F.col("first.start") + min_words) & ~F.col("steady")
    return found.join(firsts, "hash").where((F.col("key") != F.col("first.key")) | inside).select("key", "start", "first")


def cut_windows(starts: list[int], held: list[int], size: int, alone: bool, words: int) -> list[tuple[int, int]]:
    """Runs of words ``(first, end)`` that the windows at ``starts`` cover and those at ``held`` don't.

    Unless the text is ``alone``, equal texts were removed in its favour, and
    every window that doesn't go is held.
    """
    cut = np.zeros(words + 1, np.int64)
    stay = np.zeros(words + 1, np.int64)
    starts = np.asarray(starts, np.int64)
    held = np.asarray(held, np.int64) if alone else np.setdiff1d(np.arange(words - size + 1), starts)
    for marks, at in ((cut, starts), (stay, held)):
        np.add.at(marks, at, 1)
        np.add.at(marks, at + size, -1)
    gone = (np.cumsum(cut) > 0) & (np.cumsum(stay) == 0)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def cut_spans(text: str, starts: list[int], held: list[int], size: int, alone: bool = True, least: int = 3) -> list[tuple[int, int]]:
    """``(start, length)`` in code points of the passages to cut from a text.

    Fewer than ``least`` words of a sentence that goes on outside the passage
    stay with it: so few agree by chance.
    """
    words = [found.span() for found in WORD.finditer(text)]
    # where sentences begin, the end of the text included
    begins = [0]
    for i in range(1, len(words)):
        before = text[words[i - 1][1] - 1 : words[i][0]]
        if SENTENCE_END.search(before[0]) or "\n" in before:
            begins.append(i)
    begins = np.array([*begins, len(words)])
    spans = []
    for a, b in cut_windows(starts, held, size, alone, len(words)):
        after, before = int(begins[np.searchsorted(begins, a)]), int(begins[np.searchsorted(begins, b, side="right") - 1])
        first = after if after - a < least and after < b else a
        last = before if b - before < least and before > first else b
        at = words[first - 1][1] if first else 0
        spans.append((at, words[last - 1][1] - at))
    return spans


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """The documents that repeat something, without what they repeat.

    Columns: ``id_col``, ``text_col`` (what is left), ``removed`` (start and
    length in the original text, in order) and ``first_ids``.  Every removed
    word belongs to ``min_words`` words in a row that stay whole in one of the
    documents ``first_ids``.  Documents that aren't returned stay as they are;
    null and empty texts never repeat.  Rows repeated with the same identifier
    and text count as one document.
    """
    source = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"), text_key(text_col).alias("twin")
    )
    place = F.struct("id", "key")
    twins = source.groupBy("twin").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
    twins = stored(twins.where("kept.key <> last.key").drop("last"), "twins")
    paired = source.join(bounded(twins), "twin", "left")
    texts = paired.where("kept IS NULL OR key = kept.key").select("id", "key", "text")

    repeated = stored(repeated_windows(texts, min_words), "repeated", release=True)
    gone = repeated.select("key", "start", F.lit(None).cast("int").alias("held"), F.col("first.id").alias("first_id"))
    held = repeated.select("first.key", F.lit(None).cast("int").alias("start"), F.col("first.start").alias("held"), F.lit(None).alias("first_id"))
    cuts = gone.unionByName(held).groupBy("key").agg(*(F.sort_array(F.collect_set(c)).alias(f"{c}s") for c in ("start", "held", "first_id")))
    favoured = twins.select("kept.key", F.lit(False).alias("alone"))
    cuts = stored(cuts.where(F.size("starts") > 0).join(favoured, "key", "left"), "cuts", release=True)
    marked = texts.join(cuts, "key").dropDuplicates(["key"]).select("id", "text", "starts", "helds", "alone", "first_ids")
    removed_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, removed = [], []
            for text, starts, held, alone in zip(*batch.columns[1:5], strict=True):
                whole, parts, at = text.as_py(), [], 0
                spans = cut_spans(whole, starts.as_py(), held.as_py(), min_words, alone.as_py() is None)
                for start, length in spans:
                    parts.append(whole[at:start])
                    at = start + length
                left.append("".join([*parts, whole[at:]]))
                removed.append([{"start": start, "length": length} for start, length in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(left, pa.string()), pa.array(removed, removed_type), batch.column(5)],
                ["id", "text", "removed", "first_ids"],
            )

    id_type = marked.schema["id"].dataType.simpleString()
    result = f"id {id_type}, text string, removed array<struct<start: int, length: int>>, first_ids array<{id_type}>"
    parts = marked.mapInArrow(of, result).where(F.size("removed") > 0)
    # equal texts go whole, so they needn't be read again
    copies = (
        paired.where((F.col("key") != F.col("kept.key")) & (F.regexp_count("text", F.lit(ANY_WORD)) >= min_words))
        .select("id", "key", "kept", F.length("text").alias("length"))
        .dropDuplicates(["key"])
        .join(cuts.select(F.col("key").alias("kept_key"), "first_ids"), F.col("kept.key") == F.col("kept_key"), "left")
        .select(
            "id",
            F.lit("").alias("text"),
            F.array(F.struct(F.lit(0).alias("start"), F.col("length"))).alias("removed"),
            F.array_sort(F.array_union(F.coalesce("first_ids", F.array().cast(f"array<{id_type}>")), F.array("kept.id"))).alias("first_ids"),
        )
    )
    return parts.unionByName(copies).withColumnsRenamed({"id": id_col, "text": text_col})


def documents_with_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents that repeat passages of earlier ones, with those passages cut out."""
    return drop_repeats(scan(spark, root, "documents", ["doc_id", "text"]))
