"""Ranked lexical search by dense matrix multiplication.

A search item is a set of weighted terms.  What a document adds to a term (its
impact) depends on how often the term occurs there and on the document's
length.  A block of items shares a compact vocabulary; its weights, as a
matrix, are multiplied with the impacts of one tile of documents after the
other.  All numbers are whole and the vocabulary is cut so that every partial
sum stays below 2^53: doubles then hold the scores exactly, in any order of
addition.  A task keeps the best documents of each item, equal scores by
identifier, so ties don't depend on how documents are dealt.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from suiro.sources.tables import scan

# ASCII letters (as lower case), digits and all bytes of other characters belong to terms
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FULL_IMPACT = 1_000_000
TILE_CELLS = 1 << 21
BLOCK_ITEMS = 256


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split(b" ")


def counted(text: str | None) -> tuple[int, Counter]:
    """How many terms a text has, and how often it has each."""
    found = Counter(terms(text))
    found.pop(b"", None)
    return found.total(), found


@dataclass(frozen=True)
class Block:
    """Weights of a block of items over their vocabulary, and the sizes that impacts depend on."""

    column: dict[bytes, int]
    weights: np.ndarray  # items x terms
    documents: int
    terms: int
    most: int

    def impacts(self, rows: list[tuple[int, Counter]]) -> np.ndarray:
        """Documents x terms."""
        row, column, often, length = [], [], [], []
        for i, (size, found) in enumerate(rows):
            known = [(self.column[t], n) for t, n in found.items() if t in self.column]
            row += [i] * len(known)
            column += [c for c, _ in known]
            often += [n for _, n in known]
            length += [8 * (10 + 90 * size * self.documents // self.terms)] * len(known)
        often, tile = np.array(often, np.int64), np.zeros((len(rows), len(self.column)))
        tile[row, column] = 1_000_000_000 * often // (1000 * often + np.array(length, np.int64))
        return tile

    def scores(self, rows: list[tuple[int, Counter]]) -> np.ndarray:
        """Items x documents, exact."""
        tile, found = self.impacts(rows), np.zeros((len(self.weights), len(rows)), np.int64)
        step = max(1, (1 << 53) // (FULL_IMPACT * int(self.weights.max(initial=1))))
        for a in range(0, tile.shape[1], step):
            found += (self.weights[:, a : a + step] @ tile[:, a : a + step].T).astype(np.int64)
        return found


def best(block: Block, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(item, doc_id, score)``: the best documents of each item among ``batches`` of identifiers and texts."""
    nothing = np.zeros(0, np.int64)
    top = [(nothing, nothing, nothing)] * len(block.weights)
    least = np.ones(len(block.weights), np.int64)
    tile_rows = max(1, min(1024, TILE_CELLS // max(1, len(block.column))))
    for batch in batches:
        for first in range(0, len(batch), tile_rows):
            part = batch.slice(first, tile_rows)
            missing = part.column(0).is_null().to_numpy(zero_copy_only=False).astype(np.int64)
            ids = part.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            scores = block.scores([counted(text.as_py()) for text in part.column(1)])
            better = scores >= least[:, None]  # equal scores too: the identifier decides
            for item in np.flatnonzero(better.any(axis=1)):
                at = better[item]
                pool = [np.concatenate(x) for x in zip(top[item], (scores[item][at], missing[at], ids[at]), strict=True)]
                order = np.lexsort((pool[2], pool[1], -pool[0]))[: block.most]
                top[item] = tuple(x[order] for x in pool)
                if len(order) == block.most:
                    least[item] = top[item][0][-1]
    score, missing, ids = (np.concatenate(x) for x in zip(*top, strict=True))
    item = np.repeat(np.arange(len(top)), [len(x[0]) for x in top])
    yield pa.RecordBatch.from_arrays(
        [pa.array(item), pa.array(ids, mask=missing > 0), pa.array(score)], ["item", "doc_id", "score"]
    )


def search_block(docs: DataFrame, vocabularies: list[set[bytes]], most: int) -> DataFrame:
    """The best ``most`` of ``docs`` (an identifier and a text) for each set of terms, by its position."""
    spark = docs.sparkSession
    listed = sorted(set().union(*vocabularies))
    shared = spark.sparkContext.broadcast({term: i for i, term in enumerate(listed)})  # the terms of one block

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, holding, sizes = shared.value, np.zeros(len(shared.value) + 2, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                size, found = counted(text.as_py())
                holding[[place[t] for t in found if t in place]] += 1
                holding[-2] += size > 0
                sizes += size
        holding[-1] = sizes
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(holding))), pa.array(holding)], ["place", "n"])

    totals = docs.select(docs.columns[1]).mapInArrow(frequencies, "place bigint, n bigint").groupBy("place").agg(F.sum("n"))
    holding = dict(totals.collect())
    documents, size = holding.get(len(listed), 0), holding.get(len(listed) + 1, 0)
    column = {term: i for i, term in enumerate(t for k, t in enumerate(listed) if holding.get(k))}
    weights = np.zeros((len(vocabularies), len(column)))
    for k, term in enumerate(listed):
        if term in column:
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[k] + 1)))
            weights[[i for i, own in enumerate(vocabularies) if term in own], column[term]] = weight
    block = spark.sparkContext.broadcast(Block(column, weights, documents, max(size, 1), most))
    return docs.mapInArrow(lambda batches: best(block.value, batches), "item bigint, doc_id bigint, score bigint")


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    most: int = 10,
) -> DataFrame:
    """The ``most`` best documents of each item: ``item_col``, ``rank``, ``id_col`` and ``score``.

    Documents without a term of the item have no score and aren't returned.
    Equal scores rank by identifier, a whole number; null comes last.  Each row
    of ``docs`` is a document, repeated rows too.  Rows of ``items`` with the
    same identifier are one item with the terms of all.  Null and blank texts
    have no terms.  Items are searched in blocks of 256, so memory doesn't grow
    with their number; each block reads the documents twice.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    kind = items.select(item_col).schema[0].dataType.simpleString()
    grouped = items.groupBy(F.col(item_col).alias("id")).agg(F.collect_set(item_text_col).alias("texts"))
    found = [spark.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")]
    for block in batched(grouped.toLocalIterator(), BLOCK_ITEMS):
        vocabularies = [set().union(*(counted(text)[1] for text in row.texts)) for row in block]
        names = spark.createDataFrame([(i, row.id) for i, row in enumerate(block)], f"item bigint, item_id {kind}")
        found.append(search_block(texts, vocabularies, most).join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("item_id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored documents nearest in words to each benchmark item."""
    return search(scan(spark, root, "documents", ["doc_id", "text"]), scan(spark, root, "benchmark", ["item_id", "text"]))
