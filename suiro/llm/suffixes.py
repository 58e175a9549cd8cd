"""Removal of every long byte string that occurs more than once.

A suffix array would put equal strings next to each other, but sorting all
suffixes of a corpus by 200 bytes moves 200 times its size.  Blockwise
construction with a difference cover avoids that:

1. In every period of 57 bytes, eight positions form the cover.  Whatever two
   places hold the same string, within 57 bytes both have a cover position at
   the same distance.  Strings from cover positions are ranked by digest.
   A suffix can only tie with another for 200 bytes if it reaches a cover
   position whose rank occurs twice; all others are unique and never sorted.
2. What is left is sorted one bucket of suffixes at a time.  Suffixes of a
   bucket reach the same rank at the same distance, which settles most of a
   tie at once: only the few bytes before and after it are compared.

Buckets are as many as the text needs, so that one fits in a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.llm.buffers import row_ranges, run_hashes, text_buffer
from suiro.llm.storage import stored
from suiro.sources.tables import scan

# Perfect difference sets by period: every distance occurs between two of the positions.
COVERS = {3: (0, 1), 7: (0, 1, 3), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
RANK_BYTES = 5
BUCKET_BYTES = 1 << 25
MOST_BITS = 28
BROADCAST_ROWS = 1 << 20
FLUSH = 1 << 21


class Cover:
    """A difference cover for strings of ``length`` bytes, and the buckets that a text of ``size`` bytes needs."""

    def __init__(self, length: int, size: int):
        self.length = length
        self.period = max((v for v in COVERS if 2 * v <= length), default=1)
        self.places = np.isin(np.arange(self.period), COVERS.get(self.period, (0,)))
        self.ranked = length - self.period + 1  # bytes that a rank stands for
        self.bucket_bits = min(16, max(0, (size // BUCKET_BYTES).bit_length())) + 2
        self.bits = min(MOST_BITS, max(16, (size // 4).bit_length()))

    def ranks(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(text, bounds, place, rank)`` per group of texts: the rank of each cover position."""
        data, offsets = text_buffer(column)
        for a, b in row_ranges(offsets, 1 << 20, 1 << 12):
            text, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            sizes = np.diff(bounds)
            within = np.arange(len(text)) - np.repeat(bounds[:-1], sizes)
            place = np.flatnonzero(self.places[within % self.period] & (within + self.ranked <= np.repeat(sizes, sizes)))
            # mixed, so that ranks spread evenly over buckets
            yield text, offsets[a : b + 1], place, run_hashes(text, place, place + self.ranked) * MIX

    def bucket(self, rank: np.ndarray) -> np.ndarray:
        return (rank >> np.uint64(64 - self.bucket_bits)).astype(np.int64)

    def bit(self, rank: np.ndarray) -> np.ndarray:
        """The bit that stands for a rank; its bucket's bits lie together."""
        within = rank >> np.uint64(8) & np.uint64((1 << self.bits - self.bucket_bits) - 1)
        return self.bucket(rank) << self.bits - self.bucket_bits | within.astype(np.int64)


def by_bucket(cover: Cover, rank: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with the bytes of its ``records``, which are in the order of ``rank``."""
    edges = np.searchsorted(cover.bucket(rank), np.arange((1 << cover.bucket_bits) + 1))
    filled = np.flatnonzero(np.diff(edges))
    packed = [records[edges[k] : edges[k + 1]].tobytes() for k in filled]
    return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(packed, pa.large_binary())], ["bucket", "records"])


def joined(table: pa.Table, kind: np.dtype) -> np.ndarray:
    """The records of all rows."""
    return np.concatenate([np.frombuffer(row.as_buffer(), kind) for row in table.column("records")])


def repeated_ranks(texts: DataFrame, cover: Cover) -> np.ndarray:
    """Bits of the ranks that occur more than once; a few others share their bits.

    The bits take 32 MB at most.  In a text too large for them more suffixes
    are sorted than need be, but none is missed.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0

        def packed() -> pa.RecordBatch:
            rank = np.sort(np.concatenate(waiting))
            # what a task has seen twice or more goes out twice
            rank = np.concatenate([rank[:2], rank[2:][rank[2:] != rank[:-2]]])
            return by_bucket(cover, rank, rank.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :RANK_BYTES])

        for batch in batches:
            for _, _, _, rank in cover.ranks(batch.column(0)):
                waiting.append(rank)
                count += len(rank)
                if count >= FLUSH:
                    yield packed()
                    waiting, count = [], 0
        if count:
            yield packed()

    def find(table: pa.Table) -> pa.Table:
        lower = np.zeros((sum(len(r.as_buffer()) for r in table.column("records")) // RANK_BYTES, 8), np.uint8)
        lower[:, :RANK_BYTES] = joined(table, np.dtype(np.uint8)).reshape(-1, RANK_BYTES)
        bucket = table.column("bucket")[0].as_py()
        rank = np.sort(lower.view("<u8").ravel())
        bits = np.zeros(1 << cover.bits - cover.bucket_bits, np.uint8)
        bits[cover.bit(rank[1:][rank[1:] == rank[:-1]])] = 1
        return pa.table({"bucket": pa.array([bucket]), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    sent = texts.select("text").mapInArrow(send, "bucket bigint, records binary")
    found = np.zeros((1 << cover.bucket_bits, (1 << cover.bits - cover.bucket_bits) // 8), np.uint8)
    bits = stored(sent.groupBy("bucket").applyInArrow(find, "bucket bigint, bits binary"), "ranks", release=True)
    for row in bits.toLocalIterator():
        found[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def repeated_stretches(texts: DataFrame, cover: Cover) -> DataFrame:
    """``(key, start, end)``: bytes of texts that repeated strings cover; stretches may overlap."""
    known = texts.sparkSession.sparkContext.broadcast(repeated_ranks(texts, cover))
    side = cover.period - 1
    member = np.dtype([("rank", "<u8"), ("key", "V16"), ("place", "<i8"), ("least", "u1"), ("most", "u1"), ("around", "u1", (2 * side,))])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), "V16")
            _, starts = text_buffer(batch.column(0))
            for text, offsets, place, rank in cover.ranks(batch.column(0)):
                bit = cover.bit(rank)
                again = known.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0
                place, rank = place[again], rank[again]
                order = np.argsort(rank)
                place, rank = place[order], rank[order]
                row = np.searchsorted(offsets - offsets[0], place, side="right") - 1
                within = place - (offsets[row] - offsets[0])
                found = np.zeros(len(place), member)
                found["rank"], found["place"] = rank, within
                found["key"] = keys[np.searchsorted(starts, offsets[0]) + row] if len(place) else keys[:0]
                # how far before the cover position a string of full length can begin
                found["least"] = np.maximum(0, within + cover.length - (offsets[row + 1] - offsets[row]))
                found["most"] = np.minimum(side, within)
                padded = np.pad(text, side)
                before, after = place[:, None] + np.arange(side), place[:, None] + side + cover.ranked + np.arange(side)
                found["around"] = np.concatenate([padded[before], padded[after]], axis=1)
                yield by_bucket(cover, rank, found)

    def sort(table: pa.Table) -> pa.Table:
        members = joined(table, member)
        key, place = members["key"].copy().view("<u8").reshape(-1, 2), members["place"]
        order = np.lexsort((place, key[:, 1], key[:, 0]))
        members, key, place = members[order], key[order], place[order]
        new = np.ones(len(members), bool)  # a row repeated in full is one text
        new[1:] = (key[1:] != key[:-1]).any(axis=1) | (place[1:] != place[:-1])
        members, key, place = members[new], key[new], place[new]
        first, last = suffix_ties(members, side)
        tied = last >= 0
        start, end, key = place[tied] - last[tied], place[tied] - first[tied] + cover.length, members["key"][tied]
        if len(start):
            words = key.copy().view("<u8").reshape(-1, 2)
            apart = np.ones(len(start), bool)
            apart[1:] = (words[1:] != words[:-1]).any(axis=1) | (start[1:] > end[:-1])
            at = np.flatnonzero(apart)
            start, end, key = np.minimum.reduceat(start, at), np.maximum.reduceat(end, at), key[at]
        return pa.table({"key": pa.array([k.tobytes() for k in key], pa.binary()), "start": start, "end": end})

    sent = texts.select("text", "key").mapInArrow(send, "bucket bigint, records binary")
    return sent.groupBy("bucket").applyInArrow(sort, "key binary, start bigint, end bigint")


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers that leaves no pattern of sums."""
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * MIX
    return x ^ x >> np.uint64(32)


def suffix_ties(members: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest distance before each member's cover position from which its suffix ties; -1: none."""
    around = members["around"]
    first, last = np.full(len(members), side + 1), np.full(len(members), -1)
    top = np.uint64(pow(int(BASE), max(side - 1, 0), 1 << 64))
    digest = np.zeros(len(members), np.uint64)
    for k in range(side - 1, -1, -1):
        digest = digest * BASE + around[:, side + k]
    for distance in range(side + 1):
        if distance:  # one byte earlier
            at = side - distance
            digest = (digest - around[:, at + side] * top) * BASE + around[:, at]
        whole = np.flatnonzero((members["least"] <= distance) & (distance <= members["most"]))
        suffix = scrambled(digest[whole]) + members["rank"][whole]
        order = np.argsort(suffix)
        same = suffix[order[1:]] == suffix[order[:-1]]
        tied = whole[np.concatenate([order[1:][same], order[:-1][same]])]
        first[tied] = np.minimum(first[tied], distance)
        last[tied] = distance
    return first, last


def bounded(df: DataFrame) -> DataFrame:
    """A stored table of short rows, marked for broadcast if they are few; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_key(text_col: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit(""))))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    Columns: ``id_col``, ``n_bytes`` (before), ``kept`` (bytes left, which may
    begin or end within a character) and ``removed`` (start and length of each
    run removed, in order).  A string repeats if it starts anywhere else, in
    the same document or in another, overlaps included; every occurrence goes.
    Null texts are empty.  Rows repeated in full are documents like others.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), text_key(text_col).alias("key"))
    size = F.octet_length("text")
    long = source.where(size >= length)
    total = long.agg(F.coalesce(F.sum(size.cast("bigint")), F.lit(0))).first()[0]
    cover = Cover(length, total)
    # of equal texts, which repeat as a whole, one takes part
    twins = long.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("keep"))
    twins = bounded(stored(twins.where("n > 1"), "twins"))
    texts = long.join(twins, "key", "left").where("n IS NULL OR id <=> keep")
    stretches = repeated_stretches(texts.select("text", "key"), cover)
    cuts = stretches.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = stored(cuts, "cuts", release=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            kept, removed = [], []
            for text, stretches in zip(batch.column(1), batch.column(2), strict=True):
                whole, runs, parts, at = text.as_py(), [], [], 0
                for stretch in stretches.as_py() or []:
                    if runs and stretch["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], stretch["end"])
                    else:
                        runs.append([stretch["start"], stretch["end"]])
                for start, end in runs:
                    parts.append(whole[at:start])
                    at = end
                kept.append(b"".join([*parts, whole[at:]]))
                removed.append([{"start": a, "length": b - a} for a, b in runs])
            sizes = pa.array([len(text.as_buffer()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(kept, pa.binary()), pa.array(removed, kind)], ["id", "n_bytes", "kept", "removed"]
            )

    # Stretches grow with the corpus, so they meet their texts by a shuffle.  Only
    # long texts that occur once take part in it, and their keys are all different.
    once = long.join(twins, "key", "left_anti").join(cuts, "key", "left").select("id", "text", "cuts")
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), size.cast("bigint").alias("end")))
    copies = long.join(twins, "key", "left_semi").select("id", "text", whole.alias("cuts"))
    short = source.where(size < length).select("id", "text", F.lit(None).cast(cuts.schema["cuts"].dataType).alias("cuts"))
    marked = once.unionByName(copies).unionByName(short)
    kind = marked.schema["id"].dataType.simpleString()
    result = f"id {kind}, n_bytes bigint, kept binary, removed array<struct<start: bigint, length: bigint>>"
    return marked.mapInArrow(cut, result).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every stored document loses when strings of 200 bytes that occur twice are removed."""
    return remove_repeats(scan(spark, root, "documents", ["doc_id", "text"])).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, run: total + run["length"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
