"""Byte-level BPE: texts to token ids and back.

The split pattern cuts a text into pieces that never merge with each other.
Many pieces are merged at once.  For each piece a segment tree over its byte
positions holds, at every node, the smallest rank of a mergeable pair below
it, leftmost on ties; the root names the next merge.  A merge changes the
ranks at three live positions, and each change climbs one path of the tree.

Token ids are kept packed as little-endian unsigned 32-bit integers, the form
that training loaders map into memory; :func:`unpack` gives them as a list.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.llm.buffers import row_ranges, text_buffer
from suiro.sources.tables import scan

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between two characters that aren't white space always begins a piece.
WORDS = regex.compile(r"(?<=[^\s\x1c-\x1f])(?= [^\s\x1c-\x1f])")
NONE = np.int64(1) << 62
CACHED = 1 << 18
CHUNK_BYTES = 1 << 22


def read_ranks(path: str) -> bytes:
    """The contents of a rank file (a token in Base64 and its rank on each line)."""
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """Tokens by id, and the rank of every pair of tokens that merges into a token."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        ids = read_tokens(ranks)
        self.tokens = token_list(ids)
        self.size = len(self.tokens)
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ids[token[:cut]] * self.size + ids[token[cut:]]: rank
            for token, rank in ids.items()
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.pattern = regex.compile(pattern)
        self.cache: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NONE where it doesn't merge (a negative id never does)."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece."""
        out = [b""] * len(pieces)
        classes: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            classes.setdefault(max(1, len(piece) - 1).bit_length() if len(piece) > 1 else 0, []).append(i)
        for power, members in classes.items():
            step = max(1, (1 << 19) >> power)
            for i in range(0, len(members), step):
                some = members[i : i + step]
                for k, ids in zip(some, self._merge_alike([pieces[k] for k in some], 1 << power), strict=True):
                    out[k] = ids
        return out

    def _merge_alike(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge pieces of at most ``width`` bytes, a power of two, side by side."""
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        inside = np.arange(width) < lengths[:, None]
        token = np.full((count, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        token[:, :width][inside] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
        before = np.tile(np.concatenate([[width], np.arange(width)]), (count, 1))
        # node 1 is the root; node width + p is position p; a value is rank * width + position
        tree = np.full((count, 2 * width), NONE, np.int64)
        tree[:, width:] = self._leaf(token[:, :width], token[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        live = np.arange(count)
        while width > 1:
            best = tree[live, 1]
            going = best < NONE
            live, best = live[going], best[going]
            if not len(live):
                break
            merged, at = best // width, best % width
            gone = after[live, at]
            following, preceding = after[live, gone], before[live, at]
            token[live, at] = merged
            token[live, gone] = -1
            after[live, at] = following
            before[live, following] = at
            self._update(tree, live, gone, np.full(len(live), NONE), width)
            self._update(tree, live, at, self._leaf(merged, token[live, following], at, width), width)
            has = preceding < width
            some, where = live[has], preceding[has]
            self._update(tree, some, where, self._leaf(token[some, where], merged[has], where, width), width)
        kept = token[:, :width] >= 0
        ids = token[:, :width][kept].astype("<u4").tobytes()
        ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]) * 4
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        rank = self.rank(left, right)
        return np.where(rank < NONE, rank * width + position, NONE)

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, position: np.ndarray, value: np.ndarray, width: int) -> None:
        node = position + width
        tree[rows, node] = value
        while width > 1:
            value = np.minimum(value, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = value
            width //= 2

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        split = [WORDS.split(text) for text in texts]
        known = self.cache
        new = list(set().union(*split) - known.keys())
        pieces = [self.pattern.findall(word) for word in new]
        distinct = list({piece for word in pieces for piece in word})
        ids = dict(zip(distinct, self.merge([piece.encode("utf-8", "surrogatepass") for piece in distinct]), strict=True))
        if len(known) + len(new) > CACHED:
            wanted = {word: known[word] for words in split for word in words if word in known}
            known = self.cache = wanted if len(wanted) < CACHED else {}
            known.update(wanted)
        known.update((word, b"".join(map(ids.__getitem__, found))) for word, found in zip(new, pieces, strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return decode_ids(self.tokens, ids)


def decode_ids(tokens: list[bytes], ids: bytes) -> bytes:
    """The bytes that packed token ids stand for, by the list of tokens."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_tokens(ranks: bytes) -> dict[bytes, int]:
    """The id of each token of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


def token_list(ids: dict[bytes, int]) -> list[bytes]:
    """Tokens by id."""
    tokens = [b""] * (max(ids.values()) + 1)
    for token, rank in ids.items():
        tokens[rank] = token
    return tokens


@lru_cache(maxsize=2)
def _token_list(ranks: bytes) -> list[bytes]:
    return token_list(read_tokens(ranks))


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(ranks, pattern)


def _map_column(df: DataFrame, source: str, out: list[str], pieces: Callable[[pa.Array], Iterator[list[list[bytes]]]]) -> DataFrame:
    """``df`` with binary columns ``out`` made from ``source``; batches stay bounded in bytes."""
    if taken := set(out) & set(df.columns):
        raise ValueError(f"the table has a column {taken.pop()} already")
    place = df.columns.index(source)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for made in pieces(batch.column(place)):
                part = batch.slice(first, len(made[0]))
                first += len(made[0])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(values, pa.binary()) for values in made)], [*batch.schema.names, *out]
                )

    return df.mapInArrow(of, df.select("*", *(F.lit(b"").alias(name) for name in out)).schema)


def encode(
    df: DataFrame, ranks: bytes, text_col: str = "text", out: str = "ids", pattern: str = PATTERN, decoded: str | None = None
) -> DataFrame:
    """``df`` with the packed token ids of ``text_col`` in ``out``.

    Special tokens are ordinary text.  A null or empty text has no tokens.
    With ``decoded`` the ids are decoded again into a column of that name, to
    check the round trip without a second pass.  Fails if ``df`` has a column
    of either name.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, about a megabyte

    def pieces(column: pa.Array) -> Iterator[list[list[bytes]]]:
        vocabulary = _vocabulary(shared.value, pattern)
        _, offsets = text_buffer(column)
        for a, b in row_ranges(offsets, CHUNK_BYTES, len(column)):
            ids = vocabulary.encode([text or "" for text in column.slice(a, b - a).to_pylist()])
            yield [ids, [decode_ids(vocabulary.tokens, i) for i in ids]] if decoded else [ids]

    return _map_column(df, text_col, [out, decoded] if decoded else [out], pieces)


def decode(df: DataFrame, ranks: bytes, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """``df`` with the UTF-8 bytes of the packed token ids of ``ids_col`` in ``out``; null ids give none."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def pieces(column: pa.Array) -> Iterator[list[list[bytes]]]:
        tokens = _token_list(shared.value)
        _, offsets = text_buffer(column)
        for a, b in row_ranges(offsets, CHUNK_BYTES, len(column)):
            yield [[decode_ids(tokens, ids or b"") for ids in column.slice(a, b - a).to_pylist()]]

    return _map_column(df, ids_col, [out], pieces)


def unpack(ids: bytes) -> list[int]:
    """Packed token ids as a list of integers."""
    return np.frombuffer(ids, "<u4").tolist()


def tokenized_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the stored documents, with digests of their ids and of the bytes decoded from them.

    ``tokenizers`` is the folder that holds the rank file; by default the one
    named by the environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode(scan(spark, root, "documents", ["doc_id", "text"]), ranks, decoded="decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
