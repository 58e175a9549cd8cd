"""Log-probabilities of texts under a weighted backoff automaton.

The model is a word n-gram model with absolute discounting.  An n-gram is a
state: the history that the next word is judged by.  A state has an arc for
each word seen after it, and one failure arc, which carries the backoff
weight, to the state of the next shorter history.

Every n-gram that occurs at least twice in the training texts has its arc, so
the automaton grows with the corpus and no task holds all of it.  Texts are
dealt to chunks instead, and each chunk asks for the part of the automaton
that its own texts reach, in as many rounds as n-grams are long.  A round adds
up numbers over all chunks: how often n-grams occur, which gives the weights
of their arcs, and what the arcs leaving a state weigh together, which gives
its failure weight.  An n-gram can only occur twice if both that it is made of
do, so others aren't asked for.

Then every text is walked from its first word to its end.  Questions and
answers are sorted keys and numbers in a few packed columns; an answer has no
keys, because its chunk finds the same ones again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from suiro.llm.buffers import row_ranges, run_hashes, text_buffer
from suiro.llm.storage import row_key, stored
from suiro.sources.tables import scan

END = b" "
DISCOUNT = 0.5
CHUNK_BYTES = 1 << 23
MOST_PARTITIONS = 2000
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased and split at ASCII white space, then one end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def mixed(key: np.ndarray) -> np.ndarray:
    """Keys spread evenly over 64 bits, different ones staying different."""
    key = key ^ key >> np.uint64(32)
    key *= np.uint64(0xD6E8FEB86659FD93)
    key ^= key >> np.uint64(32)
    key *= np.uint64(0xD6E8FEB86659FD93)
    return key


def token_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, key)``: keys of the ``tokens`` of all texts in order, and the row each belongs to."""
    end = run_hashes(np.frombuffer(END, np.uint8), np.array([0]), np.array([1]))
    data, offsets = text_buffer(column)
    sizes, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in row_ranges(offsets, 1 << 19, 1 << 12):
        text = LOWER.take(data[offsets[a] : offsets[b]])
        bounds = offsets[a : b + 1] - offsets[a]
        solid = np.concatenate([[False], ~SPACE.take(text), [False]])
        edge = np.zeros(len(text) + 1, bool)
        edge[bounds] = True
        first = np.flatnonzero(solid[1:] & (edge | ~solid[:-1]))
        last = np.flatnonzero(solid[:-1] & (edge | ~solid[1:]))
        ends = np.searchsorted(first, bounds[1:])
        sizes.append(np.diff(ends, prepend=0) + 1)
        keys.append(np.insert(run_hashes(text, first, last), ends, end))
    sizes = np.concatenate(sizes)
    return np.repeat(np.arange(len(sizes)), sizes), mixed(np.concatenate(keys))


def distinct_keys(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, which, first)``: the distinct keys in order, which of them each one is, and where each is first."""
    if not len(key):
        return key, np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Sorting numbers is much faster than sorting places by them, so the low bits make room for the place.
    low = key.min()
    unused, bits = np.uint64(64 - int(key.max() - low).bit_length()), np.uint64(len(key).bit_length())
    high = (key - low << unused if unused < 64 else key - low) >> bits << bits
    place = (np.sort(high | np.arange(len(key), dtype=np.uint64)) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    found = key[place]
    if np.any(found[1:] < found[:-1]):  # some differ in the low bits alone
        place = np.argsort(key, kind="stable")
        found = key[place]
    new = np.concatenate([[True], found[1:] != found[:-1]])
    which = np.empty(len(key), np.int64)
    which[place] = np.cumsum(new) - 1
    return found[new], which, place[new]


def packed(numbers: np.ndarray) -> bytes:
    """8-byte numbers compressed, all their first bytes before all second ones."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    planes = pa.decompress(data, 8 * size, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def squeezed(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their ``text`` compressed, and its ``size`` in bytes: every round moves all texts to their chunks."""
    for batch in texts:
        found = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_pydict(
            {
                **{name: batch[name] for name in batch.schema.names if name != "text"},
                "size": pa.array(map(len, found), pa.int32()),
                "text": pa.array([pa.compress(text, codec="zstd", asbytes=True) for text in found], pa.binary()),
            }
        )


def restored(texts: pa.Table) -> pa.Array:
    pairs = zip(texts["text"].to_pylist(), texts["size"].to_pylist(), strict=True)
    return pa.array([pa.decompress(text, size, codec="zstd", asbytes=True) if size else b"" for text, size in pairs], pa.large_binary())


QUESTIONS = "chunk int, topic int, share int, size int, keys binary, numbers array<binary>"
ANSWERS = "chunk int, topic int, share int, size int, numbers array<binary>, seen bigint, total double"


def question(chunk: int, topic: int, keys: np.ndarray, numbers: tuple[np.ndarray, ...], shares: int) -> pa.Table:
    """Sorted ``keys`` with their ``numbers``, a row for each share of the key space that holds some.

    Keys of different topics have nothing to do with each other.
    """
    share = (keys >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
    edges = np.searchsorted(share, np.arange(shares + 1, dtype=np.uint64))
    filled = np.flatnonzero(np.diff(edges))
    spans = [slice(edges[k], edges[k + 1]) for k in filled]
    return pa.table(
        {
            "chunk": np.full(len(filled), chunk, np.int32),
            "topic": np.full(len(filled), topic, np.int32),
            "share": filled.astype(np.int32),
            "size": np.diff(edges)[filled].astype(np.int32),
            "keys": pa.array([packed(np.diff(keys[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
            "numbers": pa.array([[packed(n[s]) for n in numbers] for s in spans], pa.list_(pa.binary())),
        }
    )


def summed(asked: DataFrame, partitions: int) -> DataFrame:
    """The numbers of each key added up over all chunks, for every chunk that asked.

    For states, whose topics are below zero, the answer is the failure weight
    that their two sums give.  For n-grams it is their count, and 1 for the
    first chunk that asked, which speaks for them from then on, or 0.  The first
    answer of a share also tells how many keys have a first sum above zero, and
    what these sums come to.
    """

    def of(group: pa.Table) -> pa.Table:
        sizes = group["size"].to_pylist()
        edges = np.cumsum([0, *sizes])
        keys = [np.cumsum(unpacked(k, n, np.uint64)) for k, n in zip(group["keys"].to_pylist(), sizes, strict=True)]
        distinct, which, first = distinct_keys(np.concatenate(keys))
        sums = []
        for parts in zip(*group["numbers"].to_pylist(), strict=True):
            numbers = np.concatenate([unpacked(p, n, np.float64) for p, n in zip(parts, sizes, strict=True)])
            sums.append(np.bincount(which, numbers, len(distinct)))
        if group["topic"][0].as_py() < 0:
            kept, covered = sums
            answers = [np.log10(np.maximum(1 - kept, 1e-12) / np.maximum(1 - covered, 1e-12))[which]]
        else:
            speaks = np.zeros(len(which))
            speaks[first] = 1
            answers = [sums[0][which], speaks]
        spans = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        leads = np.arange(len(sizes)) == 0
        return pa.table(
            {
                **{c: group[c] for c in ("chunk", "topic", "share", "size")},
                "numbers": pa.array([[packed(n[s]) for n in answers] for s in spans], pa.list_(pa.binary())),
                "seen": leads * np.count_nonzero(sums[0] > 0),
                "total": leads * sums[0].sum(),
            }
        )

    dealt = asked.repartition(partitions, "topic", "share")
    return stored(dealt.groupBy("topic", "share").applyInArrow(of, ANSWERS), "answers", release=True)


def answered(answers: pa.Table, topic: int, numbers: int) -> list[np.ndarray]:
    """A chunk's answers on one topic, in the order of the keys it asked for."""
    found = answers.filter(pc.equal(answers["topic"], topic)).sort_by("share").select(["size", "numbers"]).to_pylist()
    return [np.concatenate([np.zeros(0), *(unpacked(r["numbers"][i], r["size"], np.float64) for r in found)]) for i in range(numbers)]


class Grams:
    """The n-grams of one length that a chunk asks for.

    ``at`` are the tokens that they end with, ``keys`` the distinct ones,
    ``which`` of these stands at each token, and ``first`` a token for each.
    """

    def __init__(self, at: np.ndarray, key: np.ndarray):
        self.at = at
        self.keys, self.which, first = distinct_keys(key[at])
        self.first = at[first]

    def spread(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """For each of ``size`` tokens the number of the n-gram that it ends, else 0."""
        found = np.zeros(size, numbers.dtype)
        found[self.at] = numbers[self.which]
        return found


class Automaton:
    """The part of the automaton that the texts of one chunk reach, as far as its questions have been answered.

    Per length of n-grams: ``grams``, and ``known``, how often each occurs in
    training.  Per length and token: ``counts``, the same for the n-gram that
    the token ends, and ``chance``, the token's probability on the arc of that
    n-gram where it occurs ``least`` times.
    """

    def __init__(self, texts: pa.Table, answers: pa.Table | None, lengths: int, total: float, distinct: int, least: int):
        self.owner, self.key = token_keys(restored(texts))
        self.least = max(least, 1)
        self.grams = [Grams(np.arange(len(self.key)), self.key)]
        self.known, self.speaks, self.counts, self.chance = [], [], [], []
        for length in range(1, lengths + 1):
            if length > 1:
                self.grams.append(self.longer())
            known, speaks = answered(answers, length, 2)
            n = self.grams[-1].spread(known, len(self.key))
            if length == 1:
                # what discounting frees is shared evenly, unseen tokens included
                freed = DISCOUNT * distinct / total / (distinct + 1) if total else 1.0
                chance = np.maximum(n - DISCOUNT, 0) / max(total, 1) + freed
            else:
                chance = (n - DISCOUNT) / np.maximum(np.roll(self.counts[-1], 1), 1)
            self.known.append(known)
            self.speaks.append(speaks > 0)
            self.counts.append(n)
            self.chance.append(chance)

    def longer(self) -> Grams:
        """The n-grams one token longer than the last, without those that cannot occur often enough."""
        inside = self.owner[1:] == self.owner[:-1]
        if len(self.grams) > 1:
            often = self.counts[-1] >= self.least
            inside &= often[1:] & often[:-1]
        # an n-gram is known by the two that it is without its last and without its first token
        self.key = np.concatenate([self.key[:1], mixed(self.key[:-1] * np.uint64(0x9E3779B185EBCA87) + self.key[1:])])
        return Grams(np.flatnonzero(inside) + 1, self.key)

    def states(self, length: int) -> np.ndarray:
        """Which n-grams of a length can have arcs to longer ones."""
        return self.known[length - 1] >= self.least

    def leaving(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Per state of ``length`` tokens: what the arcs that leave it take of its probability, and
        what the same tokens' probabilities after the next shorter history come to.

        Only arcs that this chunk speaks for are added up, so that each counts once.
        """
        grams, longer = self.grams[length - 1 : length + 1]
        mine = self.speaks[length] & self.states(length + 1)
        end = longer.first[mine]
        state = grams.spread(np.arange(len(grams.keys)), len(self.key))[end - 1]
        sums = [
            np.bincount(state, weight, len(grams.keys)) for weight in (self.known[length][mine] - DISCOUNT, self.chance[length - 1][end])
        ]
        states = self.states(length)
        return sums[0][states] / self.known[length - 1][states], sums[1][states]

    def walk(self, answers: pa.Table) -> np.ndarray:
        """The log10 probability of each token after those before it."""
        found = np.log10(self.chance[0])
        for length in range(1, len(self.grams)):
            states = self.states(length)
            failure = np.zeros(len(states))
            (failure[states],) = answered(answers, -length, 1)
            # no arc leaves an end, so nothing passes from one text to the next
            found[1:] += self.grams[length - 1].spread(failure, len(found))[:-1]
            arc = self.counts[length] >= self.least
            found[arc] = np.log10(self.chance[length][arc])
        return found


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    least: int = 2,
    frequent: float = 2.0**-17,
) -> DataFrame:
    """Scores of ``docs`` under a model of the texts in ``training``, as :func:`score_rows` gives them.

    ``frequent`` has no effect: all n-grams are looked up in the same way.
    """
    asked = docs.select(id_col, text_col, F.lit(True).alias("__asked"), F.lit(False).alias("__learned"))
    named = dict(training.dtypes).get(id_col) == dict(docs.dtypes)[id_col]
    learned = training.select(F.col(id_col) if named else F.lit(None), text_col, F.lit(False), F.lit(True))
    return score_rows(asked.union(learned), F.col("__learned"), F.col("__asked"), id_col, text_col, order, least)


def score_rows(
    rows: DataFrame,
    learned: Column,
    asked: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    least: int = 2,
) -> DataFrame:
    """Scores of the rows that are ``asked`` (all by default) under a model of those that are ``learned``.

    Columns: ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    token frequency with 0.1 added to each count) and ``score`` (by the
    automaton).  Null and blank texts are an end alone.  Without training
    texts all tokens are unknown.  Rows repeated with the same identifier and
    text come back once.  N-grams of two tokens or more count from ``least``
    occurrences.
    """
    size = rows.agg(F.sum(F.octet_length(text_col) + F.lit(1))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    partitions = min(chunks, MOST_PARTITIONS)
    key = row_key(id_col, text_col)
    source = rows.select(
        F.pmod(key, F.lit(chunks)).cast("int").alias("chunk"),
        F.col(id_col).alias("id"),
        key.alias("key"),
        learned.alias("learned"),
        (F.lit(True) if asked is None else asked).alias("asked"),
        F.col(text_col).alias("text"),
    )
    id_type = source.schema["id"].dataType.simpleString()
    source = source.mapInArrow(
        squeezed, f"chunk int, id {id_type}, key bigint, learned boolean, asked boolean, size int, text binary"
    ).repartition(partitions, "chunk")

    def joined(answers: DataFrame) -> PandasCogroupedOps:
        dealt = answers.select("chunk", "topic", "share", "size", "numbers").repartition(partitions, "chunk")
        return source.groupBy("chunk").cogroup(dealt.groupBy("chunk"))

    def begin(texts: pa.Table) -> pa.Table:
        part = Automaton(texts, None, 0, 0.0, 0, least)
        learned = texts["learned"].to_numpy()[part.owner]
        asked = [counted(texts, 1, part.grams[0], learned)]
        if order > 1:
            asked.append(counted(texts, 2, part.longer(), learned))
        return pa.concat_tables(asked)

    def counted(texts: pa.Table, length: int, grams: Grams, learned: np.ndarray) -> pa.Table:
        n = np.bincount(grams.which, learned[grams.at], len(grams.keys))
        return question(texts["chunk"][0].as_py(), length, grams.keys, (n,), chunks)

    answers = summed(source.groupBy("chunk").applyInArrow(begin, QUESTIONS), partitions)
    distinct, total = answers.where("topic = 1").agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0.0))).first()

    def after(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def ask(texts: pa.Table, answers: pa.Table) -> pa.Table:
            part = Automaton(texts, answers, length, total, distinct, least)
            states = part.grams[length - 2].keys[part.states(length - 1)]
            asked = [question(texts["chunk"][0].as_py(), 1 - length, states, part.leaving(length - 1), chunks)]
            if length < order:
                asked.append(counted(texts, length + 1, part.longer(), texts["learned"].to_numpy()[part.owner]))
            return pa.concat_tables(asked)

        return ask

    for length in range(2, order + 1):
        # failure weights are only needed for the walk
        answers = answers.unionByName(summed(joined(answers.where("topic > 0")).applyInArrow(after(length), QUESTIONS), partitions))

    norm = float(np.log10(total + 0.1 * (distinct + 1)))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        part = Automaton(texts, answers, order, total, distinct, least)
        owner, n, rows = part.owner, part.counts[0], len(texts)
        found = pa.table(
            {
                "id": texts["id"],
                "n_tokens": np.bincount(owner, minlength=rows),
                "n_known": np.bincount(owner[n > 0], minlength=rows),
                "train_tokens": np.full(rows, int(total)),
                "base_score": np.bincount(owner, np.log10(n + 0.1) - norm, rows),
                "score": np.bincount(owner, part.walk(answers), rows),
            }
        )
        wanted = np.flatnonzero(texts["asked"].to_numpy())
        _, first = np.unique(texts["key"].to_numpy()[wanted], return_index=True)
        return found.take(wanted[first])

    scores = joined(answers).applyInArrow(
        score, f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
    return scores.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every stored document, learned from all but a held-out tenth."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0, F.lit(False))
    docs = scan(spark, root, "documents", ["doc_id", "text"])
    return score_rows(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
