"""Removal of repeated byte strings against a plain search for every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from suiro.llm import repeats, suffixes


def plain(texts: list[str | None], length: int) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + length] for text in data for i in range(len(text) - length + 1))
    found = []
    for text in data:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        starts = [i for i in range(len(text)) if gone[i] and (not i or not gone[i - 1])]
        runs = tuple((a, gone.index(0, a) - a) for a in starts)
        found.append((len(text), bytes(b for i, b in enumerate(text) if not gone[i]), runs))
    return found


def removed(spark, texts, length):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = suffixes.remove_repeats(rows, length=length).collect()
    return [(r.n_bytes, bytes(r.kept), tuple(map(tuple, r.removed))) for r in sorted(found)]


@pytest.mark.parametrize("length", [1, 6, 15, 120])
def test_removal_equals_a_plain_search(spark, length):
    # Made-up texts over few letters, with shared passages around the length, copies and overlapping repeats.
    draw = random.Random(length)

    def made(size):
        return "".join(draw.choice("abcé") for _ in range(size))

    passages = [made(length + k) for k in (-1, 0, 1, 7, 60)]
    texts = [made(draw.randrange(2 * length)) + draw.choice(passages) + made(draw.randrange(2 * length)) for _ in range(40)]
    texts += [None, "", texts[0], texts[0], "ab" * length, "x" * (length + 3), passages[1]]
    assert removed(spark, texts, length) == plain(texts, length)


def test_odd_tables(odd_docs, no_docs):
    found = suffixes.remove_repeats(odd_docs).collect()
    want = plain([r.text for r in odd_docs.collect()], 200)
    assert sorted((r.n_bytes, bytes(r.kept)) for r in found) == sorted(w[:2] for w in want)
    assert suffixes.remove_repeats(no_docs).count() == 0


def test_stretches_meet_their_texts_by_a_shuffle(spark):
    # Made-up texts: a passage shared by different texts, a text with a copy, and a short one.
    draw = random.Random(3)
    shared, *own = ("".join(draw.choice("abcd") for _ in range(50)) for _ in range(6))
    texts = [*(text + shared for text in own), own[0] + shared, "short"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    thresholds = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in thresholds:
        spark.conf.set(name, "-1")  # as for stretches too large to broadcast
    try:
        found = suffixes.remove_repeats(rows, length=20)
        got = {r.doc_id: (r.n_bytes, bytes(r.kept), tuple(map(tuple, r.removed))) for r in found.collect()}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in thresholds:
            spark.conf.unset(name)
    assert [got[i] for i in range(len(texts))] == plain(texts, 20)
    assert "SortMergeJoin" in plan


def shuffled_bytes(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    found = [files.apply(i) for i in range(files.size())]
    return sum(f.length() for f in found if f.getName().startswith("shuffle_"))


@pytest.mark.parametrize("remove", [suffixes.remove_repeats, repeats.drop_repeats])
def test_shuffles_are_freed_once_their_result_is_stored(spark, remove):
    # Made-up texts of random words, each with a passage that all share.
    draw = random.Random(5)
    shared, *own = (" ".join(f"{draw.getrandbits(40):x}" for _ in range(400)) for _ in range(41))
    rows = spark.createDataFrame([(i, text + " " + shared) for i, text in enumerate(own)], "doc_id bigint, text string")
    before = shuffled_bytes(spark)
    found = remove(rows)
    assert shuffled_bytes(spark) - before < 20_000
    assert found.count() >= 39
