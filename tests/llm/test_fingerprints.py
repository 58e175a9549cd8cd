"""Order-sensitive fingerprints against a plain version, and what they notice."""

from __future__ import annotations

import random
import re
import struct
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from suiro.llm import minhash


def chained(*values: bytes) -> int:
    """The 64-bit hash of several columns, as a signed number."""
    found = 42
    for value in values:
        found = xxhash.xxh64_intdigest(value, found)
    return signed(found)


def signed(x: int) -> int:
    return (x + (1 << 63)) % (1 << 64) - (1 << 63)


def plain_fingerprint(text: str | None) -> str:
    words = [w.encode() for w in re.split(r"[\x20\x09-\x0D]+", (text or "").strip(" "))]
    seen, kmers = defaultdict(int), []
    for place in range(len(words)):
        kmer = signed(chained(*words[place : place + 2]) << 26) >> 26
        seen[kmer] += 1
        if seen[kmer] > 1:
            kmer = signed(chained(struct.pack("<q", kmer), struct.pack("<i", seen[kmer] - 1)) << 26) >> 26
        kmers.append((kmer, place))
    kmers.sort()
    entries, done = [], set()
    for i, (kmer, _) in enumerate(kmers):
        bucket = kmer % (1 << 38) >> 33
        if bucket not in done:
            done.add(bucket)
            pair = sorted([kmers[i], kmers[(i + 1) % len(kmers)]], key=lambda x: x[1])
            entries.append(f"{bucket:02x}{chained(*(struct.pack('<q', k) for k, _ in pair)) % (1 << 64):016x}"[:8])
    return ".".join(entries)


def test_fingerprints_equal_a_plain_version(spark):
    # Made-up texts: none, blank, one word, repeated words, other scripts, and random ones of many lengths.
    rng = random.Random(5)
    texts = [None, "", "  ", "\tone", "one", "one one", "so " * 300, "語 é 語 é 語"]
    texts += [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n)) for n in (2, 3, 9, 40, 500)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in minhash.fingerprint(rows).collect():
        assert row.fingerprint == plain_fingerprint(row.text), row.text


@pytest.mark.parametrize("words", [20, 40, 320])
def test_swapped_halves_change_texts_of_any_length(spark, words):
    # Made-up texts of numbered words.
    rows = []
    for n in range(200):
        text = [f"w{n}x{i}" for i in range(words)]
        rows.append((" ".join(text), " ".join(text[words // 2 :] + text[: words // 2])))
    both = minhash.fingerprint(minhash.fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    assert both.agg(F.avg(minhash.likeness(F.col("fa"), F.col("fb")))).first()[0] < 0.56
