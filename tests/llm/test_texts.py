"""Encoding, document fingerprints, mixing and address rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from suiro.llm import bpe, minhash, mixing, urls


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_those_of_tiktoken(odd_docs, no_docs, ranks):
    import tiktoken

    known = {t: i for i, t in enumerate(bpe.Vocabulary(ranks).tokens)}
    theirs = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=known, special_tokens={})
    docs = odd_docs.drop("ids")
    extra = ["a\x1cb \x1f c", "  lead  and trail  ", "<|endoftext|>", "naïve space ½ ٣ 数字 \U0001f600", "aaaaaaaaab" * 40, "I'LL i'll 'sit"]
    more = docs.limit(1).withColumn("text", F.explode(F.array(*map(F.lit, extra))))
    rows = bpe.decode(bpe.encode(docs.unionByName(more), ranks, decoded="checked"), ranks).collect()
    assert len(rows) == docs.count() + len(extra)
    for row in rows:
        assert bpe.unpack(row.ids) == theirs.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        assert row.checked == row.decoded
    assert bpe.encode(no_docs.drop("ids"), ranks).count() == 0
    with pytest.raises(ValueError, match="ids already"):
        bpe.encode(odd_docs, ranks)


def test_fingerprints_follow_order_and_edits(spark):
    words = [f"word{i}" for i in range(300)]
    texts = {"same": words, "edited": words[:280] + ["new"] * 20, "moved": words[150:] + words[:150], "other": words[::-1]}
    rows = spark.createDataFrame([("own", " ".join(words)), *((k, " ".join(v)) for k, v in texts.items())], "name string, text string")
    prints = minhash.fingerprint(rows)
    own = prints.where("name = 'own'").select(F.col("fingerprint").alias("own"))
    near = dict(prints.crossJoin(own).select("name", minhash.likeness(F.col("own"), F.col("fingerprint"))).collect())
    assert near["same"] == 1
    assert near["edited"] > 0.6 > near["moved"] > near["other"] == 0


def test_repeated_words_count_each_time(spark):
    rows = spark.createDataFrame([(n, "la " * n) for n in (5, 6, 4000)], "n int, text string")
    prints = dict(minhash.fingerprint(rows).select("n", "fingerprint").collect())
    assert len(set(prints.values())) == 3 and prints[4000].count(".") == 31


def test_edited_copies_of_odd_rows(odd_docs, no_docs):
    import hashlib

    rows = {(r.doc_id, r.text): r for r in odd_docs.collect() if r.doc_id is not None}
    found = {r.doc_id: r for r in minhash.edited_fingerprints(odd_docs.where("doc_id is not null")).collect()}
    order = sorted(rows, key=lambda k: -k[0])
    assert len(found) == len(order)
    for i, (doc_id, text) in enumerate(order):
        text, after = text or "", order[(i + 1) % len(order)][1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].n_chars == len(text)
    assert found[2].near_next == 1  # the next document is its copy
    assert minhash.edited_fingerprints(odd_docs).count() == len(order) + 1
    assert minhash.edited_fingerprints(no_docs).count() == 0


def test_raking_meets_the_targets(spark):
    cells = spark.createDataFrame([("a", "x", 600), ("a", "y", 200), ("b", "x", 100), ("b", None, 100)], "source string, lang string, tokens bigint")
    targets = {
        "source": spark.createDataFrame([("a", 300.0), ("b", 100.0)], "source string, target double"),
        "lang": spark.createDataFrame([("x", 250.0), ("y", 100.0), (None, 50.0)], "lang string, target double"),
    }
    fitted = mixing.rake(cells, targets, tolerance=1e-4, most_rounds=30).collect()
    for dimension, wanted in targets.items():
        for value, target in wanted.collect():
            assert sum(r.tokens * r.p for r in fitted if r[dimension] == value) == pytest.approx(target, rel=0.02)


def test_mix_keeps_columns_and_survives_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix(odd_docs, budget=1.0, power=1.0)
    assert mixed.columns == [*odd_docs.columns, "topic", "p"]
    assert mixed.count() == odd_docs.count()  # all of every cell is wanted
    assert mixing.mix(odd_docs, budget=1.0, power=1.0, columns=["doc_id"]).columns == ["doc_id", "topic", "p"]
    assert mixing.mix(no_docs).count() == 0
    half = odd_docs.crossJoin(odd_docs.sparkSession.range(300)).withColumn("doc_id", F.col("id"))
    share = mixing.mix(half, ["source"], budget=0.5, power=1.0).count() / half.count()
    assert 0.4 < share < 0.6


def test_address_rules(spark):
    # Made-up addresses.
    cases = {
        "https://example.com/en/a": ("example.com/en/", "block"),
        "https://WWW.Example.com/en/a?x=/es/": ("www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://notexample.com/en/a": ("com/", "allow"),
        "http://b.net/es/1": ("net/es/", "block"),
        "http://b.net/ES/1": (None, "allow"),
        "http://b.net?u=http://c.net/es/": (None, "allow"),
        "http://x.com": (None, "allow"),
        "no address": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    found = {r.page_id: r for r in urls.judge(pages, urls.SITE_RULES).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(len(cases))] == list(cases.values())
    assert (found[1].host, found[1].path) == ("www.example.com", "/en/a")
    assert found[8].host == found[10].path == ""
    assert urls.judge(pages.limit(0), urls.SITE_RULES).count() == 0
