"""Learned models: language, quality and log-probabilities."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from suiro.llm import langid, quality, scoring


@pytest.fixture(scope="module")
def prose(spark):
    """Made-up texts in two invented languages, with quality labels; shouted texts are bad."""
    chance = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "ta", "re"], "bb": ["sch", "ung", "ver", "ich", "ber"]}
    rows = []
    for i in range(240):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(chance.choices(syllables[lang], k=chance.randint(1, 3))) for _ in range(40)]
        good = i % 5 != 0
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), lang, int(good)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")


def test_language_of_held_out_texts(prose, odd_docs, no_docs):
    model = langid.fit(prose.where("doc_id % 4 <> 2"), per_language=50)
    found = {r.doc_id: r for r in langid.detect(prose, model).collect()}
    held_out = prose.where("doc_id % 4 = 2").collect()
    assert np.mean([found[r.doc_id].lang_pred == r.lang for r in held_out]) > 0.95
    odd = {r.doc_id: r for r in langid.detect(odd_docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 and odd[i].rejected for i in (3, 4, 5))
    assert odd[6].lang_pred in ("aa", "bb") and all(0 <= r.score <= 1 for r in odd.values())
    assert langid.detect(no_docs, model).count() == 0
    unknowing = langid.fit(no_docs)
    assert {r.lang_pred for r in langid.detect(odd_docs, unknowing).collect()} == {"und"}


def test_dropping_low_quality_keeps_every_good_row(prose, no_docs):
    # made-up copies that differ in a column other than the text
    rows = prose.unionByName(prose.withColumn("lang", F.lit("copy")))
    labels = prose.select("doc_id", "quality")
    left = quality.drop_low_quality(rows, labels).collect()
    good = {r.doc_id for r in quality.score(prose, quality.fit(prose, labels.where(~quality.fifth()))).where("score >= 0.3").collect()}
    assert sorted(r.doc_id for r in left) == sorted([*good, *good]) and 0 < len(good) < 240
    assert quality.drop_low_quality(no_docs, labels).count() == 0


def test_quality_of_held_out_texts(prose, odd_docs, no_docs):
    labels = prose.select("doc_id", "quality")
    model = quality.fit(prose, labels.where("doc_id % 3 <> 0"))
    found = {r.doc_id: r.score for r in quality.score(prose, model).collect()}
    held_out = [r for r in prose.collect() if r.doc_id % 3 == 0]
    assert np.mean([(found[r.doc_id] >= 0.3) == bool(r.quality) for r in held_out]) > 0.95
    odd = quality.score(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.score(no_docs, model).count() == 0
    unlearned = quality.fit(prose, labels.limit(0))
    assert {r.score for r in quality.score(no_docs.unionByName(odd_docs), unlearned).collect()} == {0.5}


def test_quality_of_a_text_is_the_same_alone_and_among_others(prose):
    model = quality.fit(prose, prose.select("doc_id", "quality"))
    together = {r.doc_id: r.score for r in quality.score(prose.coalesce(1), model).collect()}
    for i in (0, 7, 120):
        (alone,) = quality.score(prose.where(f"doc_id = {i}"), model).collect()
        assert alone.score == pytest.approx(together[i], abs=1e-12)


@pytest.mark.parametrize("frequent", [2.0**-17, 0.02, 1.0])
def test_scores_match_counts_and_sum_to_one(spark, frequent):
    # Made-up texts over a few words, so that every order has frequent n-grams.
    chance = random.Random(2)
    texts = [" ".join(chance.choices(["a", "b", "c", "Dd"], [5, 3, 2, 1], k=12)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = Backoff(texts)
    for found in scoring.score_texts(docs, docs, frequent=frequent).collect():
        tokens = scoring.tokens(texts[found.doc_id])
        base = sum(math.log10((model.counts[(t,)] + 0.1) / (model.total + 0.1 * (model.distinct + 1))) for t in tokens)
        assert (found.n_tokens, found.n_known, found.train_tokens) == (len(tokens), len(tokens), model.total)
        assert found.base_score == pytest.approx(base)
        assert found.score == pytest.approx(model.score(tokens))
    words = [*(g[0] for g in model.counts if len(g) == 1), b"unseen"]
    for history in [(), *(g for g, n in model.counts.items() if len(g) < 3 and n > 1 and scoring.END not in g)]:
        assert sum(model.chance(history, word) for word in words) == pytest.approx(1)


def test_ngrams_seen_twice_count_in_a_large_corpus(spark):
    # Made-up words; one pair of them occurs twice among 200,000 tokens.
    filler = [(i, " ".join(f"w{(i * 7919 + j * j) % 5003}" for j in range(1000))) for i in range(200)]
    rows = [*filler, (1000, "salt harbour"), (1001, "salt harbour"), (1002, "salt"), (1003, "harbour")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "salt harbour"), (2, "harbour salt")], "doc_id bigint, text string")
    model = Backoff([text for _, text in rows])
    found = {r.doc_id: r.score for r in scoring.score_texts(asked, docs).collect()}
    assert found[1] == pytest.approx(model.score(scoring.tokens("salt harbour")))
    assert found[2] == pytest.approx(model.score(scoring.tokens("harbour salt")))
    assert found[1] > found[2] + 2


def test_chunks_share_one_model(spark, monkeypatch):
    # Made-up texts, dealt to so many chunks that most n-grams are spread over several.
    monkeypatch.setattr(scoring, "CHUNK_BYTES", 200)
    chance = random.Random(3)
    texts = [" ".join(chance.choices(["a", "b", "c", "d"], [5, 3, 2, 1], k=12)) for _ in range(60)]
    model = Backoff(texts[:50])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = scoring.score_rows(rows, F.col("doc_id") < 50).collect()
    assert len(found) == 60 and {r.train_tokens for r in found} == {model.total}
    for row in found:
        assert row.score == pytest.approx(model.score(scoring.tokens(texts[row.doc_id])))


def test_ngrams_are_counted_in_few_bytes():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 300_000, np.uint64))
    asked = scoring.question(0, 2, keys, (np.ones(len(keys)),), 20)
    assert asked.nbytes < 7 * len(keys)


class Backoff:
    """The same model by recursion over plain dictionaries."""

    def __init__(self, texts, order=3):
        self.order, self.counts, self.after = order, Counter(), {}
        for found in map(scoring.tokens, texts):
            self.counts.update(tuple(found[i : i + k]) for k in range(1, order + 1) for i in range(len(found) - k + 1))
        for gram, n in self.counts.items():
            if len(gram) > 1 and n > 1:
                self.after.setdefault(gram[:-1], []).append(gram[-1])
        self.total = sum(n for gram, n in self.counts.items() if len(gram) == 1)
        self.distinct = sum(len(gram) == 1 for gram in self.counts)

    def chance(self, history, word):
        if not history:
            freed = 0.5 * self.distinct / self.total / (self.distinct + 1)
            return max(self.counts[(word,)] - 0.5, 0) / self.total + freed
        seen = self.after.get(history, [])
        if word in seen:
            return (self.counts[(*history, word)] - 0.5) / self.counts[history]
        left = 1 - sum(self.counts[(*history, w)] - 0.5 for w in seen) / self.counts[history] if seen else 1
        return left / (1 - sum(self.chance(history[1:], w) for w in seen)) * self.chance(history[1:], word)

    def score(self, tokens):
        return sum(math.log10(self.chance(tuple(tokens[max(0, i - self.order + 1) : i]), t)) for i, t in enumerate(tokens))


def test_scores_of_odd_rows(odd_docs, no_docs):
    found = scoring.score_texts(odd_docs, odd_docs).collect()
    assert len(found) == odd_docs.select("doc_id", "text").distinct().count()
    assert {r.n_tokens for r in found if r.doc_id in (3, 4, 5)} == {1}
    unlearned = scoring.score_texts(odd_docs, no_docs).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and r.base_score == pytest.approx(0) for r in unlearned)
