"""Ranked lexical search against a plain loop over all pairs."""

from __future__ import annotations

import math
import re

from suiro.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs: list[tuple], items: dict, most: int) -> set[tuple]:
    split = [(i, TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for i, text in docs]
    count, size = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    found = set()
    for item, text in items.items():
        scores = []
        for i, words in split:
            score = 0
            for term in set(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))):
                if often := words.count(term):
                    holding = sum(term in t for _, t in split)
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding + 1)))
                    score += weight * (10**9 * often // (1000 * often + 8 * (10 + 90 * len(words) * count // size)))
            if score:
                scores.append((-score, i is None, i or 0, i))
        found |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:most], 1)}
    return found


def test_search_equals_all_pairs(spark, odd_docs, no_docs):
    # Made-up texts: ties, repeated rows, letters outside ASCII and a term said thousands of times.
    items = {1: "The lazy DOG, the river?", 2: "été çà ☃ word", 3: None, 4: "...", 5: "Ünknown ÉTÉ 123", 6: "an id x" + "x" * 2999}
    rows = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for most in (2, 10):
        assert set(map(tuple, lexical.search(odd_docs, rows, most=most).collect())) == plain(docs, items, most)
    assert lexical.search(no_docs, rows).count() == 0
    assert lexical.search(odd_docs, rows.limit(0)).count() == 0


def test_blocks_and_tiles_change_nothing(spark, monkeypatch):
    # Made-up words over a small alphabet, so that many scores tie.
    docs = [(i, " ".join("abcde"[(i * k) % 5] * (1 + k % 2) for k in range(i % 7))) for i in range(60)]
    items = {i: "a bb c"[: i + 1] for i in range(6)}
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 4)
    monkeypatch.setattr(lexical, "TILE_CELLS", 8)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    found = lexical.search(frame, spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert set(map(tuple, found.collect())) == plain(docs, items, 10)
