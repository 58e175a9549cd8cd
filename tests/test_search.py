"""Search, embedding, ranking and JSON helpers on hand-built inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math

import numpy as np
import pytest
from suiro.plans import search

AS_OF = dt.datetime(2024, 3, 31, 18)
DAY = 86_400
NOW = int(AS_OF.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture(scope="module")
def items(spark):
    # Made-up collection around a query at (1, 0).
    rows = [
        ("A", "a", NOW - 1 * DAY, [1.0, 0.0], 1),
        ("B", "b", NOW - 1 * DAY, [0.0, 1.0], 1),
        ("C", "c", NOW - 2 * DAY, [0.0, -1.0], 1),
        ("D", "d", NOW - 3 * DAY, [1.0, 0.0], 1),
        ("E", "e", NOW + 1 * DAY, [-1.0, 0.0], 2),
    ]
    return spark.createDataFrame(rows, "id string, title string, published_at bigint, embedding array<float>, batch_id bigint")


@pytest.mark.parametrize("n,expected", [(3, ["A", "B", "C"]), (4, ["A", "B", "C", "E"])])
def test_search_golden(items, n, expected):
    hits = search.search(items, [1.0, 0.0], n=n, as_of=AS_OF).collect()
    assert [h["id"] for h in hits] == expected
    assert [h["rank"] for h in hits] == list(range(1, n + 1))
    assert [h["distance"] for h in hits][:3] == [0.0, 2.0, 2.0]


def bigram_vector_by_hand(text):
    if text is None or len(text) < 2:
        return None
    counts = [0] * 64
    for i in range(len(text) - 1):
        digest = hashlib.md5(text[i : i + 2].encode("utf-8")).hexdigest()
        counts[int(digest[:8], 16) % 64] += 1
    norm = math.sqrt(sum(c * c for c in counts))
    return [np.float32(c / norm) for c in counts]


def test_hits_json_form(spark, items):
    hits = spark.createDataFrame([("q", 2, "B", 2.0), ("q", 1, "A", 0.0)], "k string, rank int, id string, distance double")
    out = search.hits_as_json(hits, items, "k").first()["result"]
    parsed = json.loads(out)
    assert [h["id"] for h in parsed] == ["A", "B"]
    assert set(parsed[0]) == {"id", "title", "publishedAt", "distance"}
    assert parsed[0]["publishedAt"] == dt.datetime.fromtimestamp(NOW - DAY, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def test_approx_knn_join_recall(spark, sf001):
    approx = search.approx_knn_join(spark, sf001).collect()
    exact = {(r["request_id"], r["id"]) for r in search.knn_join(spark, sf001).collect()}
    got = {(r["request_id"], r["id"]) for r in approx}
    assert len(got & exact) >= 0.9 * len(exact)
    ranks = {}
    for r in approx:
        ranks.setdefault(r["request_id"], []).append((r["rank"], r["distance"], r["id"]))
    for hits in ranks.values():
        hits.sort()
        assert [h[0] for h in hits] == list(range(1, len(hits) + 1))
        assert [(h[1], h[2]) for h in hits] == sorted((h[1], h[2]) for h in hits)
