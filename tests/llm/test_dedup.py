"""Exact duplicates, near duplicates and repeated sentences."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from suiro.llm import exact, repeats, simhash
from suiro.llm.components import connected_components


def test_exact_duplicates_equal_grouping_by_text(spark, odd_docs):
    found = exact.exact_duplicates(odd_docs, keep="largest", runs=8, fan_in=2).collect()
    groups = {}
    for r in odd_docs.collect():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    want = sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids)) for ids in groups.values() for i in ids
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_exact_duplicates_match_sql(spark, duck_documents):
    docs, con = duck_documents
    names = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    want = sorted(con.execute(f"SELECT {', '.join(names)} FROM ({exact.DUPLICATE_DOCUMENTS_SQL})").fetchall())
    assert sorted(map(tuple, exact.exact_duplicates(docs, keep="largest").select(*names).collect())) == want


@pytest.fixture
def duck_documents(spark):
    import duckdb
    import pandas as pd

    rows = pd.DataFrame({"doc_id": range(40), "text": [None if i % 9 == 0 else f"text {i % 7}" for i in range(40)]})
    con = duckdb.connect()
    con.register("documents", rows)
    return spark.createDataFrame(list(rows.itertuples(index=False, name=None)), "doc_id bigint, text string"), con


def test_dropping_duplicates_keeps_every_text_and_column(odd_docs, no_docs):
    left = exact.drop_exact_duplicates(odd_docs, keep="largest")
    assert left.columns == odd_docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in odd_docs.collect()})
    assert exact.drop_exact_duplicates(no_docs).count() == 0


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)] + [(201, 200), (200, 201)]
    random.Random(3).shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 109)} | {200: 200, 201: 200}


def test_tiles_give_the_components_of_all_pairs(spark):
    values = np.random.default_rng(5).integers(0, 1 << 62, 60, dtype=np.uint64)
    near = values[:30] ^ np.uint64(0b1011)
    points = np.unique(np.concatenate([values, near, near[:10] ^ np.uint64(0b11100000)]))
    rows = spark.createDataFrame([(int(v.view(np.int64)),) for v in points], "fp bigint")
    found = dict(connected_components(simhash.near_links(rows, 4, tile_rows=4)).collect())
    label = np.arange(len(points))
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 4
    for _ in points:
        label = np.where(close, label[None, :], len(points)).min(axis=1)
    signed = points.view(np.int64)
    want = {frozenset(signed[label == c].tolist()) for c in np.unique(label) if (label == c).sum() > 1}
    classes = {}
    for node, root in found.items():
        classes.setdefault(root, set()).add(node)
    assert {frozenset(c) for c in classes.values()} == want


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].component_id == by_id[2].component_id == 1
    assert {by_id[i].component_id for i in (3, 4, 5)} == {3} and by_id[3].fingerprint == "0" * 16
    assert by_id[7].fingerprint == f"{simhash.fingerprint('word ' * 30_000):016x}"
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3, 6, 7, 8]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    text = "One two\tTHREE four five\nsix two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)


def test_repeated_sentences_leave_later_documents(spark, odd_docs, no_docs):
    # Made-up prose; the shared passage begins in the middle of a line.
    passage = "Every morning the old ferry crosses the bay with letters and bread. Nobody on board remembers when it began doing that."
    rows = [(1, f"Something first {passage} End one."), (2, f"Other words here. {passage} End two."), (3, "A clean text of its own.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    (found,) = repeats.drop_repeats(docs).collect()
    assert found.doc_id == 2 and found.first_ids == [1]
    for span in found.removed:
        assert rows[1][1][span.start : span.start + span.length].strip() in passage
    assert "Nobody on board" not in found.text and found.text.startswith("Other words here.")
    changed = {r.doc_id for r in repeats.drop_repeats(odd_docs).collect()}
    assert changed == {1, 2}  # the first text repeats its own sentence
    assert repeats.drop_repeats(no_docs).count() == 0


def test_repeated_passages_go_whole_wherever_sentences_begin(spark):
    # Made-up prose: short sentences only, a passage inside longer sentences, and one that begins and ends in mid-sentence.
    short = "Rain fell. Nobody came. The shop was shut. We went home."
    inner = "the lamp above the harbour gate burned all night"
    ragged = "carried the heavy chest up the stairs. Then it rained. They left the house before the morning bell"
    rows = [
        (1, f"It began early. {short} That was Monday."),
        (2, f"Another tale. {short} So it ended."),
        (3, f"Some say {inner} and others do not."),
        (4, f"My aunt swore {inner} until the war."),
        (5, f"Two brothers {ragged} rang."),
        (6, f"Old servants {ragged} had called."),
    ]
    found = {r.doc_id: r for r in repeats.drop_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: (r.text, r.first_ids) for i, r in found.items()} == {
        2: ("Another tale. So it ended.", [1]),
        4: ("My aunt swore until the war.", [3]),
        6: ("Old servants had called.", [5]),
    }


def test_removed_passages_stay_whole_in_the_documents_named(spark):
    # Made-up texts over few words: shared passages that overlap, copies, near copies and repeats within a text.
    chance = random.Random(5)
    stock = [" ".join(f"w{chance.randint(0, 400)}" for _ in range(chance.randint(9, 40))) for _ in range(12)]
    texts = [" ".join(chance.choice(stock) if chance.random() < 0.4 else f"u{chance.randint(0, 10**6)}" for _ in range(12)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[7], texts[9].upper(), "one two three", "one two three"]
    texts += ["a b c d e f g h", "x a b c d e f g h i j k l", "e f g h i j k l"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in repeats.drop_repeats(docs).collect()}

    count = Counter(w for text in texts for w in eight_words(text))
    left = [Counter(w for piece in pieces_left(t, found[i].removed if i in found else []) for w in eight_words(piece)) for i, t in enumerate(texts)]
    for i, row in found.items():
        for start, length in row.removed:
            for lost in eight_words(texts[i][start : start + length]):
                # words where two repeated passages meet may stand together only once
                assert count[lost] == 1 or any(lost in left[keeper] for keeper in row.first_ids)
    still = sum(left, Counter())
    assert all(still[w] for w, n in count.items() if n > 1)
    # nearly all repeated windows are gone from all places but one
    assert sum(n - 1 for n in still.values()) < 0.1 * sum(n - 1 for n in count.values())
    assert not any(all(count[w] == 1 for w in eight_words(texts[i])) for i in found)


def eight_words(text):
    words = text.lower().split()
    return [tuple(words[i : i + 8]) for i in range(len(words) - 7)]


def pieces_left(text, removed):
    """What stands between removed passages."""
    pieces, at = [], 0
    for start, length in removed:
        pieces.append(text[at:start])
        at = start + length
    return [*pieces, text[at:]]


def test_windows_have_equal_ranks_if_their_words_are_equal():
    # Made-up texts: other white space and capitals, one word said over and over, too few words, none.
    texts = ["One two\u3000three four", "zero ONE  two\nthree four five", "no " + "so " * 6, "\u0130 s \u017f t u", "one two", "", None]
    want = []
    for row, text in enumerate(texts):
        words = (text or "").lower().split()
        found = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        want += [(row, i, found[i], i > 0 and found[i] == found[i - 1]) for i in range(len(found))]
    (row, start, rank, steady), = repeats.Windows(3, 100).found(pa.array(texts))
    assert list(zip(row, start, steady, strict=True)) == [(r, i, s) for r, i, _, s in want]
    assert len({(w[2], int(k)) for w, k in zip(want, rank, strict=True)}) == len({w[2] for w in want}) == len(set(rank.tolist()))
