"""Anchors, neighbours and likeness against plain models."""

import hashlib
import random

import pytest

from counterbook.llm.syncmers import edited_fingerprints, with_anchors, with_next

WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen".split()


def test_anchors_do_not_depend_on_their_surroundings(spark):
    passage = " ".join(WORDS)
    df = spark.createDataFrame([(1, passage), (2, f"before it {passage} after"), (3, "漢字漢字かなかな交じ"), (4, "")], "id int, t string")
    found = {r.id: {(a.at, a.hash) for a in r.a} for r in with_anchors(df, "t", "a").collect()}
    assert found[1] and {(at + 2, h) for at, h in found[1]} <= found[2]
    assert len(found[3]) >= 1 and len(found[4]) == 1


@pytest.mark.parametrize("rows_each", [500, 3])
def test_next_document(spark, rows_each):
    ids = [5, -3, 900, 12, 13, 14, 15, 7_000_000_000, 77, 78, 1]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id bigint, text string")
    down = sorted(ids, reverse=True)
    want = {i: f"text {j}" for i, j in zip(down, down[1:] + down[:1])}
    assert {r.doc_id: r.next_text for r in with_next(docs, ["text"], rows_each).collect()} == want


def test_edits(spark):
    texts = {9: " ".join(WORDS * 3), 8: " ".join(WORDS * 3), 7: None, 6: "é", 5: "a b c d e", 4: "x " * 5000, 3: "some other words that nothing else has in it"}
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id bigint, text string, print string, hash int")
    got = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    for i, t in texts.items():
        t, after = t or "", texts.get(i - 1, texts[9]) or ""
        half = len(t) // 2
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256((t[:len(t) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[9].fingerprint == got[8].fingerprint and got[9].near_next == 1 and got[3].near_next == 0


def test_repeated_null_and_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert edited_fingerprints(docs).count() == 5
    assert edited_fingerprints(docs.limit(1)).first().near_next == 1
    assert edited_fingerprints(docs.limit(0)).count() == 0


def test_a_short_passage_in_long_texts_counts(spark):
    rng = random.Random(3)  # made-up words
    words = lambda n: " ".join(str(rng.getrandbits(40)) for _ in range(n))
    passage = words(200)
    docs = spark.createDataFrame([(2 * i + j, f"{words(9000 + 50 * j)} {passage} {words(9000)}") for i in range(4) for j in (0, 1)],
                                 "doc_id bigint, text string")
    assert all(0 < r.near_next < 0.05 for r in edited_fingerprints(docs).collect())
