"""Suffix arrays and cut passages equal those of plain models."""

import random

import numpy as np
import pytest

from counterbook.llm import suffix_dedup
from counterbook.llm.suffix_array import suffix_array
from counterbook.llm.suffix_dedup import without_repeats


def test_suffix_array():
    rng = np.random.default_rng(2)
    for n in [*range(12), 50, 300, 301, 302]:
        for letters in (1, 2, 5, 200):
            text = rng.integers(1, letters + 1, n)
            assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_suffixes_in_order_of_their_beginnings():
    rng = np.random.default_rng(3)
    for n in [*range(12), 50, 301, 302, 303]:
        for letters in (1, 2, 5):
            text = rng.integers(1, letters + 1, n)
            text[n // 2:n // 2 + n // 4] = text[:n // 4]
            for depth in (1, 3, 4, 10, 50):
                order = suffix_array(text, depth).tolist()
                begins = [text[i:i + depth].tolist() for i in order]
                assert sorted(order) == list(range(n)) and begins == sorted(begins)


def plain(rows, length):
    least = {}
    data = [((-(1 << 63) if i is None else i), i, (t or "").encode()) for i, t in rows]
    for key, _, b in data:
        for i in range(len(b) - length + 1):
            s = b[i:i + length]
            least[s] = min(key, least.get(s, key))
    out = []
    for key, doc, b in data:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if least[b[i:i + length]] < key:
                gone[i:i + length] = [True] * length
        starts = [i for i, g in enumerate(gone) if g and not (i and gone[i - 1])]
        spans = [(s, next((j for j in range(s, len(b)) if not gone[j]), len(b)) - s) for s in starts]
        out.append((doc is not None, doc or 0, len(b), bytes(c for c, g in zip(b, gone) if not g), spans))
    return sorted(out)


def made_up_rows():
    """Random letters with shared passages, copies, periods and texts about as long as a match."""
    rng = random.Random(9)
    word = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    shared = [word(n) for n in (30, 49, 50, 51, 80, 400)]
    texts = ["".join(rng.choice([word(rng.randint(0, 90)), rng.choice(shared)]) for _ in range(rng.randint(0, 9))) for _ in range(80)]
    texts += [None, "", texts[3], texts[3], "ab" * 400, "ba" * 300, "a" * 500, "x" + "a" * 70, "a" * 49, "a" * 50, "\0" * 120, "\0" * 130]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    return [*rows, (None, shared[5]), (None, shared[5]), (rows[7][0], shared[4] * 2)]


@pytest.mark.parametrize("length, sizes", [(50, {}), (50, {"bundle_bytes": 900, "part_bytes": 700}), (24, {"bundle_bytes": 5000})])
def test_cuts(spark, length, sizes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, bundle int, blob string")
    got = without_repeats(docs, length, **sizes).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.spans]) for r in got) == plain(rows, length)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_a_phrase_in_ever_new_contexts_is_spread(spark, monkeypatch):
    rng = random.Random(4)  # made-up letters around one phrase
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=60))
    rows = [(i, word() + "all rights are reserved here" + word()) for i in range(600)]
    rows += [(1000 + i, rows[i][1][20:130]) for i in range(50)]
    written, stored = {}, suffix_dedup.stored
    monkeypatch.setattr(suffix_dedup, "stored", lambda df, job: written.setdefault(job, stored(df, job)))
    got = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), part_bytes=2_000).collect()
    assert sorted((True, r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.spans]) for r in got) == plain(rows, 50)
    strings = {}
    for r in written["passages"].collect():
        strings[r.part] = strings.get(r.part, 0) + len(suffix_dedup._unpack(r.blob, np.int64)[0])
    assert max(strings.values()) < 0.1 * sum(strings.values())


def test_messages_are_few(spark, monkeypatch):
    rng = random.Random(6)  # made-up letters; every text comes twice
    rows = [(i, "".join(rng.choices("abcdefgh ", k=2000))) for i in range(100)]
    rows += [(100 + i, text) for i, text in rows]
    written, stored = {}, suffix_dedup.stored
    monkeypatch.setattr(suffix_dedup, "stored", lambda df, job: written.setdefault(job, stored(df, job)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sum(r.n_bytes - len(r.kept) for r in without_repeats(docs, bundle_bytes=10_000, part_bytes=10_000).collect()) == 200_000
    bundles, shares = written["bundles"].count(), written["anchors"].agg({"size": "sum"}).first()[0] / 10_000
    assert written["passages"].count() < bundles * shares / 4
