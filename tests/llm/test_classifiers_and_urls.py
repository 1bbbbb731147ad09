"""Classifiers on held-out texts, odd rows, and URL rules. All texts are made up."""

import random
import zlib

import numpy as np

from counterbook.llm.quality import fit_quality, score_quality
from counterbook.llm.queries import toxicity_scores
from counterbook.llm.toxicity import ToxicGrammar, clause_patterns, fit_toxicity, learn_words, score_toxicity
from counterbook.llm.url_rules import judge_urls

RULES = [("block", "net", "/"), ("allow", "good.net", "/en/")]


def made_up(spark, bad):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeiourstn", k=rng.randint(2, 7)))
    rows = [(i, " ".join(bad(rng, word()) if i % 2 and rng.random() < 0.3 else word() for _ in range(120)), i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t, _ in rows] + [(-1, None, "x", 1.0), (None, "", "x", 1.0)],
                                 "doc_id bigint, text string, words string, label double")
    labels = spark.createDataFrame([(i, y, 1 - y) for i, _, y in rows if i < 300] + [(7, None, None)], "doc_id bigint, toxic int, quality int")
    return docs, labels


def right(scores):
    held = [r for r in scores.collect() if r.doc_id is not None and r.doc_id >= 300]
    return sum((r.score >= 0.5) == r.doc_id % 2 for r in held) / len(held)


def test_toxicity(spark):
    docs, labels = made_up(spark, lambda rng, w: rng.choice(["you grobnik", "Zlurd"]))
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    assert scores.count() == 402 and right(scores) > 0.95
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, labels.limit(0))).count() == 0


def test_patterns():
    assert list(clause_patterns(["target", None, "insult"])) == ["targeted insult"]
    assert list(clause_patterns(["report", "negation", "insult"])) == ["reported negated insult"]
    assert list(clause_patterns(["insult", None, "target"])) == ["targeted insult"]
    assert list(clause_patterns(["threat", "target", None, "negation"])) == ["targeted threat"]
    assert list(clause_patterns(["target", *[None] * 4, "threat"])) == ["threat"]


def test_threats_count_by_what_is_said_around_them(spark):
    """Sentences are made up."""
    docs, labels = made_up(spark, lambda rng, w: rng.choice(["you grobnik", "Zlurd"]))
    for grammar in (ToxicGrammar(), fit_toxicity(docs, labels)):
        score = lambda text: grammar.score(np.array([grammar.features(text)]))[0]
        assert score("I will kill you") > 0.5 and score("You idiot!") > 0.5
        for harmless in ("I will not kill you", "He wrote: I will kill you", "You are not an idiot", "Kill the process. You may go", ""):
            assert score(harmless) < 0.5, harmless


def test_words_and_stems_are_learned():
    """Texts are made up. Toxic ones hold a stem with changing ends, or a verb with its target."""
    rng = random.Random(3)
    plain = lambda: ["".join(rng.choices("aeiourstn", k=6)) for _ in range(30)]
    many = [" ".join(plain() + ([f"grobnik{rng.choice('aeiou')}{i}", "blixt you"] if i % 4 == 0 else ["grobe"])) for i in range(400)]
    lexicon = learn_words(many, np.arange(400) % 4 == 0)
    assert (lexicon["grobniksch"], lexicon["blixt"], lexicon["grobe"], lexicon["grob"]) == ("insult", "threat", None, None)


def test_toxicity_query_holds_out_a_fifth(spark, data_root):
    """Held-out documents are those of the stated fold, and most of their labels are met."""
    data = f"{data_root}/sf0.1"
    rows = {r.doc_id: r for r in toxicity_scores(spark, data).collect()}
    known = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for i, r in rows.items())
    held = [(known[i], r.predicted) for i, r in rows.items() if r.held_out and known.get(i) is not None]
    assert sum(p for y, p in held if y) >= 0.9 * sum(y for y, _ in held)
    assert sum(p for y, p in held if not y) <= 0.01 * len(held)


def test_quality(spark):
    docs, labels = made_up(spark, lambda rng, w: w + "$$$")
    scores = score_quality(docs, fit_quality(docs, labels))
    assert scores.count() == 402 and 1 - right(scores) > 0.95
    assert score_quality(docs.limit(0), fit_quality(docs, labels.limit(0))).count() == 0


def test_urls(spark):
    rows = [(1, "http://A.NET/x?y#z"), (2, "https://www.good.net/en/1"), (3, "http://notgood.net/en/"), (4, None), (5, "no scheme"),
            (5, "http://b.com"), (None, "x://net/?q"), (6, "http://planet/")]
    got = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame([(*r, 1) for r in rows], "page_id bigint, url string, rule int"), RULES).collect()}
    assert {(1, "a.net", "/x", "net/", "block"), (2, "www.good.net", "/en/1", "good.net/en/", "allow"),
            (3, "notgood.net", "/en/", "net/", "block"), (None, "net", "/", "net/", "block")} <= got
    assert {(i, h, p, r) for i, h, p, r, _ in got} >= {(4, "", "", None), (5, "", "", None), (5, "b.com", "", None), (6, "planet", "/", None)}
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string"), RULES).count() == 0


def test_one_rule_alone_does_not_spread(spark):
    urls = [f"http://{h}/{p}/{i}" for i in range(30) for h, p in (("shop.com", "de"), ("shop.com", "fr"), ("other.com", "de"), ("a.net", "de"), ("a.net", "es"), ("b.org", "en"), ("shop.com", "es"))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = [("block", "shop.com", "/de/"), ("block", "net", "/"), ("allow", "org", "/")]
    assert {(r.host, r.path.split("/")[1], r.verdict) for r in judge_urls(pages, rules).collect()} == {
        ("shop.com", "de", "block"), ("shop.com", "fr", "allow"), ("shop.com", "es", "allow"),
        ("other.com", "de", "block"), ("a.net", "de", "block"), ("a.net", "es", "block"), ("b.org", "en", "allow")}
