"""Judging URLs by hand-written rules and, beyond them, by mined ones.

Hand-written rules block or allow a host with its subdomains, from a path on. URLs that
they judge serve as labels: FP-growth finds combinations of URL tokens that go with
either verdict, and combinations with enough support and confidence judge the rest.
A combination counts only if at least two hand-written rules gave its labels. Labels from
one alone can't tell what the verdict depends on: a path's would spread to the whole
domain, and a domain's to every path that only it has among the labels.
Each mined rule is filed under its rarest token, so a URL meets only rules that it may
fulfil.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterbook.llm.common import stored
from counterbook.llm.links import with_facts

Rule = tuple[str, str, str]  # verdict, host, path

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = "://([^/?#]*)([^?#]*)"
_SIGN, _SOURCE = "verdict=", "rule="


def with_parts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` (A-Z lower-cased) and ``path``; both are empty for a
    null URL and one without ``://``."""
    part = [F.coalesce(F.regexp_extract("url", _PARTS, i), F.lit("")) for i in (1, 2)]
    return pages.select("page_id", "url", F.translate(part[0], _UPPER, _LOWER).alias("host"), part[1].alias("path"))


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; null if none does."""
    fitting = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        fitting = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def url_tokens() -> Column:
    """Distinct tokens of ``url``: the domains that the host belongs to, path segments and
    names of query parameters, each with its place; numbers are all alike."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels), F.lit(1))),
                          lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    segments = F.transform(F.filter(F.split(F.regexp_replace("path", r"\d+", "0"), "/"), lambda s: s != ""),
                           lambda s: F.concat(F.lit("path:"), s))
    names = F.transform(F.regexp_extract_all(F.coalesce("url", F.lit("")), F.lit(r"[?&]([^=&#]+)")), lambda s: F.concat(F.lit("query:"), s))
    return F.array_distinct(F.concat(domains, segments, names))


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8, most_tokens: int = 3) -> DataFrame:
    """Association rules from rows with ``tokens``, ``verdict`` and the hand-written ``rule``
    that gave it.

    Returns ``verdict``, ``wanted`` (the tokens), ``key`` (the rarest of them),
    ``confidence`` and ``support``. A rule goes if one with fewer tokens is as good, or
    if all its rows come from one hand-written rule."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(_SIGN), "verdict"), F.concat(F.lit(_SOURCE), "rule"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = stored(model.associationRules.where((F.size("antecedent") <= most_tokens) & ~F.exists(
        "antecedent", lambda t: t.startswith(_SIGN) | t.startswith(_SOURCE)))
        .select(F.col("consequent")[0].alias("sign"), F.array_sort("antecedent").alias("wanted"), "confidence", "support"), "url-rules")
    one_source = found.where(F.col("sign").startswith(_SOURCE) & (F.col("confidence") == 1)).select("wanted")
    rules = stored(found.where(F.col("sign").startswith(_SIGN)).join(one_source, "wanted", "left_anti")
                   .select(F.substring("sign", len(_SIGN) + 1, 100).alias("verdict"), "wanted", "confidence", "support"), "url-rules")
    frequent = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("key"), "freq")
    shorter = rules.select(F.col("verdict").alias("v"), F.col("wanted").alias("w"), F.col("confidence").alias("c"))
    better = (F.col("v") == F.col("verdict")) & (F.col("c") >= F.col("confidence"))
    keyed = rules.select("*", F.explode("wanted").alias("first"))
    worse = (keyed.join(shorter.select("*", F.explode("w").alias("first")), "first")
             .where(better & (F.size("w") < F.size("wanted")) & (F.size(F.array_except("w", "wanted")) == 0)).select("verdict", "wanted").distinct())
    rarest = Window.partitionBy("verdict", "wanted").orderBy("freq", "key")
    return stored(rules.join(worse, ["verdict", "wanted"], "left_anti").withColumn("key", F.explode("wanted")).join(frequent, "key")
                  .withColumn("place", F.row_number().over(rarest)).where("place = 1")
                  .select("verdict", "wanted", "key", "confidence", "support"), "url-rules")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rule`` is the longest hand-written rule that fits, else null; its verdict counts.
    Other URLs get the verdict of the mined rule with the highest confidence, or
    ``default`` if they fulfil none. Repeated and null ``page_id`` are kept as they are."""
    parts = with_parts(pages).withColumn("hit", longest_rule(rules)).withColumn("tokens", url_tokens())
    judged = parts.where("hit is not null").select("tokens", "hit.verdict", "hit.rule")
    mined = mine_rules(judged).withColumnRenamed("verdict", "mined")
    # Equal token sets are judged once, however many URLs share them.
    kinds = parts.where("hit is null").select("tokens").distinct()
    fulfilled = (kinds.withColumn("key", F.explode("tokens")).join(mined, "key")
                 .where(F.size(F.array_except("wanted", "tokens")) == 0))
    best = fulfilled.groupBy("tokens").agg(F.max_by("mined", F.struct("confidence", "support", F.size("wanted"), "wanted", "mined")).alias("mined"))
    return (with_facts(parts, best, ["tokens"], "page_id")
            .select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", "mined", F.lit(default)).alias("verdict")))
