"""Document fingerprints from closed syncmers.

A k-mer of words is an anchor if the smallest hash among its words is at its first or
last place. Whether a k-mer is chosen depends on nothing around it, so texts that share
a passage share its anchors, wherever the passage lies. A fingerprint keeps all anchors
with their places. Two texts are alike as far as their anchors match at consistent
offsets: an anchor and the one after it are in both, equally far apart.

Everything here is made of column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterbook.llm.common import row_count, texts

KMER = 5
# Words end at white space; scripts written without spaces count by the character.
_WORD_ENDS = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"


def with_anchors(df: DataFrame, text: str, name: str, kmer: int = KMER) -> DataFrame:
    """Add the array ``name`` of anchors (``at``: the place of its first word, ``hash``).

    A text without any k-mer that qualifies has one anchor, made of all its words."""
    hashes, chosen_places = f"_{name}_words", f"_{name}_places"
    h, places = F.col(hashes), F.col(chosen_places)

    def chosen(i: Column) -> Column:
        inner = F.least(*[F.get(h, i + j) for j in range(1, kmer - 1)])
        return (F.get(h, i) <= inner) | (F.get(h, i + kmer - 1) <= inner)

    def anchor(i: Column) -> Column:
        return F.struct(i.alias("at"), F.xxhash64(*[F.get(h, i + j) for j in range(kmer)]).alias("hash"))

    every = F.when(F.size(h) >= kmer, F.sequence(F.lit(0), F.size(h) - kmer)).otherwise(F.array().cast("array<int>"))
    whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(h).alias("hash")))
    return (df.withColumn(hashes, F.transform(F.split(text, _WORD_ENDS), lambda w: F.xxhash64(w)))
            .withColumn(chosen_places, F.filter(every, chosen))
            .withColumn(name, F.when(F.size(places) == 0, whole).otherwise(F.transform(places, anchor))).drop(hashes, chosen_places))


def packed(anchors: str) -> Column:
    """Each anchor as one integer: half of its hash, then its place in the low 32 bits."""
    return F.transform(anchors, lambda a: F.shiftleft(F.shiftright(a["hash"], 32), 32).bitwiseOR(a["at"].cast("bigint")))


def steps(print_: str) -> Column:
    """A hash of each anchor, the next one and the words between them, wherever they lie;
    the last anchor counts alone."""
    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit(0xFFFFFFFF))

    def step(x: Column, i: Column) -> Column:
        after = F.get(print_, i + 1)
        return F.xxhash64(F.shiftright(x, 32), F.shiftright(after, 32), place(after) - place(x))
    return F.array_distinct(F.transform(print_, step))


def likeness(a: str, b: str) -> Column:
    """Share of the distinct ``steps`` of two texts that both have, from 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the packed anchors of ``text`` as the array ``name``, and their steps as ``name``_steps."""
    return (with_anchors(df, text, f"_{name}").withColumn(name, packed(f"_{name}")).drop(f"_{name}")
            .withColumn(f"{name}_steps", steps(name)))


def as_text(print_: str) -> Column:
    """16 hexadecimal digits for each anchor: 8 of its hash, 8 of its place."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], rows_each: int = 500) -> DataFrame:
    """Add ``next_<column>``: the value in the next document, by descending ``doc_id``.

    The first document follows the last. Documents with the same id are ordered by the
    hash of their text, null ids come last. Ids are cut at quantiles; each range also
    gets the document just below it, so it can be worked on alone, in one shuffle."""
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = min(1 << 14, row_count(docs) // rows_each + 1)
    cuts = docs.agg(F.sort_array(F.array_distinct(F.array_append(
        F.percentile_approx(key, [i / ranges for i in range(ranges)], 4 * ranges + 10_000), F.max(key)))).alias("cuts")).first().cuts or [0]
    cuts_array, n = F.lit(cuts), len(cuts)
    steps = [1 << i for i in reversed(range(n.bit_length()))]
    below = F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(  # binary search: cuts below the id
        (low + step <= n) & (F.get(cuts_array, F.least(low + step, F.lit(n)) - 1) < F.col("_key")), low + step).otherwise(low))
    places = F.when(F.get(cuts_array, F.col("_range")) == F.col("_key"), F.array(
        F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")),
        F.struct(((F.col("_range") + 1) % n).alias("range"), F.lit(1).alias("guest"))
    )).otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest"))))
    spread = (docs.withColumn("_key", key).withColumn("_tie", F.xxhash64("text")).withColumn("_range", below)
              .select("*", F.explode(places).alias("_place")).withColumns({"_range": F.col("_place.range"), "_guest": F.col("_place.guest")}))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc("_key"), "_tie")
    return (spread.select(*docs.columns, "_guest", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("_guest = 0").drop("_guest"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of whole texts and of an edit of each, with their likeness.

    The edit replaces the last half of a text's code points by the beginning of the next
    document. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``; null texts are empty."""
    pairs = with_next(texts(docs), ["text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    every = pairs.withColumn("edited", edited)
    for text, name in (("text", "own"), ("next_text", "after"), ("edited", "changed")):
        every = fingerprint(every, text, name)
    return every.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
                        likeness("own_steps", "changed_steps").alias("near_edited"), likeness("own_steps", "after_steps").alias("near_next"))
