"""From raw documents to packed training sequences.

Each stage reads the table that the one before it wrote, so a run can be taken up again
after any of them. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterbook.llm import packing, quality, simhash, suffix_dedup, toxicity
from counterbook.llm.common import free_name, stored
from counterbook.llm.queries import KEEP_QUALITY, TOXIC, word_tokenizer
from counterbook.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    network = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    score = free_name(docs, "score")
    return quality.score_quality(docs, network, docs.columns, score).where(F.col(score) >= KEEP_QUALITY).drop(score)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents."""
    grammar = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    score = free_name(docs, "score")
    return toxicity.score_toxicity(docs, grammar, docs.columns, score).where(F.col(score) < TOXIC).drop(score)


def numbered(docs: DataFrame, row: str) -> DataFrame:
    """Add ``row``, a unique number that rises with ``doc_id``; rows without an id come last."""
    ordered = docs.withColumn(row, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), row)
    return stored(ordered.withColumn(row, F.monotonically_increasing_id()), "numbered")


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id. Rows are
    told apart by their number, as ids may be repeated or missing."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier row has, by id; ``n_chars`` follows the new text. Rows
    with the same id or none are cut like any others."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    kept = (suffix_dedup.without_repeats(rows.select(F.col(row).alias("doc_id"), "text"), length=50, as_text=True)
            .select(F.col("doc_id").alias(row), F.col("kept").alias("text")))
    return rows.drop("text", "n_chars").join(kept, row).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack(packing.token_pieces(docs, word_tokenizer()))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", no_near_copies),
    ("repeated-passages", no_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
