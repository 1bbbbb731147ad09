"""Ready-made jobs over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterbook.llm import (nearest, packing, piece_bpe, quality, simhash, suffix_dedup, syncmers, token_files, toxicity,
                             url_rules, vector_join)
from counterbook.sources.tables import read_table

# Hand-written URL rules: verdict, host, path.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
KEEP_QUALITY, TOXIC = 0.7, 0.5


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def in_fold(parts: int, fold: int) -> Column:
    """Whether a document belongs to the fold that labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == fold, F.lit(False))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in 4096-token training sequences."""
    return packing.pack(packing.token_pieces(read_table(spark, data_dir, "documents"), word_tokenizer()))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of the same label with a cosine of 0.93 or more."""
    return vector_join.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.93)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: 4-word shingles, 4 differing bits at most."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def syncmer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited texts, and how alike they are."""
    return syncmers.edited_fingerprints(read_table(spark, data_dir, "documents"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files and describe what is read back."""
    manifest = token_files.write_tokens(read_table(spark, data_dir, "documents"), word_tokenizer())
    return token_files.read_tokens(manifest, with_ids=False)


def suffix_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return suffix_dedup.without_repeats(read_table(spark, data_dir, "documents"), length=50).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    grammar = toxicity.fit_toxicity(docs, labels.where(~in_fold(5, 0)))
    return (toxicity.score_toxicity(docs, grammar)
            .select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from learning."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    network = quality.fit_quality(docs, labels.where(~in_fold(4, 2)))
    return (quality.score_quality(docs, network)
            .select("doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted")))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    ids = piece_bpe.encode_pieces(read_table(spark, data_dir, "documents"), piece_tokenizer())
    return piece_bpe.decode_pieces(ids, piece_tokenizer()).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    return nearest.nearest_vectors(read_table(spark, data_dir, "embeddings"), every=20, k=20)
