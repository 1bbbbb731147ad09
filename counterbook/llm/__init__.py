"""Preparing text for language-model training: tokenizing, packing, deduplication,
filtering and vector joins over whole corpora, as Spark jobs."""
