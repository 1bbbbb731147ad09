"""A bounded sample of labelled texts for fitting a classifier on the Spark driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterbook.llm.common import texts


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, max_rows: int, max_chars: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``max_rows`` labelled documents, picked by the
    hash of their ids. Texts of more than ``max_chars`` characters are left out, which
    bounds the driver's memory. Null labels and ids are skipped; of several labels of
    one document the greatest counts."""
    known = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(column).cast("double").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = (texts(docs).join(F.broadcast(picked), "doc_id").where(F.length("text") <= max_chars)
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).collect())
    return [r.text for r in rows], np.array([r.label for r in rows])
