"""The pipeline's stages on rows that merged corpora have. All texts and labels are made up."""

import corpus_pipeline


def test_a_score_column_is_kept(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", 7, "a"), (2, None, 8, "b")], "doc_id bigint, text string, score int, _score string")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.not_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} <= {7, 8}
    assert corpus_pipeline.good_quality(spark, docs, str(tmp_path)).columns == docs.columns


def test_rows_with_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "green", "blue"))
    rows = [(None, three), (5, one), (5, two), (None, three), (7, one), (None, f"{two} and more of it")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint")
    kept = corpus_pipeline.no_near_copies(spark, docs.where("text not like '%more%'"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(5, one), (5, two), (0, three)])
    cut = corpus_pipeline.no_repeated_passages(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in cut) == sorted(
        (i, t, len(t)) for i, t in [(5, one), (5, two), (7, ""), (0, three), (0, ""), (0, " and more of it")])
