"""As text, what is left holds no halves of characters."""

from counterbook.llm.suffix_dedup import without_repeats


def test_split_characters_go(spark):
    passage = "a" * 20 + "é" * 20  # made up: 60 bytes
    rows = [(1, passage), (2, "è" + passage[:35] + "ê")]
    got = {r.doc_id: r.kept for r in without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), as_text=True).collect()}
    assert got == {1: passage, 2: "è"}  # ê begins with the same byte as é
