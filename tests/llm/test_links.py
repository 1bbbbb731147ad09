"""Joins that spread hot keys give the same rows as plain ones."""

from counterbook.llm.links import with_facts
from plans import exchanges


def test_facts_reach_all_rows_of_a_hot_key(spark):
    rows = spark.createDataFrame([(None if i % 7 == 0 else i % 50 if i % 3 else -1, i % 900 if i % 11 else None) for i in range(3000)], "key bigint, id bigint")
    facts = spark.createDataFrame([(k, str(k)) for k in range(-1, 40)], "key bigint, fact string")
    got = with_facts(rows, facts, ["key"], "id").select("key", "id", "fact").collect()
    assert sorted(got, key=str) == sorted(rows.join(facts, "key", "left").select("key", "id", "fact").collect(), key=str)


def test_no_row_is_shuffled_by_its_key_alone(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = spark.range(20_000).selectExpr("id", "0L AS key")
        joined = with_facts(rows, spark.createDataFrame([(0, "x")], "key bigint, fact string"), ["key"], "id")
        assert len(joined.collect()) == 20_000
        large = [text for text, metrics in exchanges(joined) if metrics["shuffleRecordsWritten"] == 20_000]
        assert large and all("_slot" in text for text in large)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
