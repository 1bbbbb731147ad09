"""Data-quality checks agree with their SQL statements, including on the copy of
the tables with nulls, repeated rows and repeated keys."""

import pytest
from sqlcheck import assert_same, duck

from counterbook.plans import quality

CASES = [
    (quality.not_null, quality.NOT_NULL_SQL),
    (quality.domains, quality.DOMAINS_SQL),
    (quality.unique, quality.UNIQUE_SQL),
    (quality.foreign_keys, quality.FOREIGN_KEYS_SQL),
    (quality.type_bounds, quality.TYPE_BOUNDS_SQL),
    (quality.summary, quality.QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_check_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)
