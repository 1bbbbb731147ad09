"""Enumerated columns arrive raw: mixed case and trailing spaces. Values are
compared in canonical form, lower case without trailing spaces, which keeps a
leading space significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canon(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def in_domain(col: str | Column, values) -> Column:
    """True when the canonical value is in ``values``; NULL stays NULL."""
    return canon(col).isin(list(values))
