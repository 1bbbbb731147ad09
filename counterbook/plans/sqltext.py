"""SQL fragments shared by the SQL statements of query results."""


def pct_2dp(num: str, den: str) -> str:
    """num / den * 100 rounded half away from zero to 2 places, in exact integer
    arithmetic (hundredths of a percent); NULL for a zero or NULL denominator."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((20000 * abs({n}) + abs({d})) // (2 * abs({d}))) "
            f"AS DECIMAL(38,2)) * 0.01 END)")
