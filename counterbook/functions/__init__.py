"""Column expressions shared by the jobs."""

from counterbook.functions.enums import canon, in_domain
from counterbook.functions.exact import percent_2dp, round_money

__all__ = ["canon", "in_domain", "percent_2dp", "round_money"]
