"""Text helpers for the reference SQL that tests run on DuckDB.

The reference SQL states each result independently of the Spark code. These
helpers keep the rounding rule in one place: a double is first fixed to ten
decimals, then rounded, which matches Spark's decimal-text rounding.
"""

from __future__ import annotations


def r(expr: str, digits: int = 0) -> str:
    """Half away from zero, as DOUBLE."""
    return f"(CAST(round(CAST(({expr}) AS DECIMAL(38,10)), {digits}) AS DOUBLE) + 0.0)"


def re(expr: str, digits: int = 0) -> str:
    """Half to even, as DOUBLE."""
    return f"(CAST(round_even(CAST(({expr}) AS DECIMAL(38,10)), {digits}) AS DOUBLE) + 0.0)"


def pct(num: str, den: str) -> str:
    return f"(100.0 * ({num}) / NULLIF(({den}), 0))"
