"""Shared column expressions.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing here calls Python per row.

Rounding: ``r_up`` rounds half away from zero and ``r_even`` half to even.
Both go through the value's shortest decimal text (Spark's rule), so 2.675
rounds to 2.68, and both add ``0.0`` so a negative zero becomes zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def r_up(col: ColumnOrName, digits: int = 0) -> Column:
    """Round half away from zero to ``digits`` decimals, as a double."""
    return F.round(_c(col).cast("double"), digits) + F.lit(0.0)


def r_even(col: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even to ``digits`` decimals, as a double."""
    return F.bround(_c(col).cast("double"), digits) + F.lit(0.0)


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, NULL when the divisor is zero or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``100 × num / den``, NULL on a zero divisor."""
    return F.try_divide(_c(num).cast("double") * F.lit(100.0), _c(den).cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def avg_late(delay: ColumnOrName = "delay_days", flag: ColumnOrName = "is_delayed") -> Column:
    """Mean delay over rows flagged as delayed (the late-shipment mean)."""
    return F.avg(F.when(_c(flag), _c(delay)))


def band(value: ColumnOrName, rules: Sequence[tuple[float, str]], default: str | None, op: str = ">=") -> Column:
    """First matching label of ``value op threshold`` over ``rules``; ``default`` otherwise.

    A NULL value gets the default too, as in a CASE expression.
    """
    v = _c(value)
    expr = None
    for threshold, label in rules:
        cond = v >= threshold if op == ">=" else v > threshold
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def calendar_columns(date_col: ColumnOrName) -> dict[str, Column]:
    """Calendar attributes of a date, the same values ``date_dimension`` stores.

    Used instead of joining the calendar table: each attribute is a function
    of the date, so the join would only add a shuffle or a broadcast.
    """
    d = _c(date_col)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "week": F.weekofyear(d),
        "day_of_week": F.weekday(d),
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.weekday(d) >= 5,
        "is_month_end": F.last_day(d) == d,
        "fiscal_quarter": F.format_string("FY%d-Q%d", F.year(d), F.quarter(d)),
    }
