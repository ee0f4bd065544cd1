"""Column expressions shared by the operators: rounding, safe ratios, bands, calendar parts."""

from cargoscope.functions.metrics import (
    avg_late,
    band,
    calendar_columns,
    count_if,
    pct,
    r_even,
    r_up,
    ratio,
)

__all__ = ["avg_late", "band", "calendar_columns", "count_if", "pct", "r_even", "r_up", "ratio"]
