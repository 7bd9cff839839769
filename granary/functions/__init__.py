"""Reusable column expressions."""

from granary.functions.columns import (
    blank_to_null,
    bucket,
    collapse_spaces,
    dec,
    latest_per_key,
    lit_date,
    money,
    period_start,
    rate,
    ratio,
    strip_leading_zeros,
    unique_rows,
)

__all__ = [
    "blank_to_null",
    "bucket",
    "collapse_spaces",
    "dec",
    "latest_per_key",
    "lit_date",
    "money",
    "period_start",
    "rate",
    "ratio",
    "strip_leading_zeros",
    "unique_rows",
]
