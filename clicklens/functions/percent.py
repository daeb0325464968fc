"""Percent text as the reports print it.

Spark's SQL ``format_number`` accepts a ``java.text.DecimalFormat`` pattern.
DecimalFormat multiplies by 100 and rounds the binary double half-even, so
1/16 prints ``6.2%`` and a tiny negative remainder prints ``-0.0%``. A
pattern without an integer digit (``.0%``) drops the leading zero: ``.5%``.
The Python wrapper ``F.format_number`` only takes an integer scale, hence
``call_function``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns used by the reports: conversion rates, city shares, compact shares.
RATE_PATTERN = ".00%"
SHARE_PATTERN = "0.0%"
COMPACT_SHARE_PATTERN = ".0%"


def percent_text(value: str | Column, pattern: str = SHARE_PATTERN) -> Column:
    """Format a ratio as percent text with a DecimalFormat pattern."""
    value = F.col(value) if isinstance(value, str) else value
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))
