"""Percent text against an exact brute force: half-even on the binary double."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from clicklens.functions.percent import COMPACT_SHARE_PATTERN, RATE_PATTERN, SHARE_PATTERN, percent_text


def expected(x: float, decimals: int, leading_zero: bool) -> str:
    # The ratio is scaled by 100 in double arithmetic, then rounded exactly.
    text = str(Decimal(x * 100).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_EVEN))
    if not leading_zero:
        if text.startswith("0."):
            text = text[1:]
        elif text.startswith("-0."):
            text = "-" + text[2:]
    return text + "%"


def ratios() -> list[float]:
    rng = random.Random(20240301)
    values = []
    for _ in range(3000):
        total = rng.randint(1, 2000)
        a = rng.randint(0, total)
        b = rng.randint(0, total - a)
        values += [a / total, (1.0 - a / total) - b / total]
    return values + [1 / 16, 3 / 16, 23 / 80, 0.005, 0.0049, 1.0, 0.0]


@pytest.mark.parametrize(
    "pattern, decimals, leading_zero",
    [(SHARE_PATTERN, 1, True), (COMPACT_SHARE_PATTERN, 1, False), (RATE_PATTERN, 2, False)],
)
def test_percent_text_matches_exact_rounding(spark, pattern, decimals, leading_zero):
    values = ratios()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r["i"]: r["t"] for r in df.select("i", percent_text("x", pattern).alias("t")).collect()}
    wrong = [(v, got[i], expected(v, decimals, leading_zero)) for i, v in enumerate(values)
             if got[i] != expected(v, decimals, leading_zero)]
    assert not wrong, wrong[:5]
