"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts per group are computed in two aggregation steps by
default: (group, value) pairs are de-duplicated inside every task before
the shuffle, then counted per group. That is exact, and for the many small
groups these reports have (a page on a day, a category) it ships less
than HyperLogLog++ would: a sketch costs kilobytes per group and task
however few values it holds, and at small counts two values sharing a
register already cost more than the allowed 5%. ``method="sketch"``
switches to ``approx_count_distinct`` for callers whose groups are huge.
Quantiles use ``percentile_approx``, whose mergeable summaries combine
partially per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import has_id, is_click

# Relative standard deviation of the distinct-count sketches: one percent,
# so the 5% bound is about five standard deviations away.
DISTINCT_RSD = 0.01
# Quantiles of session length reported by default.
SESSION_LENGTH_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Rank accuracy of percentile_approx: error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def distinct_per_group(
    df: DataFrame, keys: list[str], value: str, name: str, method: str = "exact", rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Distinct ``value``s per group of ``keys`` as a double column ``name``."""
    if method == "sketch":
        return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))
    pairs = df.select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(name))


def approx_distinct_sessions_per_category(actions: DataFrame, method: str = "exact") -> DataFrame:
    """Distinct clicking sessions per click category."""
    clicks = actions.where(is_click()).select(
        F.col("click_category_id").cast("string").alias("category_id"), "session_id"
    )
    return distinct_per_group(clicks, ["category_id"], "session_id", "sessions_estimate", method)


def approx_distinct_users_per_page_day(actions: DataFrame, method: str = "exact") -> DataFrame:
    """Distinct users per (event day, page)."""
    rows = actions.select(F.substring("action_time", 1, 10).alias("day"), "page_id", "user_id")
    return distinct_per_group(rows, ["day", "page_id"], "user_id", "users_estimate", method)


def approx_session_length_quantiles(
    actions: DataFrame,
    quantiles: Sequence[float] = SESSION_LENGTH_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of the number of rows per session.

    Session lengths are a partial-aggregated count; the quantile summary
    then merges per task, so no step holds all lengths at once.
    """
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    qs = [float(q) for q in quantiles]
    values = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    pairs = values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("n"))).alias("p")
    )
    return pairs.select(F.col("p.q").alias("q"), F.col("p.n").cast("bigint").alias("n_actions"))


def approx_top_clicked_products(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most clicked products with their click counts.

    Counting per product with partial aggregation ships one counter per
    product and task, no more than a heavy-hitter sketch would, and gives
    exact counts; ``orderBy().limit()`` keeps ``k`` rows per task. Ties
    at the cut go to the smaller product id.
    """
    clicks = actions.where(is_click() & has_id("click_product_id"))
    counted = clicks.groupBy(F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).cast("double").alias("clicks_estimate")
    )
    return counted.orderBy(F.desc("clicks_estimate"), F.asc("product_id")).limit(k)

