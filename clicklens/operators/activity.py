"""User, keyword, product and hourly activity counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import (
    ACTION_CLICK,
    ACTION_ORDER,
    ACTION_PAY,
    ACTION_SEARCH,
    action_kind,
    has_id,
    is_click,
    is_search,
)


def user_daily_activity(actions: DataFrame) -> DataFrame:
    """Per user and event day: actions, sessions, clicks, orders, payments.

    Counted per (user, day, session) first, then per (user, day), where
    each session row adds one distinct session.
    """
    kind = action_kind()
    per_session = actions.groupBy(
        "user_id", F.substring("action_time", 1, 10).alias("day"), "session_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(kind == ACTION_CLICK).alias("clicks"),
        F.count_if(kind == ACTION_ORDER).alias("orders"),
        F.count_if(kind == ACTION_PAY).alias("pays"),
    )
    return per_session.groupBy("user_id", "day").agg(
        F.sum("n").alias("n_actions"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("clicks").alias("n_clicks"),
        F.sum("orders").alias("n_orders"),
        F.sum("pays").alias("n_pays"),
    )


def _count_with_sessions(rows: DataFrame, key: Column, count_name: str) -> DataFrame:
    # Rows and distinct sessions per key, in two partial-aggregated levels.
    per_session = rows.groupBy(key, "session_id").agg(F.count(F.lit(1)).alias("n"))
    name = per_session.columns[0]
    return per_session.groupBy(name).agg(
        F.sum("n").alias(count_name), F.count(F.lit(1)).alias("sessions")
    )


def top_search_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keywords searched most, as stored (case and spaces matter).

    Ties go to the smaller keyword in code-point order; ``position``
    numbers the result 1..k.
    """
    counted = _count_with_sessions(
        actions.where(is_search()), F.col("search_keyword").alias("keyword"), "searches"
    )
    order = [F.desc("searches"), F.asc("keyword")]
    top = counted.orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def product_click_counts(actions: DataFrame) -> DataFrame:
    """Click rows and distinct clicking sessions per clicked product id."""
    clicks = actions.where(is_click() & has_id("click_product_id"))
    return _count_with_sessions(clicks, F.col("click_product_id").alias("product_id"), "clicks")


def session_length_histogram(actions: DataFrame) -> DataFrame:
    """Sessions and their rows per power-of-two session length.

    ``min_actions`` is the largest power of two not above a session's row
    count (1, 2, 4, ...), taken from the count's bit length, so it is exact
    for any count. One huge session shows up as its own bucket, which is
    what sizing a session-level job needs to know.
    """
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin("n")) - 1)
    return lengths.groupBy(bucket.alias("min_actions")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("actions")
    )


def hourly_action_counts(actions: DataFrame) -> DataFrame:
    """Rows per hour of ``action_time`` and action (a search first)."""
    action = F.when(is_search(), F.lit(ACTION_SEARCH)).otherwise(action_kind())
    return actions.groupBy(
        F.substring("action_time", 1, 13).alias("hour"), action.alias("action")
    ).agg(F.count(F.lit(1)).alias("n"))


# DuckDB SQL expression: the action kind of a row.
ACTION_KIND_SQL = """
CASE
  WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
  WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
  WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay'
  ELSE 'none'
END"""

# DuckDB SQL: per user and event day, actions, sessions and counted actions.
USER_DAILY_ACTIVITY_SQL = f"""
WITH a AS (SELECT *, {ACTION_KIND_SQL} AS action FROM user_visit_action)
SELECT user_id, substr(action_time, 1, 10) AS day, count(*) AS n_actions,
  count(DISTINCT session_id) AS n_sessions,
  count(*) FILTER (WHERE action = 'click') AS n_clicks,
  count(*) FILTER (WHERE action = 'order') AS n_orders,
  count(*) FILTER (WHERE action = 'pay') AS n_pays
FROM a GROUP BY ALL
"""

# DuckDB SQL: the twenty most searched keywords.
TOP_SEARCH_KEYWORDS_SQL = """
WITH c AS (
  SELECT search_keyword AS keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions
  FROM user_visit_action WHERE search_keyword IS NOT NULL AND search_keyword <> 'null'
  GROUP BY ALL ORDER BY searches DESC, keyword LIMIT 20
)
SELECT keyword, searches, sessions,
  CAST(row_number() OVER (ORDER BY searches DESC, keyword) AS BIGINT) AS position
FROM c
"""

# DuckDB SQL: clicks and clicking sessions per clicked product id.
PRODUCT_CLICK_COUNTS_SQL = """
SELECT click_product_id AS product_id, count(*) AS clicks, count(DISTINCT session_id) AS sessions
FROM user_visit_action
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  AND click_product_id IS NOT NULL AND click_product_id <> -1
GROUP BY ALL
"""

# DuckDB SQL: rows per hour and action, a search first.
HOURLY_ACTION_COUNTS_SQL = f"""
SELECT substr(action_time, 1, 13) AS hour,
  CASE WHEN search_keyword IS NOT NULL AND search_keyword <> 'null' THEN 'search' ELSE {ACTION_KIND_SQL} END
    AS action,
  count(*) AS n
FROM user_visit_action GROUP BY ALL
"""

# DuckDB SQL: sessions and rows per power-of-two session length.
SESSION_LENGTH_HISTOGRAM_SQL = """
WITH l AS (SELECT session_id, count(*) AS n FROM user_visit_action GROUP BY session_id)
SELECT CAST(1 AS BIGINT) << (length(bin(n)) - 1) AS min_actions, count(*) AS sessions,
  CAST(sum(n) AS BIGINT) AS actions
FROM l GROUP BY ALL
"""
