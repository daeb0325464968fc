"""Sessions that click most in the top categories, and per-session summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import ACTION_CLICK, ACTION_ORDER, ACTION_PAY, action_kind, is_click, is_search
from clicklens.operators.categories import TOP_CATEGORIES_SQL, top_categories


def _click_rows(actions: DataFrame) -> DataFrame:
    return actions.where(is_click()).withColumn(
        "category_id", F.col("click_category_id").cast("string")
    )


def top_category_clicks(actions: DataFrame, top: DataFrame | None = None, n: int = 10) -> DataFrame:
    """Click rows whose category is one of the top categories.

    ``top`` defaults to :func:`top_categories` with ``n``. It holds at most
    ``n`` rows, so it is broadcast and the clicks are filtered where they
    are read, before any shuffle. Orders and payments never match.
    """
    if top is None:
        top = top_categories(actions, n)
    return _click_rows(actions).join(
        F.broadcast(top.select("category_id")), "category_id", "left_semi"
    ).select("category_id", "session_id", "page_id", "action_time", "click_product_id")


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (category, session) over all click rows."""
    return (
        _click_rows(actions)
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_sessions_per_category(
    actions: DataFrame, categories: int = 10, n: int = 10, top: DataFrame | None = None
) -> DataFrame:
    """For each top category, its ``n`` sessions with the most clicks.

    Sessions are numbered by click count descending, then session id; the
    ``row_number() <= n`` filter plans as a ``WindowGroupLimit`` on both
    sides of the window's shuffle, so each task forwards at most ``n``
    sessions per category.
    """
    clicks = top_category_clicks(actions, top, categories)
    counts = clicks.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    return (
        counts.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= n)
        .select("category_id", "session_id", "click_count", "position")
    )


def nest_sessions(ranked: DataFrame) -> DataFrame:
    """Rows of :func:`top_sessions_per_category` as one list per category.

    Each list holds at most ``n`` entries, best first.
    """
    entries = F.sort_array(F.collect_list(F.struct("position", "session_id", "click_count")))
    return ranked.groupBy("category_id").agg(
        F.transform(
            entries,
            lambda e: F.struct(e["session_id"].alias("session_id"), e["click_count"].alias("click_count")),
        ).alias("sessions")
    )


def top_sessions_nested(actions: DataFrame, categories: int = 10, n: int = 10) -> DataFrame:
    """Each top category with its list of top sessions and click counts."""
    return nest_sessions(top_sessions_per_category(actions, categories, n))


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: size, action mix, distinct pages, time range.

    A two-level roll-up: counts per (session, page) first, then per
    session, where each (session, page) row adds one distinct page. Both
    levels aggregate partially in every task, so a huge session reaches
    the final step as at most one row per page and task, and no row is
    expanded for the distinct count.
    """
    kind = action_kind()
    per_page = actions.groupBy("session_id", "page_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(kind == ACTION_CLICK).alias("clicks"),
        F.count_if(kind == ACTION_ORDER).alias("orders"),
        F.count_if(kind == ACTION_PAY).alias("pays"),
        F.count_if(is_search()).alias("searches"),
        F.min("action_time").alias("first"),
        F.max("action_time").alias("last"),
    )
    return per_page.groupBy("session_id").agg(
        F.sum("n").alias("n_actions"),
        F.sum("clicks").alias("n_clicks"),
        F.sum("orders").alias("n_orders"),
        F.sum("pays").alias("n_pays"),
        F.sum("searches").alias("n_searches"),
        F.count(F.lit(1)).alias("n_pages"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )


# DuckDB SQL: click rows in one of the ten top categories.
TOP_CATEGORY_CLICKS_SQL = f"""
SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, page_id, action_time, click_product_id
FROM user_visit_action
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM ({TOP_CATEGORIES_SQL}) AS t)
"""

# DuckDB SQL: clicks per (category, session).
CATEGORY_SESSION_CLICKS_SQL = """
SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
FROM user_visit_action
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
GROUP BY ALL
"""

# DuckDB SQL: the ten top sessions of each of the ten top categories.
TOP_SESSIONS_PER_CATEGORY_SQL = f"""
WITH c AS (
  SELECT category_id, session_id, count(*) AS click_count FROM ({TOP_CATEGORY_CLICKS_SQL}) AS t GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS BIGINT)
    AS position
  FROM c
)
SELECT category_id, session_id, click_count, position FROM r WHERE position <= 10
"""

# DuckDB SQL: one summary row per session.
SESSION_SUMMARY_SQL = """
WITH a AS (
  SELECT *,
    CASE
      WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
      WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
      WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay'
      ELSE 'none'
    END AS action
  FROM user_visit_action
)
SELECT session_id, count(*) AS n_actions,
  count(*) FILTER (WHERE action = 'click') AS n_clicks,
  count(*) FILTER (WHERE action = 'order') AS n_orders,
  count(*) FILTER (WHERE action = 'pay') AS n_pays,
  count(*) FILTER (WHERE search_keyword IS NOT NULL AND search_keyword <> 'null') AS n_searches,
  count(DISTINCT page_id) AS n_pages, min(action_time) AS first_time, max(action_time) AS last_time
FROM a GROUP BY session_id
"""
