"""Category popularity: clicks, orders and payments per category.

A click counts once for its category; an order or payment counts once per
item of its category list. Categories are ids kept as text, so ``01`` and
``1`` differ. All counting is one ``groupBy`` whose partial aggregation
runs before the shuffle, so a hot category or session costs one counter
per task, not one row per action, on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import (
    ACTION_CLICK,
    ACTION_ORDER,
    ACTION_PAY,
    action_kind,
    id_list,
)

def category_order() -> list[Column]:
    """Ranking of categories: clicks, then orders, then payments, then id text."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def category_actions(actions: DataFrame, *keep: str) -> DataFrame:
    """One row per (action, category it touches).

    Output: ``session_id``, ``action_time``, ``category_id`` (text),
    ``action`` and any extra ``keep`` columns. Rows without a counted
    action give nothing.
    """
    kind = action_kind()
    categories = (
        F.when(kind == ACTION_CLICK, F.array(F.col("click_category_id").cast("string")))
        .when(kind == ACTION_ORDER, id_list("order_category_ids"))
        .when(kind == ACTION_PAY, id_list("pay_category_ids"))
    )
    return actions.select(
        "session_id",
        "action_time",
        *keep,
        kind.alias("action"),
        F.explode(categories).alias("category_id"),
    ).select("session_id", "action_time", "category_id", "action", *keep)


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Number of rows per (category_id, action) that occurs."""
    return (
        category_actions(actions)
        .groupBy("category_id", "action")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    action = F.col("action")
    return rows.groupBy(*keys, "category_id").agg(
        F.count_if(action == ACTION_CLICK).alias("click_count"),
        F.count_if(action == ACTION_ORDER).alias("order_count"),
        F.count_if(action == ACTION_PAY).alias("pay_count"),
    )


def category_totals(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per category, zero where absent.

    The pivot happens inside the aggregate, so it is one shuffle.
    """
    return _totals(category_actions(actions))


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most popular categories.

    Sorted by clicks, orders, payments (all descending), then category id
    ascending as text. ``orderBy().limit()`` plans as a
    ``TakeOrderedAndProject``: each task keeps its own best ``n``.
    """
    return category_totals(actions).orderBy(*category_order()).limit(n)


def daily_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most popular categories of each event day.

    The day is the first 10 characters of ``action_time``, so late rows
    count on the day they happened. ``row_number() <= n`` becomes a
    ``WindowGroupLimit`` that trims each day before the window's shuffle.
    """
    rows = category_actions(actions).withColumn("day", F.substring("action_time", 1, 10))
    totals = _totals(rows, "day")
    w = Window.partitionBy("day").orderBy(*category_order())
    return (
        totals.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= n)
        .select("day", "category_id", "click_count", "order_count", "pay_count", "position")
    )


def category_conversion_rates(actions: DataFrame) -> DataFrame:
    """Orders per click and payments per order of each category.

    A ratio is NULL when its denominator is zero.
    """
    totals = category_totals(actions)
    return totals.select(
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
        F.try_divide(F.col("order_count").cast("double"), F.nullif("click_count", F.lit(0))).alias(
            "order_per_click"
        ),
        F.try_divide(F.col("pay_count").cast("double"), F.nullif("order_count", F.lit(0))).alias(
            "pay_per_order"
        ),
    )


# DuckDB SQL: one row per (action, category) with the click-hides-order-
# hides-payment rule; the base of the category reference queries below.
CATEGORY_ACTIONS_SQL = """
WITH a AS (
  SELECT session_id, action_time, click_category_id, order_category_ids, pay_category_ids,
    CASE
      WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
      WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
      WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay'
      ELSE 'none'
    END AS action
  FROM user_visit_action
), u AS (
  SELECT session_id, action_time, CAST(click_category_id AS VARCHAR) AS category_id, action
  FROM a WHERE action = 'click'
  UNION ALL
  SELECT session_id, action_time, unnest(string_split(order_category_ids, ',')) AS category_id, action
  FROM a WHERE action = 'order'
  UNION ALL
  SELECT session_id, action_time, unnest(string_split(pay_category_ids, ',')) AS category_id, action
  FROM a WHERE action = 'pay'
)
SELECT session_id, action_time, category_id, action FROM u WHERE category_id <> ''
"""

# DuckDB SQL: rows per (category, action kind).
CATEGORY_ACTION_COUNTS_SQL = f"""
SELECT category_id, action, count(*) AS n FROM ({CATEGORY_ACTIONS_SQL}) AS ca GROUP BY ALL
"""

# DuckDB SQL: click, order and payment counts per category.
CATEGORY_TOTALS_SQL = f"""
SELECT category_id,
  CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS click_count,
  CAST(count(*) FILTER (WHERE action = 'order') AS BIGINT) AS order_count,
  CAST(count(*) FILTER (WHERE action = 'pay') AS BIGINT) AS pay_count
FROM ({CATEGORY_ACTIONS_SQL}) AS ca GROUP BY category_id
"""

# DuckDB SQL: the ten most popular categories.
TOP_CATEGORIES_SQL = f"""
SELECT * FROM ({CATEGORY_TOTALS_SQL}) AS t
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
LIMIT 10
"""

# DuckDB SQL: the ten most popular categories of each event day.
DAILY_TOP_CATEGORIES_SQL = f"""
WITH t AS (
  SELECT substr(action_time, 1, 10) AS day, category_id,
    CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS click_count,
    CAST(count(*) FILTER (WHERE action = 'order') AS BIGINT) AS order_count,
    CAST(count(*) FILTER (WHERE action = 'pay') AS BIGINT) AS pay_count
  FROM ({CATEGORY_ACTIONS_SQL}) AS ca GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, order_count DESC,
    pay_count DESC, category_id) AS BIGINT) AS position
  FROM t
)
SELECT day, category_id, click_count, order_count, pay_count, position FROM r WHERE position <= 10
"""

# DuckDB SQL: orders per click and payments per order of each category.
CATEGORY_CONVERSION_RATES_SQL = f"""
SELECT category_id, click_count, order_count, pay_count,
  CASE WHEN click_count = 0 THEN NULL ELSE CAST(order_count AS DOUBLE) / click_count END AS order_per_click,
  CASE WHEN order_count = 0 THEN NULL ELSE CAST(pay_count AS DOUBLE) / order_count END AS pay_per_order
FROM ({CATEGORY_TOTALS_SQL}) AS t
"""
