"""The nearest earlier or later event of the same key, for keys of any size.

A window over all events of a key would put a busy key in one task. As in
:mod:`clicklens.operators.sequence`, events are matched within the hour of a text that
begins with a date and hour; the nearest event of the other hours comes from one
summary row per key and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import ACTION_CLICK, ACTION_ORDER, action_kind, has_id, id_list
from clicklens.operators.sequence import HOUR


def with_nearest(
    rows: DataFrame, events: DataFrame, by: list[str], time: str, values: list[str], later: bool = False, name: str = "nearest"
) -> DataFrame:
    """``rows`` with the last event of their key that is no later than they are.

    Both frames have the columns ``by`` and ``time``, compared as text; ``events`` also has
    ``values``. The event is a struct ``name`` of ``time`` and ``values``, NULL where
    there is none; of several at one time the largest values count. With ``later`` it is
    the first event that is no earlier, with the smallest values. Every row of ``rows``
    comes back once. NULL keys match nothing.
    """
    pick = F.min if later else F.max
    event = F.struct(time, *values)
    hour = F.coalesce(F.substring(time, 1, HOUR), F.lit("")).alias("_hour")
    once = events.dropna(subset=[*by, time]).groupBy(*by, time).agg(pick(event).alias("_event"))
    both = rows.select(*by, time, F.struct(*rows.columns).alias("_row")).unionByName(once, allowMissingColumns=True)
    both = both.select("*", hour)
    upto = Window.partitionBy(*by, "_hour").orderBy(time)
    hours = Window.partitionBy(*by).orderBy("_hour")
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    upto, others = (
        (upto.rangeBetween(0, last), hours.rowsBetween(1, last)) if later else (upto.rangeBetween(first, 0), hours.rowsBetween(first, -1))
    )
    elsewhere = both.groupBy(*by, "_hour").agg(pick("_event").alias("_event")).select(*by, "_hour", pick("_event").over(others).alias("_other"))
    matched = both.select(*by, "_hour", "_row", pick("_event").over(upto).alias("_event")).where(F.col("_row").isNotNull())
    found = matched.join(elsewhere.where(F.col("_other").isNotNull()), [*by, "_hour"], "left")
    return found.select("_row.*", F.coalesce("_event", "_other").alias(name))


def last_click_before_order(actions: DataFrame) -> DataFrame:
    """For every product of every order, the user's last click on it up to then.

    Output: ``user_id``, ``session_id`` and ``order_time`` of the order, ``product_id``
    as text, and ``click_time`` and ``click_page_id`` of the latest click in any session;
    both are NULL without one. Of clicks at one time, that on the highest page counts. A
    product listed twice in an order counts once; repeated orders give repeated rows.
    """
    kind = action_kind()
    clicks = actions.where((kind == ACTION_CLICK) & has_id("click_product_id")).select(
        "user_id", F.col("click_product_id").cast("string").alias("product_id"), F.col("action_time").alias("time"), "page_id"
    )
    ordered = F.explode(F.array_distinct(id_list("order_product_ids"))).alias("product_id")
    orders = actions.where(kind == ACTION_ORDER).select("user_id", "session_id", F.col("action_time").alias("time"), ordered)
    found = with_nearest(orders, clicks, ["user_id", "product_id"], "time", ["page_id"], name="click")
    return found.select(
        "user_id",
        "session_id",
        F.col("time").alias("order_time"),
        "product_id",
        F.col("click.time").alias("click_time"),
        F.col("click.page_id").alias("click_page_id"),
    )


# DuckDB SQL: each ordered product with the user's last click on it before.
LAST_CLICK_BEFORE_ORDER_SQL = """
WITH a AS (SELECT row_number() OVER () AS id, * FROM user_visit_action),
o AS (
  SELECT DISTINCT id, user_id, session_id, action_time AS order_time, unnest(string_split(order_product_ids, ',')) AS product_id
  FROM a WHERE coalesce(click_category_id, -1) = -1 AND coalesce(order_category_ids, 'null') <> 'null'
    AND coalesce(order_product_ids, 'null') <> 'null'
), c AS (
  SELECT user_id, CAST(click_product_id AS VARCHAR) AS product_id, action_time, page_id
  FROM a WHERE coalesce(click_category_id, -1) <> -1 AND coalesce(click_product_id, -1) <> -1
), r AS (
  SELECT o.*, c.action_time AS click_time, c.page_id AS click_page_id,
    row_number() OVER (PARTITION BY o.id, o.product_id ORDER BY c.action_time DESC NULLS LAST, c.page_id DESC) AS nth
  FROM o LEFT JOIN c ON o.user_id = c.user_id AND o.product_id = c.product_id AND c.action_time <= o.order_time
  WHERE o.product_id <> ''
)
SELECT user_id, session_id, order_time, product_id, click_time, click_page_id FROM r WHERE nth = 1
"""
