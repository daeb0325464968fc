"""What users do after one another: searches, purchases and return visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import ACTION_CLICK, ACTION_ORDER, ACTION_PAY, action_kind, has_id, is_click, is_search
from clicklens.functions.sentinels import has_text, id_list
from clicklens.operators.sequence import with_next


def search_refinements(actions: DataFrame) -> DataFrame:
    """How often one search follows another in a session, per keyword pair.

    Rows of other kinds between two searches do not matter. Output: ``keyword``,
    ``next_keyword``, ``n``. Searching the same keyword again is a pair too.
    """
    searches = actions.where(is_search())
    moves = with_next(searches, "session_id", ["action_time", "page_id"], "search_keyword")
    pairs = moves.where(F.col("next_search_keyword").isNotNull())
    return pairs.groupBy(
        F.col("search_keyword").alias("keyword"), F.col("next_search_keyword").alias("next_keyword")
    ).agg(F.count(F.lit(1)).alias("n"))


def user_retention(actions: DataFrame) -> DataFrame:
    """Which share of the users first seen on a day is active days later.

    Days are those of ``action_time``; rows without a calendar date are left
    out. Output: ``cohort_day``, ``days_after``, ``cohort_users``,
    ``active_users``, ``rate``, only for days on which someone was active.
    """
    day = F.substring("action_time", 1, 10)
    dated = actions.select("user_id", day.alias("day")).where(
        F.col("day").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.col("day").try_cast("date").isNotNull()
    )
    active = dated.distinct()
    first = dated.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    after = F.datediff(F.col("day").cast("date"), F.col("cohort_day").cast("date")).cast("long")
    later = active.join(first, "user_id").groupBy("cohort_day", after.alias("days_after")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    sizes = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    return later.join(sizes, "cohort_day").select(
        "cohort_day", "days_after", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("rate")
    )


def product_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per clicked product, the users who clicked, then ordered, then paid for it.

    An order counts if it is no earlier than one of the user's clicks of the
    product, a payment if it is no earlier than such an order. Output:
    ``product_id`` (text), ``clicked_users``, ``ordered_users``, ``paid_users``.
    """
    kind = action_kind()
    clicked = F.when(has_id("click_product_id"), F.array(F.col("click_product_id").cast("string")))
    products = (
        F.when(kind == ACTION_CLICK, clicked)
        .when(kind == ACTION_ORDER, id_list("order_product_ids"))
        .when(kind == ACTION_PAY, id_list("pay_product_ids"))
    )
    steps = actions.select("user_id", "action_time", kind.alias("kind"), F.explode(products).alias("product_id"))
    by = ["user_id", "product_id"]
    ends = steps.groupBy(*by).agg(
        F.min(F.when(F.col("kind") == ACTION_CLICK, F.col("action_time"))).alias("clicked"),
        F.max(F.when(F.col("kind") == ACTION_PAY, F.col("action_time"))).alias("paid"),
    ).where(F.col("clicked").isNotNull())
    orders = (
        steps.where(F.col("kind") == ACTION_ORDER)
        .join(ends, by)
        .where(F.col("action_time") >= F.col("clicked"))
        .groupBy(*by)
        .agg(F.min("action_time").alias("ordered"))
    )
    return ends.join(orders, by, "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("clicked_users"),
        F.count("ordered").alias("ordered_users"),
        F.count_if(F.col("paid") >= F.col("ordered")).alias("paid_users"),
    )


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """For every two products of one order, how often that happens and its lift.

    Output: ``product_a`` before ``product_b``, ``orders`` with both,
    ``orders_a``, ``orders_b`` and ``lift``, the number of common orders against
    what chance would give. Each product counts once per order.
    """
    items = F.array_sort(F.array_distinct(id_list("order_product_ids")))
    orders = actions.where(~is_click() & has_text("order_category_ids") & has_text("order_product_ids")).select(
        items.alias("items")
    ).where(F.size("items") > 0)
    total = orders.agg(F.count(F.lit(1))).scalar()
    single = orders.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    later = F.transform("items", lambda a, i: F.struct(a.alias("a"), F.slice("items", i + 2, F.size("items")).alias("rest")))
    pairs = (
        orders.select(F.explode(later).alias("p"))
        .select(F.col("p.a").alias("product_a"), F.explode("p.rest").alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders").cast("double") * total / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


# DuckDB SQL: pairs of searches that follow each other in a session.
SEARCH_REFINEMENTS_SQL = """
SELECT keyword, next_keyword, count(*) AS n FROM (
  SELECT search_keyword AS keyword,
    lead(search_keyword) OVER (PARTITION BY session_id ORDER BY action_time, page_id, search_keyword) AS next_keyword
  FROM user_visit_action WHERE search_keyword <> 'null'
) AS s WHERE next_keyword IS NOT NULL GROUP BY ALL
"""

# DuckDB SQL: users of each first day that are active days later.
USER_RETENTION_SQL = r"""
WITH a AS (
  SELECT DISTINCT user_id, substr(action_time, 1, 10) AS day FROM user_visit_action
  WHERE regexp_full_match(substr(action_time, 1, 10), '\d{4}-\d{2}-\d{2}')
    AND TRY_CAST(substr(action_time, 1, 10) AS DATE) IS NOT NULL
), f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY cohort_day),
l AS (
  SELECT cohort_day, datediff('day', CAST(cohort_day AS DATE), CAST(day AS DATE)) AS days_after, count(*) AS active_users
  FROM a JOIN f USING (user_id) GROUP BY ALL
)
SELECT cohort_day, days_after, cohort_users, active_users, active_users / cohort_users AS rate
FROM l JOIN s USING (cohort_day)
"""

# DuckDB SQL: users per product who clicked, then ordered, then paid.
PRODUCT_PURCHASE_FUNNEL_SQL = """
WITH k AS (
  SELECT *, coalesce(click_category_id, -1) <> -1 AS c, coalesce(order_category_ids, 'null') <> 'null' AS o,
    coalesce(pay_category_ids, 'null') <> 'null' AS p
  FROM user_visit_action
), e AS (
  SELECT user_id, action_time AS t, 'c' AS kind, CAST(click_product_id AS VARCHAR) AS product_id
  FROM k WHERE c AND coalesce(click_product_id, -1) <> -1
  UNION ALL
  SELECT user_id, action_time, 'o', unnest(string_split(order_product_ids, ',')) FROM k
  WHERE NOT c AND o AND coalesce(order_product_ids, 'null') <> 'null'
  UNION ALL
  SELECT user_id, action_time, 'p', unnest(string_split(pay_product_ids, ',')) FROM k
  WHERE NOT c AND NOT o AND p AND coalesce(pay_product_ids, 'null') <> 'null'
), c AS (SELECT DISTINCT user_id, product_id, t FROM e WHERE kind = 'c'),
o AS (
  SELECT DISTINCT e.user_id, e.product_id, e.t FROM e JOIN c USING (user_id, product_id)
  WHERE e.kind = 'o' AND e.t >= c.t
), p AS (
  SELECT DISTINCT e.user_id, e.product_id FROM e JOIN o USING (user_id, product_id)
  WHERE e.kind = 'p' AND e.t >= o.t
)
SELECT product_id, count(DISTINCT c.user_id) AS clicked_users,
  count(DISTINCT o.user_id) AS ordered_users, count(DISTINCT p.user_id) AS paid_users
FROM c LEFT JOIN o USING (user_id, product_id) LEFT JOIN p USING (user_id, product_id) GROUP BY product_id
"""

# DuckDB SQL: products found in one order, with lift.
PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH o AS (
  SELECT row_number() OVER () AS id, order_product_ids AS list FROM user_visit_action
  WHERE coalesce(click_category_id, -1) = -1 AND coalesce(order_category_ids, 'null') <> 'null'
    AND coalesce(order_product_ids, 'null') <> 'null'
), i AS (
  SELECT DISTINCT id, product FROM (SELECT id, unnest(string_split(list, ',')) AS product FROM o) AS u WHERE product <> ''
), s AS (SELECT product, count(*) AS n FROM i GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders, any_value(sa.n) AS orders_a,
  any_value(sb.n) AS orders_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT id) FROM i) / (any_value(sa.n) * any_value(sb.n)) AS lift
FROM i AS a JOIN i AS b ON a.id = b.id AND a.product < b.product
JOIN s AS sa ON sa.product = a.product JOIN s AS sb ON sb.product = b.product
GROUP BY a.product, b.product
"""
