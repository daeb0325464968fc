"""What occurs together again and again: product sets and page sequences."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import has_text, id_list, is_click
from clicklens.operators.sequence import ordered_lists
from clicklens.sources.shared import materialize

# Rows of a session from which on it is judged by days instead of as one list.
LONG_SESSION = 100_000


def order_product_sets(actions: DataFrame, min_orders: int = 3) -> DataFrame:
    """Sets of three or more products that at least ``min_orders`` orders contain.

    Output: ``products``, sorted, and ``orders``. A product counts once per order, and
    repeated rows are orders of their own. All subsets of a set are listed as well.

    Sets grow by one product at a time, always a later one in the order of texts. Each
    round keeps, for every set that is frequent so far, what its orders hold after it;
    equal remainders are one row. No task holds more than rows pass through it.
    """
    items = F.array_sort(F.array_distinct(id_list("order_product_ids"))).alias("rest")
    ordered = ~is_click() & has_text("order_category_ids") & has_text("order_product_ids")
    orders = actions.where(ordered).select(F.array().cast("array<string>").alias("products"), items)
    rows = orders.where(F.size("rest") > 2).groupBy("products", "rest").agg(F.count(F.lit(1)).alias("orders"))
    sets, size = None, 0
    while True:
        size += 1
        later = rows.select("products", "rest", "orders", F.posexplode("rest").alias("at", "product")).select(
            F.concat("products", F.array("product")).alias("products"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
            "orders",
        )
        able = later.where(F.size("rest") >= 3 - size)
        grown = materialize(able.groupBy("products", "rest").agg(F.sum("orders").alias("orders")), "order_items")
        counted = grown.groupBy("products").agg(F.sum("orders").alias("orders"))
        frequent = materialize(counted.where(F.col("orders") >= min_orders), "product_sets")
        if size > 2:
            sets = frequent if sets is None else sets.unionByName(frequent)
            if frequent.isEmpty():
                return sets
        rows = grown.where(F.size("rest") > 0).join(frequent.select("products"), "products", "left_semi")


def _mined(lists: DataFrame, sessions: int) -> DataFrame:
    """Page sequences that at least so many of the ``lists`` follow."""
    total = lists.count()
    if sessions > total:
        return lists.select(F.col("values").alias("pages"), F.lit(0).cast("long").alias("sessions")).limit(0)
    steps = lists.select(F.transform("values", lambda p: F.array(p)).alias("steps"))
    miner = PrefixSpan(minSupport=(sessions - 0.5) / total, maxPatternLength=2**31 - 1, sequenceCol="steps")
    found = miner.findFrequentSequentialPatterns(steps)
    return found.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"))


def page_patterns(actions: DataFrame, min_share: float = 0.05, long_session: int = LONG_SESSION) -> DataFrame:
    """Sequences of two or more pages that many sessions follow, detours allowed.

    Output: ``pages``, ``sessions`` that follow them, and their ``share`` of all
    sessions: at least ``min_share``, and two sessions. Rows are ordered by time, then
    page.

    A session of more than ``long_session`` rows is not gathered at once: one that
    visits every frequent page on each of ``n`` days follows all patterns of up to ``n``
    of them. Only if the patterns are longer than that is it searched like the others.
    """
    sizes = materialize(actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")), "session_sizes")
    total, long = sizes.agg(F.count(F.lit(1)), F.count_if(F.col("n") > long_session)).first()
    needed = max(2, ceil(min_share * total))
    needed -= needed > 2 and (needed - 1) / total >= min_share
    rows = actions.select("session_id", "action_time", "page_id")
    found = None
    if 0 < long < needed:
        ends = sizes.where(F.col("n") > long_session).select("session_id")
        short = materialize(ordered_lists(rows.join(ends, "session_id", "left_anti"), "session_id", "action_time", "page_id"), "page_lists")
        found = materialize(_mined(short, needed - long), "page_patterns")
        longest = found.agg(F.max(F.size("pages"))).first()[0] or 0
        frequent = found.where(F.size("pages") == 1).select(F.col("pages")[0].alias("page_id"))
        days = (
            rows.join(ends, "session_id", "left_semi").join(frequent, "page_id", "left_semi")
            .groupBy("session_id", F.substring("action_time", 1, 10).alias("day"), "page_id").agg(F.lit(1))
            .groupBy("session_id", "day").agg(F.count(F.lit(1)).alias("pages"))
            .where(F.col("pages") == frequent.count())
            .groupBy("session_id").agg(F.count(F.lit(1)).alias("days"))
        )
        if days.where(F.col("days") >= longest).count() == long:
            found = found.withColumn("sessions", F.col("sessions") + long)
        else:
            found = None
    if found is None:
        found = _mined(materialize(ordered_lists(rows, "session_id", "action_time", "page_id"), "page_lists"), needed)
    return found.where(F.size("pages") > 1).select("pages", "sessions", (F.col("sessions") / F.lit(total)).alias("share"))
