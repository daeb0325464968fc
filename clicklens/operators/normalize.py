"""Canonical action rows: sentinels become NULLs, comma lists become arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import action_kind, id_list, id_or_null, text_or_null

_LISTS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def normalize_actions(actions: DataFrame) -> DataFrame:
    """One row per action row with real NULLs and array-typed id lists.

    ``-1`` ids and the text ``null`` become NULL; each id list becomes the
    array of its non-empty items, kept as untrimmed text with repeats.
    """
    return actions.select(
        "date",
        "user_id",
        "session_id",
        "page_id",
        "action_time",
        text_or_null("search_keyword").alias("search_keyword"),
        id_or_null("click_category_id").alias("click_category_id"),
        id_or_null("click_product_id").alias("click_product_id"),
        *[id_list(c).alias(c) for c in _LISTS],
        "city_id",
    )


def classify_actions(actions: DataFrame) -> DataFrame:
    """Each row with its single counted action: click, order, pay or none."""
    return actions.select(
        "session_id",
        "page_id",
        "action_time",
        "city_id",
        action_kind().alias("action"),
    )
