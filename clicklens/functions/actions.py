"""What a row of the action log did.

A row carries at most one counted action. A click hides an order on the
same row and an order hides a payment, so three independent filters would
overcount; every report goes through :func:`action_kind` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklens.functions.sentinels import has_id, has_text

# Labels of the counted actions, plus a plain page visit and a search.
ACTION_CLICK = "click"
ACTION_ORDER = "order"
ACTION_PAY = "pay"
ACTION_NONE = "none"
ACTION_SEARCH = "search"


def is_click(click_category_id: str | Column = "click_category_id") -> Column:
    """True when the row holds a click (its category id is present)."""
    return has_id(click_category_id)


def is_order(order_category_ids: str | Column = "order_category_ids") -> Column:
    """True when the row's order category list is present."""
    return has_text(order_category_ids)


def is_pay(pay_category_ids: str | Column = "pay_category_ids") -> Column:
    """True when the row's payment category list is present."""
    return has_text(pay_category_ids)


def is_search(search_keyword: str | Column = "search_keyword") -> Column:
    """True when the row's keyword is present."""
    return has_text(search_keyword)


def action_kind(
    click_category_id: str | Column = "click_category_id",
    order_category_ids: str | Column = "order_category_ids",
    pay_category_ids: str | Column = "pay_category_ids",
) -> Column:
    """``click``, else ``order``, else ``pay``, else ``none``."""
    return (
        F.when(is_click(click_category_id), F.lit(ACTION_CLICK))
        .when(is_order(order_category_ids), F.lit(ACTION_ORDER))
        .when(is_pay(pay_category_ids), F.lit(ACTION_PAY))
        .otherwise(F.lit(ACTION_NONE))
    )
