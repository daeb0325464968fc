"""Column expressions shared by the reports; all are Spark built-ins."""

from clicklens.functions.actions import (
    ACTION_CLICK,
    ACTION_NONE,
    ACTION_ORDER,
    ACTION_PAY,
    ACTION_SEARCH,
    action_kind,
    is_click,
    is_order,
    is_pay,
    is_search,
)
from clicklens.functions.percent import percent_text
from clicklens.functions.sentinels import (
    ID_SENTINEL,
    TEXT_SENTINEL,
    has_id,
    has_text,
    id_list,
    id_or_null,
    text_or_null,
)

__all__ = [
    "ACTION_CLICK",
    "ACTION_NONE",
    "ACTION_ORDER",
    "ACTION_PAY",
    "ACTION_SEARCH",
    "ID_SENTINEL",
    "TEXT_SENTINEL",
    "action_kind",
    "has_id",
    "has_text",
    "id_list",
    "id_or_null",
    "is_click",
    "is_order",
    "is_pay",
    "is_search",
    "percent_text",
    "text_or_null",
]
