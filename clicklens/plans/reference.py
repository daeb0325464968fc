"""DuckDB SQL stating what each report returns, keyed by report name.

The SQL runs over the tables registered as views under their own names
(``user_visit_action``, ``action_log``, ``product_info``, ``city_info``).
Reports whose result SQL cannot state (failures by design, nested
arrays, approximations, models, streams) have no entry.
"""

from __future__ import annotations

from clicklens.operators import activity, areas, asof, categories, conversion, journeys, quality, sessions, timeline
from clicklens.sources import action_log
from clicklens.sources.tables import ACTION_COLUMNS, ACTION_NUMERIC_COLUMNS
from clicklens.streaming import buyers
from clicklens.streaming import queries as streaming

_LINE_FIELDS = ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '-1')" if c in ACTION_NUMERIC_COLUMNS else f"coalesce({c}, 'null')"
    for c in ACTION_COLUMNS
)

# DuckDB SQL: the action table written as log lines and parsed back.
ACTION_TEXT_ROUNDTRIP_SQL = f"""
WITH action_log AS (SELECT concat_ws('_', {_LINE_FIELDS}) AS line FROM user_visit_action)
SELECT * FROM ({action_log.PARSE_ACTION_LOG_SQL}) AS q
"""

REFERENCE_SQL: dict[str, str] = {
    "action_log_ingest_quarantine": action_log.PARSE_ACTION_LOG_SQL,
    "action_log_bad_lines": action_log.ACTION_LOG_BAD_LINES_SQL,
    "log_page_conversion_report": action_log.sql_over_parsed_log(conversion.PAGE_CONVERSION_SQL),
    "log_top_categories_report": action_log.sql_over_parsed_log(categories.TOP_CATEGORIES_SQL),
    "log_top_sessions_report": action_log.sql_over_parsed_log(sessions.TOP_SESSIONS_PER_CATEGORY_SQL),
    "area_top_products": areas.AREA_TOP_PRODUCTS_SQL,
    "area_top_products_compact": areas.AREA_TOP_PRODUCTS_COMPACT_SQL,
    "area_top_products_sql": areas.AREA_TOP_PRODUCTS_SQL,
    "report_table_roundtrip": areas.AREA_TOP_PRODUCTS_SQL,
    "report_json_export": areas.AREA_TOP_PRODUCTS_SQL,
    "classified_actions": f"""
        SELECT session_id, page_id, action_time, city_id, {activity.ACTION_KIND_SQL} AS action
        FROM user_visit_action""",
    "category_actions": categories.CATEGORY_ACTIONS_SQL,
    "category_action_counts": categories.CATEGORY_ACTION_COUNTS_SQL,
    "category_totals": categories.CATEGORY_TOTALS_SQL,
    "top_categories": categories.TOP_CATEGORIES_SQL,
    "daily_top_categories": categories.DAILY_TOP_CATEGORIES_SQL,
    "category_conversion_rates": categories.CATEGORY_CONVERSION_RATES_SQL,
    "top_category_clicks": sessions.TOP_CATEGORY_CLICKS_SQL,
    "category_session_clicks": sessions.CATEGORY_SESSION_CLICKS_SQL,
    "top_sessions_per_category": sessions.TOP_SESSIONS_PER_CATEGORY_SQL,
    "session_summary": sessions.SESSION_SUMMARY_SQL,
    "session_transitions": conversion.SESSION_TRANSITIONS_SQL,
    "page_visit_counts": conversion.PAGE_VISIT_COUNTS_SQL,
    "page_hop_counts": conversion.PAGE_HOP_COUNTS_SQL,
    "page_conversion": conversion.PAGE_CONVERSION_SQL,
    "page_conversion_all_hops": conversion.PAGE_CONVERSION_ALL_HOPS_SQL,
    "daily_page_conversion": conversion.DAILY_PAGE_CONVERSION_SQL,
    "top_page_sequences": conversion.TOP_PAGE_SEQUENCES_SQL,
    "entry_exit_pages": conversion.ENTRY_EXIT_PAGES_SQL,
    "search_to_click_conversion": conversion.SEARCH_TO_CLICK_CONVERSION_SQL,
    "enriched_clicks": areas.ENRICHED_CLICKS_SQL,
    "area_product_clicks": areas.AREA_PRODUCT_CLICKS_SQL,
    "city_click_histogram": areas.CITY_CLICK_HISTOGRAM_SQL,
    "city_shares": areas.CITY_SHARES_SQL,
    "city_remark": areas.CITY_REMARK_SQL,
    "city_remark_compact": areas.CITY_REMARK_COMPACT_SQL,
    "area_product_ranks": areas.AREA_PRODUCT_RANKS_SQL,
    "area_category_clicks": areas.AREA_CATEGORY_CLICKS_SQL,
    "city_top_products": areas.CITY_TOP_PRODUCTS_SQL,
    "area_daily_product_clicks": areas.AREA_DAILY_PRODUCT_CLICKS_SQL,
    "user_daily_activity": activity.USER_DAILY_ACTIVITY_SQL,
    "top_search_keywords": activity.TOP_SEARCH_KEYWORDS_SQL,
    "product_click_counts": activity.PRODUCT_CLICK_COUNTS_SQL,
    "hourly_action_counts": activity.HOURLY_ACTION_COUNTS_SQL,
    "session_length_histogram": activity.SESSION_LENGTH_HISTOGRAM_SQL,
    "search_refinements": journeys.SEARCH_REFINEMENTS_SQL,
    "user_retention": journeys.USER_RETENTION_SQL,
    "product_purchase_funnel": journeys.PRODUCT_PURCHASE_FUNNEL_SQL,
    "products_ordered_together": journeys.PRODUCTS_ORDERED_TOGETHER_SQL,
    "duplicate_action_rows": quality.DUPLICATE_ACTION_ROWS_SQL,
    "action_dedup": quality.ACTION_DEDUP_SQL,
    "late_actions": quality.LATE_ACTIONS_SQL,
    "dangling_product_clicks": quality.DANGLING_PRODUCT_CLICKS_SQL,
    "dangling_city_actions": quality.DANGLING_CITY_ACTIONS_SQL,
    "catalog_key_conflicts": quality.CATALOG_KEY_CONFLICTS_SQL,
    "id_list_anomalies": quality.ID_LIST_ANOMALIES_SQL,
    "catalog_scan": "SELECT product_id, product_name FROM product_info",
    "action_text_export": ACTION_TEXT_ROUNDTRIP_SQL,
    "action_log_stream_ingest": action_log.PARSE_ACTION_LOG_SQL,
    "streaming_category_totals": categories.CATEGORY_TOTALS_SQL,
    "streaming_top_categories": categories.TOP_CATEGORIES_SQL,
    "streaming_area_product_clicks": areas.AREA_PRODUCT_CLICKS_SQL,
    "streaming_hourly_category_clicks": streaming.HOURLY_CATEGORY_CLICKS_SQL,
    "streaming_action_dedup": quality.ACTION_DEDUP_SQL,
    "streaming_page_hop_counts": f"""
        SELECT hop, from_page, to_page, hop_count, visit_count, rate
        FROM ({conversion.PAGE_CONVERSION_SQL}) AS c""",
    "last_click_before_order": asof.LAST_CLICK_BEFORE_ORDER_SQL,
    "concurrent_sessions": timeline.CONCURRENT_SESSIONS_SQL,
    "time_to_payment": timeline.TIME_TO_PAYMENT_SQL,
    "abandoned_sessions_stream": buyers.ABANDONED_SESSIONS_SQL,
    "click_payment_stream": buyers.CLICK_PAYMENT_SQL,
}
