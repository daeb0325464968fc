"""Read-only reports over a data folder.

Each function takes a session and a folder holding ``user_visit_action``,
``product_info`` and ``city_info`` (and ``action_log`` for the log jobs),
and returns the report as a lazy DataFrame with its documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import (
    activity,
    approx,
    areas,
    asof,
    attribution,
    categories,
    conversion,
    crawlers,
    graph,
    journeys,
    keywords,
    models,
    normalize,
    patterns,
    quality,
    sessions,
    timeline,
)
from clicklens.sources import tables


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_actions(spark, data_dir)


def _catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.read_actions(spark, data_dir),
        tables.read_products(spark, data_dir),
        tables.read_cities(spark, data_dir),
    )


# Row-level views of the action table.


def normalized_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows with sentinels as NULLs and id lists as arrays."""
    return normalize.normalize_actions(_actions(spark, data_dir))


def classified_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows labelled click, order, pay or none."""
    return normalize.classify_actions(_actions(spark, data_dir))


# Category popularity.


def category_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (action, category it touches)."""
    return categories.category_actions(_actions(spark, data_dir))


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (category, action kind)."""
    return categories.category_action_counts(_actions(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click, order and payment counts per category."""
    return categories.category_totals(_actions(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular categories."""
    return categories.top_categories(_actions(spark, data_dir), 10)


def daily_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular categories of each day."""
    return categories.daily_top_categories(_actions(spark, data_dir), 10)


def category_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per click and payments per order of each category."""
    return categories.category_conversion_rates(_actions(spark, data_dir))


# Sessions in the top categories.


def top_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rows in one of the ten top categories."""
    return sessions.top_category_clicks(_actions(spark, data_dir))


def category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (category, session)."""
    return sessions.category_session_clicks(_actions(spark, data_dir))


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sessions with most clicks in each of the ten top categories."""
    return sessions.top_sessions_per_category(_actions(spark, data_dir), 10, 10)


def top_sessions_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top category with its list of top sessions."""
    return sessions.top_sessions_nested(_actions(spark, data_dir), 10, 10)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per session."""
    return sessions.session_summary(_actions(spark, data_dir))


# Page movement.


def session_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with the page of the next action of its session."""
    return conversion.session_transitions(_actions(spark, data_dir))


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each source page of the default path."""
    return conversion.page_visit_counts(_actions(spark, data_dir))


def page_hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves along each hop of the default path."""
    return conversion.page_hop_counts(_actions(spark, data_dir))


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-hop conversion along pages 1 to 7."""
    return conversion.page_conversion(_actions(spark, data_dir))


def page_conversion_all_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of every page pair that occurs as a move."""
    return conversion.page_conversion_all_hops(_actions(spark, data_dir))


def daily_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion along pages 1 to 7 per day."""
    return conversion.daily_page_conversion(_actions(spark, data_dir))


def search_to_click_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, searches followed by a click within three rows."""
    return conversion.search_to_click_conversion(_actions(spark, data_dir), 3)


def session_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's pages in order."""
    return conversion.session_page_paths(_actions(spark, data_dir))


def top_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent runs of three pages."""
    return conversion.top_page_sequences(_actions(spark, data_dir), 20)


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions entering and leaving on each page."""
    return conversion.entry_exit_pages(_actions(spark, data_dir))


# The area report and its steps.


def enriched_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions joined to product and city."""
    return areas.enriched_clicks(*_catalogs(spark, data_dir))


def area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched clicks per (area, product_name)."""
    return areas.area_product_clicks(*_catalogs(spark, data_dir))


def city_click_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched clicks per named city within each group."""
    return areas.city_click_histogram(*_catalogs(spark, data_dir))


def city_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two leading cities and the other share of each group."""
    return areas.city_shares(*_catalogs(spark, data_dir))


def city_remark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city remark of each group."""
    return areas.city_remark(*_catalogs(spark, data_dir))


def city_remark_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact city remark of each group."""
    return areas.city_remark(*_catalogs(spark, data_dir), compact=True)


def area_product_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every product name within its area."""
    return areas.area_product_ranks(*_catalogs(spark, data_dir))


def area_top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area report without storing it."""
    return areas.area_top_products(*_catalogs(spark, data_dir))


def area_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per area and category, top three ranks per area."""
    actions, _, cities = _catalogs(spark, data_dir)
    return areas.area_category_clicks(actions, cities)


def city_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three product names of each city."""
    return areas.city_top_products(*_catalogs(spark, data_dir))


def area_daily_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched clicks per day, area and product name."""
    return areas.area_daily_product_clicks(*_catalogs(spark, data_dir))


# Activity.


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: actions, sessions, clicks, orders, payments."""
    return activity.user_daily_activity(_actions(spark, data_dir))


def top_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most searched keywords."""
    return activity.top_search_keywords(_actions(spark, data_dir), 20)


def product_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and clicking sessions per product id."""
    return activity.product_click_counts(_actions(spark, data_dir))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and rows per power-of-two session length."""
    return activity.session_length_histogram(_actions(spark, data_dir))


def hourly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions of each kind per hour."""
    return activity.hourly_action_counts(_actions(spark, data_dir))


# Data quality.


def duplicate_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows delivered more than once, with their copies."""
    return quality.duplicate_action_rows(_actions(spark, data_dir))


def late_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions logged under another date than the day they happened."""
    return quality.late_actions(_actions(spark, data_dir))


def dangling_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked product ids missing from the catalog."""
    actions, products, _ = _catalogs(spark, data_dir)
    return quality.dangling_product_clicks(actions, products)


def dangling_city_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action city ids missing from the catalog."""
    actions, _, cities = _catalogs(spark, data_dir)
    return quality.dangling_city_actions(actions, cities)


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids listed more than once."""
    _, products, cities = _catalogs(spark, data_dir)
    return quality.catalog_key_conflicts(products, cities)


def id_list_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose id lists hold empty, padded or repeated items."""
    return quality.id_list_anomalies(_actions(spark, data_dir))


def action_log_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines of the raw log with the reason."""
    return quality.action_log_bad_lines(tables.read_action_log(spark, data_dir))


# Approximate counts.


def approx_distinct_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clicking sessions per category, counted exactly in two steps."""
    return approx.approx_distinct_sessions_per_category(_actions(spark, data_dir))


def approx_distinct_users_per_page_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per page and day, counted exactly in two steps."""
    return approx.approx_distinct_users_per_page_day(_actions(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of session length."""
    return approx.approx_session_length_quantiles(_actions(spark, data_dir))


def approx_top_clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most clicked products."""
    return approx.approx_top_clicked_products(_actions(spark, data_dir), 20)


# Graphs.


def page_rank_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages in the graph of page moves."""
    return graph.pagerank(graph.page_move_weights(_actions(spark, data_dir)))


def co_click_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of products clicked in shared sessions."""
    return graph.co_click_components(_actions(spark, data_dir))


# Journeys of users.


def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one search follows another, per keyword pair."""
    return journeys.search_refinements(_actions(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new users that is active days later."""
    return journeys.user_retention(_actions(spark, data_dir))


def product_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who clicked, then ordered, then paid for each product."""
    return journeys.product_purchase_funnel(_actions(spark, data_dir))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products found in one order, with their lift."""
    return journeys.products_ordered_together(_actions(spark, data_dir))


# Learned reports.


def session_payment_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session scored with its chance of ending in a payment."""
    return models.session_payment_propensity(_actions(spark, data_dir))


def product_co_click_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten product recommendations per user."""
    actions, products, _ = _catalogs(spark, data_dir)
    return models.product_co_click_recommendations(actions, products)


def category_click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks per category for the week after the data."""
    return models.category_click_forecast(_actions(spark, data_dir))


# Sessions and users over time.


def crawler_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that programs seem to drive."""
    return crawlers.crawler_sessions(_actions(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions open at the same time, per minute."""
    return timeline.concurrent_sessions(_actions(spark, data_dir))


def time_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users who have paid within so many hours of their first action."""
    return timeline.time_to_payment(_actions(spark, data_dir))


def last_click_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ordered product with the user's last click on it before."""
    return asof.last_click_before_order(_actions(spark, data_dir))


def payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page contributes to sessions that end in a payment."""
    return attribution.payment_attribution(_actions(spark, data_dir))


# Patterns and matches.


def order_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more products that three or more orders contain."""
    return patterns.order_product_sets(_actions(spark, data_dir))


def page_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page sequences that at least a twentieth of all sessions follow."""
    return patterns.page_patterns(_actions(spark, data_dir))


def keyword_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product names that fit each searched keyword best."""
    return keywords.keyword_products(_actions(spark, data_dir), tables.read_products(spark, data_dir))
