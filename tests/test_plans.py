"""Physical plans: pruned scans, partial top-k, no Python rows, no cartesian joins."""

from __future__ import annotations

import pytest
from compare import data_dir

from clicklens.operators import areas, categories, conversion, sessions
from clicklens.plans import reports
from clicklens.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_top_categories_prunes_and_takes_ordered(spark, folder):
    text = plan(categories.top_categories(tables.read_actions(spark, folder)))
    assert "TakeOrderedAndProject" in text
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ("search_keyword", "city_id", "user_id", "order_product_ids"):
        assert unused not in schema


def test_top_sessions_limit_before_shuffle(spark, folder):
    text = plan(sessions.top_sessions_per_category(tables.read_actions(spark, folder)))
    assert "WindowGroupLimit" in text
    assert "BroadcastHashJoin" in text


def test_area_report_limits_ranks(spark, folder):
    df = areas.area_top_products(
        tables.read_actions(spark, folder), tables.read_products(spark, folder), tables.read_cities(spark, folder)
    )
    text = plan(df)
    assert "WindowGroupLimit" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_page_filter_reaches_the_scan(spark, folder):
    text = plan(conversion.page_visit_counts(tables.read_actions(spark, folder)))
    pushed = text[text.index("PushedFilters"):].split("]")[0]
    assert "In(page_id" in pushed


REPORTS = [
    name
    for name in dir(reports)
    if not name.startswith("_")
    and callable(getattr(reports, name))
    and getattr(reports, name).__module__ == reports.__name__
    and name not in {"page_rank_transitions", "co_click_product_components", "session_payment_propensity",
                     "product_co_click_recommendations", "category_click_forecast"}
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_row_at_a_time_python_or_cartesian(spark, folder, name):
    text = plan(getattr(reports, name)(spark, folder))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_sentinel_filters_reach_the_scan(spark, folder):
    text = plan(areas.area_product_clicks(
        tables.read_actions(spark, folder), tables.read_products(spark, folder), tables.read_cities(spark, folder)
    ))
    scans = [line for line in text.split("\n") if "user_visit_action" in line and "PushedFilters" in line]
    pushed = scans[0][scans[0].index("PushedFilters"):].split("], ")[0]
    assert "IsNotNull(click_product_id)" in pushed and "Not(EqualTo(click_product_id,-1))" in pushed
