"""The area report as staged SQL over named views, with the remark in SQL.

:func:`register_remark_functions` adds SQL functions that turn an array of
``(city_name, n)`` counts into the remark text, so SQL callers can build a
remark for any grouping::

    SELECT area, city_remark(collect_list(named_struct('city_name', city_name, 'n', n)))
    FROM per_city_counts GROUP BY area

Counting per city first keeps each array as long as the number of cities,
however many clicks a group has. Every stage of :func:`area_top_products_sql`
is a temporary view that later SQL can query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.functions.percent import COMPACT_SHARE_PATTERN, SHARE_PATTERN
from clicklens.operators.areas import OTHER_LABEL
from clicklens.sources import tables

_COUNTS = "ARRAY<STRUCT<city_name: STRING, n: BIGINT>>"
_RANKED = "ARRAY<STRUCT<neg: BIGINT, city_name: STRING, n: BIGINT>>"

# Names of the stage views, in order.
STAGES = (
    "click_cells",
    "area_city_clicks",
    "area_product_ranked",
    "area_top_products",
)


def register_remark_functions(spark: SparkSession, replace: bool = False) -> None:
    """Register ``city_remark`` and ``city_remark_compact`` (and helpers).

    A session that already has them keeps them unless ``replace``.
    """
    if not replace and all(
        spark.catalog.functionExists(name) for name in ("city_remark", "city_remark_compact")
    ):
        return
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION city_leaders(cities {_COUNTS}, k INT)
        RETURNS {_RANKED}
        RETURN slice(sort_array(transform(filter(cities, c -> c.city_name IS NOT NULL),
          c -> named_struct('neg', -c.n, 'city_name', c.city_name, 'n', c.n))), 1, k)
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION named_city_total(cities {_COUNTS})
        RETURNS BIGINT
        RETURN aggregate(filter(cities, c -> c.city_name IS NOT NULL), CAST(0 AS BIGINT), (a, c) -> a + c.n)
        """
    )
    for name, separator, pattern in (
        ("city_remark", ":", SHARE_PATTERN),
        ("city_remark_compact", "", COMPACT_SHARE_PATTERN),
    ):
        spark.sql(
            f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}_of(top {_RANKED}, total BIGINT)
            RETURNS STRING
            RETURN concat_ws(',',
              transform(top, c -> concat(c.city_name, '{separator}', format_number(c.n / total, '{pattern}'))),
              concat('{OTHER_LABEL}{separator}',
                format_number(aggregate(top, CAST(1.0 AS DOUBLE), (acc, c) -> acc - c.n / total), '{pattern}')))
            """
        )
        spark.sql(
            f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(cities {_COUNTS})
            RETURNS STRING
            RETURN {name}_of(city_leaders(cities, 2), named_city_total(cities))
            """
        )


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Expose the folder's three tables as views under their own names."""
    tables.read_actions(spark, data_dir).createOrReplaceTempView(tables.ACTIONS)
    tables.read_products(spark, data_dir).createOrReplaceTempView(tables.PRODUCTS)
    tables.read_cities(spark, data_dir).createOrReplaceTempView(tables.CITIES)


def register_area_report_views(spark: SparkSession, n: int = 3, compact: bool = False) -> DataFrame:
    """Register the report's stages as views over the three table views.

    Returns the last stage. Clicks are counted per product and city before
    the joins; the rank filter keeps ranks ``<= n``, ties included.
    """
    register_remark_functions(spark)
    remark = "city_remark_compact" if compact else "city_remark"
    stages = {
        "click_cells": f"""
            SELECT click_product_id, city_id, count(*) AS n FROM {tables.ACTIONS}
            WHERE click_product_id <> -1 GROUP BY click_product_id, city_id""",
        "area_city_clicks": f"""
            SELECT ci.area, pi.product_name, ci.city_name, sum(c.n) AS n
            FROM click_cells AS c
            JOIN {tables.PRODUCTS} AS pi ON c.click_product_id = pi.product_id
            JOIN {tables.CITIES} AS ci ON c.city_id = ci.city_id
            GROUP BY ci.area, pi.product_name, ci.city_name""",
        "area_product_ranked": """
            SELECT area, product_name, sum(n) AS ct, rank() OVER (PARTITION BY area ORDER BY sum(n) DESC) AS rk
            FROM area_city_clicks GROUP BY area, product_name""",
        "area_top_products": f"""
            SELECT c.area, c.product_name, r.ct,
              {remark}(collect_list(named_struct('city_name', c.city_name, 'n', c.n))) AS remark
            FROM area_city_clicks AS c
            JOIN (SELECT * FROM area_product_ranked WHERE rk <= {int(n)}) AS r
              ON c.area <=> r.area AND c.product_name <=> r.product_name
            GROUP BY c.area, c.product_name, r.ct""",
    }
    for name in STAGES:
        spark.sql(stages[name]).createOrReplaceTempView(name)
    return spark.table(STAGES[-1])


def area_top_products_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area report written as staged SQL over the folder's tables."""
    register_tables(spark, data_dir)
    return register_area_report_views(spark)
