"""Data-quality checks: repeats, late rows, dangling keys, dirty id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import has_id, text_or_null
from clicklens.sources.action_log import malformed_lines
from clicklens.sources.tables import ACTION_COLUMNS

# Columns holding comma-separated id lists.
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
# Anomalies an id list can show.
EMPTY_ITEM = "empty_item"
PADDED_ITEM = "padded_item"
REPEATED_ITEM = "repeated_item"


def duplicate_action_rows(actions: DataFrame) -> DataFrame:
    """Each distinct action row that occurs twice or more, with ``copies``.

    Grouping compares NULL equal to NULL and text exactly. Partial
    aggregation collapses repeats inside each task before the shuffle.
    """
    return (
        actions.groupBy(*ACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dedup_actions(actions: DataFrame) -> DataFrame:
    """Each distinct action row once (NULL equal to NULL)."""
    return actions.select(*ACTION_COLUMNS).dropDuplicates()


def late_actions(actions: DataFrame) -> DataFrame:
    """Rows per (log date, event day) where the two differ."""
    day = F.substring("action_time", 1, 10)
    return (
        actions.where(~F.col("date").eqNullSafe(day))
        .groupBy("date", day.alias("action_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dangling_product_clicks(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Clicked product ids absent from the catalog, with their row counts.

    Counting first shrinks the probe side to one row per product before
    the anti join.
    """
    counted = (
        actions.where(has_id("click_product_id"))
        .groupBy("click_product_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    known = products.select(F.col("product_id").alias("click_product_id"))
    return counted.join(known, "click_product_id", "left_anti")


def dangling_city_actions(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Action city ids absent from the catalog, with their row counts."""
    counted = actions.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(cities.select("city_id"), "city_id", "left_anti")


def _conflicts(df: DataFrame, key: str, label: str) -> DataFrame:
    # Distinct rows first, then ids: two aggregates, no distinct count.
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        rows.groupBy(key)
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") >= 2)
        .select(F.lit(label).alias("catalog"), F.col(key).alias("id"), "copies", "variants")
    )


def catalog_key_conflicts(products: DataFrame, cities: DataFrame) -> DataFrame:
    """Catalog ids listed more than once, with copies and distinct variants."""
    return _conflicts(products, "product_id", "product_info").unionByName(
        _conflicts(cities, "city_id", "city_info")
    )


def id_list_anomalies(actions: DataFrame) -> DataFrame:
    """Rows per (list column, anomaly): empty, padded or repeated items."""
    marks = []
    for column in LIST_COLUMNS:
        present = text_or_null(column)
        items = F.split(present, ",", -1)
        filled = F.filter(items, lambda x: x != "")
        checks = {
            EMPTY_ITEM: F.exists(items, lambda x: x == ""),
            PADDED_ITEM: F.exists(items, lambda x: x.rlike(r"^\s|\s$")),
            REPEATED_ITEM: F.size(F.array_distinct(filled)) < F.size(filled),
        }
        for anomaly, hit in checks.items():
            marks.append(
                F.when(present.isNotNull() & hit, F.struct(F.lit(column).alias("column"), F.lit(anomaly).alias("anomaly")))
            )
    flagged = actions.select(F.explode(F.filter(F.array(*marks), lambda m: m.isNotNull())).alias("m"))
    return flagged.groupBy("m.column", "m.anomaly").agg(F.count(F.lit(1)).alias("rows"))


def action_log_bad_lines(lines: DataFrame) -> DataFrame:
    """Every malformed log line with ``reason`` and the bad ``field``."""
    return malformed_lines(lines)


_ACTION_COLUMN_LIST = ", ".join(ACTION_COLUMNS)

# DuckDB SQL: action rows delivered more than once.
DUPLICATE_ACTION_ROWS_SQL = f"""
SELECT {_ACTION_COLUMN_LIST}, count(*) AS copies FROM user_visit_action
GROUP BY ALL HAVING count(*) >= 2
"""

# DuckDB SQL: each distinct action row once.
ACTION_DEDUP_SQL = f"SELECT DISTINCT {_ACTION_COLUMN_LIST} FROM user_visit_action"

# DuckDB SQL: rows logged under another date than their event day.
LATE_ACTIONS_SQL = """
SELECT date, substr(action_time, 1, 10) AS action_day, count(*) AS n FROM user_visit_action
WHERE date IS DISTINCT FROM substr(action_time, 1, 10) GROUP BY ALL
"""

# DuckDB SQL: clicked product ids missing from the catalog.
DANGLING_PRODUCT_CLICKS_SQL = """
SELECT click_product_id, count(*) AS clicks FROM user_visit_action
WHERE click_product_id IS NOT NULL AND click_product_id <> -1
  AND click_product_id NOT IN (SELECT product_id FROM product_info WHERE product_id IS NOT NULL)
GROUP BY ALL
"""

# DuckDB SQL: action city ids missing from the catalog.
DANGLING_CITY_ACTIONS_SQL = """
SELECT city_id, count(*) AS n FROM user_visit_action
WHERE city_id NOT IN (SELECT city_id FROM city_info WHERE city_id IS NOT NULL)
GROUP BY ALL
"""

# DuckDB SQL: catalog ids listed more than once.
CATALOG_KEY_CONFLICTS_SQL = """
SELECT 'product_info' AS catalog, product_id AS id, count(*) AS copies,
  count(DISTINCT (product_id, product_name)) AS variants
FROM product_info GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'city_info' AS catalog, city_id AS id, count(*) AS copies,
  count(DISTINCT (city_id, city_name, area)) AS variants
FROM city_info GROUP BY city_id HAVING count(*) >= 2
"""

# DuckDB SQL: rows per list column and anomaly.
ID_LIST_ANOMALIES_SQL = " UNION ALL ".join(
    f"""
SELECT '{column}' AS "column", anomaly, count(*) AS "rows" FROM (
  SELECT unnest([
    CASE WHEN list_contains(items, '') THEN '{EMPTY_ITEM}' END,
    CASE WHEN len(list_filter(items, lambda x: regexp_matches(x, '^\\s|\\s$'))) > 0 THEN '{PADDED_ITEM}' END,
    CASE WHEN len(list_distinct(list_filter(items, lambda x: x <> ''))) < len(list_filter(items, lambda x: x <> ''))
      THEN '{REPEATED_ITEM}' END
  ]) AS anomaly
  FROM (
    SELECT string_split({column}, ',') AS items FROM user_visit_action
    WHERE {column} IS NOT NULL AND {column} <> 'null'
  ) AS v
) AS f
WHERE anomaly IS NOT NULL GROUP BY anomaly"""
    for column in LIST_COLUMNS
)
