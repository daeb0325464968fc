"""The area report: most clicked products per sales area, with city shares.

Action rows join ``product_info`` on ``click_product_id = product_id`` and
``city_info`` on ``city_id``. Both are inner joins, so unknown products or
cities drop out and repeated catalog rows multiply. Groups are by product
*name*, so ids sharing a name merge; a NULL name is a group of its own.

Clicks are first counted per ``(click_product_id, city_id)`` with partial
aggregation in every task. The joins then see one row per product and city
instead of one per click, and a hot product costs one counter per task.
The joins are left to Spark's planner: it broadcasts a catalog only when
its size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise sort-merge joins, with adaptive execution splitting skewed keys.

The remark names the group's two leading cities with their shares of the
named-city clicks, then the remaining share as ``其他`` ("other"):
``Alder:40.0%,Birch:40.0%,其他:20.0%``. The remainder is
``(1.0 - s1) - s2`` in doubles and may print as ``-0.0%``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import has_id, is_click
from clicklens.functions.percent import COMPACT_SHARE_PATTERN, SHARE_PATTERN, percent_text

# Label of the remaining share in a remark ("other").
OTHER_LABEL = "其他"
GROUP = ["area", "product_name"]


def _clicked(actions: DataFrame) -> DataFrame:
    return actions.where(has_id("click_product_id"))


def enriched_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Every action row joined to its product and city, one row per match."""
    clicked = _clicked(actions).select("click_product_id", "city_id")
    joined = clicked.join(
        products.select("product_id", "product_name"),
        clicked["click_product_id"] == products["product_id"],
        "inner",
    ).join(cities.select("city_id", "city_name", "area"), "city_id", "inner")
    return joined.select("city_id", "city_name", "area", "product_name")


def _cells(actions: DataFrame, *extra: Column) -> DataFrame:
    return (
        _clicked(actions)
        .groupBy("click_product_id", "city_id", *extra)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _enrich_cells(cells: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    return cells.join(
        products.select("product_id", "product_name"),
        cells["click_product_id"] == products["product_id"],
        "inner",
    ).join(cities.select("city_id", "city_name", "area"), "city_id", "inner")


def area_city_counts(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Enriched clicks per (area, product_name, city_name), NULL names kept."""
    enriched = _enrich_cells(_cells(actions), products, cities)
    return enriched.groupBy("area", "product_name", "city_name").agg(F.sum("n").alias("n"))


def area_product_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Enriched clicks per (area, product_name) as ``ct``."""
    enriched = _enrich_cells(_cells(actions), products, cities)
    return enriched.groupBy(*GROUP).agg(F.sum("n").alias("ct"))


def city_click_histogram(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks per named city within each (area, product_name) group."""
    return area_city_counts(actions, products, cities).where(F.col("city_name").isNotNull())


def city_groups(counts: DataFrame, k: int = 2) -> DataFrame:
    """One row per group of :func:`area_city_counts` with its ``k`` leading cities.

    Output: ``area``, ``product_name``, ``ct`` (all clicks), ``named``
    (clicks in named cities) and ``top``, an array of at most ``k``
    ``(position, city_name, n)`` structs ordered by clicks descending, then
    name. A group's window holds one row per city, so its size is bounded
    by the city catalog, not by the clicks.
    """
    w = Window.partitionBy(*GROUP).orderBy(
        F.col("city_name").isNull(), F.desc("n"), F.asc("city_name")
    )
    ranked = counts.withColumn("position", F.row_number().over(w).cast("bigint"))
    named = F.col("city_name").isNotNull()
    return ranked.groupBy(*GROUP).agg(
        F.sum("n").alias("ct"),
        F.coalesce(F.sum(F.when(named, F.col("n"))), F.lit(0)).alias("named"),
        F.sort_array(
            F.collect_list(
                F.when(named & (F.col("position") <= k), F.struct("position", "city_name", "n"))
            )
        ).alias("top"),
    )


def _other_share(top: Column, named: Column) -> Column:
    # 1.0 minus each leading share in turn, in double arithmetic.
    return F.aggregate(top, F.lit(1.0), lambda acc, e: acc - e["n"] / named)


def remark_text(
    top: str | Column, named: str | Column, separator: str = ":", pattern: str = SHARE_PATTERN
) -> Column:
    """Remark text from the leading cities and the named-city total."""
    top = F.col(top) if isinstance(top, str) else top
    named = F.col(named) if isinstance(named, str) else named
    entries = F.transform(
        top, lambda e: F.concat(e["city_name"], F.lit(separator), percent_text(e["n"] / named, pattern))
    )
    other = F.concat(F.lit(OTHER_LABEL + separator), percent_text(_other_share(top, named), pattern))
    return F.concat_ws(",", entries, other)


def city_shares(actions: DataFrame, products: DataFrame, cities: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` leading cities of every group with their shares, then ``other``.

    The ``other`` row has a NULL ``city_name`` and the next position.
    """
    groups = city_groups(area_city_counts(actions, products, cities), k)
    named = F.col("named")
    entries = F.transform(
        F.col("top"),
        lambda e: F.struct(
            e["position"].alias("position"),
            e["city_name"].alias("city_name"),
            (e["n"] / named).alias("share"),
        ),
    )
    other = F.struct(
        (F.size("top") + 1).cast("bigint").alias("position"),
        F.lit(None).cast("string").alias("city_name"),
        _other_share(F.col("top"), named).alias("share"),
    )
    rows = groups.select(*GROUP, F.explode(F.array_append(entries, other)).alias("s"))
    return rows.select(*GROUP, "s.position", "s.city_name", "s.share")


def city_remark(
    actions: DataFrame, products: DataFrame, cities: DataFrame, compact: bool = False
) -> DataFrame:
    """The remark of every (area, product_name) group.

    ``compact`` writes no separator and no leading zero: ``Birch100.0%,其他.0%``.
    """
    groups = city_groups(area_city_counts(actions, products, cities))
    return groups.select(*GROUP, _remark(compact).alias("remark"))


def _remark(compact: bool) -> Column:
    if compact:
        return remark_text(F.col("top"), F.col("named"), "", COMPACT_SHARE_PATTERN)
    return remark_text(F.col("top"), F.col("named"), ":", SHARE_PATTERN)


def rank_in(partition: list[str], order: Column) -> Column:
    """``rank()`` as bigint: ties share a rank, the next rank skips."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(order)).cast("bigint")


def _join_groups(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on ``columns``, where NULL equals NULL; keeps the left side's."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return left.join(right, reduce(lambda a, b: a & b, same), how).drop(*[f"_{c}" for c in columns])


def area_product_ranks(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Every (area, product_name) with its ``ct`` and rank within the area.

    Ties share a rank and the next rank skips, so a rank is one more than the
    names with more clicks. Those are summed over the different click counts of
    an area; no task sees all its product names.
    """
    clicks = area_product_clicks(actions, products, cities)
    names = clicks.groupBy("area", "ct").agg(F.count(F.lit(1)).alias("names"))
    above = Window.partitionBy("area").orderBy(F.desc("ct")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = names.select("area", "ct", (F.coalesce(F.sum("names").over(above), F.lit(0)) + 1).alias("rk"))
    return _join_groups(clicks, ranks, ["area", "ct"])


def area_top_products(
    actions: DataFrame,
    products: DataFrame,
    cities: DataFrame,
    n: int = 3,
    compact: bool = False,
) -> DataFrame:
    """Products ranked ``<= n`` by clicks in each area, with the city remark.

    Ties share a rank, so an area can return more than ``n`` rows. Names are
    ranked by their totals first (``rank() <= n`` plans as a
    ``WindowGroupLimit`` ahead of the window's shuffle); cities are looked at
    only for those that remain.
    """
    counts = area_city_counts(actions, products, cities)
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("ct"))
    best = totals.withColumn("rk", rank_in(["area"], F.desc("ct"))).where(F.col("rk") <= n).select(*GROUP)
    kept = _join_groups(counts, best, GROUP, "left_semi")
    return city_groups(kept).select(*GROUP, "ct", _remark(compact).alias("remark"))


def area_category_clicks(actions: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """Clicks per (area, click category), keeping the ``n`` best ranks per area."""
    cells = (
        actions.where(is_click())
        .groupBy("city_id", F.col("click_category_id").cast("string").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_area = (
        cells.join(cities.select("city_id", "area"), "city_id", "inner")
        .groupBy("area", "category_id")
        .agg(F.sum("n").alias("clicks"))
    )
    ranked = per_area.withColumn("rk", rank_in(["area"], F.desc("clicks")))
    return ranked.where(F.col("rk") <= n)


def city_top_products(actions: DataFrame, products: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """Product names ranked ``<= n`` by clicks within each city id."""
    enriched = _enrich_cells(_cells(actions), products, cities)
    per_city = enriched.groupBy("city_id", "product_name").agg(
        F.min("city_name").alias("city_name"), F.sum("n").alias("ct")
    )
    ranked = per_city.withColumn("rk", rank_in(["city_id"], F.desc("ct")))
    return ranked.where(F.col("rk") <= n).select("city_id", "city_name", "product_name", "ct", "rk")


def area_daily_product_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Enriched clicks per (day of action_time, area, product_name)."""
    day = F.substring("action_time", 1, 10).alias("day")
    enriched = _enrich_cells(_cells(actions, day), products, cities)
    return enriched.groupBy("day", *GROUP).agg(F.sum("n").alias("ct"))


# DuckDB SQL: action rows joined to product and city.
ENRICHED_CLICKS_SQL = """
SELECT ci.city_id, ci.city_name, ci.area, pi.product_name
FROM user_visit_action AS uv
JOIN product_info AS pi ON uv.click_product_id = pi.product_id
JOIN city_info AS ci ON uv.city_id = ci.city_id
WHERE uv.click_product_id <> -1
"""

# DuckDB SQL: enriched clicks per (area, product_name).
AREA_PRODUCT_CLICKS_SQL = f"""
SELECT area, product_name, count(*) AS ct FROM ({ENRICHED_CLICKS_SQL}) AS e GROUP BY ALL
"""

# DuckDB SQL: enriched clicks per named city of each group.
CITY_CLICK_HISTOGRAM_SQL = f"""
SELECT area, product_name, city_name, count(*) AS n FROM ({ENRICHED_CLICKS_SQL}) AS e
WHERE city_name IS NOT NULL GROUP BY ALL
"""

_CITY_RANKS_SQL = f"""
SELECT area, product_name, city_name, n,
  row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS position,
  CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY area, product_name) AS share
FROM ({CITY_CLICK_HISTOGRAM_SQL}) AS h
"""

_CITY_GROUPS_SQL = f"""
WITH top AS (
  SELECT area, product_name, count(*) AS k,
    max(CASE WHEN position = 1 THEN city_name END) AS c1, max(CASE WHEN position = 1 THEN share END) AS s1,
    max(CASE WHEN position = 2 THEN city_name END) AS c2, max(CASE WHEN position = 2 THEN share END) AS s2
  FROM ({_CITY_RANKS_SQL}) AS r WHERE position <= 2 GROUP BY ALL
)
SELECT g.area, g.product_name, g.ct, top.c1, top.s1, top.c2, top.s2, coalesce(top.k, 0) AS k,
  CASE
    WHEN top.s1 IS NULL THEN CAST(1.0 AS DOUBLE)
    WHEN top.s2 IS NULL THEN CAST(1.0 AS DOUBLE) - top.s1
    ELSE (CAST(1.0 AS DOUBLE) - top.s1) - top.s2
  END AS other
FROM ({AREA_PRODUCT_CLICKS_SQL}) AS g
LEFT JOIN top ON g.area IS NOT DISTINCT FROM top.area AND g.product_name IS NOT DISTINCT FROM top.product_name
"""


def _remark_sql(separator: str, leading_zero: bool) -> str:
    def pct(x: str) -> str:
        text = f"printf('%.1f%%', {x} * 100)"
        return text if leading_zero else f"regexp_replace({text}, '^(-?)0\\.', '\\1.')"

    return (
        f"concat_ws(',', c1 || '{separator}' || {pct('s1')}, c2 || '{separator}' || {pct('s2')}, "
        f"'{OTHER_LABEL}{separator}' || {pct('other')})"
    )


# DuckDB SQL: two leading cities and the other share of each group.
CITY_SHARES_SQL = f"""
SELECT area, product_name, CAST(position AS BIGINT) AS position, city_name, share
FROM ({_CITY_RANKS_SQL}) AS r WHERE position <= 2
UNION ALL
SELECT area, product_name, CAST(k + 1 AS BIGINT) AS position, CAST(NULL AS VARCHAR) AS city_name, other AS share
FROM ({_CITY_GROUPS_SQL}) AS g
"""

# DuckDB SQL: the city remark of each group.
CITY_REMARK_SQL = f"""
SELECT area, product_name, {_remark_sql(':', True)} AS remark FROM ({_CITY_GROUPS_SQL}) AS g
"""

# DuckDB SQL: the compact city remark of each group.
CITY_REMARK_COMPACT_SQL = f"""
SELECT area, product_name, {_remark_sql('', False)} AS remark FROM ({_CITY_GROUPS_SQL}) AS g
"""

# DuckDB SQL: rank of every product name within its area.
AREA_PRODUCT_RANKS_SQL = f"""
SELECT area, product_name, ct, CAST(rank() OVER (PARTITION BY area ORDER BY ct DESC) AS BIGINT) AS rk
FROM ({AREA_PRODUCT_CLICKS_SQL}) AS g
"""


def _area_top_products_sql(separator: str, leading_zero: bool) -> str:
    return f"""
WITH r AS (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY ct DESC) AS rk FROM ({_CITY_GROUPS_SQL}) AS g
)
SELECT area, product_name, ct, {_remark_sql(separator, leading_zero)} AS remark FROM r WHERE rk <= 3
"""


# DuckDB SQL: the area report, and its variant with the compact remark.
AREA_TOP_PRODUCTS_SQL = _area_top_products_sql(":", True)
AREA_TOP_PRODUCTS_COMPACT_SQL = _area_top_products_sql("", False)

# DuckDB SQL: clicks per area and category, top three ranks per area.
AREA_CATEGORY_CLICKS_SQL = """
WITH c AS (
  SELECT ci.area, CAST(uv.click_category_id AS VARCHAR) AS category_id, count(*) AS clicks
  FROM user_visit_action AS uv JOIN city_info AS ci ON uv.city_id = ci.city_id
  WHERE uv.click_category_id IS NOT NULL AND uv.click_category_id <> -1
  GROUP BY ALL
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY clicks DESC) AS BIGINT) AS rk FROM c
)
SELECT area, category_id, clicks, rk FROM r WHERE rk <= 3
"""

# DuckDB SQL: top three product names of each city.
CITY_TOP_PRODUCTS_SQL = f"""
WITH c AS (
  SELECT city_id, min(city_name) AS city_name, product_name, count(*) AS ct
  FROM ({ENRICHED_CLICKS_SQL}) AS e GROUP BY city_id, product_name
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY city_id ORDER BY ct DESC) AS BIGINT) AS rk FROM c
)
SELECT city_id, city_name, product_name, ct, rk FROM r WHERE rk <= 3
"""

# DuckDB SQL: enriched clicks per day, area and product name.
AREA_DAILY_PRODUCT_CLICKS_SQL = """
SELECT substr(uv.action_time, 1, 10) AS day, ci.area, pi.product_name, count(*) AS ct
FROM user_visit_action AS uv
JOIN product_info AS pi ON uv.click_product_id = pi.product_id
JOIN city_info AS ci ON uv.city_id = ci.city_id
WHERE uv.click_product_id <> -1
GROUP BY ALL
"""
