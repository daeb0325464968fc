"""Page-to-page movement inside sessions.

A session is the set of rows sharing a ``session_id``. Its rows are ordered
by ``action_time`` compared as text, then by ``page_id``; rows equal in both
are interchangeable. Every adjacent pair of rows is a *move*, formed over
all rows before any page filter, so 1, 9, 2 holds no 1->2 move.

Moves come from :func:`clicklens.operators.sequence.with_next`, which never
puts a whole session in one task. Conversion along a path is the number of
moves a->b divided by all rows on page a: single hops, not a funnel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.percent import RATE_PATTERN, percent_text
from clicklens.functions import ACTION_CLICK, is_click, is_search
from clicklens.operators.sequence import next_names, ordered_lists, with_next

# The page path of the conversion report unless a caller names another.
DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)

_SESSION_ORDER = ["action_time"]


def path_hops(path: Sequence[int]) -> list[tuple[int, int]]:
    """Adjacent pairs of ``path``, each listed once, in path order."""
    pages = [int(p) for p in path]
    hops: list[tuple[int, int]] = []
    for hop in zip(pages, pages[1:]):
        if hop not in hops:
            hops.append(hop)
    return hops


def _hop_frame(spark: SparkSession, path: Sequence[int]) -> DataFrame:
    # One row per requested hop: its size is set by the caller's path.
    schema = T.StructType(
        [T.StructField("from_page", T.LongType(), False), T.StructField("to_page", T.LongType(), False)]
    )
    return spark.createDataFrame(path_hops(path), schema)


def session_transitions(actions: DataFrame) -> DataFrame:
    """Every row with the page of the next row of its session.

    Output: ``session_id``, ``action_time``, ``page_id``, ``next_page_id``
    (NULL for a session's last row). Repeated rows give self-moves.
    """
    moves = with_next(actions, "session_id", _SESSION_ORDER, "page_id")
    return moves.select("session_id", "action_time", "page_id", "next_page_id")


def _moves(actions: DataFrame) -> DataFrame:
    return (
        session_transitions(actions)
        .where(F.col("next_page_id").isNotNull())
        .select(
            "action_time",
            F.col("page_id").alias("from_page"),
            F.col("next_page_id").alias("to_page"),
        )
    )


def page_visit_counts(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Rows on each page that starts a hop of ``path``, any action."""
    sources = sorted({a for a, _ in path_hops(path)})
    return (
        actions.where(F.col("page_id").isin(sources))
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )


def page_hop_counts(
    actions: DataFrame, path: Sequence[int] = DEFAULT_PATH
) -> DataFrame:
    """Moves along each hop of ``path``; hops without a move are absent."""
    hops = path_hops(path)
    if not hops:
        return actions.sparkSession.createDataFrame(
            [], "from_page bigint, to_page bigint, hop_count bigint"
        )
    moves = _moves(actions).where(F.col("from_page").isin(sorted({a for a, _ in hops})))
    wanted = _hop_frame(actions.sparkSession, path)
    return (
        moves.join(F.broadcast(wanted), ["from_page", "to_page"], "left_semi")
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("hop_count"))
    )


def _rates(hops: DataFrame, visits: DataFrame, *keys: str) -> DataFrame:
    joined = hops.join(
        visits.withColumnRenamed("page_id", "from_page"), [*keys, "from_page"], "inner"
    )
    return joined.withColumn(
        "rate", F.col("hop_count").cast("double") / F.col("visit_count").cast("double")
    )


def _hop_label() -> F.Column:
    return F.concat_ws("->", F.col("from_page").cast("string"), F.col("to_page").cast("string"))


def page_conversion(
    actions: DataFrame, path: Sequence[int] = DEFAULT_PATH
) -> DataFrame:
    """Single-hop conversion along ``path``.

    One row per hop with at least one move: ``hop`` (``a->b``), the two
    pages, ``hop_count``, ``visit_count`` of page a, ``rate`` and
    ``rate_text`` (two decimals, half-even, no leading zero below 1%).
    """
    rated = _rates(page_hop_counts(actions, path), page_visit_counts(actions, path))
    return rated.select(
        _hop_label().alias("hop"),
        "from_page",
        "to_page",
        "hop_count",
        "visit_count",
        "rate",
        percent_text("rate", RATE_PATTERN).alias("rate_text"),
    )


def page_conversion_all_hops(actions: DataFrame) -> DataFrame:
    """Conversion of every page pair that occurs as a move."""
    hops = (
        _moves(actions)
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("hop_count"))
    )
    visits = actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("visit_count"))
    return _rates(hops, visits).select("from_page", "to_page", "hop_count", "visit_count", "rate")


def daily_page_conversion(
    actions: DataFrame, path: Sequence[int] = DEFAULT_PATH
) -> DataFrame:
    """Conversion along ``path`` per day of ``action_time``.

    Moves are formed over whole sessions, across midnight too; a move
    belongs to the day of its first row.
    """
    hops = path_hops(path)
    sources = sorted({a for a, _ in hops})
    day = F.substring("action_time", 1, 10)
    moves = (
        _moves(actions)
        .where(F.col("from_page").isin(sources))
        .join(F.broadcast(_hop_frame(actions.sparkSession, path)), ["from_page", "to_page"], "left_semi")
        .groupBy(day.alias("day"), "from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("hop_count"))
    )
    visits = (
        actions.where(F.col("page_id").isin(sources))
        .groupBy(day.alias("day"), "page_id")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )
    return _rates(moves, visits, "day").select(
        "day", _hop_label().alias("hop"), "from_page", "to_page", "hop_count", "visit_count", "rate"
    )


def top_page_sequences(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent runs of three consecutive pages.

    Ties go to the smaller pages; ``position`` numbers the result 1..k.
    """
    runs = with_next(actions, "session_id", _SESSION_ORDER, "page_id", steps=2)
    counted = (
        runs.where(F.col("next2_page_id").isNotNull())
        .groupBy(
            F.col("page_id").alias("page1"),
            F.col("next_page_id").alias("page2"),
            F.col("next2_page_id").alias("page3"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.desc("n"), F.asc("page1"), F.asc("page2"), F.asc("page3")]
    top = counted.orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def entry_exit_pages(actions: DataFrame) -> DataFrame:
    """Sessions entering and leaving on each page.

    The first and last rows of a session are a ``min``/``max`` over
    ``(action_time, page_id)``: algebraic aggregates that combine partially
    in every task, so a huge session never gathers in one place.
    """
    ends = actions.groupBy("session_id").agg(
        F.min(F.struct("action_time", "page_id")).getField("page_id").alias("entry"),
        F.max(F.struct("action_time", "page_id")).getField("page_id").alias("exit"),
    )
    marks = ends.select(
        F.explode(
            F.array(
                F.struct(F.col("entry").alias("page_id"), F.lit(True).alias("is_entry")),
                F.struct(F.col("exit").alias("page_id"), F.lit(False).alias("is_entry")),
            )
        ).alias("m")
    ).select("m.page_id", "m.is_entry")
    return marks.groupBy("page_id").agg(
        F.count_if(F.col("is_entry")).alias("entries"),
        F.count_if(~F.col("is_entry")).alias("exits"),
    )


def session_page_paths(actions: DataFrame) -> DataFrame:
    """Each session's pages in order, with its first and last action time.

    A very large session yields one very long array, unshortened.
    """
    lists = ordered_lists(actions, "session_id", "action_time", "page_id")
    return lists.select(
        "session_id",
        F.col("values").alias("pages"),
        F.col("n").alias("n_actions"),
        F.col("first").alias("first_time"),
        F.col("last").alias("last_time"),
    )


def search_to_click_conversion(actions: DataFrame, within: int = 3) -> DataFrame:
    """Per keyword: searches, and how many a click followed within ``within`` rows.

    A search is a row whose keyword is present; it converts when one of the
    next ``within`` rows of its session, in session order, is a click.
    Rows tied on time and page are ordered by keyword and action, which
    only fixes the order of interchangeable rows. Output: ``keyword``,
    ``searches``, ``converted``, ``rate``.
    """
    kind = F.when(is_click(), F.lit(ACTION_CLICK)).otherwise(F.lit("other")).alias("kind")
    keyword = F.when(is_search(), F.col("search_keyword")).alias("keyword")
    rows = actions.select("session_id", "action_time", "page_id", keyword, kind)
    ahead = with_next(rows, "session_id", ["action_time", "page_id", "keyword"], "kind", within)
    names = next_names("kind", within)
    clicked = F.lit(False)
    for name in names:
        clicked = clicked | F.coalesce(F.col(name) == ACTION_CLICK, F.lit(False))
    counted = (
        ahead.where(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_if(clicked).alias("converted"))
    )
    return counted.withColumn("rate", F.col("converted").cast("double") / F.col("searches").cast("double"))

def _hop_condition(path: Sequence[int]) -> str:
    return " OR ".join(f"(from_page = {a} AND to_page = {b})" for a, b in path_hops(path)) or "FALSE"


def _sources_list(path: Sequence[int]) -> str:
    return ", ".join(str(a) for a in sorted({a for a, _ in path_hops(path)})) or "NULL"


# DuckDB SQL: every row with the next page of its session.
SESSION_TRANSITIONS_SQL = """
SELECT session_id, action_time, page_id,
  lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page_id
FROM user_visit_action
"""

_MOVES_SQL = f"""
SELECT action_time, page_id AS from_page, next_page_id AS to_page
FROM ({SESSION_TRANSITIONS_SQL}) AS t WHERE next_page_id IS NOT NULL
"""

# DuckDB SQL: rows on each source page of the default path.
PAGE_VISIT_COUNTS_SQL = f"""
SELECT page_id, count(*) AS visit_count FROM user_visit_action
WHERE page_id IN ({_sources_list(DEFAULT_PATH)}) GROUP BY page_id
"""

# DuckDB SQL: moves along each hop of the default path.
PAGE_HOP_COUNTS_SQL = f"""
SELECT from_page, to_page, count(*) AS hop_count FROM ({_MOVES_SQL}) AS m
WHERE {_hop_condition(DEFAULT_PATH)} GROUP BY ALL
"""

# DuckDB SQL: single-hop conversion along the default path.
PAGE_CONVERSION_SQL = f"""
WITH r AS (
  SELECT h.from_page, h.to_page, h.hop_count, v.visit_count,
    CAST(h.hop_count AS DOUBLE) / v.visit_count AS rate
  FROM ({PAGE_HOP_COUNTS_SQL}) AS h JOIN ({PAGE_VISIT_COUNTS_SQL}) AS v ON h.from_page = v.page_id
)
SELECT CAST(from_page AS VARCHAR) || '->' || CAST(to_page AS VARCHAR) AS hop, from_page, to_page,
  hop_count, visit_count, rate,
  regexp_replace(printf('%.2f%%', rate * 100), '^(-?)0\\.', '\\1.') AS rate_text
FROM r
"""

# DuckDB SQL: conversion of every page pair that occurs as a move.
PAGE_CONVERSION_ALL_HOPS_SQL = f"""
WITH h AS (SELECT from_page, to_page, count(*) AS hop_count FROM ({_MOVES_SQL}) AS m GROUP BY ALL),
v AS (SELECT page_id, count(*) AS visit_count FROM user_visit_action GROUP BY page_id)
SELECT from_page, to_page, hop_count, visit_count, CAST(hop_count AS DOUBLE) / visit_count AS rate
FROM h JOIN v ON h.from_page = v.page_id
"""

# DuckDB SQL: conversion along the default path per event day.
DAILY_PAGE_CONVERSION_SQL = f"""
WITH h AS (
  SELECT substr(action_time, 1, 10) AS day, from_page, to_page, count(*) AS hop_count
  FROM ({_MOVES_SQL}) AS m WHERE {_hop_condition(DEFAULT_PATH)} GROUP BY ALL
), v AS (
  SELECT substr(action_time, 1, 10) AS day, page_id, count(*) AS visit_count FROM user_visit_action
  WHERE page_id IN ({_sources_list(DEFAULT_PATH)}) GROUP BY ALL
)
SELECT h.day, CAST(from_page AS VARCHAR) || '->' || CAST(to_page AS VARCHAR) AS hop, from_page, to_page,
  hop_count, visit_count, CAST(hop_count AS DOUBLE) / visit_count AS rate
FROM h JOIN v ON h.day = v.day AND h.from_page = v.page_id
"""

# DuckDB SQL: the twenty most frequent runs of three pages.
TOP_PAGE_SEQUENCES_SQL = """
WITH t AS (
  SELECT page_id AS page1,
    lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS page2,
    lead(page_id, 2) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS page3
  FROM user_visit_action
), c AS (
  SELECT page1, page2, page3, count(*) AS n FROM t WHERE page3 IS NOT NULL GROUP BY ALL
  ORDER BY n DESC, page1, page2, page3 LIMIT 20
)
SELECT page1, page2, page3, n,
  CAST(row_number() OVER (ORDER BY n DESC, page1, page2, page3) AS BIGINT) AS position
FROM c
"""

# DuckDB SQL: sessions entering and leaving on each page.
ENTRY_EXIT_PAGES_SQL = """
WITH r AS (
  SELECT page_id,
    row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS rf,
    row_number() OVER (PARTITION BY session_id ORDER BY action_time DESC, page_id DESC) AS rl
  FROM user_visit_action
), e AS (
  SELECT page_id, TRUE AS is_entry FROM r WHERE rf = 1
  UNION ALL
  SELECT page_id, FALSE AS is_entry FROM r WHERE rl = 1
)
SELECT page_id, count(*) FILTER (WHERE is_entry) AS entries, count(*) FILTER (WHERE NOT is_entry) AS exits
FROM e GROUP BY page_id
"""


# DuckDB SQL: per keyword, searches and those followed by a click within
# the next three rows of the session.
SEARCH_TO_CLICK_CONVERSION_SQL = """
WITH r AS (
  SELECT session_id, action_time, page_id,
    CASE WHEN search_keyword IS NOT NULL AND search_keyword <> 'null' THEN search_keyword END AS keyword,
    CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click' ELSE 'other' END AS kind
  FROM user_visit_action
), w AS (
  SELECT keyword,
    coalesce(lead(kind, 1) OVER o = 'click', FALSE) OR coalesce(lead(kind, 2) OVER o = 'click', FALSE)
      OR coalesce(lead(kind, 3) OVER o = 'click', FALSE) AS clicked
  FROM r
  WINDOW o AS (PARTITION BY session_id ORDER BY action_time, page_id, keyword NULLS FIRST, kind)
)
SELECT keyword, count(*) AS searches, count(*) FILTER (WHERE clicked) AS converted,
  CAST(count(*) FILTER (WHERE clicked) AS DOUBLE) / count(*) AS rate
FROM w WHERE keyword IS NOT NULL GROUP BY keyword
"""
