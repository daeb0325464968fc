"""Next rows within a group in sort order, without putting a group in one task.

``F.lead(...).over(Window.partitionBy(key).orderBy(...))`` sends every row of a
key to one task. The action log has one crawler session holding a large share of
all rows, so a group is divided here by the hour of its first order column. Hours
sort like the texts they begin, so a row's successors lie in its own hour or begin
a later one: ``lead`` finds the former, and the first rows of each hour, a few
per group and hour, supply the latter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters of a ``yyyy-MM-dd HH:mm:ss`` text up to the hour.
HOUR = 13

_PART = "_part"


def next_names(value: str, steps: int, prefix: str = "next") -> list[str]:
    """Names of the output columns: ``next_<value>``, ``next2_<value>``..."""
    return [f"{prefix}_{value}" if j == 1 else f"{prefix}{j}_{value}" for j in range(1, steps + 1)]


def _part(order: str) -> Column:
    return F.coalesce(F.substring(F.col(order).cast("string"), 1, HOUR), F.lit("")).alias(_PART)


def ordered_lists(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """One row per ``key`` with all its ``value``s in ``(order, value)`` order.

    Output: ``key``, ``values`` (array), ``n`` (its length), ``first`` and
    ``last`` (the smallest and largest ``order``). Each hour of a key is sorted
    apart; the final step only joins a key's hours in their order. A key's full
    list is one output row, so building that row is the only work that scales
    with the key's size.
    """
    hours = df.select(key, _part(order), F.struct(order, value).alias("_row")).groupBy(key, _PART).agg(
        F.sort_array(F.collect_list("_row")).alias("_rows")
    )
    parts = hours.select(
        key,
        F.struct(_PART, F.transform("_rows", lambda r: r[value]).alias("v")).alias("_hour"),
        F.size("_rows").cast("long").alias("_n"),
        F.get("_rows", F.lit(0))[order].alias("_first"),
        F.element_at("_rows", -1)[order].alias("_last"),
    )
    return parts.groupBy(key).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list("_hour")), lambda h: h["v"])).alias("values"),
        F.sum("_n").alias("n"),
        F.min("_first").alias("first"),
        F.max("_last").alias("last"),
    )


def with_next(
    df: DataFrame, key: str, order: list[str], value: str, steps: int = 1, prefix: str = "next"
) -> DataFrame:
    """Every row of ``df`` with the ``value`` of its next ``steps`` rows.

    Rows are grouped by ``key`` and ordered by ``order`` then ``value``; rows
    equal in all of them are interchangeable. The first order column is a text
    that begins with a date and hour. A successor outside the row's group is
    NULL. Output columns: ``key``, ``order...``, ``value`` and one column per
    step (see :func:`next_names`). Only these columns are carried, so pass a
    narrow frame and derive the rest afterwards.
    """
    columns = [key, *order, value]
    within = Window.partitionBy(key, _PART).orderBy(*order, value)
    # A struct tells a NULL value from no row at all.
    held = F.struct(F.col(value).alias("v"))
    ahead = [f"_ahead{j}" for j in range(1, steps + 1)]
    rows = df.select(*columns, _part(order[0])).select(
        *columns,
        _PART,
        F.row_number().over(within).alias("_nth"),
        *[F.lead(held, j).over(within).alias(name) for j, name in enumerate(ahead, start=1)],
    )
    heads = (
        rows.where(F.col("_nth") <= steps)
        .groupBy(F.col(key).alias("_key"), F.col(_PART).alias("_of"))
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("_nth", held.alias("h")))), lambda r: r["h"]).alias("_head"))
    )
    # Each hour has a row at least, so as many hours as steps are enough.
    later = Window.partitionBy("_key").orderBy("_of")
    none = F.array().cast(heads.schema["_head"].dataType)
    following = heads.select(
        "_key", "_of", F.concat(*[F.coalesce(F.lead("_head", j).over(later), none) for j in range(1, steps + 1)]).alias("_later")
    )
    joined = rows.join(following, F.col(key).eqNullSafe(F.col("_key")) & (F.col(_PART) == F.col("_of")), "left")
    left_here = sum((F.col(name).isNotNull().cast("int") for name in ahead), F.lit(0))
    found = [
        F.when(F.col(own).isNotNull(), F.col(own)["v"]).otherwise(F.get("_later", F.lit(j) - left_here)["v"]).alias(name)
        for j, (own, name) in enumerate(zip(ahead, next_names(value, steps, prefix), strict=True))
    ]
    return joined.select(*columns, *found)
