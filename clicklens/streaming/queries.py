"""Structured Streaming queries over the action stream.

Every query keeps its progress (and any aggregation state) in a checkpoint
folder, so a stopped query restarts where it stopped, and a micro-batch
that ran but did not commit runs again with the same data:

- Row outputs (ingest, quarantine, de-duplication) use the Parquet file
  sink, whose commit log makes each batch visible exactly once.
- Running reports keep their groups in Spark's state store and, in
  ``complete`` mode, write the full current result on every batch,
  replacing the previous one. Replaying a batch writes the same result
  again, so restarts never count a row twice.

No watermark is set: a late row still counts in its own group, however
late it arrives. State therefore holds one entry per group (category,
hour and category, area and product), which grows with the catalogs and
the covered hours, not with the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions import ACTION_CLICK, ACTION_ORDER, ACTION_PAY, has_id, is_click
from clicklens.operators.categories import category_actions, category_order
from clicklens.sources.tables import ACTION_COLUMNS


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def append_to_files(
    stream: DataFrame, folder: str, checkpoint: str, once: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append a row stream to Parquet files with exactly-once commits."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", folder).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, once).start()


def replace_each_batch(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``folder`` equal to the stream's complete aggregate.

    ``finish`` may reshape each batch's result before it is written (a
    sort and limit, for instance); it sees a bounded, aggregated frame.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(folder)

    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(write), once).start()


def category_totals_stream(actions: DataFrame) -> DataFrame:
    """Running click, order and payment counts per category."""
    action = F.col("action")
    return (
        category_actions(actions)
        .groupBy("category_id")
        .agg(
            F.count_if(action == ACTION_CLICK).alias("click_count"),
            F.count_if(action == ACTION_ORDER).alias("order_count"),
            F.count_if(action == ACTION_PAY).alias("pay_count"),
        )
    )


def top_categories_of(n: int = 10) -> Callable[[DataFrame], DataFrame]:
    """Reshape a batch of category totals into the ``n`` best categories."""

    def finish(totals: DataFrame) -> DataFrame:
        return totals.orderBy(*category_order()).limit(n)

    return finish


def area_product_clicks_stream(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Running enriched clicks per (area, product_name); catalogs are fixed."""
    clicked = actions.where(has_id("click_product_id")).select("click_product_id", "city_id")
    joined = clicked.join(
        products.select("product_id", "product_name"),
        clicked["click_product_id"] == products["product_id"],
        "inner",
    ).join(cities.select("city_id", "area"), "city_id", "inner")
    return joined.groupBy("area", "product_name").agg(F.count(F.lit(1)).alias("ct"))


def hourly_category_clicks_stream(actions: DataFrame) -> DataFrame:
    """Running clicks per (hour of action_time, click category)."""
    return (
        actions.where(is_click())
        .groupBy(
            F.substring("action_time", 1, 13).alias("hour"),
            F.col("click_category_id").cast("string").alias("category_id"),
        )
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def dedup_stream(actions: DataFrame) -> DataFrame:
    """Each distinct action row once, whenever its copies arrive.

    The state store remembers every distinct row seen (NULL equal to
    NULL); it is partitioned by row hash across the shuffle partitions.
    """
    return actions.select(*ACTION_COLUMNS).dropDuplicates()


# DuckDB SQL: clicks per hour of action_time and click category.
HOURLY_CATEGORY_CLICKS_SQL = """
SELECT substr(action_time, 1, 13) AS hour, CAST(click_category_id AS VARCHAR) AS category_id, count(*) AS clicks
FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
GROUP BY ALL
"""
