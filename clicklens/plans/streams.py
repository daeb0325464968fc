"""Streaming jobs over a data folder, run until the input is consumed.

Each job streams the folder's table with an ``availableNow`` trigger, so
it processes everything present and stops. Output and progress live in
``folder``: a job started again on the same folder goes on with the files it has
not seen. Without one, a new folder of the session's shared folder is taken. Each
job returns its output read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicklens.sources import tables
from clicklens.sources.shared import run_folder
from clicklens.streaming import buyers, hops, queries
from clicklens.streaming.sources import stream_action_log, stream_actions


def _finish(*running: StreamingQuery) -> None:
    for query in running:
        query.awaitTermination()


def action_log_stream_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the raw log into the typed table and the quarantine."""
    base = folder or run_folder(spark, "log_stream_ingest")
    _finish(
        *queries.ingest_log_stream(
            stream_action_log(spark, data_dir), f"{base}/actions", f"{base}/quarantine", f"{base}/checkpoints"
        )
    )
    return spark.read.schema(tables.ACTION_SCHEMA).parquet(f"{base}/actions")


def _complete(spark: SparkSession, job: str, folder: str | None, stream: DataFrame, finish=None) -> DataFrame:
    base = folder or run_folder(spark, job)
    _finish(queries.replace_each_batch(stream, f"{base}/result", f"{base}/checkpoint", finish))
    return spark.read.parquet(f"{base}/result")


def streaming_category_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-category counts kept current over the action stream."""
    stream = queries.category_totals_stream(stream_actions(spark, data_dir))
    return _complete(spark, "category_totals_stream", folder, stream)


def streaming_top_categories(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ten best categories kept current over the action stream."""
    stream = queries.category_totals_stream(stream_actions(spark, data_dir))
    return _complete(spark, "top_categories_stream", folder, stream, queries.top_categories_of(10))


def streaming_area_product_clicks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Area and product click counts kept current over the action stream."""
    stream = queries.area_product_clicks_stream(
        stream_actions(spark, data_dir), tables.read_products(spark, data_dir), tables.read_cities(spark, data_dir)
    )
    return _complete(spark, "area_product_clicks_stream", folder, stream)


def streaming_hourly_category_clicks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Clicks per hour and category kept current, late rows included."""
    stream = queries.hourly_category_clicks_stream(stream_actions(spark, data_dir))
    return _complete(spark, "hourly_category_clicks_stream", folder, stream)


def streaming_action_dedup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each distinct action row written once over the stream."""
    base = folder or run_folder(spark, "action_dedup_stream")
    stream = queries.dedup_stream(stream_actions(spark, data_dir))
    _finish(queries.append_to_files(stream, f"{base}/actions", f"{base}/checkpoint"))
    return spark.read.schema(tables.ACTION_SCHEMA).parquet(f"{base}/actions")


def streaming_page_hop_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Page conversion along pages 1 to 7 over the out-of-order stream."""
    base = folder or run_folder(spark, "page_hops_stream")
    _finish(
        hops.page_conversion_stream(
            stream_actions(spark, data_dir), f"{base}/state", f"{base}/result", f"{base}/checkpoint"
        )
    )
    return spark.read.parquet(f"{base}/result").select(
        "hop", "from_page", "to_page", "hop_count", "visit_count", "rate"
    )


def abandoned_sessions_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Sessions that ordered, never paid and went quiet, over the out-of-order stream."""
    stream = buyers.session_orders(stream_actions(spark, data_dir))
    return _complete(spark, "abandoned_sessions_stream", folder, stream, buyers.abandoned)


def click_payment_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Clicks that led to a payment for the same product within a day."""
    base = folder or run_folder(spark, "click_payment_stream")
    _finish(
        buyers.paid_clicks_stream(stream_actions(spark, data_dir), f"{base}/state", f"{base}/result", f"{base}/checkpoint")
    )
    return buyers.read_paid_clicks(spark, f"{base}/result")
