"""Readers for the action table and the two catalogs.

Each table is one Parquet dataset. Reading goes through ``spark.read`` so
the scan keeps Parquet's column pruning and filter pushdown; nothing is
read until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 13 columns of an action row, in log order.
ACTION_COLUMNS = [
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]

# Columns holding 64-bit integers; every other action column is text.
ACTION_NUMERIC_COLUMNS = [
    "user_id",
    "page_id",
    "click_category_id",
    "click_product_id",
    "city_id",
]

ACTION_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.LongType() if name in ACTION_NUMERIC_COLUMNS else T.StringType(),
            True,
        )
        for name in ACTION_COLUMNS
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("product_name", T.StringType(), True),
    ]
)

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType(), True),
        T.StructField("city_name", T.StringType(), True),
        T.StructField("area", T.StringType(), True),
    ]
)

LOG_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])

# Table names of a data folder.
ACTIONS = "user_visit_action"
ACTION_LOG = "action_log"
PRODUCTS = "product_info"
CITIES = "city_info"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The typed action table ``user_visit_action``."""
    return read_table(spark, folder, ACTIONS).select(*ACTION_COLUMNS)


def read_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log ``action_log``: one text line per action."""
    return read_table(spark, folder, ACTION_LOG).select("line")


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalog ``product_info``."""
    return read_table(spark, folder, PRODUCTS).select("product_id", "product_name")


def read_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The city catalog ``city_info``."""
    return read_table(spark, folder, CITIES).select("city_id", "city_name", "area")
