"""Streaming reads of the action table and the raw log.

A table is a folder of Parquet files, or one file. A folder is streamed
as it is; for a single file the stream watches its folder for that file
name only. New files are picked up as they appear; progress lives in the
query's checkpoint, so a restarted query continues after the last
committed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicklens.sources.tables import ACTION_LOG, ACTION_SCHEMA, ACTIONS, LOG_SCHEMA, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_actions(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The folder's action table as a stream."""
    return stream_parquet(spark, table_path(data_dir, ACTIONS), ACTION_SCHEMA, max_files_per_trigger)


def stream_action_log(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The folder's raw log as a stream of ``line`` rows."""
    return stream_parquet(spark, table_path(data_dir, ACTION_LOG), LOG_SCHEMA, max_files_per_trigger)
