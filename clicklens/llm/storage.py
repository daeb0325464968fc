"""Intermediate tables of the corpus jobs.

A job of several passes writes what each pass found to the cluster's shared
folder and reads it back: lineage ends there, so a lost executor repeats one
pass at most, and the shuffle files of a finished pass can go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clicklens.sources.shared import materialize, remove_tables, tables_made

_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The shuffle files behind the write are dropped as soon as it ends.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in _WHILE_WRITING}
    for key, value in _WHILE_WRITING.items():
        conf.set(key, value)
    try:
        return materialize(df, job)
    finally:
        for key, value in before.items():
            conf.set(key, value)


def written_alone(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """Write what ``make`` returns, then remove the tables that it wrote on the way."""
    with tables_made() as made:
        df = make()
    result = written(df, job)
    remove_tables(df.sparkSession, made)
    return result


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which follows the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
