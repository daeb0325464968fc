"""The shared folder a cluster names in ``spark.checkpoint.dir``.

Reliable checkpoints and every file a job writes (report tables, JSON
exports, streaming progress) go below it, so they survive the loss of any
executor. The folder is read from the session. Only a local-mode session
without the setting gets a fresh temporary folder of its own; on a cluster
a missing setting is an error, since a machine-local folder would not be
seen by the other nodes.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


# Local-mode sessions without a shared folder: the folder picked for each.
_LOCAL_FOLDERS: dict[str, str] = {}


def _configured(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder, set up for checkpoints as well."""
    sc = spark.sparkContext
    root = _configured(spark)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CONF} must name a folder shared by the cluster")
        root = _LOCAL_FOLDERS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="clicklens-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job``, new on every call."""
    return f"{shared_folder(spark)}/clicklens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    shared_folder(spark)


def report_database(spark: SparkSession, name: str = "clicklens_reports") -> str:
    """A database for report and catalog tables, located in the shared folder.

    It is created on first use in a session, at a folder new to this run,
    so no folder left by an earlier run can collide with its tables.
    """
    if not spark.catalog.databaseExists(name):
        location = run_folder(spark, "warehouse")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


# Folders that the innermost :func:`tables_made` notes.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def tables_made() -> Iterator[list[str]]:
    """Note the folders of all tables that :func:`materialize` writes inside the block."""
    made: list[str] = []
    before = _MADE.set(made)
    try:
        yield made
    finally:
        _MADE.reset(before)


def remove_tables(spark: SparkSession, made: list[str]) -> None:
    """Remove tables that :func:`tables_made` noted and nothing reads any more."""
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, job: str):
    """Write ``df`` to a new folder of the shared folder and read it back.

    The result has no lineage at all, so iterative jobs stay small plans
    however many rounds they run, and a lost executor never recomputes an
    earlier round.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    made = _MADE.get()
    if made is not None:
        made.append(folder)
    df.write.parquet(folder)
    return spark.read.parquet(folder)
