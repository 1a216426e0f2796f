"""Intermediate tables stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rosterflow.storage.files import HadoopPath

_application_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master == "local" or context.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. The subfolder is deleted on exit."""
    application_id = spark.sparkContext.applicationId
    if application_id not in _application_folders:
        folder = HadoopPath(spark, shared_folder(spark)).new_folder("rosterflow")
        folder.remove_at_exit()
        _application_folders[application_id] = folder.path
    return _application_folders[application_id]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up when the application or the enclosing `scratch_scope` exits."""
    return f"{_scope.get() or application_folder(spark)}/{prefix}-{uuid4().hex[:16]}"


def output_path(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, or a scratch path for callers that only need the resulting rows."""
    return str(output) if output else scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so that they do not accumulate in long-running jobs."""
    folder = HadoopPath(spark, application_folder(spark)).new_folder("scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write `rows` to Parquet and read them back so that they are computed only once.

    This truncates the lineage and gives downstream steps column pruning, predicate pushdown and accurate size
    statistics for query planning.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark, "table")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
