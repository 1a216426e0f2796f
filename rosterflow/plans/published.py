"""Reuse a table published by an upstream job, as long as its raw input tables have not changed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rosterflow.sinks.tables import StoredTable
from rosterflow.sources.tables import locate_table, source_folders
from rosterflow.storage.files import HadoopPath

log = logging.getLogger(__name__)

# Job name -> the raw input tables of its published table.
RAW_TABLES = {
    "subscription_terms": ("posts", "post_meta", "users"),
    "tag_email_events": ("email_events",),
}


def input_fingerprint(spark: SparkSession, source: str, job: str) -> int | None:
    """Hash the names, sizes and modification times of the input files of `job`. Return None if there are none."""
    paths = [locate_table(spark, source, table) for table in RAW_TABLES[job]]
    paths = [path for path in paths if HadoopPath(spark, path).exists()]
    if not paths:
        return None
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "bit_xor(xxhash64(substring_index(path, '/', -1), length, modificationTime))"
    ).first()[0]


def read_published(spark: SparkSession, source: str, job: str) -> DataFrame | None:
    """Read the table that `job` published to `<folder>/<job>` in one of the source folders, or return None.

    A table is skipped as stale if the source has raw tables that differ from those it was built from.
    """
    for folder in source_folders(source):
        table = StoredTable(spark, f"{folder}/{job}")
        if table.exists():
            if input_fingerprint(spark, source, job) in (None, table.progress()):
                return table.read()
            log.warning(
                "%s/%s is not used, because the raw tables have changed since it was written",
                folder,
                job,
            )
    return None
