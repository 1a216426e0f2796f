"""Dashboard tabs: named tables of string cells, partitioned into upload-sized batches."""

from __future__ import annotations

import logging
import re
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, concat, lit

from rosterflow.errors import InputError
from rosterflow.settings import BATCH_ROWS
from rosterflow.sinks.batches import batch_number
from rosterflow.sinks.tables import StoredTable
from rosterflow.sources.csv import read_csv
from rosterflow.storage.scratch import scratch_scope
from rosterflow.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

_TAB_NAME = re.compile(r"[^\W_][\w .-]*")


class TabShape(NamedTuple):
    rows: int
    columns: int


class Workbook:
    """A folder of independently published tabs. Publishing requires at least `min_rows` rows, including the header."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        batch_rows: int = BATCH_ROWS,
        min_rows: int = 1,
    ):
        self._spark = spark
        self._target = target
        self._batch_no = batch_number("row_no", batch_rows).alias("batch_no")
        self._min_rows = min_rows

    def has(self, tab: str) -> bool:
        return self._table(tab).exists()

    def read(self, tab: str) -> DataFrame:
        """Read the tab's `row_no`, `batch_no` and `cells` columns. The header is row 1."""
        return self._table(tab).read()

    def publish(self, tab: str, records: DataFrame) -> TabShape:
        """Create or overwrite the tab with `records` (`row_no`, `cells`).

        Records are not shuffled, so each partition should contain contiguous row ranges, as produced by `read_csv`.
        """
        table = self._table(tab)
        shape = compute_tab_shape(records)
        if shape.rows < self._min_rows:
            raise InputError(
                f"too few rows for the tab {tab}: {shape.rows} instead of at least {self._min_rows}"
            )
        table.replace(
            pad_or_truncate_columns(records, shape.columns).select(
                "row_no", self._batch_no, "cells"
            )
        )
        log.info("published %d rows of %d columns to the tab %s", *shape, tab)
        return shape

    def publish_csv(self, tab: str, file: str) -> TabShape:
        """Publish a CSV file or a folder of CSV files. A missing, empty or truncated file leaves the tab unchanged."""
        with scratch_scope(self._spark):
            return self.publish(tab, read_csv(self._spark, file))

    def undone_on_failure(self, tab: str) -> AbstractContextManager[None]:
        """Return a context manager that rolls back the tab if the block fails, to keep related tabs consistent."""
        return VersionedFolder(self._spark, self._path(tab)).undone_on_failure()

    def _table(self, tab: str) -> StoredTable:
        return StoredTable(
            self._spark,
            self._path(tab),
            partition_by=["batch_no"],
            sort_by=["row_no"],
            clustered=True,
        )

    def _path(self, tab: str) -> str:
        if not _TAB_NAME.fullmatch(tab):
            raise ValueError(f"{tab!r} cannot name a tab")
        return f"{self._target}/{tab}"


def compute_tab_shape(records: DataFrame) -> TabShape:
    """Return the record count and the maximum number of cells per record."""
    return TabShape(
        *records.selectExpr("count(*)", "coalesce(max(size(cells)), 0)").first()
    )


def pad_or_truncate_columns(records: DataFrame, num_cols: int) -> DataFrame:
    """Resize each record to exactly `num_cols` cells, truncating or padding with empty strings."""
    return records.withColumn(
        "cells", F.slice(concat("cells", array_repeat(lit(""), num_cols)), 1, num_cols)
    )
