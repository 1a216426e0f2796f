"""Resumable exports written in numbered, fixed-size batches."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from rosterflow.errors import InputError
from rosterflow.operators.ranking import SortedRows
from rosterflow.settings import BATCH_ROWS
from rosterflow.storage.versions import Manifest, VersionedFolder

log = logging.getLogger(__name__)

# Row 1 is reserved for the header, so the first batch has one fewer data row.
_FIRST_DATA_ROW = 2


def batch_number(row_no_col: str, batch_rows: int) -> Column:
    """Return the zero-based batch number for a one-based row number column."""
    if batch_rows < 1:
        raise ValueError(f"a batch needs at least one row, got {batch_rows}")
    return expr(f"({row_no_col} - 1) div {batch_rows:d}")


class BatchedExport:
    """A resumable export under `path` with one Parquet folder per batch.

    `begin` snapshots the sorted rows to keep row numbers stable, so late-arriving source rows cannot shift the
    batches of an export in progress. The manifest records the header and the committed batch ranges. Partial
    output from an interrupted step is never committed, and those batches are rewritten on resume.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)

    def pending_batches(self) -> range:
        manifest = self._versions.current()
        return (
            range(manifest["finished"], manifest["batches"]) if manifest else range(0)
        )

    def begin(
        self, rows: DataFrame, order_by: Sequence[str], batch_rows: int = BATCH_ROWS
    ) -> None:
        batch_no = batch_number("row_no", batch_rows)
        with self._versions.staging() as folder:
            sorted_rows = SortedRows.of(
                rows, order_by, _FIRST_DATA_ROW, f"{folder.path}/rows"
            )
        self._versions.commit(
            {
                "header": rows.columns,
                "schema": sorted_rows.numbered("row_no")
                .withColumn("batch_no", batch_no)
                .schema.jsonValue(),
                "sorted": {
                    "folder": f"{folder.name}/rows",
                    "firsts": sorted_rows.firsts,
                },
                "batch_rows": batch_rows,
                "batches": len(sorted_rows) // batch_rows + 1,
                "finished": 0,
                "steps": [],
            }
        )

    def write_next(self, num_batches: int | None = None) -> None:
        """Write and commit the next `num_batches` pending batches (default: one per core).

        An interruption loses at most these batches. Only their range of the sorted rows is read, without a shuffle.
        """
        if num_batches is not None and num_batches < 1:
            raise ValueError(f"a step needs at least one batch, got {num_batches}")
        batches = self.pending_batches()[
            : num_batches or self._spark.sparkContext.defaultParallelism
        ]
        if not batches:
            return
        manifest = self._versions.require_current()
        snapshot = manifest["sorted"]
        batch_rows = manifest["batch_rows"]
        sorted_rows = SortedRows(
            self._spark.read.parquet(f"{self._versions.path}/{snapshot['folder']}"),
            snapshot["firsts"],
        )
        rows = sorted_rows.numbered(
            "row_no",
            only=range(batches.start * batch_rows + 1, batches.stop * batch_rows + 1),
        )
        with self._versions.staging() as folder:
            batched_df = rows.withColumn("batch_no", batch_number("row_no", batch_rows))
            batched_df.sortWithinPartitions("batch_no", "row_no").write.parquet(
                folder.path, "append", "batch_no"
            )
        step = {"folder": folder.name, "first": batches[0], "last": batches[-1]}
        self._versions.commit(
            manifest | {"finished": batches.stop, "steps": [*manifest["steps"], step]}
        )
        log.info("finished %d of %d batches", batches.stop, manifest["batches"])

    def finish(self, batches_per_step: int | None = None) -> None:
        while self.pending_batches():
            self.write_next(batches_per_step)

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read one committed batch without opening any other batch's files."""
        manifest = self._versions.require_current()
        for step in manifest["steps"]:
            if step["first"] <= batch_no <= step["last"]:
                return self._scan(manifest, [step]).filter(col("batch_no") == batch_no)
        raise InputError(f"batch {batch_no} is not finished")

    def read(self) -> DataFrame:
        if self.pending_batches():
            raise InputError(f"the export under {self._versions.path} is not finished")
        manifest = self._versions.require_current()
        rows = self._scan(manifest, manifest["steps"], recursiveFileLookup=True)
        return rows.withColumn(
            "batch_no", batch_number("row_no", manifest["batch_rows"])
        )

    def _scan(
        self, manifest: Manifest, steps: Sequence[Manifest], **options: bool
    ) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(
            *(f"{self._versions.path}/{step['folder']}" for step in steps), **options
        )
