"""Parquet tables with atomic overwrites, inserts and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from rosterflow.operators.joins import SideTable, lookup_join
from rosterflow.operators.ranking import first_per_key
from rosterflow.storage.scratch import output_path
from rosterflow.storage.versions import Manifest, VersionedFolder

# Optional boolean tombstone column. An upsert deletes the rows where it is true.
DELETED_COLUMN = "_deleted"

# Compact pending upserts into one at this count to keep reads cheap. The full table is rewritten only if they
# have reached this fraction of its size, so the rewrite cost stays proportional to the volume of changes.
MAX_PENDING_UPSERTS = 32
REWRITE_SHARE = 0.25


class StoredTable:
    """A merge-on-read table under `path`. Upserts write only changed rows; reads merge them into the base by `key`.

    `partition_by` enables partition pruning and `sort_by` enables row group skipping. Rows are shuffled by
    `partition_by` before writing, unless they are already `clustered` by it. Readers need only the path.

    A write may include a `progress` marker, such as a batch ID or an input fingerprint. It is committed
    atomically with the rows, so a job can determine exactly which data has already been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        clustered: bool = False,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._key = list(key)
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._clustered = clustered

    def exists(self) -> bool:
        return self._versions.current() is not None

    def progress(self) -> int | None:
        return (self._versions.current() or {}).get("progress")

    def has_reached(self, progress: int) -> bool:
        committed_progress = self.progress()
        return committed_progress is not None and committed_progress >= progress

    def read(self, only: SideTable | None = None) -> DataFrame:
        """Read the current rows. `only` filters on a subset of the key columns and is applied before any shuffle."""
        manifest = self._versions.require_current()
        schema = StructType.fromJson(manifest["schema"])
        key = manifest["key"]

        def apply_key_filter(rows: DataFrame) -> DataFrame:
            return (
                lookup_join(rows, only.for_join, only.rows.columns, "left_semi")
                if only
                else rows
            )

        rows = apply_key_filter(self._scan(manifest["folders"], schema))
        if not manifest["upserts"]:
            return rows
        changes = apply_key_filter(self._changes(manifest))
        latest = first_per_key(changes, key, [desc("_upsert")]).filter(
            ~col(DELETED_COLUMN)
        )
        return lookup_join(rows, changes.select(*key), key, "left_anti").unionByName(
            latest.select(*schema.names)
        )

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if the table does not exist yet."""
        return self.read() if self.exists() else self._scan([], schema)

    def replace(self, rows: DataFrame, progress: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._rewrite(rows, self._new_manifest(rows.schema) | {"progress": progress})

    def upsert(self, rows: DataFrame, progress: int | None = None) -> None:
        """Insert `rows`, replacing existing rows with matching keys. `rows` must be unique by key."""
        manifest = self._versions.current() or self._new_manifest(
            rows.drop(DELETED_COLUMN).schema
        )
        if not manifest["key"]:
            raise ValueError(f"{self._versions.path} has no key to upsert by")
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else lit(False)
        )
        changes = rows.withColumns(
            {DELETED_COLUMN: is_deleted, "_upsert": lit(len(manifest["upserts"]))}
        )
        cast_cols = (
            col(field.name).cast(field.dataType.simpleString())
            for field in _change_schema(manifest)
        )
        upserts = [*manifest["upserts"], self._write(changes.select(*cast_cols))]
        committed_manifest = self._versions.commit(
            manifest | {"upserts": upserts, "progress": progress}
        )
        if len(upserts) >= MAX_PENDING_UPSERTS:
            self._compact(committed_manifest)

    def _compact(self, manifest: Manifest) -> None:
        if self._versions.size(
            manifest["upserts"]
        ) >= REWRITE_SHARE * self._versions.size(manifest["folders"]):
            self._rewrite(self.read(), manifest)
        else:
            latest = first_per_key(
                self._changes(manifest), manifest["key"], [desc("_upsert")]
            )
            self._versions.commit(
                manifest
                | {"upserts": [self._write(latest.withColumn("_upsert", lit(0)))]}
            )

    def _rewrite(self, rows: DataFrame, manifest: Manifest) -> None:
        self._versions.commit(
            manifest
            | {"folders": [self._write(rows, self._partition_by)], "upserts": []}
        )

    def _new_manifest(self, schema: StructType) -> Manifest:
        return {
            "schema": schema.jsonValue(),
            "key": self._key,
            "folders": [],
            "upserts": [],
        }

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        if partition_by and not self._clustered:
            # Rebalance to write one file per partition value, splitting skewed partitions across several tasks.
            rows = rows.hint("rebalance", *partition_by)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *self._sort_by)
        with self._versions.staging() as folder:
            rows.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
        return folder.name

    def _changes(self, manifest: Manifest) -> DataFrame:
        return self._scan(manifest["upserts"], _change_schema(manifest))

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(0).filter("false").select(*null_cols)
        paths = [f"{self._versions.path}/{folder}" for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths).select(*schema.names)


def _change_schema(manifest: Manifest) -> StructType:
    return (
        StructType.fromJson(manifest["schema"])
        .add(DELETED_COLUMN, "boolean")
        .add("_upsert", "integer")
    )


def publish_table(
    rows: DataFrame,
    output: str | None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    progress: int | None = None,
) -> DataFrame:
    """Create or overwrite the table at `output`, and return it as read back from storage."""
    spark = rows.sparkSession
    table = StoredTable(
        spark, output_path(spark, output), partition_by=partition_by, sort_by=sort_by
    )
    table.replace(rows, progress)
    return table.read()
