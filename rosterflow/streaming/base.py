"""Base class for streaming tables, providing checkpoint recovery and exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.sinks.tables import StoredTable
from rosterflow.storage.scratch import scratch_path, scratch_scope


class LiveTable:
    """A table under `output`, updated from a stream of one raw table. Static tables are read from `source`.

    Subclasses define the streaming plan in `transform`. If its output needs further processing, they override
    `changes` to convert each micro-batch into the rows to upsert.
    """

    follows: ClassVar[str]
    columns: ClassVar[str]
    key: ClassVar[Sequence[str]]
    sort_by: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, source: str, output: str):
        self.spark = spark
        self.source = source
        self.output = output
        self.table = StoredTable(
            spark, f"{output}/table", self.key, sort_by=self.sort_by
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.changes(batch_df), progress=batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read_or_empty(StructType.fromDDL(self.columns))

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        Without a `trigger_interval` such as "1 minute", the query processes all available input and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.sink(self.transform(stream_df).writeStream)
        return (
            writer.option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_reached(batch_id):
            # Replay after a restart: the batch is already committed, but must still run to advance Spark's state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a stateful batch and read it back in the main session, where adaptive query execution applies."""
        path = scratch_path(self.spark, "batch")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)
