"""Test helpers for building small source directories and reading exports."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from rosterflow.sinks.csv import current_export
from rosterflow.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def write_rows(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Write rows to Parquet in schema order. Missing trailing values are null, and timestamps may be ISO strings."""
    columns = {}
    for index, (name, data_type) in enumerate(
        column.split() for column in SCHEMAS[table].split(", ")
    ):
        values = [row[index] if index < len(row) else None for row in rows]
        if data_type == "timestamp_ntz":
            values = [
                at(value) if isinstance(value, str) else value for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    pq.write_table(pa.table(columns), path)


def write_source(source_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    for table in SCHEMAS:
        write_rows(source_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def write_scattered_source(
    source_dir: Path, tables: Mapping[str, Sequence[Sequence]], num_files: int = 3
) -> str:
    """Like `write_source`, but split each table's rows randomly across files so that multiple tasks read them."""
    for table in SCHEMAS:
        rows = random.Random(0).sample(tables[table], len(tables[table]))
        (source_dir / f"{table}.parquet").mkdir()
        for part in range(num_files):
            write_rows(
                source_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                rows[part::num_files],
            )
    return str(source_dir)


def numbered(*rows: Sequence) -> list[tuple]:
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def page(resource: str, resource_id: str, data: object, page_no: int = 0) -> tuple:
    return resource, resource_id, page_no, 200, json.dumps({"data": data})


def error_page(resource: str, resource_id: str, status: int, page_no: int = 0) -> tuple:
    return resource, resource_id, page_no, status, '{"errors": []}'


def make_campaign(campaign_id, name, send_time, status="Sent", created_at=None) -> dict:
    attributes = {
        "name": name,
        "status": status,
        "send_time": send_time,
        "created_at": created_at,
    }
    return {"id": campaign_id, "attributes": attributes}


def make_detail_page(campaign_id, send_time, audience_ids, message_ids) -> tuple:
    attributes = {"send_time": send_time, "audiences": {"included": audience_ids}}
    messages = {
        "campaign-messages": {
            "data": [{"id": message_id} for message_id in message_ids]
        }
    }
    return page(
        "campaign", campaign_id, {"attributes": attributes, "relationships": messages}
    )


def make_metric(metric_id, name) -> dict:
    return {"id": metric_id, "attributes": {"name": name}}


def make_member(profile_id, email) -> dict:
    return {"id": profile_id, "attributes": {"email": email}}


def make_pulled_event(event_id, event_time, profile_id=None, properties=None) -> dict:
    return {
        "id": event_id,
        "attributes": {"datetime": event_time, "event_properties": properties},
        "relationships": {
            "profile": {"data": None if profile_id is None else {"id": profile_id}}
        },
    }


METRICS_PAGE = page(
    "metrics",
    "all",
    [make_metric("mo", "Opened Email"), make_metric("mc", "Clicked Email")],
)


def read_export_text(spark: SparkSession, output: str, subdir: str = "") -> str:
    """Return the contents of the current export's files, concatenated in filename order."""
    files = sorted(Path(current_export(spark, output), subdir).iterdir())
    return b"".join(
        file.read_bytes() for file in files if file.name[0] not in "._"
    ).decode()
