"""Read a CSV file as numbered records of string cells.

Spark's CSV reader needs the column count in advance, drops blank lines, does not preserve record order, and reads
each file in a single task in multiline mode. This module reads the file as splittable text lines instead. A split
cannot know whether it starts inside a quoted cell, so its records are numbered for both initial quote states. One
summary row per split is then used to resolve the actual state.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rosterflow.errors import InputError
from rosterflow.storage.files import HadoopPath
from rosterflow.storage.scratch import materialize

# A cell is quoted only if it starts with a quote. Inside it, a doubled quote is an escaped quote.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'"{_QUOTED_TEXT}"[^,]*+|(?!")[^,]*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_CELL}),)*+"{_QUOTED_TEXT}\z'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"(.*)\z'

# Possible initial quote states of a split: outside or inside a quoted cell.
_OUTSIDE, _INSIDE = _STATES = (0, 1)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder's files in natural sort order, as `row_no` (1-based) and `cells`.

    Headers are treated as ordinary records, cell counts may vary by record, and a blank line yields one empty cell.
    Lines end in LF or CRLF. Raises `InputError` for a missing path, empty input or an unterminated quoted cell.
    """
    if not HadoopPath(spark, path).exists():
        raise InputError(f"{path} does not exist")
    lines_df = materialize(_scan_line_quote_states(spark, path))
    # Predicate pushdown lets the scan skip all but the last Parquet page of each split.
    split_summaries = lines_df.filter("offset IS NOT NULL").drop("line").collect()
    split_starts_df, record_count = _resolve_split_starts(spark, split_summaries, path)
    numbered_df = (
        lines_df.filter("offset IS NULL")
        .join(split_starts_df, "split")
        .selectExpr(
            f"records_before + IF(begins = {_INSIDE}, records_1, records_0) AS row_no",
            f"IF(begins = {_INSIDE}, before_1 + after_1, before_0 + after_0) = 0 AS is_whole_record",
            "id",
            "line",
        )
    )
    line_count = sum(summary.id - summary.split + 1 for summary in split_summaries)
    records_df = (
        numbered_df
        if line_count == record_count
        else _merge_multiline_records(numbered_df)
    )
    return records_df.select("row_no", _parse_cells(col("line")).alias("cells"))


def _merge_multiline_records(numbered_df: DataFrame) -> DataFrame:
    """Return one `line` per `row_no`. Merged multiline records are materialized to avoid recomputation."""
    merged_df = materialize(
        numbered_df.filter("NOT is_whole_record")
        .groupBy("row_no")
        .agg(
            array_join(
                sort_array(collect_list(struct("id", "line")))["line"], "\n"
            ).alias("line")
        )
        .repartitionByRange("row_no")
    )
    return (
        numbered_df.filter("is_whole_record")
        .select("row_no", "line")
        .unionByName(merged_df)
    )


def _scan_line_quote_states(spark: SparkSession, path: str) -> DataFrame:
    """Compute each line's quote states and running record count for each initial state `s` of its split.

    `before_s` and `after_s` are the quote states before and after the line, and `records_s` is the running count.
    A `split` is identified by the `id` of its first line. It ends with a summary row: a copy of its last line with
    the split's `file` and `offset`, which are null in all other rows.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
        "monotonically_increasing_id() AS id",
        "value AS line",
    )

    def compute_end_state(state: int) -> Column:
        ends_inside = concat(lit('"' if state == _INSIDE else ""), "line").rlike(
            _ENDS_INSIDE_QUOTES
        )
        return when(col("line").contains('"'), ends_inside.cast("int")).otherwise(state)

    def add_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Propagate quote states across batches. A task reads each split in order, so no shuffle is needed."""
        for (file, offset), split_batches in groupby(
            _slice_batches_by_split(batches),
            lambda batch: (batch["file"][0], batch["offset"][0]),
        ):
            split_id = None
            carry_by_state = {state: (state, 0) for state in _STATES}
            for batch in split_batches:
                split_id = batch["id"][0] if split_id is None else split_id
                output_batch = batch.select(["id", "line"]).append_column(
                    "split", pa.repeat(split_id, len(batch))
                )
                # Each line preserves, toggles or resets the state, so apply the toggles since the last reset.
                end_if_outside, end_if_inside = (
                    batch[f"ends_{state}"].to_numpy() for state in _STATES
                )
                toggle_counts = np.cumsum(end_if_outside > end_if_inside)
                last_reset_index = np.maximum.accumulate(
                    np.where(end_if_outside == end_if_inside, np.arange(len(batch)), -1)
                )
                for state, (start_state, prior_count) in carry_by_state.items():
                    states_after = (
                        np.where(
                            last_reset_index < 0,
                            start_state,
                            (end_if_outside - toggle_counts)[last_reset_index],
                        )
                        + toggle_counts
                    ) % 2
                    states_before = np.concatenate([[start_state], states_after[:-1]])
                    record_counts = prior_count + np.cumsum(states_before == _OUTSIDE)
                    carry_by_state[state] = states_after[-1], record_counts[-1]
                    for name, values in (
                        ("before", states_before),
                        ("after", states_after),
                        ("records", record_counts),
                    ):
                        output_batch = output_batch.append_column(
                            f"{name}_{state}", pa.array(values)
                        )
                yield _with_file_offset(output_batch, None, None)
            yield _with_file_offset(output_batch[-1:], file.as_py(), offset.as_py())

    lines_df = lines_df.withColumns(
        {f"ends_{state}": compute_end_state(state) for state in _STATES}
    )
    state_columns_ddl = ", ".join(
        f"{name}_{state} bigint"
        for state in _STATES
        for name in ("before", "after", "records")
    )
    return lines_df.mapInArrow(
        add_quote_states,
        f"id bigint, line string, split bigint, {state_columns_ddl}, file string, offset bigint",
    )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice record batches at input split boundaries."""
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        offsets = batch["offset"].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(file_ids) | np.diff(offsets)) + 1, len(batch)]
        ):
            yield batch[start:stop]


def _with_file_offset(
    batch: pa.RecordBatch, file: str | None, offset: int | None
) -> pa.RecordBatch:
    batch_with_file = batch.append_column(
        "file", pa.repeat(pa.scalar(file, pa.string()), len(batch))
    )
    return batch_with_file.append_column(
        "offset", pa.repeat(pa.scalar(offset, pa.int64()), len(batch))
    )


def _natural_sort_key(name: str) -> list[str | int]:
    """Return a key that compares digit sequences numerically, so part 100000 sorts after part 10001."""
    return [
        int(part) if index % 2 else part
        for index, part in enumerate(re.split(r"([0-9]+)", name))
    ]


def _resolve_split_starts(
    spark: SparkSession, split_summaries: list[Row], path: str
) -> tuple[DataFrame, int]:
    """Return each split's initial quote state (`begins`) and `records_before`, plus the total record count."""
    if not split_summaries:
        raise InputError(f"{path} is empty")
    split_starts = []
    state_by_file = {}
    record_count = 0
    for summary in sorted(
        split_summaries,
        key=lambda summary: (
            _natural_sort_key(unquote(summary.file)),
            summary.file,
            summary.offset,
        ),
    ):
        state = state_by_file.get(summary.file, _OUTSIDE)
        split_starts.append(
            {"split": summary.split, "begins": state, "records_before": record_count}
        )
        state_by_file[summary.file] = summary[f"after_{state}"]
        record_count += summary[f"records_{state}"]
    if _INSIDE in state_by_file.values():
        raise InputError(f"{path} is cut off inside a quoted cell")
    return spark.createDataFrame(pa.Table.from_pylist(split_starts)), record_count


def _parse_cells(record: Column) -> Column:
    def unquote_cell(cell: Column) -> Column:
        unescaped_text = replace(
            regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"')
        )
        return when(
            cell.startswith('"'),
            concat(unescaped_text, regexp_extract(cell, _QUOTED_CELL, 2)),
        ).otherwise(cell)

    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    unquoted_cells = transform(
        regexp_extract_all(concat(lit(","), text), lit(f",({_CELL})")), unquote_cell
    )
    return when(record.contains('"'), unquoted_cells).otherwise(split(text, ","))
