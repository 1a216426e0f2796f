"""Ordered CSV exports.

An export is a folder whose files concatenate into one CSV: `header.csv`, then the numbered part files that the
executors wrote in parallel. Lines are formatted by a column expression and written as text, because Spark's CSV
writer drops a row whose only field is empty and rewrites line breaks inside fields.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, replace, when

from rosterflow.functions.text import empty_if_null
from rosterflow.storage.files import HadoopPath
from rosterflow.storage.scratch import materialize, output_path
from rosterflow.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

_CHARS_REQUIRING_QUOTES = ',"\r\n'


@dataclass(frozen=True)
class CsvLayout:
    """The column-to-header mapping, sort columns and line terminator of a CSV export.

    End `order` with a unique column to avoid skew: the sort can then distribute otherwise tied rows across tasks.
    """

    titles: Mapping[str, str]
    order: Sequence[str] = ()
    line_end: str = "\n"

    def __post_init__(self) -> None:
        if set("".join(self.titles.values())) & set(_CHARS_REQUIRING_QUOTES):
            raise ValueError("titles cannot hold commas, quotes or line breaks")

    @property
    def header(self) -> str:
        return ",".join(self.titles.values())


def write_csv(rows: DataFrame, layout: CsvLayout, folder: HadoopPath) -> None:
    """Write `rows` into a new or empty folder. Only fields with a comma, quote or line break are quoted."""
    sorted_df = rows.orderBy(*layout.order) if layout.order else rows
    lines = sorted_df.select(concat_ws(",", *map(csv_field, layout.titles)))
    lines.write.mode("append").text(folder.path, lineSep=layout.line_end)
    (folder / "header.csv").create_text(layout.header + layout.line_end)


def csv_field(name: str) -> Column:
    text = empty_if_null(col(name).cast("string"))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(f"[{_CHARS_REQUIRING_QUOTES}]"), quoted).otherwise(text)


def export_csv(rows: DataFrame, layout: CsvLayout, output: str) -> str:
    """Replace the export under `output` and return the new version's folder. `rows` may be evaluated more than once."""
    with VersionedFolder(rows.sparkSession, output).replacing() as folder:
        write_csv(rows, layout, folder)
        if log.isEnabledFor(logging.INFO):
            log.info("wrote %d rows to %s", rows.count(), folder.path)
    return folder.path


def export_report(rows: DataFrame, layout: CsvLayout, output: str | None) -> DataFrame:
    """Export a report and return its exported columns. It is materialized once for the sort, write and caller."""
    report = materialize(rows.select(*dict.fromkeys([*layout.titles, *layout.order])))
    export_csv(report, layout, output_path(rows.sparkSession, output))
    return report.select(*layout.titles)


def current_export(spark: SparkSession, output: str) -> str:
    """Return the folder of the current export under `output`."""
    return VersionedFolder(spark, output).current_folder()
