from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from rosterflow.errors import InputError
from rosterflow.sinks.csv import CsvLayout, export_csv
from rosterflow.sources.csv import read_csv
from tests.building import read_export_text
from tests.comparing import get_physical_plan, collect_sorted

CELL_FRAGMENTS = [
    "",
    "a",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\\",
    "#",
    "NULL",
    "é😀",
    "\u2028",
]


def random_cell(rng):
    return "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(5)))


def test_only_commas_quotes_and_line_breaks_are_quoted(spark, output):
    values = [
        "plain",
        " padded ",
        "#",
        "a,b",
        'say "hi"',
        "a\nb",
        "a\rb",
        "back\\slash",
        "",
        None,
    ]
    df = spark.createDataFrame(enumerate(values), "n int, text string")
    export_csv(
        df, CsvLayout({"text": "Text", "n": "N"}, order=["n"], line_end="\r\n"), output
    )
    assert read_export_text(spark, output) == (
        'Text,N\r\nplain,0\r\n padded ,1\r\n#,2\r\n"a,b",3\r\n"say ""hi""",4\r\n"a\nb",5\r\n"a\rb",6\r\n'
        "back\\slash,7\r\n,8\r\n,9\r\n"
    )


def test_single_empty_field_round_trips_as_blank_line(spark, output):
    df = spark.createDataFrame([(1, ""), (2, "a"), (3, None)], "n int, email string")
    export_dir = export_csv(df, CsvLayout({"email": "Email"}, order=["n"]), output)
    assert read_export_text(spark, output) == "Email\n\na\n\n"
    assert collect_sorted(read_csv(spark, export_dir)) == [
        (1, ["Email"]),
        (2, [""]),
        (3, ["a"]),
        (4, [""]),
    ]


def test_export_overwrites_previous_output_only_on_success(spark, output):
    layout = CsvLayout({"id": "ID"})
    export_csv(spark.range(5), layout, output)
    export_csv(spark.range(0), layout, output)
    failing_df = spark.range(9).select(
        when(col("id") < 8, col("id")).otherwise(raise_error("bad row")).alias("id")
    )
    with pytest.raises(PySparkException, match="bad row"):
        export_csv(failing_df, layout, output)
    assert read_export_text(spark, output) == "ID\n"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multi_file_export_round_trips(spark, output, set_conf, line_end):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.files.maxPartitionBytes", 400)
    rng = random.Random(1)
    records = [[random_cell(rng), random_cell(rng)] for _ in range(300)]
    df = spark.createDataFrame(
        [(n, *cells) for n, cells in enumerate(records)], "n int, a string, b string"
    )
    export_dir = export_csv(
        df, CsvLayout({"a": "A", "b": "B"}, ["n"], line_end), output
    )
    assert collect_sorted(read_csv(spark, export_dir)) == list(
        enumerate([["A", "B"], *records], 1)
    )


def test_multi_split_read_of_ragged_file_matches_csv_module(spark, tmp_path, set_conf):
    # Synthetic input with stray quotes, blank lines, and a cell that spans several splits.
    set_conf("spark.sql.files.maxPartitionBytes", 150)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    random_text = "".join(
        random.Random(2).choices(["a", "é", ",", ",", '"', "\n", "\r\n", " "], k=2500)
    )
    text = (
        'first,"' + "line\n" * 100 + '"\n' + random_text + 'a"\nlast,without line end'
    )
    (tmp_path / "in put.csv").write_bytes(text.encode())
    expected = [cells or [""] for cells in csv.reader(io.StringIO(text, newline=""))]
    assert collect_sorted(read_csv(spark, str(tmp_path / "in put.csv"))) == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize(("cell", "tables"), [("one, line", 1), ("two\nlines", 2)])
def test_read_plan_scans_each_materialized_table_once_without_shuffle(
    spark, tmp_path, cell, tables
):
    (tmp_path / "in.csv").write_text(f'a,b\n"{cell}",c\nd\n')
    records_df = read_csv(spark, str(tmp_path / "in.csv"))
    table_dirs = {file.rpartition("/")[0] for file in records_df.inputFiles()}
    assert get_physical_plan(records_df).count("FileScan") == len(table_dirs) == tables
    assert " Exchange" not in get_physical_plan(records_df)
    assert collect_sorted(records_df) == [(1, ["a", "b"]), (2, [cell, "c"]), (3, ["d"])]


def test_single_task_preserves_order_with_empty_files_blank_lines_and_duplicates(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.minPartitionNum", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    for file_index, text in enumerate(["a\na\n", "", "\n", 'a\n"\n"\n,\n', "a"]):
        (tmp_path / f"{file_index}.csv").write_text(text)
    expected = [["a"], ["a"], [""], ["a"], ["\n"], ["", ""], ["a"]]
    assert collect_sorted(read_csv(spark, str(tmp_path))) == list(
        enumerate(expected, 1)
    )


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    names = ["header.csv", "part-10001-x.txt", "part-99999-x.txt", "part-100000-x.txt"]
    for name in names:
        (tmp_path / name).write_text(f"{name}\n")
    assert collect_sorted(read_csv(spark, str(tmp_path))) == [
        (n, [name]) for n, name in enumerate(names, 1)
    ]


def test_byte_order_mark_is_stripped(spark, tmp_path):
    (tmp_path / "marked.csv").write_text('"a",b\n', "utf-8-sig")
    assert collect_sorted(read_csv(spark, str(tmp_path / "marked.csv"))) == [
        (1, ["a", "b"])
    ]


def test_long_cell_is_not_truncated(spark, tmp_path):
    cell = 'x"' * 100_000
    (tmp_path / "long.csv").write_text('"' + cell.replace('"', '""') + '",end\n')
    assert collect_sorted(read_csv(spark, str(tmp_path / "long.csv"))) == [
        (1, [cell, "end"])
    ]


@pytest.mark.parametrize(
    ("text", "message"),
    [(None, "does not exist"), ("", "is empty"), ('a,"b\n', "cut off")],
)
def test_missing_empty_or_truncated_file_raises_input_error(
    spark, tmp_path, text, message
):
    if text is not None:
        (tmp_path / "in.csv").write_text(text)
    with pytest.raises(InputError, match=message):
        read_csv(spark, str(tmp_path / "in.csv"))
