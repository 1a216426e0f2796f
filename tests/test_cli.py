from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterflow.cli import build_parser, main
from rosterflow.jobs import BATCH_JOBS, LIVE_TABLES
from rosterflow.sinks.tables import StoredTable
from rosterflow.sinks.tabs import Workbook
from tests.building import read_export_text, write_rows
from tests.comparing import collect_sorted

ATTEMPTS = [(1, 0, "old", "2024-01-01", 0), (2, 0, "new", "2025-01-01", 0)]


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for command in [
        *BATCH_JOBS,
        *LIVE_TABLES,
        "publish_csv",
        "extract_database",
        "current",
        "superseded",
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([command, "--help"])
        assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in [*BATCH_JOBS, *LIVE_TABLES] if f"| `{name}` |" not in jobs_doc
    ] == []


def test_list_options_are_parsed_with_their_element_type():
    command = (
        "completion_report --source s --output o --product-ids 01 --excluded-ids 5 6"
    )
    args = build_parser().parse_args(command.split())
    assert (args.product_ids, args.excluded_ids) == (["01"], [5, 6])


def test_export_job_writes_versioned_csv(spark, source, output, capsys):
    source_dir = source(login_log=ATTEMPTS)
    assert (
        main(
            [
                "login_report",
                "--source",
                source_dir,
                "--output",
                output,
                "--since",
                "2024-06-01",
            ]
        )
        == 0
    )
    assert (
        read_export_text(spark, output)
        == "Date,Email,Logged In\n2025-01-01,new,Failed\n"
    )
    assert main(["current", "--output", output]) == 0
    assert capsys.readouterr().out.splitlines()[-1].startswith(f"{output}/v00000001")


def test_analysis_job_publishes_table(spark, source, output):
    assert (
        main(
            ["daily_logins", "--source", source(login_log=ATTEMPTS), "--output", output]
        )
        == 0
    )
    assert collect_sorted(StoredTable(spark, output).read(), "failures") == [(1,), (1,)]


def test_streaming_job_processes_available_data_and_exits(
    spark, empty_source, tmp_path_factory, output
):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_rows(landing_dir / "first.parquet", "login_log", ATTEMPTS)
    assert (
        main(
            [
                "stream_login_report",
                "--landing",
                str(landing_dir),
                "--source",
                empty_source,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{output}/table").count() == 2


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, output, capsys):
    command = [
        "publish_csv",
        "--file",
        str(tmp_path / "tab.csv"),
        "--target",
        output,
        "--tab",
        "mine",
    ]
    assert main(command) == 1
    assert "does not exist" in capsys.readouterr().err
    (tmp_path / "tab.csv").write_text("a,b\n")
    assert main(command) == 0
    assert collect_sorted(Workbook(spark, output).read("mine")) == [(1, 0, ["a", "b"])]


def test_as_of_defaults_to_current_time():
    command = ["dormant_subscribers", "--source", "s"]
    assert abs(
        build_parser().parse_args(command).as_of.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=1)
    assert build_parser().parse_args(
        [*command, "--as-of", "2020-02-03"]
    ).as_of == datetime(2020, 2, 3)


def test_renamed_column_fails_job_and_preserves_previous_export(
    spark, source, output, capsys
):
    source_dir = source(login_log=ATTEMPTS)
    command = ["login_report", "--source", source_dir, "--output", output]
    file = f"{source_dir}/login_log.parquet"
    assert main(command) == 0
    previous_export = read_export_text(spark, output)
    pq.write_table(pq.read_table(file).rename_columns({"login_time": "time"}), file)
    assert main(command) == 1
    assert (
        "login_log lacks the column login_time" in capsys.readouterr().err
        and read_export_text(spark, output) == previous_export
    )
