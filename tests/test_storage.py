from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from rosterflow.concurrency import run_concurrently
from rosterflow.errors import InputError
from rosterflow.sinks import tables
from rosterflow.sinks.batches import BatchedExport
from rosterflow.sinks.tables import DELETED_COLUMN, StoredTable
from rosterflow.sinks.tabs import Workbook
from rosterflow.storage.files import HadoopPath
from rosterflow.storage.scratch import materialize, scratch_scope, shared_folder
from rosterflow.storage.versions import VersionedFolder
from tests.comparing import collect_sorted
from tests.stopping import SimulatedFailure, stop_at_commit


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()[0]
        )
        assert shared_folder(spark).removeprefix("file:") in scoped_file
    assert not HadoopPath(spark, scoped_file).exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_replace_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(5))
    previous_df = table.read()
    table.replace(spark.range(2))
    assert (
        previous_df.count(),
        table.read().count(),
        (tmp_path / "notes.txt").read_text(),
    ) == (5, 2, "keep")


def test_failed_write_removes_its_staging_folder(spark, output):
    versions = VersionedFolder(spark, output)
    with pytest.raises(SimulatedFailure), versions.replacing():
        raise SimulatedFailure
    assert (versions.current(), list(Path(output).iterdir())) == (None, [])


def test_commit_based_on_stale_version_is_rejected(spark, output):
    versions = VersionedFolder(spark, output)
    base_version = versions.commit({"rows": 1})
    versions.commit(base_version | {"rows": 2})
    with pytest.raises(FileExistsError, match="another job"):
        versions.commit(base_version | {"rows": 3})
    assert versions.current() == {"rows": 2, "version": 2}


@pytest.mark.parametrize("rewrite_share", [0, 1000])
def test_upserts_insert_update_and_delete_before_and_after_compaction(
    spark, output, monkeypatch, rewrite_share
):
    monkeypatch.setattr(tables, "REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    table, expected = StoredTable(spark, output, ["key"]), {1: "a", 2: "b", None: "c"}
    table.replace(
        spark.createDataFrame(list(expected.items()), "key int, value string")
    )
    for step, changes in enumerate(
        [
            {1: "A", 3: "d"},
            {2: None, 3: None, None: "C"},
            {3: "back"},
            {1: None, 4: "e"},
        ]
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(
            spark.createDataFrame(
                rows, f"key int, value string, {DELETED_COLUMN} boolean"
            ),
            progress=step,
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        stored_rows = StoredTable(spark, output).read().collect()
        assert (dict(stored_rows), len(stored_rows), table.progress()) == (
            expected,
            len(expected),
            step,
        )


def test_only_unused_folders_are_listed_as_superseded(spark, output):
    table = StoredTable(spark, output, ["id"])
    versions = VersionedFolder(spark, output)
    for write in (table.replace, table.replace, table.upsert):
        write(spark.range(1))
    with versions.staging():
        assert [Path(folder).name[:9] for folder in versions.superseded()] == [
            "v00000001"
        ]


def test_upsert_requires_key(spark, output):
    with pytest.raises(ValueError, match="no key"):
        StoredTable(spark, output).upsert(spark.range(1))


def test_tab_is_replaced_atomically_without_affecting_other_tabs(
    spark, tmp_path, output
):
    workbook = Workbook(spark, output, batch_rows=2)
    csv_path = tmp_path / "tab.csv"
    csv_path.write_text("1,2,3,4,5\n" * 9)
    workbook.publish_csv("2 Weeks", str(csv_path))
    workbook.publish_csv("other", str(csv_path))

    csv_path.write_text("a,b\nc\nd,e,\n")
    for _ in range(2):
        assert workbook.publish_csv("2 Weeks", str(csv_path)) == (3, 3)
    csv_path.write_text("")
    with pytest.raises(InputError):
        workbook.publish_csv("2 Weeks", str(csv_path))

    assert collect_sorted(workbook.read("2 Weeks")) == [
        (1, 0, ["a", "b", ""]),
        (2, 0, ["c", "", ""]),
        (3, 1, ["d", "e", ""]),
    ]
    assert workbook.read("other").count() == 9


@pytest.mark.parametrize("records", [[], [(1, ["header"])]])
def test_publish_rejects_tab_below_min_rows(spark, output, records):
    workbook = Workbook(spark, output, min_rows=len(records) + 1)
    with pytest.raises(InputError, match="too few rows"):
        workbook.publish(
            "tab", spark.createDataFrame(records, "row_no bigint, cells array<string>")
        )
    assert not workbook.has("tab")


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_unsafe_tab_names_are_rejected(spark, output, name):
    with pytest.raises(ValueError, match="cannot name a tab"):
        Workbook(spark, output).has(name)


def test_batched_export_keeps_finished_batches_and_retries_interrupted_step(
    spark, output
):
    export = BatchedExport(spark, output)
    export.begin(spark.range(10), ["id"], batch_rows=4)
    export.write_next(1)
    first_batch_files = export.read_batch(0).inputFiles()
    with stop_at_commit(output):
        export.write_next(1)
    assert export.pending_batches() == range(1, 3)
    for read_unfinished in (export.read, lambda: export.read_batch(1)):
        with pytest.raises(InputError, match="not finished"):
            read_unfinished()

    resumed_export = BatchedExport(spark, output)
    resumed_export.finish()
    assert resumed_export.read_batch(0).inputFiles() == first_batch_files
    assert collect_sorted(resumed_export.read_batch(1), "id") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted(resumed_export.read()) == [
        (id_, id_ + 2, (id_ + 1) // 4) for id_ in range(10)
    ]


def test_interrupted_finish_keeps_committed_batches(spark, output, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export = BatchedExport(spark, output)
    parallelism = spark.sparkContext.defaultParallelism
    export.begin(
        spark.range(9 * parallelism).selectExpr("-id AS id"), ["id"], batch_rows=3
    )
    with stop_at_commit(output, after_commit=True):
        export.finish()
    assert export.pending_batches() == range(parallelism, 3 * parallelism + 1)
    export.finish()
    assert collect_sorted(export.read()) == [
        (n + 1 - 9 * parallelism, n + 2, (n + 1) // 3) for n in range(9 * parallelism)
    ]
