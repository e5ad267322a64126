"""Tests for stored tables, exports, drop folders, the database and shared scratch space."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from tests.odd_tables import generate_edge_case_tables
from tests.support import list_data_files, create_df, collect_sorted_rows
from wardhouse.operators.constraints import first_violation, required, flag_rejects
from wardhouse.session import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_shared_folder,
)
from wardhouse.sources.database import Database
from wardhouse.sources.drops import read_drop_folder, read_lines, restore_drop_folder
from wardhouse.sources.filesystems import to_arrow_uri
from wardhouse.sources.tables import Table

SCHEMA = "id bigint, name string"
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    '"',
    'a,"b"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb\r",
    "#",
    "李𝒜",
    "\t",
]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA).replace(
        create_df(spark, SCHEMA, [(1, "old")])
    )


def test_replace_can_read_from_the_table_it_overwrites(spark, tmp_path, table):
    original_df = table.read()
    table.replace(original_df.withColumn("name", lit("new")), note=1)
    reopened = Table(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(reopened.read()) == [(1, "new")]
    assert reopened.current.notes == {"note": 1}
    assert collect_sorted_rows(original_df) == [(1, "old")]


def test_failed_writes_and_drafts_are_not_visible_to_readers(spark, table):
    failing_df = spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('lost'), 'new') AS name"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    draft = table.draft(create_df(spark, SCHEMA, [(2, "draft")]))
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    assert set(table.folders(draft)) <= set(table.unused_folders())
    assert set(table.folders()).isdisjoint(table.unused_folders())


def test_append_preserves_existing_files(spark, table):
    old_files = list_data_files(table)
    table.append(create_df(spark, SCHEMA, [(2, "added")]))
    assert collect_sorted_rows(table.read()) == [(1, "old"), (2, "added")]
    assert set(old_files) < set(list_data_files(table))


def test_compaction_preserves_rows_and_commit_metadata(spark, table):
    table.append(create_df(spark, SCHEMA, [(2, "added")]), last_id=2).compact()
    assert collect_sorted_rows(table.read()) == [(1, "old"), (2, "added")]
    assert (len(table.folders()), table.current.notes) == (1, {"last_id": 2})


def test_repeated_load_does_not_duplicate_quarantined_rows(spark, table):
    flagged_df = flag_rejects(
        create_df(spark, SCHEMA, [(1, "a"), (2, None)]),
        first_violation(required("name")),
    )
    for label in ("monday", "tuesday", "tuesday"):
        table.replace(flagged_df, label)
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert (
        collect_sorted_rows(table.rejects(), "reject_reason")
        == [("name: missing",)] * 2
    )


def test_corrected_load_clears_quarantined_rows(spark, table):
    for name in (None, "corrected"):
        table.replace(
            flag_rejects(
                create_df(spark, SCHEMA, [(1, name)]), first_violation(required("name"))
            )
        )
    assert table.rejects().isEmpty()


def read_lines_by_folder(folder: Path) -> dict[str, list[str]]:
    """Return the lines of all non-hidden files under a folder, grouped by first path component."""
    lines_by_folder = {}
    for path in sorted(folder.rglob("[!._]*.*")):
        lines_by_folder.setdefault(path.relative_to(folder).parts[0], []).extend(
            path.read_text().split()
        )
    return lines_by_folder


def test_cleanup_removes_only_unused_folders_from_current_run(
    spark, tmp_path, table, start_new_run
):
    previous_run_folders = table.folders()
    start_new_run()
    (tmp_path / "rows-of-a-stranger").mkdir()
    for name in ("new", "newer"):
        table.replace(create_df(spark, SCHEMA, [(1, name)])).tidy()
    assert collect_sorted_rows(table.read()) == [(1, "newer")]
    assert table.unused_folders() == [
        *previous_run_folders,
        f"file:{tmp_path}/rows-of-a-stranger",
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "Oak/20100102Visits.csv": "\ufeffTime,Patient,Doctor,Procedure,Charge\r\n9:00,5,6,7,8\r\n",
        "Elm Town/20100102Visits.csv": "Time,Patient,Clinic,Doctor\n9:00,5,2,6",
        "Ash+Fir/20100102Visits.csv": "Time,Clinic,Patient,Doctor\n\n9:00,3,5,6",
        "Oak/20100102Notes.csv": "Time,Patient\n9:00,1",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    lines = read_lines(read_drop_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(
        lines, "site", "line_no", "time_text", "patient_text", "doctor_text"
    ) == [
        ("Ash+Fir", 3, "9:00", "5", "6"),
        ("Elm Town", 2, "9:00", "5", "6"),
        ("Oak", 2, "9:00", "5", "6"),
    ]


def test_to_arrow_uri_converts_supported_schemes_and_rejects_others():
    assert to_arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"
    assert to_arrow_uri("file:/data/%41") == "file:///data/%2541"
    with pytest.raises(ValueError, match="can't open ftp"):
        to_arrow_uri("ftp://host/drops")


def test_archived_files_round_trip_through_drop_folder(spark, tmp_path):
    edge_case_paths = [
        "../up.csv",
        "_a/.b",
        "Öak/k=v:[1]*%41.gz",
        "/root//x",
        f"{'李' * 90}/{'_' * 300}",
    ]
    archive = generate_edge_case_tables(seed=1)["drop_files"] + [
        (path, None, "x") for path in edge_case_paths
    ]
    files = create_df(spark, "drop_files", archive).filter("content != ''")
    restore_drop_folder(files, f"{tmp_path}/in box")
    restored_files = read_drop_folder(spark, f"{tmp_path}/in box")
    assert collect_sorted_rows(
        restored_files, "file_path", "content"
    ) == collect_sorted_rows(files, "file_path", "content")
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]


def test_database_read_balances_partitions_despite_id_gaps(spark):
    schema = "id bigint, at timestamp_ntz, charge decimal(18,2), city string"
    ids = [None, -(2**63), *range(400), 2**63 - 1]
    rows = [
        (n, datetime(2024, 3, 10, 2, 30, 0, 7), Decimal("-0.01"), "Öak ") for n in ids
    ]
    database = Database.embedded(spark)
    for table_rows in (rows[:1], rows):
        database.replace_table("things", create_df(spark, schema, table_rows))
    result = database.read_table("things", split_on="id")
    assert collect_sorted_rows(result) == rows
    partition_sizes = collect_sorted_rows(
        result.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) <= (2 * len(rows) / database.connections,)


def test_scratch_folder_is_created_under_checkpoint_directory(spark):
    scratch = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
    assert scratch.parent == Path(spark.conf.get(CHECKPOINT_SETTING))


def test_shared_folder_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
