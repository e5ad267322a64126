"""Test compaction of the operational tables between ingestion runs. All visits are synthetic."""

from __future__ import annotations

from tests.small_chain import VISIT_HEADER, write_drop_file, create_sample_sources
from tests.support import list_data_files, create_df, collect_sorted_rows
from wardhouse import cli
from wardhouse.intake.store import WAITING, OperationalStore
from wardhouse.sources.drops import read_drop_folder
from wardhouse.sources.tables import Table
from wardhouse.streaming.pickup import start_pickup_stream


def test_compaction_does_not_rewrite_excluded_parts(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint").replace(
        create_df(spark, "id bigint", [(1,)])
    )
    initial_files = list_data_files(table)
    for row_id in (2, 3, 3):
        table.append(create_df(spark, "id bigint", [(row_id,)]))
    table.compact(keep={"all"})
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (3,), (3,)]
    assert set(initial_files) < set(list_data_files(table))
    assert len(list_data_files(table)) == len(initial_files) + 1


def test_ingestion_resumes_after_compaction(spark, tmp_path):
    folder = f"{tmp_path}/operational"
    sources = create_sample_sources(spark)
    store = OperationalStore(spark, folder)
    tables = (store.visits, store.sent_lines, store.log.table)

    def ingest_day(day, *lines):
        drop_folder = write_drop_file(
            tmp_path / "drops", f"202404{day:02d}Visits.csv", VISIT_HEADER, *lines
        )
        files_df = read_drop_folder(spark, drop_folder, streaming=True)
        start_pickup_stream(
            files_df, sources, store, f"{tmp_path}/checkpoint"
        ).awaitTermination()

    ingest_day(2, "9:00,1,1,1,5", "9:00,999,1,1,5")
    ingest_day(3, "9:00,1,1,1,6")
    rows_before = [collect_sorted_rows(table.read()) for table in tables]
    seed_part = store.visits.current.parts["all"]
    cli.compact(spark, folder)
    assert [collect_sorted_rows(table.read()) for table in tables] == rows_before
    assert (len(store.visits.folders()), store.visits.current.parts["all"]) == (
        2,
        seed_part,
    )
    assert len(store.log.table.folders()) == 1

    commit_counts = [table.commit_count for table in tables]
    cli.compact(spark, folder)
    assert [table.commit_count for table in tables] == commit_counts

    ingest_day(4, "9:00,1,1,1,7")
    cli.compact(spark, folder)
    lines = store.sent_lines
    assert (
        len(set(collect_sorted_rows(store.visits.read(), "visit_id")))
        == len(rows_before[0]) + 1
    )
    assert (lines.read().count(), len(lines.folders())) == (4, 3)
    assert collect_sorted_rows(lines.read_parts([WAITING]), "patient_id") == [(999,)]
    assert collect_sorted_rows(
        lines.read_parts([lines.current.notes["batch"]]), "charge"
    ) == [(7,)]
