"""Tests for incremental ingestion through the pickup stream. All patient data is fictitious."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.small_chain import (
    PATIENT_HEADER,
    VISIT_HEADER,
    write_drop_file,
    create_sample_sources,
)
from tests.support import list_data_files, collect_sorted_rows
from wardhouse.intake.store import OperationalStore
from wardhouse.sources.drops import read_drop_folder
from wardhouse.streaming.pickup import start_pickup_stream


@pytest.fixture
def store(spark, tmp_path):
    return OperationalStore(spark, f"{tmp_path}/operational")


@pytest.fixture
def pickup(spark, tmp_path, store):
    def run_pickup(day, patient_lines=(), visit_lines=()):
        write_drop_file(
            tmp_path / "drops",
            f"2024040{day}NewPatients.csv",
            PATIENT_HEADER,
            *patient_lines,
        )
        drop_dir = write_drop_file(
            tmp_path / "drops", f"2024040{day}Visits.csv", VISIT_HEADER, *visit_lines
        )
        files_df = read_drop_folder(spark, drop_dir, streaming=True)
        start_pickup_stream(
            files_df, create_sample_sources(spark), store, f"{tmp_path}/checkpoint"
        ).awaitTermination()

    return run_pickup


def test_visit_is_retried_for_late_arriving_patient_and_only_affected_bucket_is_rewritten(
    store, pickup
):
    pickup(
        1, ["Cy,Poe,cy@example.com"], ["9:00,2,1,1,5", "9:00,3,1,1,6", "noon,1,1,1,7"]
    )
    columns = ("patient_id", "outcome")
    assert collect_sorted_rows(store.sent_lines.read(), *columns) == [
        (2, "inserted"),
        (3, "unknown_patient"),
    ]
    files_before = set(list_data_files(store.patients))
    pickup(2, ["Di,Kay,di@example.com"])
    assert collect_sorted_rows(store.sent_lines.read(), *columns) == [
        (2, "inserted"),
        (3, "inserted"),
    ]
    assert collect_sorted_rows(store.visits.read(), "visit_id", "charge")[3:] == [
        (13, 5),
        (14, 6),
    ]
    assert len(files_before) == 2 and files_before < set(
        list_data_files(store.patients)
    )
    assert collect_sorted_rows(store.sent_lines.rejects(), "reject_reason") == [
        ("visit_time: unreadable",)
    ]
    actions = [
        action
        for _, action in collect_sorted_rows(store.log.read(), "log_id", "etl_action")
    ]
    assert actions == ["sync_patients", "sync_visits"] * 2


@pytest.mark.parametrize("name", ["sent_lines", "patients", "visits"])
def test_rows_are_written_exactly_once_despite_failure_after_any_commit(
    spark, store, pickup, name
):
    store.start_from(create_sample_sources(spark))
    table = getattr(store, name)

    def commit_then_fail(*args, **kwargs):
        del table.commit
        table.commit(*args, **kwargs)
        raise RuntimeError("died after the commit")

    table.commit = commit_then_fail
    batch = (1, ["Cy,Poe,cy@example.com"], ["9:00,2,1,1,5"] * 2)
    with pytest.raises(StreamingQueryException, match="died after the commit"):
        pickup(*batch)
    pickup(*batch)
    assert collect_sorted_rows(store.patients.read(), "patient_id") == [(1,), (2,)]
    assert collect_sorted_rows(store.visits.read(), "visit_id", "patient_id")[3:] == [
        (13, 2),
        (14, 2),
    ]
    assert (
        collect_sorted_rows(store.sent_lines.read(), "outcome") == [("inserted",)] * 2
    )
