"""Tests for interrupting and rerunning archival, patient consolidation and extract landing."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.small_chain import APRIL, NINE_AM, LOCATION, create_sample_sources
from tests.support import list_data_files, create_df, collect_sorted_rows
from wardhouse.cli import main
from wardhouse.intake.store import OperationalStore
from wardhouse.monitoring.load_log import LogEntry
from wardhouse.plans.upkeep import archive_history, consolidate_patients
from wardhouse.sources.extracts import SOURCE_SCHEMAS
from wardhouse.sources.tables import Table
from wardhouse.warehouse.store import Warehouse


def stop(*arguments, **notes):
    raise KeyboardInterrupt


def test_interrupted_archival_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    live, archive = (
        Table(spark, f"{tmp_path}/{name}", SOURCE_SCHEMAS["job_steps"]) for name in "ab"
    )

    def append_steps(*run_dates):
        live.append(
            create_df(
                spark,
                "job_steps",
                [("j", None, run_date, 0, 0, 1) for run_date in run_dates],
            )
        )

    append_steps(20240101, 20240101, 20240231, None, 20240601)
    archive_history(live, archive, date(2024, 2, 1))
    initial_files = set(list_data_files(archive))
    append_steps(20240301)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(live, "commit", stop)
        archive_history(live, archive, APRIL)
    append_steps(20240302)
    for _ in range(2):
        archive_history(live, archive, APRIL)
    assert collect_sorted_rows(live.read(), "run_date") == [
        (None,),
        (20240231,),
        (20240601,),
    ]
    assert collect_sorted_rows(archive.read(), "run_date % 10000") == [
        (101,),
        (101,),
        (301,),
        (302,),
    ]
    assert initial_files < set(list_data_files(archive))
    assert set(tmp_path.rglob("part-*")) == {
        *list_data_files(live),
        *list_data_files(archive),
    }


def test_log_id_sequence_continues_after_entire_log_is_archived(spark, tmp_path):
    log = Warehouse(spark, f"{tmp_path}/warehouse").log
    log.record(LogEntry("old", "old", logged_at=NINE_AM))
    folder_args = [
        f"--{name}={tmp_path}/{name}" for name in ("warehouse", "destination")
    ]
    assert main(["archive", *folder_args, f"--cutoff={APRIL}"]) == 0
    log.record(LogEntry("new", "new"))
    assert collect_sorted_rows(log.read(), "log_id", "message") == [(2, "new")]


def test_interrupted_consolidation_records_each_removed_row_once(
    spark, tmp_path, monkeypatch
):
    duplicate_patient = (5, APRIL, "ann", "Married", "ANN@example.com", None, *LOCATION)
    visits = [
        (n, APRIL, NINE_AM, 100, 5, doctor, 1, Decimal(1))
        for n, doctor in ((9, 1), (20, None))
    ]
    store = OperationalStore(spark, str(tmp_path))
    store.start_from(
        create_sample_sources(spark, patients=[duplicate_patient], visits=visits)
    )
    monkeypatch.setattr(store.patients, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        consolidate_patients(store)
    for _ in range(2):
        assert main(["consolidate", f"--operational={tmp_path}"]) == 0
    assert collect_sorted_rows(store.patients.read()) == [
        (1, "Ann", "Lee", "ann@example.com", None, *LOCATION)
    ]
    remaining_visits = collect_sorted_rows(
        store.visits.read(), "visit_id", "patient_id"
    )
    assert remaining_visits == [(9, 1), (11, 2), (12, 1), (20, 1)]
    assert collect_sorted_rows(store.patient_map.read()) == [(1, 1), (5, 1)]
    assert collect_sorted_rows(
        store.removed_patients.read(), "patient_id", "kept_patient_id"
    ) == [(5, 1)]
    assert collect_sorted_rows(
        store.removed_visits.read(), "visit_id", "kept_visit_id"
    ) == [(10, 9)]


@pytest.fixture
def jvm_with_daylight_saving(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)
