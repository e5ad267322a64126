"""End-to-end CLI tests for intake, publishing and the full nightly pipeline."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.small_chain import (
    APRIL,
    NINE_AM,
    PATIENT_HEADER,
    TABLES,
    VISIT_HEADER,
    write_drop_file,
)
from tests.support import collect_sorted_rows, write_sources
from wardhouse.cli import main
from wardhouse.intake.store import OperationalStore
from wardhouse.warehouse.store import Warehouse
from wardhouse.warehouse.views import register_views

EXISTING_LOG_ROWS = [
    (log_id, NINE_AM, None, "sync_dim_shifts", "Timeout") for log_id in (7, 8)
]


def run_cli(command: str, *flags: str, **options) -> int:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([command, *flags, *option_args])


@pytest.fixture(scope="module")
def night(spark, tmp_path_factory):
    """Run the nightly pipeline once on synthetic files with some bad rows; return its options."""
    work_dir = tmp_path_factory.mktemp("night")
    write_drop_file(
        work_dir / "drops",
        "20240401NewPatients.csv",
        PATIENT_HEADER,
        "Cy,Poe,cy.example.com,4 Low Rd,Fir,WA,00501",
        "ANN,lee,Ann@example.com,5 New St,Ash,WA,98003",
        "Di,Kay,,6 Top Rd,Oak,WA,98001",
    )
    lines = ["8:05,2,1,1,40.50", "8:05,2,1,1,40.50", "8:10,99,1,1,1", "noon,1,1,1,1"]
    write_drop_file(work_dir / "drops", "20240401Visits.csv", VISIT_HEADER, *lines)
    write_drop_file(
        work_dir / "drops", "20231204Visits.csv", VISIT_HEADER, "9:00,1,1,1,999"
    )
    options = {
        name: work_dir / name
        for name in ("drops", "operational", "warehouse", "destination")
    }
    sources = write_sources(
        work_dir / "sources", {**TABLES, "etl_log": EXISTING_LOG_ROWS}
    )
    options |= {"sources": sources, "load_date": "2024-04-02"}
    assert run_cli("night", **options) == 0
    return options


@pytest.fixture
def store(spark, night):
    return OperationalStore(spark, str(night["operational"]))


@pytest.fixture
def warehouse(spark, night):
    return Warehouse(spark, str(night["warehouse"]))


def test_patients_are_upserted_by_name_and_email(store):
    assert collect_sorted_rows(
        store.patients.read(), "patient_id", "first_name", "email", "zip_code"
    ) == [
        (1, "Ann", "ann@example.com", "98003"),
        (2, "Cy", "cy.example.com (error)", "00501"),
    ]


def test_visits_are_append_only_and_can_reference_new_patients(store):
    new_visit = (datetime(2024, 4, 1, 8, 5), Decimal("40.50"))
    assert collect_sorted_rows(
        store.visits.read(), "visit_id", "visit_ts", "charge"
    ) == [
        (10, NINE_AM, 110),
        (11, NINE_AM, 20),
        (12, NINE_AM, 3),
        (13, *new_visit),
        (14, *new_visit),
    ]


def test_invalid_lines_are_quarantined_with_source_metadata(store):
    [(reason, record_json)] = collect_sorted_rows(store.staged_visits.rejects())
    expected_record = {
        "file_path": "Oak/20240401Visits.csv",
        "line_no": 5,
        "line": "noon,1,1,1,1",
    }
    assert (reason, json.loads(record_json)) == (
        "visit_time: unreadable",
        expected_record,
    )
    assert collect_sorted_rows(store.patients.rejects(), "reject_reason") == [
        ("email: missing",)
    ]


def test_standalone_intake_logs_each_merge(night, store):
    assert (
        run_cli(
            "intake",
            **{name: night[name] for name in ("drops", "sources", "operational")},
        )
        == 0
    )
    entries = collect_sorted_rows(store.log.read(), "log_id", "message")
    assert entries == [(1, "patients synced"), (2, "visits synced")]


def test_new_session_registers_views_from_warehouse_path(spark, night, capsys):
    session = spark.newSession()
    register_views(session, str(night["warehouse"]))
    assert collect_sorted_rows(
        session.sql("SELECT count(*) FROM report_visit_procedures")
    ) == [(5,)]
    assert len(session.catalog.listTables()) == 7
    statement = "SELECT sum(charge) FROM report_patient_visits"
    assert run_cli("sql", warehouse=night["warehouse"], statement=statement) == 0
    assert "214.0000" in capsys.readouterr().out


def test_monitor_shows_all_three_panels(night, capsys):
    assert (
        run_cli("monitor", sources=night["sources"], warehouse=night["warehouse"]) == 0
    )
    output = capsys.readouterr().out
    assert all(
        text in output for text in ("duration_seconds", "December 4, 2023", "11,323")
    )


def test_check_fails_on_visit_referencing_deleted_patient(night, capsys):
    assert run_cli("check", sources=night["sources"]) == 1
    failed_checks = [
        line for line in capsys.readouterr().out.splitlines() if ": 0 " not in line
    ]
    assert failed_checks == ["check_references: 1 findings"]


def test_pickup_reads_each_file_once(spark, night, tmp_path):
    options = {
        "operational": tmp_path / "operational",
        "checkpoint": tmp_path / "checkpoint",
    }
    drop_dir = write_drop_file(
        tmp_path / "drops", "20240402Visits.csv", VISIT_HEADER, "9:00,1,1,1,5"
    )
    for _ in range(2):
        assert (
            run_cli("pickup", drops=drop_dir, sources=night["sources"], **options) == 0
        )
    visits = OperationalStore(spark, str(options["operational"])).visits
    assert (visits.read().count(), visits.commit_count) == (4, 2)


def test_query_command_writes_result_to_parquet(spark, night, tmp_path):
    run_cli(
        "query",
        name="care_episodes",
        sources=night["sources"],
        destination=tmp_path / "out",
    )
    episodes_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(episodes_df, "patient_id", "charge_total") == [
        (1, 113),
        (2, 20),
    ]


def test_strict_load_failure_returns_nonzero_exit_code(spark, tmp_path, capsys):
    sources = write_sources(
        tmp_path / "sources", {"shifts": [(1, APRIL, "9:00", "17:00:00")]}
    )
    assert (
        run_cli("load", "--strict", sources=sources, warehouse=tmp_path / "warehouse")
        == 1
    )
    assert "shift_start: not_time" in capsys.readouterr().out
