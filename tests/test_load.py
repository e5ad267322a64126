"""Tests for the warehouse load: reruns, failures, recovery and load strategies."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.small_chain import APRIL, JANUARY, NINE_AM, LOCATION
from tests.support import list_data_files, create_df, collect_sorted_rows
from wardhouse.sources.extracts import OPERATIONAL_SCHEMAS
from wardhouse.sources.tables import Table
from wardhouse.warehouse.calendar import CALENDAR
from wardhouse.warehouse.model import DIM_PATIENTS, DIM_SHIFTS, FACT_VISITS
from wardhouse.warehouse.month_mirror import MonthMirror
from wardhouse.warehouse.store import Warehouse

DOCTOR_WITHOUT_LAST_NAME = (2, APRIL, "Eve", None, "eve@example.com", *LOCATION)
VISIT_WITH_INVALID_DOCTOR = (13, APRIL, NINE_AM, 100, 1, 2, 1, Decimal(7))


def collect_tables(warehouse):
    return {name: collect_sorted_rows(df) for name, df in warehouse.items()}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_calendar_dimension(spark):
    days = collect_sorted_rows(CALENDAR.rows(spark))
    expected_attributes = (
        "Saturday, 01-02-2010",
        201001,
        "January - 2010",
        2010,
        "2010",
    )
    assert len(days) == 11_323
    assert days[3654] == (3655, date(2010, 1, 2), *expected_attributes)


def test_month_mirror_rewrites_only_changed_partitions(spark, tmp_path):
    def create_visits(*charges):
        monthly_charges = enumerate(map(Decimal, charges), 1)
        rows = [
            (month, NINE_AM.replace(month=month), 1, 1, 1, 1, charge)
            for month, charge in monthly_charges
        ]
        return create_df(spark, OPERATIONAL_SCHEMAS["visits"], rows)

    mirror = MonthMirror(spark, str(tmp_path))
    mirror.refresh(create_visits(10, 20, 30), JANUARY)
    files_before = set(list_data_files(mirror.visits))
    mirror.refresh(create_visits(10, 25), APRIL)
    unchanged_by_partition = {
        path.parent.name: path in files_before
        for path in list_data_files(mirror.visits)
    }
    assert unchanged_by_partition == {"month_id=202301": True, "month_id=202302": False}
    assert collect_sorted_rows(mirror.visits.read()) == collect_sorted_rows(
        create_visits(10, 25)
    )
    assert sorted(path.name for path in tmp_path.rglob("month_id=*")) == sorted(
        unchanged_by_partition
    )


def drop_extract(sources, table_name, extract_date):
    return {
        **sources,
        table_name: sources[table_name].filter(col("extract_date") != extract_date),
    }


@pytest.fixture
def plans_of_large_months(monkeypatch):
    """Treat every month partition as large and capture the plans of month-partitioned writes."""
    plans, original_write_by = [], Table._write_by

    def capture_plan_and_write(table, df, column, label):
        if column == "month_id":
            plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_write_by(table, df, column, label)

    monkeypatch.setattr("wardhouse.sources.tables._ROWS_PER_FILE", 0)
    monkeypatch.setattr(Table, "_write_by", capture_plan_and_write)
    return plans
