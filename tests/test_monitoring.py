"""Tests for the load log, run history and dashboards."""

from __future__ import annotations

import random
from datetime import datetime
from statistics import median

import pytest

from tests.support import assert_matches_sql, create_df, collect_sorted_rows, run_duckdb
from wardhouse.crosscheck import build_duckdb_sql
from wardhouse.monitoring import log_reports, queries, run_history
from wardhouse.monitoring.dashboard import refresh_dashboard
from wardhouse.monitoring.load_log import LoadLog
from wardhouse.monitoring.slow_runs import find_slow_runs

WEDNESDAY = datetime(2022, 3, 9, 1)
MONDAY = datetime(2022, 3, 14, 1)
LOG = [(1, WEDNESDAY, "j", "fill", "x filled"), (2, MONDAY, "j", "FILL ", "Timeout")]
JOBS = [("j", "Nightly"), ("k", "Other")]
STEPS = [("j", "Load", 20220314, 10000, 130, 3), ("k", "Load", 20220309, 10000, 5, 1)]


@pytest.mark.parametrize(("by_text", "log_id"), [(False, 2), (True, 1)])
def test_latest_day_uses_date_order_unless_text_order_is_requested(
    spark, by_text, log_id
):
    entries_df = log_reports.get_latest_day_entries(
        create_df(spark, "etl_log", LOG), "fill", by_text
    )
    assert collect_sorted_rows(entries_df, "log_id") == [(log_id,)]


@pytest.mark.parametrize(("packed", "seconds"), [(False, 90), (True, 130)])
def test_step_history_filters_by_job_name(spark, packed, seconds):
    jobs_df = create_df(spark, "etl_jobs", JOBS)
    steps_df = create_df(spark, "job_steps", STEPS)
    history_df = run_history.get_step_history(
        jobs_df, steps_df, "NIGHTLY", packed_durations=packed
    )
    assert collect_sorted_rows(history_df) == [
        ("Nightly", "Load", MONDAY, seconds, "Failure")
    ]


def test_detail_report_rejects_unsupported_status(spark, odd_folder):
    assert not queries.failed_steps_by_run(spark, odd_folder, "Success").isEmpty()
    with pytest.raises(ValueError, match="Retry"):
        queries.failed_steps_by_run(spark, odd_folder, "Retry")


@pytest.mark.parametrize("limit", [1, 100])
def test_top_steps_are_a_prefix_of_full_history(spark, odd_folder, limit):
    full_history = (
        run_duckdb(odd_folder, build_duckdb_sql("job_history_top"))
        .sort_by("row_no")
        .to_pylist()
    )
    top_steps_df = run_history.get_top_steps(
        queries.job_history(spark, odd_folder), limit
    )
    assert collect_sorted_rows(top_steps_df) == [
        tuple(row.values()) for row in full_history[:limit]
    ]


@pytest.mark.parametrize("name", ["log_by_minute", "load_freshness", "masked_failures"])
def test_queries_match_sql_when_groups_span_partitions(
    spark, odd_folder, as_if_large, configure, name
):
    configure("spark.sql.shuffle.partitions", "40")
    assert_matches_sql(getattr(queries, name)(spark, odd_folder), odd_folder, name)


def test_dashboard_views_and_panels(spark):
    log_df = create_df(spark, "etl_log", LOG)
    jobs_df = create_df(spark, "etl_jobs", JOBS)
    tables = {"z_first": spark.range(1200), "a_second": spark.range(0)}
    dashboard = refresh_dashboard(
        tables, log_df, jobs_df, create_df(spark, "job_steps", STEPS)
    )
    assert dashboard.row_counts_panel().collect() == [
        (1, "z_first", 1200, "1,200"),
        (2, "a_second", 0, "0"),
        (3, "etl_log", 2, "2"),
    ]
    assert dashboard.run_times_panel().collect() == [(MONDAY, 90), (WEDNESDAY, 5)]
    assert collect_sorted_rows(dashboard.log_times_panel())[0] == (
        "Monday, March 14, 2022",
        "01:00",
    )
    assert [spark.table(view).count() for view in dashboard._fields] == [2, 2, 3]


def test_failed_step_logs_truncated_entry_and_reraises(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path), job_id="j")
    log.start_from(create_df(spark, "etl_log", [(41, None, None, None, "m" * 3000)]))
    with pytest.raises(OSError), log.step("t" * 200):
        raise OSError("e" * 3000)
    columns = ("log_id", "job_id", "length(etl_action)", "length(message)", "status")
    assert collect_sorted_rows(log.read(), *columns) == [
        (41, None, None, 3000, None),
        (42, "j", 100, 2000, -1),
    ]


def test_slow_runs_of_frequent_step_use_trailing_median_baseline(spark):
    rng = random.Random(2)
    durations = [int(60 * rng.random() ** 3) for _ in range(400)]
    runs = {(rng.randrange(1, 29), rng.randrange(3), seconds) for seconds in durations}
    steps = [
        ("j", None, 20240200 + day, 10000 * hour, seconds, 1)
        for day, hour, seconds in runs
    ]
    expected = []
    for day, hour, seconds in runs:
        baseline = [run[2] for run in runs if (day - 3, hour) <= run[:2] < (day, hour)]
        if len(baseline) >= 5 and seconds > 3 * median(baseline):
            expected.append(
                (datetime(2024, 2, day, hour), seconds, len(baseline), median(baseline))
            )
    slow_runs_df = find_slow_runs(
        create_df(spark, "job_steps", steps * 2), baseline_days=3
    )
    assert (
        collect_sorted_rows(slow_runs_df.drop("job_id", "step_name"))
        == sorted(expected)
        != []
    )
