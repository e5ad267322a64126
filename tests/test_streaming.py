"""Tests for streaming output tables, restarts and replayed micro-batches.

The patients and malformed lines in the test files are synthetic.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.small_chain import NINE_AM, VISIT_HEADER, write_drop_file
from tests.support import create_df, collect_sorted_rows
from wardhouse.sources.drops import read_drop_folder
from wardhouse.sources.extracts import SOURCE_SCHEMAS
from wardhouse.sources.tables import Table
from wardhouse.streaming import boards, queries
from wardhouse.warehouse.model import DIM_PATIENTS


class CrashAfterCommitTable(Table):
    """A table that simulates a crash after its first commit, before Spark checkpoints the batch."""

    def commit(self, *args, **kwargs):
        super().commit(*args, **kwargs)
        if self.commit_count == 1:
            raise RuntimeError("died after the commit")


def run_with_crash_recovery(start_query):
    with pytest.raises(StreamingQueryException, match="died after the commit"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def write_and_stream_rows(spark, input_dir: Path, table_name: str, rows):
    create_df(spark, table_name, rows).write.parquet(str(input_dir), mode="append")
    return spark.readStream.schema(SOURCE_SCHEMAS[table_name]).parquet(str(input_dir))


def test_site_totals_are_idempotent_on_batch_replay(spark, tmp_path):
    totals = CrashAfterCommitTable(
        spark, f"{tmp_path}/totals", boards.SITE_TOTALS_SCHEMA
    )
    drop_folder = write_drop_file(
        tmp_path / "drops", "20240402Visits.csv", VISIT_HEADER, "9:00,1,,1,5"
    )
    files = read_drop_folder(spark, drop_folder, "visits", streaming=True)
    run_with_crash_recovery(
        partial(boards.total_site_days, files, totals, f"{tmp_path}/checkpoint")
    )
    assert collect_sorted_rows(totals.read()) == [("oak", date(2024, 4, 2), 1, 1, 1, 5)]


def test_log_counts_recover_state_after_crash(spark, tmp_path):
    counts = CrashAfterCommitTable(spark, f"{tmp_path}/counts", boards.LOG_HOURS_SCHEMA)
    log = write_and_stream_rows(
        spark, tmp_path / "inbox", "etl_log", [(1, NINE_AM, None, "Sync", "Timeout")]
    )
    start_query = partial(boards.count_log_hours, log, counts, f"{tmp_path}/checkpoint")
    run_with_crash_recovery(start_query)
    write_and_stream_rows(
        spark,
        tmp_path / "inbox",
        "etl_log",
        [(2, NINE_AM, None, "SYNC ", "all synced")],
    )
    start_query().awaitTermination()
    assert collect_sorted_rows(counts.read()) == [(NINE_AM, "sync", 2, 1, NINE_AM)]


def test_job_status_recovers_from_crash_between_table_commits(spark, tmp_path):
    status_table = CrashAfterCommitTable(
        spark, f"{tmp_path}/board", boards.JOB_BOARD_SCHEMA
    )
    seen_steps = Table(spark, f"{tmp_path}/seen", SOURCE_SCHEMAS["job_steps"])
    latest_step = ("j", "Load", 20240402, 10000, 5, 1)
    older_step = ("j", "Load", 20240401, 10000, 5, 0)
    steps = write_and_stream_rows(spark, tmp_path / "inbox", "job_steps", [latest_step])
    jobs = create_df(spark, "etl_jobs", [("j", "Nightly")])
    start_query = partial(
        boards.track_job_status,
        steps,
        status_table,
        f"{tmp_path}/checkpoint",
        seen_steps,
        jobs,
    )
    run_with_crash_recovery(start_query)
    write_and_stream_rows(
        spark, tmp_path / "inbox", "job_steps", [latest_step, older_step]
    )
    start_query().awaitTermination()
    assert collect_sorted_rows(
        status_table.read(), "run_count", "failure_count", "last_status"
    ) == [(2, 1, "Success")]
