"""Streaming aggregations that maintain running totals and status boards in versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.numeric import sum_money
from wardhouse.functions.temporal import parse_packed_date
from wardhouse.functions.text import match_key
from wardhouse.intake.staging import screen_visit_lines
from wardhouse.monitoring.log_reports import is_error
from wardhouse.monitoring.run_history import FAILURE, decode_steps
from wardhouse.operators.constraints import filter_accepted
from wardhouse.operators.lookups import lookup
from wardhouse.sources.tables import Table
from wardhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    batch_label,
    has_taken,
    start_stream,
    stream_into,
)

SITE_TOTALS_SCHEMA = (
    "site string, visit_date date, file_count bigint, line_count bigint, no_doctor_count bigint, "
    "charge_total decimal(38,2)"
)
LOG_HOURS_SCHEMA = (
    "hour_start timestamp_ntz, etl_action string, entry_count bigint, error_count bigint, "
    "last_error_at timestamp_ntz"
)
JOB_BOARD_SCHEMA = (
    "job_id string, step_name string, job_name string, run_count bigint, failure_count bigint, "
    "last_run_at timestamp_ntz, last_status string"
)


def total_site_days(
    files: DataFrame, totals: Table, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain running totals of files, valid lines and charges per site and day.

    Each file belongs to exactly one micro-batch, so all metrics can be added to the stored totals.
    """
    group_cols = ["site", "visit_date"]

    def merge_totals(batch_df: DataFrame) -> DataFrame:
        batch_totals_df = (
            filter_accepted(screen_visit_lines(batch_df))
            .groupBy(match_key("site").alias("site"), "visit_date")
            .agg(
                count_distinct("file_path").alias("file_count"),
                count("*").alias("line_count"),
                count_if(isnull("doctor_id")).alias("no_doctor_count"),
                sum_money("charge").alias("charge_total"),
            )
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in batch_totals_df.drop(*group_cols).columns
        )
        return (
            totals.read()
            .unionByName(batch_totals_df)
            .groupBy(*group_cols)
            .agg(*sum_exprs)
        )

    return stream_into(totals, files, merge_totals, checkpoint, trigger)


def count_log_hours(
    log: DataFrame, counts: Table, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain hourly counts of log entries and errors per ETL action.

    Each micro-batch is added to the stored counts, so late entries are always counted and there is
    no unbounded streaming state.
    """

    def merge_counts(batch_df: DataFrame) -> DataFrame:
        entries_df = batch_df.select(
            window("logged_at", "1 hour")["start"].alias("hour_start"),
            match_key("etl_action").alias("etl_action"),
            lit(1).alias("entry_count"),
            is_error().eqNullSafe(True).cast("int").alias("error_count"),
            when(is_error(), col("logged_at")).alias("last_error_at"),
        )
        return (
            counts.read()
            .unionByName(entries_df)
            .groupBy("hour_start", "etl_action")
            .agg(
                F.sum("entry_count").alias("entry_count"),
                F.sum("error_count").alias("error_count"),
                F.max("last_error_at").alias("last_error_at"),
            )
        )

    return stream_into(counts, log, merge_counts, checkpoint, trigger)


def track_job_status(
    steps: DataFrame,
    board: Table,
    checkpoint: str,
    seen: Table,
    jobs: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the run count, failure count and latest status of each job step.

    Duplicates can arrive arbitrarily late, so deduplication needs the full history of distinct
    rows. It is stored in the ``seen`` table to avoid unbounded streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_df, batch_id)
        if has_taken(seen, label):
            return
        new_steps_draft = seen.draft(_filter_new_steps(batch_df, seen.read()), label)
        # Commit the board first: until ``seen`` is committed, a replay finds the same new rows.
        if not has_taken(board, label):
            board.replace(
                _merge_runs_into_board(board.read(), seen.read(new_steps_draft), jobs),
                batch=label,
            ).tidy()
        seen.commit(new_steps_draft, keep=seen.current.parts, batch=label)

    return start_stream(steps, process_batch, checkpoint, trigger)


def _filter_new_steps(steps: DataFrame, seen: DataFrame) -> DataFrame:
    """Return distinct unseen rows with valid dates, scanning history from their earliest date."""
    valid_df = steps.filter(parse_packed_date("run_date").isNotNull())
    recent_df = seen.filter(
        col("run_date") >= valid_df.select(F.min("run_date")).scalar()
    )
    # Deduplicate first to avoid skew: the join would send all copies of a row to one task.
    return valid_df.distinct().subtract(recent_df)


def _merge_runs_into_board(
    board: DataFrame, steps: DataFrame, jobs: DataFrame
) -> DataFrame:
    runs_df = lookup(
        decode_steps(steps).filter("run_at IS NOT NULL"), jobs, "job_id", "inner"
    )
    updates_df = runs_df.selectExpr(
        "job_id",
        "step_name",
        "job_name",
        "1L AS run_count",
        f"bigint(run_status = '{FAILURE}') AS failure_count",
        "run_at AS last_run_at",
        "run_status AS last_status",
    )
    status_ordering = struct("last_run_at", col("last_status") == FAILURE)
    return (
        board.unionByName(updates_df)
        .groupBy("job_id", "step_name")
        .agg(
            max_by("job_name", "last_run_at").alias("job_name"),
            F.sum("run_count").alias("run_count"),
            F.sum("failure_count").alias("failure_count"),
            F.max("last_run_at").alias("last_run_at"),
            max_by("last_status", status_ordering).alias("last_status"),
        )
    )
