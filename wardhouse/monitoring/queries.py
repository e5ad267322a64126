"""Monitoring queries over the load log and run history in a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.monitoring import log_reports, run_history
from wardhouse.monitoring.dashboard import refresh_dashboard
from wardhouse.monitoring.load_log import LoadLog
from wardhouse.monitoring.slow_runs import find_slow_runs
from wardhouse.session import create_scratch_folder
from wardhouse.sources.extracts import Sources
from wardhouse.warehouse.store import ReplayedWarehouse


def monitoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dashboard views and return each table's row count."""
    sources = Sources(spark, folder)
    dashboard = refresh_dashboard(
        ReplayedWarehouse(spark, sources),
        sources["etl_log"],
        sources["etl_jobs"],
        sources["job_steps"],
    )
    return dashboard.row_counts_panel()


def log_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load log with formatted dates and times."""
    return log_reports.format_log(Sources(spark, folder)["etl_log"])


def log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append a receipt for every file delivered by the sites and return the updated log."""
    sources = Sources(spark, folder)
    log = LoadLog(spark, create_scratch_folder(spark, "log"))
    log.start_from(sources["etl_log"])
    log.record_receipts(sources["drop_files"])
    return log.read().select("log_id", "logged_at", "etl_action", "message")


def latest_day_log(
    spark: SparkSession, folder: str, action: str = "fill_dim_dates"
) -> DataFrame:
    """Return an action's entries on the latest date in the whole log."""
    return log_reports.get_latest_day_entries(Sources(spark, folder)["etl_log"], action)


def log_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log detail report: entries grouped by date and minute, numbered in time order."""
    return log_reports.number_entries_by_minute(Sources(spark, folder)["etl_log"])


def load_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last success time and error streaks for each job and load action."""
    return log_reports.compute_freshness(Sources(spark, folder)["etl_log"])


def job_history(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the scheduler's history into job name, start time, duration in seconds and status."""
    sources = Sources(spark, folder)
    return run_history.get_step_history(sources["etl_jobs"], sources["job_steps"])


def job_history_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100,000 steps for the dashboard, by job name and then newest first."""
    return run_history.get_top_steps(job_history(spark, folder))


def failed_steps_by_run(
    spark: SparkSession, folder: str, status: str = run_history.FAILURE
) -> DataFrame:
    """Return the job detail report: steps with the given status, grouped by start time."""
    return run_history.group_steps_by_run(job_history(spark, folder), status)


def failed_step_positions(
    spark: SparkSession, folder: str, status: str = run_history.FAILURE
) -> DataFrame:
    """Return the job detail report with one row per step, numbered within each start time."""
    return run_history.number_steps_by_run(job_history(spark, folder), status)


def slow_step_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful runs that took over three times their step's trailing four-week median."""
    return find_slow_runs(Sources(spark, folder)["job_steps"])


def run_success_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether all steps succeeded per start time, for the dashboard's status indicator."""
    return run_history.summarise_step_success(job_history(spark, folder))


def masked_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return steps the scheduler marked successful although one of their loads logged an error."""
    sources = Sources(spark, folder)
    return run_history.find_silent_failures(sources["job_steps"], sources["etl_log"])
