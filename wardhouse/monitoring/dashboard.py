"""SQL views and panel queries for the ETL monitoring dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardhouse.functions.text import thousands
from wardhouse.monitoring.log_reports import format_log
from wardhouse.monitoring.run_history import get_top_steps, get_step_history
from wardhouse.operators.constraints import REJECT_REASON
from wardhouse.operators.frames import union_labelled
from wardhouse.sources.extracts import Tables
from wardhouse.sources.tables import Table


class Dashboard(NamedTuple):
    """DataFrames for the three monitoring views. Field names are also the SQL view names."""

    job_history: DataFrame
    log_view: DataFrame
    row_counts: DataFrame

    def run_times_panel(self) -> DataFrame:
        """Return the start time and duration of each step."""
        return self.job_history.orderBy("row_no").select("run_at", "duration_seconds")

    def log_times_panel(self) -> DataFrame:
        """Return the date and time of each log entry."""
        return self.log_view.select("etl_date", "etl_time")

    def row_counts_panel(self) -> DataFrame:
        """Return each table's row count, sorted by load order rather than by name."""
        return self.row_counts.orderBy("sort_col")


def count_table_rows(tables: Tables) -> DataFrame:
    """Return one row count per table, numbered in input order. Empty tables have a count of 0."""
    count_dfs = {
        name: df.selectExpr(f"{position} AS sort_col", "count(*) AS row_count")
        for position, (name, df) in enumerate(tables.items(), 1)
    }
    return union_labelled(count_dfs, "table_name").select(
        "sort_col",
        "table_name",
        "row_count",
        thousands("row_count").alias("row_count_text"),
    )


def count_quarantined_rows(tables: Mapping[str, Table]) -> DataFrame:
    """Count quarantined rows by table and reject reason."""
    rejected_dfs = {name: table.rejects() for name, table in tables.items()}
    counts_df = (
        union_labelled(rejected_dfs, "table_name")
        .groupBy("table_name", REJECT_REASON)
        .count()
    )
    return counts_df.withColumnRenamed("count", "row_count")


def refresh_dashboard(
    tables: Tables, log_df: DataFrame, jobs: DataFrame, steps_df: DataFrame
) -> Dashboard:
    """Create or replace the monitoring views over the warehouse tables, a log and a run history."""
    dashboard = Dashboard(
        job_history=get_top_steps(get_step_history(jobs, steps_df)),
        log_view=format_log(log_df),
        row_counts=count_table_rows({**tables, "etl_log": log_df}),
    )
    for view_name, df in dashboard._asdict().items():
        df.createOrReplaceTempView(view_name)
    return dashboard
