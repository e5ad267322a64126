"""Reports on a load log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from wardhouse.functions.conditions import any_of
from wardhouse.functions.temporal import (
    clock_minutes,
    to_calendar_date,
    long_date,
    minute_number,
)
from wardhouse.functions.text import match_key
from wardhouse.operators.lookups import lookup
from wardhouse.operators.numbering import number_rows, with_range_ids

# A successful step logs a message with one of these suffixes.
SUCCESS_SUFFIXES = (" synced", " filled")

_MIN_TIME_SENTINEL = -(2**62)


def is_error() -> Column:
    """Return true for log entries whose message is null or has no success suffix."""
    succeeded = any_of(
        match_key("message").endswith(suffix) for suffix in SUCCESS_SUFFIXES
    )
    return ~succeeded.eqNullSafe(True)


def format_log(log_df: DataFrame) -> DataFrame:
    """Format log entries with a long-form date and an ``HH:mm`` time."""
    return log_df.select(
        "log_id",
        long_date("logged_at").alias("etl_date"),
        clock_minutes("logged_at").alias("etl_time"),
        "etl_action",
        "message",
    )


def get_latest_day_entries(
    log_df: DataFrame, action: str, lexicographic: bool = False
) -> DataFrame:
    """Return an action's entries on the whole log's latest date; empty if it didn't run that day.

    With ``lexicographic``, dates are compared as long-form strings. This reproduces the legacy
    system, where Wednesdays sorted after all other days.
    """
    log_date = (
        long_date("logged_at") if lexicographic else to_calendar_date("logged_at")
    )
    is_latest = log_date == log_df.select(F.max(log_date)).scalar()
    matches_action = match_key("etl_action") == match_key(lit(action))
    return format_log(log_df.filter(is_latest & matches_action))


def number_entries_by_minute(log_df: DataFrame) -> DataFrame:
    """Number the entries within each minute, and number the minutes chronologically.

    Entries with a null timestamp form the first group. To avoid skew, entries are numbered globally
    and each group's offset is subtracted, so a minute of any size is spread over many tasks.
    """
    minute = coalesce(minute_number("logged_at"), lit(_MIN_TIME_SENTINEL)).alias(
        "minute"
    )
    entries_df = log_df.select("log_id", "logged_at", "etl_action", "message", minute)
    numbered_df = number_rows(entries_df, "position", ["minute", "log_id"])
    minutes_df = numbered_df.groupBy("minute").agg(
        F.min("position").alias("first_position"), count("*").alias("group_size")
    )
    groups_df = number_rows(minutes_df, "group_no", ["minute"])
    return lookup(numbered_df, groups_df, "minute", "inner").select(
        "log_id",
        to_calendar_date("logged_at").alias("log_date"),
        clock_minutes("logged_at").alias("etl_time"),
        "group_no",
        "group_size",
        expr("position - first_position + 1 AS entry_no"),
        "etl_action",
        "message",
    )


def compute_freshness(log_df: DataFrame) -> DataFrame:
    """Return the last success, errors since then and longest error streak per job and action.

    The log is range-partitioned. Streaks are computed within each range and then merged across
    range boundaries, so a high-volume job never has to fit into a single task.
    """
    group_keys = ["job_id", "etl_action"]
    entries_df = log_df.dropna(subset=["logged_at", "etl_action"]).select(
        "job_id",
        match_key("etl_action").alias("etl_action"),
        "logged_at",
        "log_id",
        is_error().alias("failed"),
    )
    range_window = Window.partitionBy(*group_keys, "range_no").orderBy(
        "logged_at", "log_id"
    )
    streaks_df = (
        with_range_ids(entries_df, "range_no", [*group_keys, "logged_at", "log_id"])
        .withColumn("successes", count_if(~col("failed")).over(range_window))
        .groupBy(*group_keys, "range_no", "successes")
        .agg(
            expr("count_if(failed) AS errors"),
            expr("max(if(failed, NULL, logged_at)) AS success_at"),
        )
    )
    range_stats_df = streaks_df.groupBy(*group_keys, "range_no").agg(
        expr("max(successes) AS successes"),
        expr("sum(errors) AS errors"),
        expr("max(success_at) AS success_at"),
        expr("max(errors) AS longest"),
        expr("sum(if(successes = 0, errors, 0)) AS leading"),
        expr("max_by(errors, successes) AS trailing"),
    )
    merge_streaks_sql = """
        aggregate(
            sort_array(collect_list(struct(range_no, successes, longest, leading, trailing))),
            named_struct('open', 0L, 'longest', 0L),
            (past, next) -> named_struct(
                'open', next.trailing + if(next.successes = 0, past.open, 0),
                'longest', greatest(past.longest, next.longest, past.open + next.leading)))
    """
    return range_stats_df.groupBy(*group_keys).agg(
        expr("sum(successes + errors) AS entry_count"),
        expr("sum(errors) AS error_count"),
        expr("max(success_at) AS last_success_at"),
        expr(merge_streaks_sql)["open"].alias("errors_since_success"),
        expr(merge_streaks_sql)["longest"].alias("longest_error_streak"),
    )
