"""Reports on the scheduler's history of job steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from wardhouse.functions.temporal import (
    add_seconds,
    minute_number,
    packed_datetime,
    packed_seconds,
)
from wardhouse.functions.text import match_key
from wardhouse.monitoring.log_reports import is_error
from wardhouse.operators.lookups import flag_match, lookup
from wardhouse.operators.numbering import number_rows, with_running_total
from wardhouse.operators.periods import count_events_in_spans

# The scheduler's status codes.
STATUS_CODES = {"failed": 0, "succeeded": 1, "retry": 2, "cancelled": 3, "running": 4}
SUCCESS, FAILURE = "Success", "Failure"
DASHBOARD_ROW_LIMIT = 100_000

HISTORY_COLUMNS = ("job_name", "step_name", "run_at", "duration_seconds", "run_status")


def decode_steps(steps_df: DataFrame, packed_durations: bool = False) -> DataFrame:
    """Decode each step's start time, duration in seconds and status; unparseable values are null.

    ``packed_durations`` keeps the legacy dashboard's HHMMSS format, e.g. 130 for 90 seconds.
    """
    duration = (
        col("run_duration") if packed_durations else packed_seconds("run_duration")
    )
    succeeded = col("run_status") == STATUS_CODES["succeeded"]
    return steps_df.select(
        "job_id",
        "step_name",
        packed_datetime("run_date", "run_time").alias("run_at"),
        duration.cast("bigint").alias("duration_seconds"),
        when(succeeded, SUCCESS).otherwise(FAILURE).alias("run_status"),
    )


def get_step_history(
    jobs: DataFrame,
    steps_df: DataFrame,
    job_name: str | None = None,
    packed_durations: bool = False,
) -> DataFrame:
    """Return the decoded steps of all known jobs, optionally filtered by job name."""
    if job_name is not None:
        jobs = jobs.filter(match_key("job_name") == match_key(lit(job_name)))
    joined_df = lookup(
        decode_steps(steps_df, packed_durations), jobs, "job_id", "inner"
    )
    return joined_df.select(*HISTORY_COLUMNS)


def get_top_steps(history_df: DataFrame, limit: int = DASHBOARD_ROW_LIMIT) -> DataFrame:
    """Return the first ``limit`` steps by job name and then newest first, with their ``row_no``.

    Spark's built-in top-k would merge ``limit`` rows from every partition in one task. Instead,
    per-job counts identify the jobs that fall within the limit, and only their steps are numbered.
    """
    steps_df = history_df.withColumn("job", match_key("job_name"))
    counts_df = with_running_total(
        steps_df.groupBy("job").count(), "so_far", col("count"), ["job"]
    )
    last_job = (
        counts_df.filter(f"so_far - count < {limit}").select(F.max("job")).scalar()
    )
    # Break ties by source partition id so that duplicate steps can be spread across tasks.
    candidates_df = steps_df.filter(col("job") <= last_job).withColumn(
        "origin", spark_partition_id()
    )
    order_by = ["job", desc_nulls_last("run_at"), *HISTORY_COLUMNS, "origin"]
    numbered_df = number_rows(candidates_df, "row_no", order_by)
    top_df = numbered_df.filter(col("row_no") <= limit)
    return top_df.select(col("row_no").cast("int"), *HISTORY_COLUMNS)


def filter_by_status(history_df: DataFrame, status: str) -> DataFrame:
    """Return the steps with the given status, which must be ``Success`` or ``Failure``."""
    if status not in (SUCCESS, FAILURE):
        raise ValueError(
            f"The status must be {SUCCESS!r} or {FAILURE!r}, not {status!r}."
        )
    return history_df.filter(col("run_status") == status)


def group_steps_by_run(history_df: DataFrame, status: str = FAILURE) -> DataFrame:
    """Collect the steps with the given status into a sorted array per start time.

    Duplicate steps are shuffled as one row with a count, and expanded only in the final array.
    """
    step = struct("job_name", "step_name", "duration_seconds").alias("step")
    counts_df = filter_by_status(history_df, status).groupBy("run_at", step).count()
    expand_steps_sql = """
        flatten(transform(
            sort_array(collect_list(struct(step, count))),
            tally -> array_repeat(tally.step, int(tally.count))))
    """
    return counts_df.groupBy("run_at").agg(
        F.sum("count").alias("step_count"), expr(expand_steps_sql).alias("step_list")
    )


def number_steps_by_run(history_df: DataFrame, status: str = FAILURE) -> DataFrame:
    """Return the ``group_steps_by_run`` arrays as one row per step, with a 1-based ``position``.

    To avoid skew, steps are numbered globally over range partitions and each start time's offset is
    subtracted, so even the largest group is spread over many tasks.
    """
    step_cols = ["job_name", "step_name", "duration_seconds"]
    steps_df = filter_by_status(history_df, status).select(
        struct("run_at").alias("run"), *step_cols, spark_partition_id().alias("origin")
    )
    numbered_df = number_rows(steps_df, "row_no", steps_df.columns)
    runs_df = numbered_df.groupBy("run").agg(
        F.min("row_no").alias("first"), count("*").alias("steps")
    )
    return lookup(numbered_df, runs_df, "run", "inner").selectExpr(
        "run.run_at",
        "row_no - first + 1 AS position",
        "steps AS step_count",
        *step_cols,
    )


def summarise_step_success(
    history_df: DataFrame, group_keys: Sequence[str] = ("run_at",)
) -> DataFrame:
    """Count total and successful steps per group, by default per start time."""
    counts_df = history_df.groupBy(*group_keys).agg(
        count("*").alias("step_count"),
        count_if(col("run_status") == SUCCESS).alias("success_count"),
    )
    return counts_df.withColumn("all_succeeded", expr("success_count = step_count"))


def find_silent_failures(steps_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return steps marked successful although their job logged an error while they ran.

    Most steps fall within a single clock hour in which their job had no errors, and are filtered
    out before the range join.
    """

    def to_hour_bucket(timestamp_col: str) -> Column:
        return floor(minute_number(timestamp_col) / 60)

    errors_df = log_df.dropna(subset=["job_id", "logged_at"]).filter(is_error())
    successes_df = (
        decode_steps(steps_df.filter(col("run_status") == STATUS_CODES["succeeded"]))
        .dropna(subset=["run_at", "duration_seconds"])
        .withColumns(
            {
                "ends_at": add_seconds("run_at", "duration_seconds"),
                "hour": to_hour_bucket("run_at"),
            }
        )
    )
    error_hours_df = errors_df.withColumn("hour", to_hour_bucket("logged_at"))
    candidates_df = (
        flag_match(successes_df, error_hours_df, ["job_id", "hour"], "has_errors")
        .filter(col("has_errors") | (to_hour_bucket("ends_at") > col("hour")))
        .select("job_id", "step_name", "run_at", "duration_seconds", "ends_at")
        .distinct()
    )
    failures_df = count_events_in_spans(
        candidates_df, errors_df, "job_id", "run_at", "ends_at", "logged_at", "log_id"
    )
    return failures_df.drop("ends_at").withColumnsRenamed(
        {"event_count": "error_count", "first_event": "first_log_id"}
    )
