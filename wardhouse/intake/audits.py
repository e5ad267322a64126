"""Audits of site file deliveries: line reconciliation, delivery gaps and header drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    create_map,
    lit,
    split,
    when,
)

from wardhouse.functions.cells import header_line
from wardhouse.functions.conditions import first_matching_label
from wardhouse.functions.numeric import sum_money
from wardhouse.functions.temporal import SECONDS_PER_DAY, add_seconds, parse_day
from wardhouse.functions.text import match_key
from wardhouse.intake.staging import screen_visit_lines
from wardhouse.intake.visits import (
    VISIT_KEY,
    ReferenceTables,
    filter_to_staged_dates,
    resolve_staged_lines,
)
from wardhouse.operators.constraints import is_rejected
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.lookups import flag_match
from wardhouse.operators.periods import fill_missing_days
from wardhouse.sources.drops import FEED_HEADERS, route_files
from wardhouse.warehouse.calendar import CALENDAR

NIGHTLY_RUN_HOUR = 1

# In ascending order of precedence: a line that matches several sites gets its highest status.
_LINE_STATUSES = ("rejected", "unresolved", "known", "new")


def reconcile_lines(
    files_df: DataFrame, visits_df: DataFrame, ref_tables: ReferenceTables
) -> DataFrame:
    """Count the rejected, unresolved, already stored and new lines in each visit file."""
    visit_files_df = route_files(files_df, "visits")
    dates_df = visit_files_df.select(parse_day("file_date").alias("visit_date"))
    resolved_df = resolve_staged_lines(screen_visit_lines(files_df), ref_tables)
    status_rank = (
        when(is_rejected(), _LINE_STATUSES.index("rejected"))
        .when(col("outcome") != "resolved", _LINE_STATUSES.index("unresolved"))
        .when(col("is_stored"), _LINE_STATUSES.index("known"))
        .otherwise(_LINE_STATUSES.index("new"))
    )
    lines_df = (
        flag_match(
            resolved_df,
            filter_to_staged_dates(visits_df, dates_df),
            VISIT_KEY,
            "is_stored",
        )
        .groupBy("file_path", "line_no")
        .agg(F.max(status_rank).alias("class"), F.max("charge").alias("charge"))
    )
    has_status = {
        status: col("class") == rank for rank, status in enumerate(_LINE_STATUSES)
    }
    return (
        union_by_name([lines_df, visit_files_df.select("file_path")])
        .groupBy("file_path")
        .agg(
            count("line_no").alias("data_lines"),
            *(
                count_if(cond).alias(f"{status}_lines")
                for status, cond in has_status.items()
            ),
            sum_money(when(has_status["new"], col("charge"))).alias("new_charge"),
        )
    )


def detect_delivery_gaps(files_df: DataFrame) -> DataFrame:
    """Classify each day between a site's first and last visit file as on time, late or missing."""
    deliveries_df = (
        _get_dated_files(files_df, "visits")
        .filter(CALENDAR.contains("file_date"))
        .groupBy("site", "file_date")
        .agg(
            count("*").alias("file_count"), F.min("landed_at").alias("first_landed_at")
        )
    )
    landed_at = col("first_landed_at")
    deadline = add_seconds("file_date", lit(SECONDS_PER_DAY + NIGHTLY_RUN_HOUR * 3600))
    status = first_matching_label(
        {"missing": landed_at.isNull(), "on_time": landed_at < deadline}, "late"
    )
    all_days_df = fill_missing_days(deliveries_df, "site", "file_date")
    return all_days_df.fillna({"file_count": 0}).withColumn("status", status)


def detect_header_drift(files_df: DataFrame) -> DataFrame:
    """List each header per site and feed, with its date range and missing required columns."""
    required_columns = create_map(
        *(
            lit(item)
            for feed, columns in FEED_HEADERS.items()
            for item in (feed, list(columns))
        )
    )
    return (
        _get_dated_files(files_df)
        .groupBy("site", "feed", header_line("content").alias("header"))
        .agg(
            count("*").alias("file_count"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
        .withColumn(
            "missing_columns",
            array_except(required_columns[col("feed")], split("header", ",")),
        )
    )


def _get_dated_files(files_df: DataFrame, feed: str | None = None) -> DataFrame:
    """Return the files that have a site and a valid date, with site names normalised."""
    cleaned_cols = {"site": match_key("site"), "file_date": parse_day("file_date")}
    return (
        route_files(files_df, feed)
        .withColumns(cleaned_cols)
        .dropna(subset=list(cleaned_cols))
    )
