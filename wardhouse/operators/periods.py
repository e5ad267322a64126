"""Fill date gaps and count time interval overlaps without pairwise joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    sequence,
    when,
)

from wardhouse.operators.frames import union_by_name
from wardhouse.operators.lookups import lookup
from wardhouse.operators.numbering import with_running_total


def fill_missing_days(df: DataFrame, key: str, day: str) -> DataFrame:
    """Add a row with null values for each missing day between a key's first and last dates.

    ``df`` has one row per key and day, so each window partition is bounded by the number of days.
    """
    next_day = lead(day).over(Window.partitionBy(key).orderBy(day))
    date_range = sequence(day, coalesce(date_sub("_next_day", 1), day))
    columns = [name for name in df.columns if name not in (key, day)]
    filled_df = df.withColumn("_next_day", next_day).withColumn(
        "_day", explode(date_range)
    )
    return filled_df.selectExpr(
        key,
        f"_day AS {day}",
        *(f"if(_day = {day}, {name}, NULL) AS {name}" for name in columns),
    )


def count_overlaps(
    intervals_df: DataFrame,
    start: str,
    end: str,
    weight: str,
    scopes: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add overlap counts to distinct intervals. Intervals that only touch don't overlap.

    Each row represents ``weight`` identical intervals from ``start`` up to a later ``end``.
    ``scopes`` maps each output column to the partition columns within which overlaps are counted.
    A sweep line gives the count: the other intervals that start before this one ends, minus those
    that have ended by the time it starts.
    """
    endpoints = f"array(({start} AS _moment, true AS _opens), ({end} AS _moment, false AS _opens))"
    is_start = col("_opens")
    interval_count = col(weight)
    contributions = {}
    for name, partition_columns in scopes.items():
        window = Window.partitionBy(*partition_columns).orderBy("_moment", "_opens")
        started_count = F.sum(when(is_start, interval_count).otherwise(0)).over(window)
        ended_count = F.sum(when(is_start, 0).otherwise(interval_count)).over(window)
        contributions[name] = when(is_start, -ended_count).otherwise(started_count - 1)
    sweep_df = intervals_df.selectExpr("*", f"inline({endpoints})").withColumns(
        contributions
    )
    return sweep_df.groupBy(*intervals_df.columns).agg(
        *(F.sum(name).alias(name) for name in scopes)
    )


def count_events_in_spans(
    intervals_df: DataFrame,
    events_df: DataFrame,
    key: str,
    start: str,
    end: str,
    event_time: str,
    event_id: str,
) -> DataFrame:
    """Return the distinct intervals that contain events with the same key, bounds inclusive.

    Adds ``event_count`` and ``first_event``, the id of the earliest event (smallest id on ties).
    Events and interval endpoints are sorted into one timeline with a running event count, so the
    cost doesn't grow with the number of intervals sharing an event, and hot keys are split across
    partitions like any other.
    """
    # At equal timestamps, interval starts sort before events and interval ends after them.
    bounds = f"array(struct({start} AS _moment, -1 AS _side), struct({end} AS _moment, 1 AS _side))"
    timeline_df = union_by_name(
        [
            intervals_df.selectExpr(
                key, "struct(*) AS _span", "xxhash64(*) AS _id", f"inline({bounds})"
            ),
            events_df.selectExpr(
                key, f"{event_time} AS _moment", "0 AS _side", f"{event_id} AS _id"
            ),
        ]
    )
    cumulative_df = with_running_total(
        timeline_df, "_seen", expr("int(_side = 0)"), [key, "_moment", "_side", "_id"]
    )
    matched_df = (
        cumulative_df.filter("_side != 0")
        .groupBy("_span")
        .agg(expr("sum(_side * _seen) AS event_count"), expr("min(_seen) + 1 AS _seen"))
        .filter("event_count > 0")
    )
    ranked_events_df = cumulative_df.filter("_side = 0").selectExpr(
        "_seen", "_id AS first_event"
    )
    first_ranks_df = cumulative_df.filter("_side = -1").selectExpr("_seen + 1 AS _seen")
    joined_df = lookup(
        matched_df, ranked_events_df, "_seen", "inner", like=first_ranks_df
    )
    return joined_df.select("_span.*", "event_count", "first_event")
