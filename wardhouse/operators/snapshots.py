"""Operators for snapshot tables, which hold a full extract of a source per ``extract_date``.

There is at most one extract a day, so the list of extract dates and the history of any single id
stay small regardless of extract size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from wardhouse.functions.conditions import (
    all_of,
    comparable_struct,
    first_matching_label,
)
from wardhouse.operators.frames import union_labelled

EXTRACT_DATE = "extract_date"


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the latest extract. The date filter is pushed down, so the scan skips older ones."""
    latest_date = extracts.select(F.max(EXTRACT_DATE)).scalar()
    return extracts.filter(col(EXTRACT_DATE) == latest_date)


def get_extract_by_date(extracts: DataFrame, extract_date: date | None) -> DataFrame:
    """Return the extract for the given date, or an empty DataFrame if the date is ``None``."""
    return extracts.filter(
        f"{EXTRACT_DATE} = DATE '{extract_date}'" if extract_date else "false"
    )


def list_extract_dates(tables: Mapping[str, DataFrame]) -> dict[str, list[date]]:
    """Return each table's extract dates in ascending order."""
    date_dfs = {name: df.select(EXTRACT_DATE) for name, df in tables.items()}
    table_dates = sorted(union_labelled(date_dfs, "table_name").distinct().collect())
    return {
        name: [day for table, day in table_dates if table == name] for name in tables
    }


def split_extracts_by_date(extracts: DataFrame) -> list[tuple[date, DataFrame]]:
    """Return a ``(date, DataFrame)`` pair for each extract, oldest first."""
    dates = sorted(day for (day,) in extracts.select(EXTRACT_DATE).distinct().collect())
    return [(day, get_extract_by_date(extracts, day)) for day in dates]


def all_extract_dates(extracts: DataFrame) -> Column:
    """Return a scalar subquery that yields the table's extract dates as a sorted array."""
    return extracts.select(sort_array(collect_set(EXTRACT_DATE))).scalar()


def history_window(id_column: str) -> WindowSpec:
    """Return a window partitioned by id and ordered by extract date."""
    return Window.partitionBy(id_column).orderBy(EXTRACT_DATE)


def with_tombstones(extracts: DataFrame, id_column: str) -> DataFrame:
    """Mark existing rows as ``present`` and add a tombstone each time an id disappears.

    A tombstone has ``present`` set to false and the date of the first extract missing the id. Its
    other values are copied from the id's preceding row.
    """
    extract_date = col(EXTRACT_DATE)
    dates = col("_dates")
    next_extract = get(dates, array_position(dates, extract_date).cast("int"))
    present_row = struct(extract_date.alias("_day"), lit(True).alias("present"))
    tombstone = struct(col("_next_extract").alias("_day"), lit(False).alias("present"))
    needs_tombstone = expr(
        "_next_extract IS NOT NULL AND (_next_seen <= _next_extract) IS NOT TRUE"
    )
    return (
        extracts.withColumn(
            "_next_seen", lead(extract_date).over(history_window(id_column))
        )
        .withColumn("_dates", all_extract_dates(extracts))
        .withColumn("_next_extract", next_extract)
        .select(
            "*",
            inline(
                when(needs_tombstone, array(present_row, tombstone)).otherwise(
                    array(present_row)
                )
            ),
        )
        .drop(EXTRACT_DATE, "_dates", "_next_seen", "_next_extract")
        .withColumnRenamed("_day", EXTRACT_DATE)
    )


def build_change_feed(
    extracts: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive extracts.

    An update lists its ``changed_columns``. It is ``null_only`` if all of them changed to or from
    null, in which case a merge comparing with ``<>`` would have missed it.
    """
    old, new = col("_old"), col("_new")
    values = when(col("present"), comparable_struct(extracts.schema, columns))
    changes = (
        with_tombstones(extracts, id_column)
        .select(id_column, EXTRACT_DATE, values.alias("_new"))
        .withColumn("_old", lag(new).over(history_window(id_column)))
        .filter(~old.eqNullSafe(new))
    )
    is_update = old.isNotNull() & new.isNotNull()
    changed_columns = [
        when(is_update & ~old[name].eqNullSafe(new[name]), name) for name in columns
    ]
    is_null_only = all_of(
        coalesce(old[name] == new[name], lit(True)) for name in columns
    )
    return changes.select(
        id_column,
        EXTRACT_DATE,
        first_matching_label(
            {"insert": old.isNull(), "delete": new.isNull()}, "update"
        ).alias("change"),
        array_compact(array(*changed_columns)).alias("changed_columns"),
        (is_update & is_null_only).alias("null_only"),
    )
