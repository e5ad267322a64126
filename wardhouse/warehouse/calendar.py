"""The date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, expr, when, year

from wardhouse.functions import ColumnOrName
from wardhouse.functions.temporal import (
    to_calendar_date,
    full_date_name,
    month_id,
    month_name,
)


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of valid fact dates.

    Date keys are sequential from 1, so a fact's date key is computed by subtraction without a join.
    """

    first: date = date(2000, 1, 1)
    last: date = date(2030, 12, 31)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Return whether the timestamp falls within the calendar range."""
        return to_calendar_date(timestamp).between(
            _date_literal(self.first), _date_literal(self.last)
        )

    def key_of(self, timestamp: ColumnOrName) -> Column:
        """Return the timestamp's date key, or null if it is outside the calendar range."""
        date_key = (
            datediff(to_calendar_date(timestamp), _date_literal(self.first)).cast(
                "bigint"
            )
            + 1
        )
        return when(self.contains(timestamp), date_key)

    def day_at(self, key_column: str) -> Column:
        """Convert a date key column to a date."""
        return date_add(_date_literal(self.first), col(key_column).cast("int") - 1)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Build one row per date, with its key and its day, month and year attributes."""
        full_date = self.day_at("id")
        return spark.range(1, len(self) + 1, numPartitions=1).select(
            col("id").alias("date_key"),
            full_date.alias("full_date"),
            full_date_name(full_date).alias("full_date_name"),
            month_id(full_date).alias("month_id"),
            month_name(full_date).alias("month_name"),
            year(full_date).alias("year_id"),
            year(full_date).cast("string").alias("year_name"),
        )


CALENDAR = Calendar()


def _date_literal(value: date) -> Column:
    return expr(f"DATE '{value}'")
