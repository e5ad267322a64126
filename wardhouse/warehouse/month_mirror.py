"""A copy of the visits partitioned by month, so that a load rewrites only changed partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, struct

from wardhouse.functions.temporal import month_id
from wardhouse.sources.extracts import OPERATIONAL_SCHEMAS
from wardhouse.sources.tables import Table

_JOURNAL_SCHEMA = (
    "extract_date date, month_id int, inserted bigint, updated bigint, deleted bigint, "
    "row_count bigint, rewritten boolean"
)


def visit_month() -> Column:
    """Return the visit month as ``yyyyMM``, or 0 if the timestamp is null."""
    return coalesce(month_id("visit_ts"), lit(0))


class MonthMirror:
    """A month-partitioned ``visits`` table and a ``journal`` of changes per extract and month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.visits = Table(spark, f"{folder}/visits", OPERATIONAL_SCHEMAS["visits"])
        self.journal = Table(spark, f"{folder}/journal", _JOURNAL_SCHEMA)

    def refresh(self, extract: DataFrame, extract_date: date) -> None:
        """Sync to the extract, rewriting only changed partitions and dropping empty ones."""
        change_counts = self._compare(extract).selectExpr(
            f"DATE '{extract_date}' AS extract_date", "*"
        )
        # Label the draft with the starting commit count so a retry overwrites its own entries.
        journal_draft = self.journal.draft(
            change_counts, f"after-{self.visits.commit_count}"
        )
        changed_months = (
            self.journal.read(journal_draft).filter("rewritten").select("month_id")
        )
        month_ids = [row.month_id for row in changed_months.collect()]
        replacement_rows = extract.filter(visit_month().isin(month_ids))
        visits_draft = self.visits.draft_by(
            replacement_rows, visit_month().alias("month_id")
        )
        self.journal.commit(journal_draft, keep=self.journal.current.parts)
        self.visits.commit(
            visits_draft,
            keep=self.visits.current.parts.keys() - set(map(str, month_ids)),
        )
        self.visits.tidy()

    def _compare(self, extract: DataFrame) -> DataFrame:
        values = struct(
            *(name for name in self.visits.schema.names if name != "visit_id")
        )
        old, new = (
            df.select(visit_month().alias("month_id"), "visit_id", values.alias(side))
            for df, side in ((self.visits.read(), "old"), (extract, "new"))
        )
        return (
            old.join(new, ["visit_id", "month_id"], "full")
            .groupBy("month_id")
            .agg(
                expr("count_if(old IS NULL) AS inserted"),
                expr("count_if(old != new) AS updated"),
                expr("count_if(new IS NULL) AS deleted"),
                expr("count(new) AS row_count"),
            )
            .withColumn("rewritten", expr("inserted + updated + deleted > 0"))
        )
