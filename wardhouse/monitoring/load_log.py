"""The persistent load log that ETL jobs append to."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.text import truncate
from wardhouse.operators.frames import create_empty_df, create_literal_df, union_by_name
from wardhouse.operators.numbering import number_rows
from wardhouse.sources.extracts import SOURCE_SCHEMAS
from wardhouse.sources.tables import Table

SUCCEEDED, FAILED = 1, -1
TEXT_LIMITS = {"etl_action": 100, "message": 2000}

LOG_SCHEMA = (
    f"{SOURCE_SCHEMAS['etl_log']}, status int, load_date date, step_no int, table_name string, "
    "row_count bigint, measure_total decimal(38,4), rejected_count bigint"
)


@dataclass(frozen=True)
class LogEntry:
    """The outcome of one step. Warehouse steps also include post-load table metrics."""

    etl_action: str
    message: str
    status: int = SUCCEEDED
    load_date: date | None = None
    step_no: int | None = None
    table_name: str | None = None
    row_count: int | None = None
    measure_total: Decimal | None = None
    rejected_count: int | None = None
    logged_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )


def format_error(error: Exception) -> str:
    """Format an exception as a log message."""
    return f"{type(error).__name__}: {error}"


class LoadLog:
    """An append-only log with gap-free ids. Steps are recorded under ``job_id``, in UTC."""

    def __init__(self, spark: SparkSession, path: str, job_id: str | None = None):
        self.table = Table(spark, path, LOG_SCHEMA)
        self.job_id = job_id

    def read(self) -> DataFrame:
        """Return all log entries."""
        return self.table.read()

    def start_from(self, entries_df: DataFrame) -> None:
        """Overwrite the log with existing entries, without reassigning ids or truncating text."""
        self.table.replace(self._widened(entries_df))

    def append(self, entries_df: DataFrame, order_by: Sequence[str]) -> None:
        """Append entries in bulk, assigning the next sequential ids in ``order_by`` order."""
        self._add(
            number_rows(entries_df, "log_id", order_by, start=self._last_id() + 1), {}
        )

    def record_receipts(self, files_df: DataFrame) -> None:
        """Append an entry for each delivered file, in arrival order."""
        receipts_df = files_df.selectExpr(
            "landed_at AS logged_at",
            "'receive_file' AS etl_action",
            "file_path AS message",
        )
        self.append(receipts_df, order_by=["logged_at", "message"])

    def record(self, *entries: LogEntry) -> None:
        """Append entries for the current job's steps."""
        self._record([self.as_note(entry) for entry in entries])

    def as_note(self, entry: LogEntry) -> dict[str, Any]:
        """Serialise an entry as metadata that a table can commit together with its data."""
        return json.loads(
            json.dumps({"job_id": self.job_id, **asdict(entry)}, default=str)
        )

    def recover(self, entries: Iterable[Mapping[str, Any]]) -> None:
        """Backfill entries from the latest table commits that an interrupted job failed to log."""
        last_logged = self.table.current.notes.get("steps", {})
        self._record(
            [e for e in entries if last_logged.get(e["table_name"]) != e["logged_at"]]
        )

    @contextmanager
    def step(self, table_name: str) -> Iterator[None]:
        """Log the outcome of the wrapped table sync. Exceptions are logged and re-raised."""
        action = f"sync_{table_name}"
        try:
            yield
        except Exception as error:
            self.record(
                LogEntry(action, format_error(error), FAILED, table_name=table_name)
            )
            raise
        self.record(LogEntry(action, f"{table_name} synced", table_name=table_name))

    def _record(self, entries: Sequence[Mapping[str, Any]]) -> None:
        if entries:
            records = [
                {"log_id": n, **e} for n, e in enumerate(entries, self._last_id() + 1)
            ]
            successful_steps = [
                e for e in entries if e["step_no"] and e["status"] == SUCCEEDED
            ]
            self._add(
                create_literal_df(self.table.spark, records, self.table.schema),
                {e["table_name"]: e["logged_at"] for e in successful_steps},
                last_id=records[-1]["log_id"],
            )

    def _add(
        self, entries_df: DataFrame, step_times: Mapping[str, str], **metadata: int
    ) -> None:
        """Append a batch; ``step_times`` maps warehouse tables to their last success time in it."""
        truncated = {name: truncate(name, limit) for name, limit in TEXT_LIMITS.items()}
        step_times = {**self.table.current.notes.get("steps", {}), **step_times}
        self.table.append(
            self._widened(entries_df).withColumns(truncated),
            steps=step_times,
            **metadata,
        )

    def _widened(self, entries_df: DataFrame) -> DataFrame:
        return union_by_name(
            [create_empty_df(self.table.spark, self.table.schema), entries_df]
        )

    def _last_id(self) -> int:
        current = self.table.current
        if "last_id" in current.notes or not current.parts:
            return current.notes.get("last_id", 0)
        return self.read().selectExpr("coalesce(max(log_id), 0)").first()[0]
