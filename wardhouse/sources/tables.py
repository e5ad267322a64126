"""Versioned Parquet tables with atomic commits.

Plain files have no transactions, and Spark can't overwrite a folder that the same job reads. Every
write therefore goes to a new folder, and a numbered JSON manifest then lists the folders that make
up the table. Readers use the latest manifest, so a failed job leaves the previous version intact,
and a DataFrame keeps reading its snapshot until ``Table.tidy`` is called. Concurrent writers are
not supported.
"""

from __future__ import annotations

import json
import math
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.types import StructType

from wardhouse.operators.constraints import REJECT_REASON, REJECT_SCHEMA, is_rejected
from wardhouse.operators.frames import create_empty_df
from wardhouse.sources.folders import Folder

COMPACTED_PREFIX = "compacted-"

_VERSIONS_FOLDER = "_versions"
_REJECTED = "rejected"

# Approximate rows a task can sort by partition in memory, and the target minimum rows per file.
_ROWS_PER_TASK, _ROWS_PER_FILE = 1_000_000, 25_000


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table.

    ``parts`` and ``rejects`` map labels to data folders and quarantine folders respectively;
    in a draft, ``None`` means that no rows were rejected under that label.
    ``notes`` holds job metadata committed together with the data, such as the last load date.
    """

    parts: Mapping[str, str] = field(default_factory=dict)
    rejects: Mapping[str, str | None] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def renamed(self, label: str, new_label: str) -> TableVersion:
        """Return a copy with the part ``label``, if present, renamed to ``new_label``."""
        parts = {
            new_label if key == label else key: path for key, path in self.parts.items()
        }
        return TableVersion(parts, self.rejects, self.notes)


class Table:
    """A versioned table stored in a folder, with a schema and a quarantine for rejected rows.

    ``compression`` is the Parquet codec used for writes and defaults to the session's.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        compression: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._compression = compression
        self._seen = (0, TableVersion())

    @property
    def commit_count(self) -> int:
        """The number of commits, or 0 if the table doesn't exist yet."""
        return self._newest()[0]

    @property
    def current(self) -> TableVersion:
        """The latest committed version."""
        return self._newest()[1]

    def folders(self, version: TableVersion | None = None) -> list[str]:
        """Return the URIs of the data folders, for external readers."""
        return self._uris((version or self.current).parts.values())

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the given version or draft, defaulting to the current version."""
        return self._load(self.folders(version), self.schema)

    def read_parts(self, labels: Iterable[str]) -> DataFrame:
        """Read the parts of the current version that match ``labels``."""
        return self._load(self._uris(map(self.current.parts.get, labels)), self.schema)

    def rejects(self, version: TableVersion | None = None) -> DataFrame:
        """Read the quarantined rows, each with its reject reason and original record as JSON."""
        return self._load(
            self._uris((version or self.current).rejects.values()), REJECT_SCHEMA
        )

    def typed(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Cast ``df`` to the table schema, keeping any reject columns and adding ``extra_cols``."""
        casts = (
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) `{c.name}`"
            for c in self.schema
        )
        reject_cols = REJECT_SCHEMA.names if REJECT_REASON in df.columns else ()
        return df.select(*map(expr, casts), *reject_cols, *extra_cols)

    def draft(self, df: DataFrame, label: str = "all") -> TableVersion:
        """Write ``df`` as a draft, which is invisible to readers until committed.

        Rows with a ``reject_reason`` are quarantined in the same pass. On commit, they replace
        those quarantined under the same ``label``, so rerunning a load creates no duplicates.
        """
        if REJECT_REASON not in df.columns:
            return TableVersion({label: self._write(self.typed(df))})
        version = self._write_by(
            self._with_part(df, lit("accepted"), "part"), "part", label
        )
        return version.renamed("accepted", label)

    def draft_by(
        self,
        df: DataFrame,
        partition_col: Column,
        label: str = "all",
        sizes: Sequence[int] = (),
    ) -> TableVersion:
        """Write a draft partitioned by a named column of path-safe strings or numbers.

        Each partition value becomes a part label. A small part is written as one file and a large
        one is split across many tasks. Rejected rows are quarantined under ``label``.

        ``sizes`` are the row counts per part, if known. The shuffle is skipped when they show that
        each task has enough rows to write an adequately sized file in every part.
        """
        [col_name] = df.select(partition_col).columns
        labeled_df = self._with_part(df, partition_col, col_name)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_tasks = max(math.ceil(sum(sizes) / _ROWS_PER_TASK), parallelism)
        if sum(sizes) > num_tasks * len(sizes) * _ROWS_PER_FILE:
            return self._write_by(labeled_df.coalesce(num_tasks), col_name, label)
        return self._write_by(labeled_df.hint("rebalance", col_name), col_name, label)

    def commit(
        self, draft: TableVersion, keep: Iterable[str] = (), **notes: Any
    ) -> None:
        """Commit the draft, retaining the current parts whose labels are in ``keep``."""
        current = self.current
        parts = {**{label: current.parts[label] for label in keep}, **draft.parts}
        rejects = {
            label: path
            for label, path in {**current.rejects, **draft.rejects}.items()
            if path
        }
        self._add_version(TableVersion(parts, rejects, notes))

    def replace(self, df: DataFrame, label: str = "all", **notes: Any) -> Table:
        """Overwrite the table with ``df``."""
        self.commit(self.draft(df, label), **notes)
        return self

    def append(self, df: DataFrame, **notes: Any) -> Table:
        """Append ``df`` without rewriting existing files."""
        draft = self.draft(df, f"added-{self.commit_count + 1}")
        self.commit(draft, keep=self.current.parts, **notes)
        return self

    def compact(self, keep: Container[str] = ()) -> None:
        """Compact the small parts left by appends into one, excluding the labels in ``keep``."""
        current = self.current
        retained_labels = [label for label in current.parts if label in keep]
        labels_to_compact = [label for label in current.parts if label not in keep]
        if len(labels_to_compact) > 1:
            df = self.read_parts(labels_to_compact).hint("rebalance")
            draft = self.draft(df, f"{COMPACTED_PREFIX}{self.commit_count + 1}")
            self.commit(draft, retained_labels, **current.notes)

    def clear(self) -> None:
        """Truncate the table and its quarantine, creating the table if it doesn't exist."""
        self._add_version(TableVersion())

    def tidy(self) -> None:
        """Delete unreferenced folders written by this run. Call only once they are not in use."""
        for name in self._unused():
            self._folder.discard(name)

    def unused_folders(self) -> list[str]:
        """List folders from old versions and failed drafts. Do not call during a write."""
        return self._uris(self._unused())

    def _unused(self) -> list[str]:
        current = self.current
        referenced = {*current.parts.values(), *current.rejects.values()}
        partitioned = {folder.split("/")[0] for folder in referenced if "/" in folder}
        existing = {
            name for name in self._folder.names() if name.startswith("rows-")
        } - partitioned
        for name in partitioned:
            existing |= {
                f"{name}/{entry}" for entry in self._folder.names(name) if "=" in entry
            }
        return sorted(existing - referenced)

    def _uris(self, names: Iterable[str | None]) -> list[str]:
        return [f"{self._folder.uri}/{name}" for name in names if name]

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        folder_name = self._folder.own_name("rows")
        path = f"{self._folder.uri}/{folder_name}"
        df.write.parquet(path, partitionBy=partition_by, compression=self._compression)
        return folder_name

    def _with_part(
        self, df: DataFrame, partition_col: Column, col_name: str
    ) -> DataFrame:
        if REJECT_REASON in df.columns:
            partition_col = when(is_rejected(), _REJECTED).otherwise(
                partition_col.cast("string")
            )
        return self.typed(df, partition_col.alias(col_name))

    def _write_by(self, df: DataFrame, partition_by: str, label: str) -> TableVersion:
        folder_name = self._write(df, partition_by)
        prefix = f"{partition_by}="
        partition_dirs = [
            entry
            for entry in self._folder.names(folder_name)
            if entry.startswith(prefix)
        ]
        parts = {
            entry.removeprefix(prefix): f"{folder_name}/{entry}"
            for entry in partition_dirs
        }
        rejects = (
            {label: parts.pop(_REJECTED, None)} if REJECT_REASON in df.columns else {}
        )
        return TableVersion(parts, rejects)

    def _newest(self) -> tuple[int, TableVersion]:
        version_number = self._seen[0]
        if version_number == 0 or self._folder.holds(
            _version_file_path(version_number + 1)
        ):
            manifest_files = [
                name
                for name in self._folder.names(_VERSIONS_FOLDER)
                if name.endswith(".json")
            ]
            if manifest_files:
                version_number = int(max(manifest_files).removesuffix(".json"))
                manifest = json.loads(
                    self._folder.read_text(_version_file_path(version_number))
                )
                self._seen = (
                    version_number,
                    TableVersion(
                        manifest["parts"], manifest["rejects"], manifest["notes"]
                    ),
                )
        return self._seen

    def _add_version(self, version: TableVersion) -> None:
        version_number = self.commit_count + 1
        manifest = {"schema": self.schema.simpleString(), **asdict(version)}
        self._folder.add_text(
            _version_file_path(version_number), json.dumps(manifest, indent=1)
        )
        self._seen = (version_number, version)


def _version_file_path(version_number: int) -> str:
    return f"{_VERSIONS_FOLDER}/{version_number:010d}.json"
