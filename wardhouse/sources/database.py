"""Read from and write to a relational database over JDBC.

JDBC converts wall-clock times through the JVM time zone, which would shift timestamps that fall in
a daylight saving gap. Unless that time zone has a fixed offset, timestamps are therefore written as
ISO strings, and reading a timestamp column raises an error.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.session import create_scratch_folder

SETTINGS_PREFIX = "spark.wardhouse.jdbc."
SCHEDULING_PREFIX = "spark.wardhouse.scheduling.jdbc."

_READ_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_WRITE_OPTIONS = {"batchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``connections`` is the approximate number of concurrent connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, prefix: str = SETTINGS_PREFIX
    ) -> Database:
        """Build a ``Database`` from the Spark config keys under ``prefix``.

        Supported keys are ``url``, ``connections`` and any JDBC option.
        """
        settings = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in settings:
            raise RuntimeError(
                f"Set {prefix}url to a database that all executors can reach."
            )
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database for local development.

        It runs in-process, so executors in other processes can't connect to it.
        """
        folder = create_scratch_folder(spark, "database").removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        spark._jvm.System.setProperty("derby.storage.pageSize", "32768")
        return cls(spark, f"jdbc:derby:{folder}/patients;create=true")

    @classmethod
    def default(cls, spark: SparkSession, prefix: str = SETTINGS_PREFIX) -> Database:
        """Return the configured database, falling back to an embedded one in local mode."""
        is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
        if is_local_mode and not spark.conf.get(f"{prefix}url", None):
            return cls.embedded(spark)
        return cls.from_settings(spark, prefix)

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Recreate a table with the schema of ``df`` and insert the rows in batches."""
        options = {
            **_WRITE_OPTIONS,
            "numPartitions": str(self.connections),
            **self.options,
        }
        if self._shifting_zone(df):
            df = df.withColumns(
                {name: col(name).cast("string") for name in _timestamp_ntz_columns(df)}
            )
        df.write.jdbc(self.url, table, "overwrite", options)

    def read_query(self, query: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        options = {**_READ_OPTIONS, **self.options}
        df = self.spark.read.load(format="jdbc", url=self.url, query=query, **options)
        return self._unshifted(df)

    def read_table(self, table: str, split_on: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column ``split_on``.

        Spark's built-in partitioning uses equal-width ranges, which causes skew if the ids have
        gaps. These ranges have similar row counts instead, and together cover every value and null.
        """
        column = self.quote(split_on)
        boundaries = self._cuts(table, column) or [0]
        predicates = [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ]
        options = {**_READ_OPTIONS, **self.options}
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )
        return self._unshifted(df)

    def _unshifted(self, df: DataFrame) -> DataFrame:
        if zone := self._shifting_zone(df):
            raise RuntimeError(
                f"A JVM in {zone} could move the times in {', '.join(_timestamp_ntz_columns(df))}. Start Spark's "
                "JVMs with -Duser.timezone=UTC, or read a view that gives those times as text."
            )
        return df

    def _shifting_zone(self, df: DataFrame) -> str | None:
        """If ``df`` has timestamps, return any executor JVM time zone without a fixed offset."""
        if not _timestamp_ntz_columns(df):
            return None
        probe_df = self.spark.range(self.spark.sparkContext.defaultParallelism)
        zones = probe_df.selectExpr(
            "java_method('java.time.ZoneId', 'systemDefault')"
        ).collect()
        zone_id = self.spark._jvm.java.time.ZoneId.of
        return next(
            (z for (z,) in set(zones) if not zone_id(z).getRules().isFixedOffset()),
            None,
        )

    def _cuts(self, table: str, column: str) -> list[int]:
        """Compute partition boundaries, repeatedly splitting ranges of 2x the target size or more."""
        boundaries: set[int] = set()
        ranges = self._range_sizes(table, column, f"{column} IS NOT NULL", [])
        target_size = sum(size for _, _, size in ranges) / self.connections
        while oversized := [
            (a, b, size) for a, b, size in ranges if a < b and size >= 2 * target_size
        ]:
            new_boundaries = set()
            for low, high, size in oversized:
                num_splits = math.floor(size / target_size)
                new_boundaries |= {
                    low + 1 + (high - low) * i // num_splits
                    for i in range(1, num_splits)
                }
            boundaries |= new_boundaries
            predicate = " OR ".join(
                f"{column} BETWEEN {low} AND {high}" for low, high, _ in oversized
            )
            ranges = self._range_sizes(table, column, predicate, sorted(boundaries))
        return sorted(boundaries)

    def _range_sizes(
        self, table: str, column: str, predicate: str, boundaries: list[int]
    ) -> list[tuple[int, ...]]:
        """Query the database for the min, max and row count of each non-empty range."""
        select_clause = f"SELECT {column} AS val"
        group_by = ""
        if boundaries:
            cases = " ".join(
                f"WHEN {column} < {bound} THEN {i}"
                for i, bound in enumerate(boundaries)
            )
            select_clause = f"{select_clause}, CASE {cases} ELSE -1 END AS piece"
            group_by = "GROUP BY piece"
        query = (
            "SELECT MIN(val) AS low_val, MAX(val) AS high_val, COUNT(*) AS row_total "
            f"FROM ({select_clause} FROM {table} WHERE {predicate}) vals {group_by}"
        )
        return [
            tuple(map(int, row)) for row in self.read_query(query).collect() if row[2]
        ]


def _timestamp_ntz_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
