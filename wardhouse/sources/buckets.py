"""Hash bucketing of a stored table by key, so that a merge rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from wardhouse.functions.conditions import comparable_column
from wardhouse.sources.tables import Table, TableVersion

BUCKETS_SETTING = "spark.wardhouse.buckets"


class AffectedBuckets:
    """The table buckets that the keys in ``df`` hash to, using the same key comparison as merges.

    ``spark.wardhouse.buckets`` sets the bucket count. Parts written without bucketing, or with a
    different bucket count, are always treated as affected and so are rebucketed.
    """

    def __init__(self, table: Table, key: Sequence[str], df: DataFrame):
        num_buckets = int(table.spark.conf.get(BUCKETS_SETTING, "16"))
        bucket_id = pmod(
            xxhash64(*(comparable_column(table.schema, name) for name in key)),
            lit(num_buckets),
        )
        self._table = table
        self._bucket = concat(
            bucket_id.cast("string"), lit(f"-of-{num_buckets}")
        ).alias("bucket")
        self._labels = {
            part
            for part in table.current.parts
            if not part.endswith(f"-of-{num_buckets}")
        }
        self._labels |= {
            label for (label,) in df.select(self._bucket).distinct().collect()
        }

    def read(self) -> DataFrame:
        """Read the rows stored in the affected buckets."""
        return self._table.read_parts(sorted(self._labels))

    def draft(self, df: DataFrame, label: str) -> TableVersion:
        """Write the buckets' new contents as a draft; rejected rows are stored under ``label``."""
        return self._table.draft_by(df, self._bucket, label)

    def commit(self, draft: TableVersion, **metadata: Any) -> None:
        """Replace the affected buckets with the draft, leaving all others unchanged."""
        self._table.commit(
            draft, keep=self._table.current.parts.keys() - self._labels, **metadata
        )
