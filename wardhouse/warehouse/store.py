"""Warehouse implementations: persisted in a folder, or computed from the extracts on demand.

Both map table names to DataFrames and provide denormalised facts, so reports run on either.
"""

from __future__ import annotations

from abc import abstractmethod
from collections import ChainMap
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardhouse.monitoring.load_log import LoadLog
from wardhouse.operators.skew import KeyProfile
from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.sources.extracts import Tables
from wardhouse.sources.tables import Table
from wardhouse.warehouse import facts
from wardhouse.warehouse.calendar import CALENDAR, Calendar
from wardhouse.warehouse.model import (
    FACT_VISITS,
    FACTS,
    TABLES,
    Dimension,
    Fact,
    TableModel,
)

_MODELS = {model.name: model for model in TABLES}

# Facts are large, often rewritten and mostly keys, which zstd compresses much better than snappy.
_CODECS = {fact.name: "zstd" for fact in FACTS}


class StarSchema(Mapping[str, DataFrame]):
    """Mapping of dimension and fact table names to DataFrames."""

    def __init__(self, spark: SparkSession, calendar: Calendar):
        self.spark = spark
        self.calendar = calendar

    @abstractmethod
    def wide(self, fact: Fact, **dimension_overrides: DataFrame) -> DataFrame:
        """Return the denormalised fact, with ``full_date`` and all dimension columns.

        ``dimension_overrides`` replaces dimensions by name to add extra columns to the result.
        """

    @abstractmethod
    def profile(self, fact: Fact) -> KeyProfile:
        """Return the skew profile of the fact's dimension keys, shared by all of its joins."""

    @abstractmethod
    def link(self, dimension: Dimension) -> str:
        """Return the name of the join key between a fact and the dimension."""

    def __iter__(self) -> Iterator[str]:
        return iter(_MODELS)

    def __len__(self) -> int:
        return len(_MODELS)


class Warehouse(StarSchema):
    """Star schema persisted under one folder, together with its load log."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: Calendar = CALENDAR,
        job_id: str | None = None,
    ):
        super().__init__(spark, calendar)
        self.folder = folder
        self.tables = {
            name: Table(spark, f"{folder}/{name}", model.schema, _CODECS.get(name))
            for name, model in _MODELS.items()
        }
        self.log = LoadLog(spark, f"{folder}/etl_log", job_id)
        self._profiles: dict[tuple[str, int], KeyProfile] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def wide(self, fact: Fact, **dimension_overrides: DataFrame) -> DataFrame:
        return facts.denormalise_fact(
            self.profile(fact), fact, ChainMap(dimension_overrides, self), self.calendar
        )

    def profile(self, fact: Fact) -> KeyProfile:
        cache_key = (fact.name, self.tables[fact.name].commit_count)
        if cache_key not in self._profiles:
            self._profiles[cache_key] = facts.profile_surrogate_keys(
                fact, self[fact.name]
            )
        return self._profiles[cache_key]

    def link(self, dimension: Dimension) -> str:
        return dimension.key

    def notes(self, name: str) -> Mapping[str, Any]:
        """Return the commit metadata recorded by the table's latest load."""
        return self.tables[name].current.notes

    def row_count(self, name: str) -> int:
        """Return the table's row count from its commit metadata."""
        return self.notes(name).get("row_count", 0)

    def create(self, reset: bool = False) -> None:
        """Create missing tables as empty. With ``reset``, truncate all tables and the log."""
        for table in (*self.tables.values(), self.log.table):
            if reset or table.commit_count == 0:
                table.clear()
                table.tidy()


class ReplayedWarehouse(StarSchema):
    """Star schema computed lazily by replaying every extract, without writing any tables.

    Dimensions have no surrogate keys, and facts are already denormalised.
    """

    def __init__(
        self, spark: SparkSession, sources: Tables, calendar: Calendar = CALENDAR
    ):
        super().__init__(spark, calendar)
        self.sources = sources
        self._plans: dict[str, DataFrame] = {}
        self._profiles: dict[str, KeyProfile] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._plan(_MODELS[name])
        return self._plans[name]

    def wide(self, fact: Fact, **dimension_overrides: DataFrame) -> DataFrame:
        extract_df = get_latest_extract(self.sources[fact.source])
        inputs = (
            extract_df,
            ChainMap(dimension_overrides, self),
            self.calendar,
            self.profile(fact),
        )
        if fact is FACT_VISITS:
            return facts.filter_loadable_visits(facts.join_visit_dimensions(*inputs))
        return facts.get_loadable_shifts(*inputs)

    def profile(self, fact: Fact) -> KeyProfile:
        if fact.name not in self._profiles:
            extract_df = get_latest_extract(self.sources[fact.source])
            self._profiles[fact.name] = facts.profile_business_keys(fact, extract_df)
        return self._profiles[fact.name]

    def link(self, dimension: Dimension) -> str:
        return dimension.policy.id_column

    def _plan(self, model: TableModel) -> DataFrame:
        if isinstance(model, Dimension):
            return model.replay(self.sources[model.source])
        return (
            self.wide(model)
            if isinstance(model, Fact)
            else self.calendar.rows(self.spark)
        )
