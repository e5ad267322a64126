"""Warehouse table definitions: columns, constraints, sources and SCD policies."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from wardhouse.functions.text import DELETED_MARKER
from wardhouse.operators.audit import Constraints
from wardhouse.operators.constraints import (
    Rule,
    max_lengths,
    one_of,
    rejected,
    required,
)
from wardhouse.operators.dimensions import ScdType1, ScdType2, reuse_surrogate_keys
from wardhouse.operators.frames import union_by_name
from wardhouse.warehouse import conform


@dataclass(frozen=True, kw_only=True)
class TableModel:
    """A warehouse table. ``columns`` maps names to types; the first is the primary key."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    source: str | None = None
    measure: str | None = None

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def constraints(self) -> Constraints:
        """The constraints that a load validates before it replaces the table."""
        not_null_rules = required(
            *(name for name in self.columns if name not in self.optional)
        )
        return Constraints(
            not_null_rules + self.rules, unique={self.key: self.key}, counter=self.key
        )


@dataclass(frozen=True, kw_only=True)
class Dimension(TableModel):
    """A dimension loaded from a source table. ``role`` is its singular entity name.

    ``catalogue`` marks a low-cardinality dimension with many fact rows referencing each member.
    """

    role: str
    conform: Callable[[DataFrame], DataFrame]
    policy: ScdType1 | ScdType2
    catalogue: bool = False

    def merge(
        self,
        existing: DataFrame,
        extract: DataFrame,
        load_date: date,
        cache_stack: ExitStack | None = None,
    ) -> DataFrame:
        """Merge an extract into the existing members and return them with its rejected rows.

        With ``cache_stack``, a large merge caches its shuffled inputs. Close the stack once the
        result has been written.
        """
        conformed = self.conform(extract)
        members = self.policy.merge(existing, conformed, load_date, cache_stack)
        return union_by_name([members, rejected(conformed)])

    def backfill(self, extracts: DataFrame) -> DataFrame:
        """Build the members from all extracts, assign surrogate keys and append rejected rows."""
        conformed = self.conform(extracts)
        members = self.policy.with_keys(self.policy.replay(conformed))
        return union_by_name([members, rejected(conformed)])

    def restate(
        self, existing: DataFrame, extracts: DataFrame, late_extracts: DataFrame
    ) -> DataFrame:
        """Rebuild from all extracts, reuse surrogate keys and append the late extracts' rejects."""
        members = reuse_surrogate_keys(self.policy, self.replay(extracts), existing)
        return union_by_name([members, rejected(self.conform(late_extracts))])

    def replay(self, extracts: DataFrame) -> DataFrame:
        """Build the members from all source extracts, without surrogate keys."""
        return self.policy.replay(self.conform(extracts))

    @property
    def constraints(self) -> Constraints:
        """The base constraints, plus at most one current row per business key."""
        id_column, base = self.policy.id_column, super().constraints
        current_id_expr = (
            f"if(is_current = 1, {id_column}, NULL)"
            if "is_current" in self.columns
            else id_column
        )
        return replace(base, unique={**base.unique, id_column: current_id_expr})


@dataclass(frozen=True, kw_only=True)
class Fact(TableModel):
    """A fact table that mirrors its source and references the date dimension and ``dimensions``."""

    dimensions: tuple[Dimension, ...]

    @property
    def with_parents(self) -> tuple[TableModel, ...]:
        """This fact table and the dimensions it depends on, in load order."""
        return tuple(
            model for model in TABLES if model in (DIM_DATES, *self.dimensions, self)
        )

    @property
    def constraints(self) -> Constraints:
        """The base constraints, plus foreign keys. The primary key is a source id, not a counter."""
        foreign_keys = {
            table.key: table.name for table in (DIM_DATES, *self.dimensions)
        }
        return replace(super().constraints, counter=None, foreign_keys=foreign_keys)


def _max_lengths_with_delete_marker(
    limits: Mapping[str, int], marker_column: str
) -> tuple[Rule, ...]:
    return max_lengths(
        **{**limits, marker_column: limits[marker_column] + len(f" {DELETED_MARKER}")}
    )


DIM_DATES = TableModel(
    name="dim_dates",
    columns={
        "date_key": "bigint",
        "full_date": "date",
        "full_date_name": "string",
        "month_id": "int",
        "month_name": "string",
        "year_id": "int",
        "year_name": "string",
    },
    rules=max_lengths(full_date_name=50, month_name=50, year_name=50),
)

DIM_CLINICS = Dimension(
    name="dim_clinics",
    role="clinic",
    source="clinics",
    catalogue=True,
    columns={
        "clinic_key": "bigint",
        "clinic_id": "bigint",
        "clinic_name": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
    },
    rules=_max_lengths_with_delete_marker(conform.CLINIC_LIMITS, "clinic_name"),
    conform=conform.conform_clinics,
    policy=ScdType1(
        "clinic_key",
        "clinic_id",
        tracked=("clinic_name", "city", "state", "zip_code"),
        marked="clinic_name",
    ),
)

DIM_DOCTORS = Dimension(
    name="dim_doctors",
    role="doctor",
    source="doctors",
    columns={
        "doctor_key": "bigint",
        "doctor_id": "bigint",
        "full_name": "string",
        "email": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
    },
    rules=_max_lengths_with_delete_marker(conform.DOCTOR_LIMITS, "full_name"),
    conform=conform.conform_doctors,
    policy=ScdType1(
        "doctor_key",
        "doctor_id",
        tracked=("email", "city", "state", "zip_code"),
        frozen=("full_name",),
        marked="full_name",
    ),
)

DIM_PATIENTS = Dimension(
    name="dim_patients",
    role="patient",
    source="patients",
    columns={
        "patient_key": "bigint",
        "patient_id": "bigint",
        "full_name": "string",
        "city": "string",
        "state": "string",
        "zip_code": "int",
        "start_date": "date",
        "end_date": "date",
        "is_current": "int",
    },
    optional=("end_date",),
    rules=(*max_lengths(**conform.PATIENT_LIMITS), one_of("is_current", (0, 1))),
    conform=conform.conform_patients,
    policy=ScdType2(
        "patient_key", "patient_id", tracked=("full_name", "city", "state", "zip_code")
    ),
)

DIM_PROCEDURES = Dimension(
    name="dim_procedures",
    role="procedure",
    source="procedure_list",
    catalogue=True,
    columns={
        "procedure_key": "bigint",
        "procedure_id": "bigint",
        "procedure_name": "string",
        "procedure_desc": "string",
        "charge": "decimal(19,4)",
    },
    rules=_max_lengths_with_delete_marker(conform.PROCEDURE_LIMITS, "procedure_name"),
    conform=conform.conform_procedures,
    policy=ScdType1(
        "procedure_key",
        "procedure_id",
        tracked=("procedure_name", "procedure_desc", "charge"),
        marked="procedure_name",
    ),
)

DIM_SHIFTS = Dimension(
    name="dim_shifts",
    role="shift",
    source="shifts",
    catalogue=True,
    columns={
        "shift_key": "bigint",
        "shift_id": "bigint",
        "shift_start": "string",
        "shift_end": "string",
    },
    rules=conform.SHIFT_TIME_RULES,
    conform=conform.conform_shifts,
    policy=ScdType1("shift_key", "shift_id", tracked=("shift_start", "shift_end")),
)

# Large dimensions are joined first, in the order listed, to avoid shuffling the string columns
# of the small ones.
FACT_DOCTOR_SHIFTS = Fact(
    name="fact_doctor_shifts",
    source="doctor_shifts",
    columns={
        "doctor_shift_id": "bigint",
        "date_key": "bigint",
        "clinic_key": "bigint",
        "shift_key": "bigint",
        "doctor_key": "bigint",
        "hours_worked": "int",
    },
    measure="hours_worked",
    dimensions=(DIM_DOCTORS, DIM_CLINICS, DIM_SHIFTS),
)

FACT_VISITS = Fact(
    name="fact_visits",
    source="visits",
    columns={
        "visit_id": "bigint",
        "date_key": "bigint",
        "clinic_key": "bigint",
        "patient_key": "bigint",
        "doctor_key": "bigint",
        "procedure_key": "bigint",
        "charge": "decimal(19,4)",
    },
    measure="charge",
    dimensions=(DIM_DOCTORS, DIM_PATIENTS, DIM_CLINICS, DIM_PROCEDURES),
)

DIMENSIONS = (DIM_CLINICS, DIM_DOCTORS, DIM_PATIENTS, DIM_PROCEDURES, DIM_SHIFTS)
FACTS = (FACT_DOCTOR_SHIFTS, FACT_VISITS)

# All tables, in load order.
TABLES: tuple[TableModel, ...] = (DIM_DATES, *DIMENSIONS, *FACTS)
