"""Join visits and worked shifts to their dimensions.

A *wide* row is a fact row denormalised with the columns of all its dimensions. Facts and reports
are projections of wide rows, so column pruning lets Spark read and shuffle only what each needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from wardhouse.functions import ColumnOrName
from wardhouse.functions.conditions import first_matching_label
from wardhouse.functions.numeric import int_div
from wardhouse.functions.temporal import to_calendar_date, hours_worked, is_midnight
from wardhouse.operators.constraints import flag_rejects
from wardhouse.operators.dimensions import ScdType2, get_current_versions
from wardhouse.operators.lookups import lookup
from wardhouse.operators.skew import KeyProfile, fits_broadcast
from wardhouse.sources.extracts import Tables
from wardhouse.warehouse.calendar import CALENDAR, Calendar
from wardhouse.warehouse.conform import UNKNOWN_DOCTOR_ID
from wardhouse.warehouse.model import FACT_DOCTOR_SHIFTS, FACT_VISITS, Dimension, Fact

SITES_PER_CLINIC = 100

# Reasons to exclude a visit from the fact table, in order of precedence, mapped to the column
# that is null in each case. The first four only mean the visit is out of scope for the warehouse.
# The last two are errors.
_OUT_OF_SCOPE_REASONS = {
    "no_date": "date_key",
    "no_clinic": "has_clinic",
    "no_patient": "has_patient",
    "no_procedure": "has_procedure",
}
_REJECT_REASONS = {"unknown_doctor": "has_doctor", "bad_charge": "charge"}


def site_to_clinic_id(site_id: ColumnOrName) -> Column:
    """Map a patient system site id to a scheduling system clinic id, e.g. 200 and 250 to 2."""
    return int_div(site_id, SITES_PER_CLINIC)


def get_dimension_members(
    tables: Tables, dimension: Dimension, current_only: bool = False
) -> DataFrame:
    """Return a dimension's rows with every column prefixed by its role, e.g. ``clinic_city``."""
    df, prefix = tables[dimension.name], f"{dimension.role}_"
    if current_only and isinstance(dimension.policy, ScdType2):
        df = get_current_versions(df)
    return df.toDF(*(prefix + name.removeprefix(prefix) for name in df.columns))


def profile_business_keys(fact: Fact, extract: DataFrame) -> KeyProfile:
    """Profile the business keys that join an extract to the fact's dimensions."""
    df = extract.withColumns(_visit_ids()) if fact is FACT_VISITS else extract
    return KeyProfile(
        df, *(dimension.policy.id_column for dimension in fact.dimensions)
    )


def profile_surrogate_keys(fact: Fact, fact_rows: DataFrame) -> KeyProfile:
    """Profile the surrogate keys that join fact rows to their dimensions."""
    return KeyProfile(fact_rows, *(dimension.key for dimension in fact.dimensions))


def join_visit_dimensions(
    visits: DataFrame,
    tables: Tables,
    calendar: Calendar = CALENDAR,
    key_profile: KeyProfile | None = None,
) -> DataFrame:
    """Left join visits to their dimensions, keeping visits with no matching date or member.

    Each visit joins to the current patient version, regardless of the visit date. ``billed`` is
    the source charge, and ``charge`` is null if it can't be cast to the fact column's type.
    """
    key_profile = key_profile or profile_business_keys(FACT_VISITS, visits)
    df = visits.withColumns(_visit_ids()).select(
        "visit_id",
        to_calendar_date("visit_ts").alias("full_date"),
        "clinic_id",
        "patient_id",
        "doctor_id",
        "procedure_id",
        col("charge").alias("billed"),
    )
    for dimension in _dimension_join_order(FACT_VISITS, tables):
        members = get_dimension_members(tables, dimension, current_only=True)
        match_flag = f"has_{dimension.role}"
        df = lookup(
            df, members, dimension.policy.id_column, found=match_flag, like=key_profile
        )
    # Add derived columns after the joins to avoid shuffling them.
    charge = col("billed").try_cast(FACT_VISITS.columns["charge"])
    return df.withColumns({"date_key": calendar.key_of("full_date"), "charge": charge})


def visit_outcome() -> Column:
    """Return a joined visit's first exclusion reason, or ``loaded`` if there is none."""
    return _first_null_reason(
        _OUT_OF_SCOPE_REASONS | _REJECT_REASONS, otherwise="loaded"
    )


def filter_loadable_visits(joined_visits: DataFrame) -> DataFrame:
    """Return the joined visits that are in scope and valid for the fact table."""
    return _drop_unmatched_rows(joined_visits, _OUT_OF_SCOPE_REASONS | _REJECT_REASONS)


def validate_visits(joined_visits: DataFrame) -> DataFrame:
    """Drop out-of-scope visits and flag the remaining invalid ones as rejected."""
    source_columns = [
        "visit_id",
        "full_date",
        "clinic_id",
        "patient_id",
        "doctor_id",
        "procedure_id",
    ]
    in_scope = _drop_unmatched_rows(joined_visits, _OUT_OF_SCOPE_REASONS)
    return flag_rejects(
        in_scope, _first_null_reason(_REJECT_REASONS), struct(*source_columns, "billed")
    )


def get_loadable_shifts(
    doctor_shifts: DataFrame,
    tables: Tables,
    calendar: Calendar = CALENDAR,
    key_profile: KeyProfile | None = None,
) -> DataFrame:
    """Return the deduplicated worked shifts that are valid for the fact table, as wide rows.

    A shift must match every dimension and be dated exactly midnight within the calendar range.
    """
    key_profile = key_profile or profile_business_keys(
        FACT_DOCTOR_SHIFTS, doctor_shifts
    )
    df = (
        doctor_shifts.filter(
            calendar.contains("shift_date") & is_midnight("shift_date")
        )
        .select("doctor_shift_id", "shift_date", "clinic_id", "shift_id", "doctor_id")
        .distinct()
        .withColumns(
            {
                "full_date": to_calendar_date("shift_date"),
                "date_key": calendar.key_of("shift_date"),
            }
        )
        .drop("shift_date")
    )
    for dimension in FACT_DOCTOR_SHIFTS.dimensions:
        members = get_dimension_members(tables, dimension)
        df = lookup(df, members, dimension.policy.id_column, "inner", like=key_profile)
    return df.withColumn("hours_worked", hours_worked("shift_start", "shift_end"))


def build_fact_rows(
    fact: Fact, extract: DataFrame, tables: Tables, calendar: Calendar
) -> DataFrame:
    """Build the fact rows for an extract. For visits, the result includes flagged rejects."""
    if fact is FACT_VISITS:
        return validate_visits(join_visit_dimensions(extract, tables, calendar))
    return get_loadable_shifts(extract, tables, calendar)


def denormalise_fact(
    key_profile: KeyProfile, fact: Fact, tables: Tables, calendar: Calendar
) -> DataFrame:
    """Join the fact rows profiled by ``profile_surrogate_keys`` to their dimensions."""
    df = key_profile.rows
    for dimension in _dimension_join_order(fact, tables):
        df = lookup(
            df,
            get_dimension_members(tables, dimension),
            dimension.key,
            "inner",
            like=key_profile,
        )
    return df.withColumn("full_date", calendar.day_at("date_key"))


def _dimension_join_order(fact: Fact, tables: Tables) -> list[Dimension]:
    """Order broadcastable dimensions last, so that their columns aren't shuffled."""
    return sorted(
        fact.dimensions, key=lambda d: d.catalogue or fits_broadcast(tables[d.name])
    )


def _visit_ids() -> dict[str, Column]:
    doctor_id = coalesce("doctor_id", lit(UNKNOWN_DOCTOR_ID))
    return {"clinic_id": site_to_clinic_id("site_id"), "doctor_id": doctor_id}


def _first_null_reason(reasons: dict[str, str], otherwise: str | None = None) -> Column:
    return first_matching_label(
        {reason: isnull(name) for reason, name in reasons.items()}, otherwise
    )


def _drop_unmatched_rows(df: DataFrame, reasons: dict[str, str]) -> DataFrame:
    """Filter with IS NOT NULL predicates, which let Spark rewrite outer joins as inner joins."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in reasons.values()))
