"""Resolve staged visits against the operational tables and identify new visits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from wardhouse.functions.conditions import first_matching_label
from wardhouse.functions.temporal import combine_date_time, to_calendar_date
from wardhouse.functions.text import match_key
from wardhouse.operators.lookups import flag_match, lookup, skew_join, anti_join
from wardhouse.operators.numbering import assign_surrogate_keys
from wardhouse.operators.skew import KeyProfile
from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.session import materialise
from wardhouse.sources.extracts import Tables

# The natural key of a visit, which excludes the charge.
VISIT_KEY = ("visit_ts", "site_id", "patient_id", "doctor_id", "procedure_id")
SENT_ORDER = ("file_path", "line_no", "site_id")

# Maps each reason for dropping a line, in order of precedence, to the column that is null for it.
_UNRESOLVED_REASON_COLUMNS = {
    "unknown_site": "site_id",
    "unknown_doctor": "has_doctor",
    "unknown_patient": "has_patient",
    "unknown_procedure": "has_procedure",
}


class ReferenceTables(NamedTuple):
    """Lookup tables of the sites, doctors, patients and procedures that a visit can reference."""

    sites: DataFrame
    doctors: DataFrame
    patients: DataFrame
    procedures: DataFrame

    @classmethod
    def latest(
        cls, sources: Tables, patients: DataFrame | None = None
    ) -> ReferenceTables:
        """Build the tables from the latest source extracts, optionally overriding ``patients``."""
        return cls(
            sources["sites"],
            get_latest_extract(sources["doctors"]),
            get_latest_extract(sources["patients"]) if patients is None else patients,
            get_latest_extract(sources["procedure_list"]),
        )


def resolve_staged_lines(
    staged_df: DataFrame, ref_tables: ReferenceTables
) -> DataFrame:
    """Return one row per staged line and site in its folder's city, with the lookup ``outcome``."""
    reasons = {
        reason: isnull(column) for reason, column in _UNRESOLVED_REASON_COLUMNS.items()
    }
    outcome = first_matching_label(reasons, "resolved").alias("outcome")
    return _join_reference_tables(staged_df, ref_tables).select(
        *staged_df.columns, "site_id", "visit_ts", outcome
    )


def get_resolved_visits(staged_df: DataFrame, ref_tables: ReferenceTables) -> DataFrame:
    """Return visits with a known site, doctor, patient and procedure, keeping lineage columns."""
    is_resolved = " AND ".join(
        f"{column} IS NOT NULL" for column in _UNRESOLVED_REASON_COLUMNS.values()
    )
    resolved_df = _join_reference_tables(staged_df, ref_tables).filter(is_resolved)
    return resolved_df.select("file_path", "line_no", *VISIT_KEY, "charge")


def filter_to_staged_dates(visits_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Filter stored visits to the staged dates to avoid shuffling years of history.

    The earliest-date filter is pushed down to the scan. The dates are materialised first so that
    Spark knows their size and can broadcast them if they are small enough.
    """
    dates_df = materialise(staged_df.select("visit_date").distinct(), "days")
    min_ts = dates_df.selectExpr("CAST(min(visit_date) AS timestamp_ntz)").scalar()
    recent_df = visits_df.filter(col("visit_ts") >= min_ts)
    return recent_df.join(
        dates_df, to_calendar_date("visit_ts") == col("visit_date"), "semi"
    )


def get_new_visits(
    visits_df: DataFrame,
    staged_df: DataFrame,
    ref_tables: ReferenceTables,
    deduplicate: bool = False,
) -> DataFrame:
    """Return the resolved visits that aren't stored yet, with new surrogate keys.

    Existing visits are never updated. Duplicates among the new visits are kept unless
    ``deduplicate`` is set, in which case only the last line for each visit is used.
    """
    incoming_df = get_resolved_visits(staged_df, ref_tables)
    if deduplicate:
        last_line = F.max(struct("file_path", "line_no", "charge")).alias("last")
        incoming_df = (
            incoming_df.groupBy(*VISIT_KEY).agg(last_line).select(*VISIT_KEY, "last.*")
        )
    new_df = anti_join(
        incoming_df, filter_to_staged_dates(visits_df, staged_df), VISIT_KEY
    )
    return assign_surrogate_keys(new_df, visits_df, "visit_id", SENT_ORDER).select(
        *visits_df.columns
    )


def find_ignored_corrections(
    visits_df: DataFrame, staged_df: DataFrame, ref_tables: ReferenceTables
) -> DataFrame:
    """Pair each stored visit with the staged lines that resend it with a different charge.

    Lines are first joined to the distinct stored charges for their visit key, so duplicates with
    the same charge are never paired.
    """
    stored_df = filter_to_staged_dates(visits_df, staged_df).select(
        "visit_id", *VISIT_KEY, struct("charge").alias("stored")
    )
    stored_charges_df = stored_df.drop("visit_id").distinct()
    resent_df = lookup(
        get_resolved_visits(staged_df, ref_tables),
        stored_charges_df,
        VISIT_KEY,
        "inner",
    )
    corrections_df = resent_df.filter("charge IS DISTINCT FROM stored.charge")
    return skew_join(corrections_df, stored_df, [*VISIT_KEY, "stored"]).selectExpr(
        "visit_id",
        "file_path",
        "line_no",
        "stored.charge AS stored_charge",
        "charge AS sent_charge",
        "charge - stored.charge AS difference",
    )


def _join_reference_tables(
    staged_df: DataFrame, ref_tables: ReferenceTables
) -> DataFrame:
    lines_df = staged_df.withColumns(
        {
            "visit_ts": combine_date_time("visit_date", "visit_time"),
            "city_key": match_key("site"),
        }
    )
    key_profile = KeyProfile(
        lines_df, "patient_id", "doctor_id", "procedure_id", "city_key"
    )
    df = flag_match(
        lines_df, ref_tables.patients, "patient_id", "has_patient", like=key_profile
    )
    df = flag_match(df, ref_tables.doctors, "doctor_id", "has_doctor", like=key_profile)
    df = flag_match(
        df, ref_tables.procedures, "procedure_id", "has_procedure", like=key_profile
    )
    sites_df = ref_tables.sites.select("site_id", match_key("city").alias("city_key"))
    return lookup(df, sites_df, "city_key", like=key_profile)
