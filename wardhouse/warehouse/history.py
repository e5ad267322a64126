"""Patient history: durable keys and point-in-time joins of visits to patient versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, isnull, lit, row_number, when

from wardhouse.functions.conditions import first_matching_label
from wardhouse.functions.numeric import sum_money
from wardhouse.functions.temporal import to_calendar_date
from wardhouse.operators.lookups import lookup_as_of
from wardhouse.operators.numbering import assign_surrogate_keys
from wardhouse.sources.extracts import Tables
from wardhouse.sources.tables import Table
from wardhouse.warehouse.model import DIM_PATIENTS

KEY_MAP_SCHEMA = "patient_id bigint, first_extract_date date, durable_key bigint"


def extend_key_map(key_map: Table, extract: DataFrame) -> None:
    """Append sequential durable keys, in id order, for patients not yet in the key map."""
    existing_keys = key_map.read()
    incoming_patients = extract.selectExpr(
        "patient_id", "extract_date AS first_extract_date"
    )
    new_patients = incoming_patients.join(existing_keys, "patient_id", "anti")
    key_map.append(
        assign_surrogate_keys(
            new_patients, existing_keys, "durable_key", ["patient_id"]
        )
    )


def join_patient_versions_as_of(visits: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each visit to the patient's name and location as of the visit date.

    ``match_kind`` is ``valid`` if a version covers that date. A visit that predates the patient's
    first version falls back to that version (``before_history``). Otherwise it is ``none``.
    """
    start_date = col("start_date")
    visit_date = to_calendar_date("visit_ts")
    is_first = (
        row_number().over(Window.partitionBy("patient_id").orderBy(start_date)) == 1
    )
    validity_periods = versions.withColumns(
        {"valid_from": when(~is_first, start_date), "valid_until": col("end_date")}
    )
    match_kind = first_matching_label(
        {"valid": start_date <= visit_date, "before_history": start_date > visit_date},
        "none",
    )
    base_visits = visits.select("visit_id", "patient_id", "visit_ts")
    return lookup_as_of(base_visits, validity_periods, "patient_id", visit_date).select(
        *base_visits.columns,
        match_kind.alias("match_kind"),
        start_date.alias("version_start_date"),
        *DIM_PATIENTS.policy.tracked,
    )


def aggregate_visits_by_version(warehouse: Tables) -> DataFrame:
    """Return the visit count and total charges for every stored patient version."""
    totals = (
        warehouse["fact_visits"]
        .groupBy("patient_key")
        .agg(
            count("*").alias("visit_count"),
            sum_money("charge", 4).alias("charge_total"),
        )
    )
    return (
        warehouse["dim_patients"]
        .join(totals, "patient_key", "left")
        .select(
            "patient_id",
            "start_date",
            "end_date",
            "is_current",
            "visit_count",
            "charge_total",
        )
        .fillna(0, ["visit_count", "charge_total"])
    )


def find_restated_versions(
    before: DataFrame, after: DataFrame, extract_date: date | None
) -> DataFrame:
    """Return the patient versions that a late-arriving extract added, removed or redated.

    ``before`` and ``after`` are results of ``aggregate_visits_by_version``.
    """
    join_keys = ["patient_id", "start_date"]
    old, new = (
        df.selectExpr(
            *join_keys,
            f"end_date AS {prefix}_end_date",
            f"visit_count AS {prefix}_visits",
        )
        for df, prefix in ((before, "old"), (after, "new"))
    )
    actions = {
        "added": isnull("old_visits"),
        "removed": isnull("new_visits"),
        "redated": expr("old_end_date IS DISTINCT FROM new_end_date"),
    }
    changes = old.join(new, join_keys, "full").select(
        lit(extract_date).cast("date").alias("extract_date"),
        *join_keys,
        first_matching_label(actions).alias("action"),
        "old_end_date",
        "new_end_date",
        "old_visits",
        "new_visits",
    )
    return changes.filter("action IS NOT NULL").fillna(0, ["old_visits", "new_visits"])
