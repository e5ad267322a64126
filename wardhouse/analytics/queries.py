"""Analytics queries over the latest extracts in a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.analytics import journeys, revenue, sketches, staffing
from wardhouse.operators.frames import union_labelled
from wardhouse.operators.skew import find_frequent_values
from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.session import create_scratch_folder
from wardhouse.sources.extracts import Sources
from wardhouse.sources.tables import Table
from wardhouse.warehouse.model import DIM_SHIFTS
from wardhouse.warehouse.store import ReplayedWarehouse


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up visits, distinct patients and charges by clinic, year and month."""
    return revenue.rollup(_visits(spark, folder))


def clinic_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily visits and charges per clinic, with rolling 7-day visits and YTD charges."""
    return revenue.compute_daily_trend(_visits(spark, folder))


def top_procedures_per_clinic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five procedures by total charges for each clinic and year."""
    return revenue.get_top_procedures(
        _visits(spark, folder), Sources(spark, folder)["procedure_list"]
    )


def charge_vs_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compare billed charges with the list price in effect on each visit date."""
    procedures = Sources(spark, folder)["procedure_list"]
    return revenue.compare_to_list_prices(_visits(spark, folder), procedures)


def doctor_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each doctor's monthly visits and charges with hours worked, using both fact tables."""
    return staffing.compute_doctor_productivity(
        ReplayedWarehouse(spark, Sources(spark, folder))
    )


def calendar_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits, charges, shifts and hours worked for every day in the date dimension."""
    return staffing.compute_daily_activity(
        ReplayedWarehouse(spark, Sources(spark, folder))
    )


def visits_outside_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Find visits billed to a doctor who wasn't on duty at that clinic at that time."""
    return staffing.find_uncovered_visits(
        _visits(spark, folder), _load_duty_intervals(spark, folder)
    )


def shift_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping shifts for the same doctor, which inflate hours worked."""
    return staffing.find_double_bookings(_load_duty_intervals(spark, folder))


def clinic_hourly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count doctors on duty and visits per clinic and hour to show idle and unstaffed hours."""
    return staffing.compute_hourly_coverage(
        _visits(spark, folder), _load_duty_intervals(spark, folder)
    )


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each patient's visits into care episodes separated by gaps of more than 30 days."""
    return journeys.build_care_episodes(_visits(spark, folder))


def patient_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each month's first-time patients who return in each later month."""
    return journeys.compute_cohort_retention(_visits(spark, folder))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patients per clinic and month, and at coarser grains, from stored sketches."""
    sketch_table = Table(
        spark,
        create_scratch_folder(spark, "sketches"),
        sketches.PATIENT_SKETCHES_SCHEMA,
    )
    sketch_table.replace(sketches.build_patient_sketches(_visits(spark, folder)))
    return sketches.estimate_distinct_patients(sketch_table.read())


def approx_charge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of each procedure's billed charges."""
    return sketches.estimate_charge_quantiles(_visits(spark, folder))


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs that appear in about 1% or more of visits, such as catch-all patient accounts."""
    id_columns = ("patient_id", "doctor_id", "site_id", "procedure_id")
    return find_frequent_values(_visits(spark, folder), id_columns)


def approx_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and approximate distinct counts per column and extract of the large sources."""
    sources = Sources(spark, folder)
    large_tables = ("patients", "visits", "doctor_shifts")
    profiles = {name: sketches.profile_extracts(sources[name]) for name in large_tables}
    return union_labelled(profiles, "table_name")


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_extract(Sources(spark, folder)["visits"])


def _load_duty_intervals(spark: SparkSession, folder: str) -> DataFrame:
    sources = Sources(spark, folder)
    shift_patterns = DIM_SHIFTS.replay(sources["shifts"])
    return staffing.build_duty_intervals(
        get_latest_extract(sources["doctor_shifts"]), shift_patterns
    )
