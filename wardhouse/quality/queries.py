"""Entry points that run the data quality checks on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.quality import identity, source_checks, warehouse_checks
from wardhouse.sources.extracts import Sources
from wardhouse.warehouse.legacy import LEGACY_PATIENTS
from wardhouse.warehouse.store import ReplayedWarehouse


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls in source columns that the warehouse requires."""
    return source_checks.find_missing_values(Sources(spark, folder))


def check_lengths_and_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find source strings that are too long for their warehouse column or can't be cast to it."""
    return source_checks.find_length_and_type_violations(Sources(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys, which would fail a load, make an update ambiguous or double visits."""
    return source_checks.find_unique_key_violations(Sources(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids and dates in the two fact sources that have no parent row or calendar entry."""
    return source_checks.find_foreign_key_violations(Sources(spark, folder))


def check_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid status codes and packed dates, times and durations."""
    return source_checks.find_domain_violations(Sources(spark, folder)["job_steps"])


def dimension_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that the dimension loads would quarantine, by extract and reason."""
    return warehouse_checks.count_expected_rejects(Sources(spark, folder))


def check_patient_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients that the legacy logic leaves with overlapping versions or no current one."""
    sources = Sources(spark, folder)
    return warehouse_checks.find_version_violations(
        LEGACY_PATIENTS.replay(sources["patients"]),
        get_latest_extract(sources["patients"]),
        get_latest_extract(sources["visits"]),
    )


def fact_visit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Total source visits and charges by month and outcome: loaded, or the reason for the drop."""
    sources = Sources(spark, folder)
    visits = get_latest_extract(sources["visits"])
    return warehouse_checks.reconcile_visits(visits, ReplayedWarehouse(spark, sources))


def patient_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate patients, registered under the same or a mistyped name."""
    return identity.find_near_duplicates(
        get_latest_extract(Sources(spark, folder)["patients"])
    )


def patient_similar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find names within a zip code that are shared or one edit apart, with patient counts."""
    return identity.count_similar_name_pairs(
        get_latest_extract(Sources(spark, folder)["patients"])
    )


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patient records by person, across changes of email, address and name."""
    return identity.resolve_identities(
        get_latest_extract(Sources(spark, folder)["patients"])
    )
