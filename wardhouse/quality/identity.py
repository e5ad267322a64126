"""Identity resolution for duplicate patients that an exact match on name and email misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, nullif

from wardhouse.functions.text import full_name, trim_to_null, untag_email
from wardhouse.operators.components import connected_components
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.lookups import lookup
from wardhouse.operators.similarity import (
    find_similar_text_pairs,
    find_pairs_within_one_edit,
)

# Two records belong to the same person if they match on all columns of either key.
MATCH_KEYS = (
    ("first_name", "email"),
    ("first_name", "last_name", "address", "zip_code"),
)


def find_near_duplicates(patients: DataFrame) -> DataFrame:
    """Return pairs of patients in the same zip code whose names are within edit distance 1."""
    return find_pairs_within_one_edit(
        _prepare_patient_names(patients), "patient_id", "zip_code", "name"
    ).selectExpr(
        "low.patient_id AS patient_id",
        "high.patient_id AS other_patient_id",
        "distance",
        "(low.address = high.address) IS TRUE AS same_address",
    )


def count_similar_name_pairs(patients: DataFrame) -> DataFrame:
    """Count the ``find_near_duplicates`` pairs by name, so that repeated names add no rows.

    Returns one row per zip code and pair of names one edit apart, or name shared by several
    patients.
    """
    name_groups = _prepare_patient_names(patients).groupBy(
        col("zip_code").alias("block"), col("name").alias("text")
    )
    name_counts = name_groups.agg(
        F.min("patient_id").alias("text_id"), count("*").alias("copies")
    )
    exact_matches = name_counts.filter("copies > 1").selectExpr(
        "struct(*) AS a", "struct(*) AS b"
    )
    ordered_pairs = union_by_name(
        [exact_matches, find_similar_text_pairs(name_counts)]
    ).selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return ordered_pairs.selectExpr(
        "a.block AS zip_code",
        "a.text AS name",
        "b.text AS other_name",
        "a.copies AS patient_count",
        "b.copies AS other_patient_count",
        "if(a = b, a.copies * (a.copies - 1) div 2, a.copies * b.copies) AS pair_count",
    )


def resolve_identities(patients: DataFrame) -> DataFrame:
    """Return each record's ``person_id`` (the lowest id in its match cluster) and cluster size.

    Clusters are connected components. Records that share a match key are each linked to the lowest
    id among them, rather than pairwise.
    """
    normalised = _normalise_patients(patients)
    edges = []
    for match_key in MATCH_KEYS:
        candidates = normalised.select("patient_id", *match_key).dropna()
        key_groups = candidates.groupBy(*match_key).agg(
            F.min("patient_id").alias("least_id"), count("*").alias("holder_count")
        )
        matches = lookup(
            candidates, key_groups.filter("holder_count > 1"), match_key, "inner"
        )
        edges.append(matches.select("patient_id", "least_id"))
    components = connected_components(union_by_name(edges)).toDF(
        "patient_id", "person_id"
    )
    cluster_sizes = components.groupBy("person_id").agg(
        expr("count(*) + 1 AS record_count")
    )
    linked_records = union_by_name(
        [
            lookup(components, cluster_sizes, "person_id"),
            cluster_sizes.selectExpr("*", "person_id AS patient_id"),
        ]
    )
    return patients.join(linked_records, "patient_id", "left").selectExpr(
        "patient_id",
        "coalesce(person_id, patient_id) AS person_id",
        "coalesce(record_count, 1) AS record_count",
    )


def _prepare_patient_names(patients: DataFrame) -> DataFrame:
    patient_names = _normalise_patients(patients).select(
        "patient_id",
        "zip_code",
        full_name("first_name", "last_name").alias("name"),
        "address",
    )
    return patient_names.dropna(subset=["zip_code", "name"])


def _normalise_patients(patients: DataFrame) -> DataFrame:
    """Trim and lowercase text, strip email tags and convert empty values to null."""
    columns = ("first_name", "last_name", "email", "address", "zip_code")
    cleaned = {name: lower(trim_to_null(name)) for name in columns}
    cleaned["email"] = nullif(untag_email(cleaned["email"]), lit(""))
    return patients.withColumns(cleaned)
