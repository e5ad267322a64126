"""Approximate aggregates using fixed-size sketches, where exact results need a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
)

from wardhouse.functions.conditions import first_matching_label
from wardhouse.functions.temporal import month_id
from wardhouse.warehouse.facts import site_to_clinic_id

# HyperLogLog with 2^14 registers: about 8 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
PATIENT_SKETCHES_SCHEMA = (
    "clinic_id bigint, month_id int, visit_count bigint, patients binary"
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_PERCENTILE_ACCURACY = 1000
# Doubles preserve cent precision for amounts below this limit.
_DOUBLE_PRECISION_LIMIT = 10**13


def build_patient_sketches(visits: DataFrame) -> DataFrame:
    """Return the visit count and a mergeable HLL sketch of patient IDs per clinic and month."""
    return (
        visits.filter(
            "patient_id IS NOT NULL AND site_id IS NOT NULL AND visit_ts IS NOT NULL"
        )
        .groupBy(
            site_to_clinic_id("site_id").alias("clinic_id"),
            month_id("visit_ts").alias("month_id"),
        )
        .agg(
            count("*").alias("visit_count"),
            hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients per clinic-month, clinic, month and overall."""
    by_clinic = isnotnull("clinic_id")
    by_month = isnotnull("month_id")
    grains = {
        "clinic_month": by_clinic & by_month,
        "clinic": by_clinic,
        "month": by_month,
    }
    estimates = sketches.cube("clinic_id", "month_id").agg(
        F.sum("visit_count").alias("visit_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
    )
    return estimates.select(first_matching_label(grains, "all").alias("grain"), "*")


def estimate_charge_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate charge percentiles per procedure, as observed charges with at most 0.1% rank error."""
    billed_visits = visits.select("procedure_id", "charge").filter(
        "procedure_id IS NOT NULL AND charge IS NOT NULL"
    )
    charge_as_double = col("charge").cast("double")
    summary = billed_visits.groupBy("procedure_id").agg(
        count("*").alias("visit_count"),
        F.min("charge").alias("min_charge"),
        F.max("charge").alias("max_charge"),
        percentile_approx(
            charge_as_double, list(QUANTILES.values()), _PERCENTILE_ACCURACY
        ).alias("estimates"),
    )
    # The sketch uses doubles. Where these lose cent precision, look up the original decimal charge
    # for each estimate; file statistics let that scan skip nearly all data.
    large_charges = billed_visits.filter(
        f"charge >= {_DOUBLE_PRECISION_LIMIT} OR charge <= -{_DOUBLE_PRECISION_LIMIT}"
    )
    estimates = {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
    recovered_charges = (
        large_charges.join(summary, "procedure_id")
        .groupBy("procedure_id")
        .agg(
            *(
                F.min(when(charge_as_double == estimate, col("charge"))).alias(name)
                for name, estimate in estimates.items()
            )
        )
    )
    decimal_quantiles = {
        name: coalesce(name, estimate.try_cast("decimal(18,2)"))
        for name, estimate in estimates.items()
    }
    return (
        summary.join(recovered_charges, "procedure_id", "left")
        .withColumns(decimal_quantiles)
        .drop("estimates")
    )


def profile_extracts(extracts: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts per column and extract in one pass."""
    # Hash values first, because the sketch supports few data types and ignores empty strings.
    profiles_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({name}) AS null_count, hll_sketch_estimate(hll_sketch_agg("
        f"if({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS})) AS distinct_estimate)"
        for name in extracts.drop("extract_date").columns
    )
    profiles = extracts.groupBy("extract_date").agg(
        expr(f"array({profiles_sql}) AS columns")
    )
    return profiles.selectExpr("extract_date", "inline(columns)")
