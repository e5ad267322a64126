"""Audits of warehouse load results against the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, lit

from wardhouse.functions.numeric import sum_money
from wardhouse.functions.temporal import month_id
from wardhouse.operators.constraints import REJECT_REASON, is_rejected
from wardhouse.operators.frames import union_by_name, union_labelled
from wardhouse.sources.extracts import Tables
from wardhouse.warehouse.facts import join_visit_dimensions, visit_outcome
from wardhouse.warehouse.model import DIMENSIONS
from wardhouse.warehouse.store import StarSchema


def count_expected_rejects(sources: Tables) -> DataFrame:
    """Count the rows a load would reject per dimension, extract and reason, with their lowest id.

    Any extract in the result would fail its step in a strict load.
    """
    rejects = {
        dimension.name: dimension.conform(sources[dimension.source])
        .filter(is_rejected())
        .select(
            "extract_date",
            REJECT_REASON,
            col(dimension.policy.id_column).alias("row_id"),
        )
        for dimension in DIMENSIONS
    }
    return (
        union_labelled(rejects, "table_name")
        .groupBy("table_name", "extract_date", REJECT_REASON)
        .agg(count("*").alias("row_count"), F.min("row_id").alias("first_id"))
    )


def find_version_violations(
    versions: DataFrame, patients: DataFrame, visits: DataFrame
) -> DataFrame:
    """Find patients with an inconsistent SCD Type 2 history.

    Reports overlapping versions, multiple current versions, and patients still in the source who
    have no current version. ``visit_count`` is the number of affected visits. A patient has at most
    one version per load, so their versions are safe to collect in a list; visits are only counted.
    """
    preceding_window = (
        Window.partitionBy("patient_id")
        .orderBy("start_date", "end_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_count_expr = "array_size(filter(earlier_ends, end -> end > start_date))"
    version_overlaps = (
        versions.withColumn("ends", expr("coalesce(end_date, DATE '9999-12-31')"))
        .withColumn("earlier_ends", collect_list("ends").over(preceding_window))
        .selectExpr(
            "patient_id",
            "is_current",
            f"if(ends > start_date, {overlap_count_expr}, 0) AS overlapped",
        )
    )
    metric_dfs = [
        version_overlaps,
        patients.selectExpr("patient_id", "true AS registered"),
        visits.filter("patient_id IS NOT NULL").selectExpr(
            "patient_id", "true AS visited"
        ),
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("patient_id")
        .agg(
            expr("count(overlapped) AS version_count"),
            expr("count_if(is_current = 1) AS current_count"),
            expr("sum(overlapped) AS overlap_count"),
            expr("count(registered) > 0 AND count_if(is_current = 1) = 0 AS stranded"),
            expr("count(visited) AS visit_count"),
        )
        .filter(
            "version_count > 0 AND (stranded OR overlap_count > 0 OR current_count > 1)"
        )
    )


def reconcile_visits(visits: DataFrame, star: StarSchema) -> DataFrame:
    """Total source visits and charges by month and outcome: loaded, or the reason for the drop."""
    month = coalesce(month_id("full_date"), lit(0))
    return (
        join_visit_dimensions(visits, star, star.calendar)
        .groupBy(month.alias("month_id"), visit_outcome().alias("outcome"))
        .agg(count("*").alias("visit_count"), sum_money("billed").alias("charge_total"))
    )
