"""Longitudinal analysis of patient visits.

The walk-in account holds a large share of all visits. To limit the resulting skew, visits are first
reduced to distinct days or months per patient, so the calendar bounds each patient's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
)

from wardhouse.functions.numeric import sum_money
from wardhouse.functions.temporal import to_calendar_date
from wardhouse.operators.lookups import lookup
from wardhouse.warehouse.calendar import CALENDAR


def build_care_episodes(visits: DataFrame, gap_days: int = 30) -> DataFrame:
    """Sessionize visits into care episodes per patient, split at gaps over ``gap_days`` calendar days."""
    dated_visits = visits.filter(
        "patient_id IS NOT NULL AND visit_ts IS NOT NULL"
    ).withColumn("day", to_calendar_date("visit_ts"))
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    continues_episode = datediff("day", lag("day").over(patient_window)) <= gap_days
    episode_by_day = (
        dated_visits.select("patient_id", "day")
        .distinct()
        .withColumn("opens", ~continues_episode.eqNullSafe(True))
        .withColumn("episode_no", count_if("opens").over(patient_window).cast("int"))
    )
    return (
        lookup(dated_visits, episode_by_day, ["patient_id", "day"], "inner")
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("visit_ts").alias("first_visit_ts"),
            F.max("visit_ts").alias("last_visit_ts"),
            count("*").alias("visit_count"),
            count_distinct("doctor_id").alias("doctor_count"),
            sum_money("charge").alias("charge_total"),
        )
    )


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by month of first visit."""
    patient_months = (
        visits.filter(col("patient_id").isNotNull() & CALENDAR.contains("visit_ts"))
        .selectExpr(
            "patient_id", "year(visit_ts) * 12 + month(visit_ts) - 1 AS month_no"
        )
        .distinct()
    )
    active_counts = (
        patient_months.withColumn(
            "first_no", F.min("month_no").over(Window.partitionBy("patient_id"))
        )
        .groupBy(
            expr("int(first_no div 12 * 100 + first_no % 12 + 1) AS cohort_month"),
            expr("month_no - first_no AS months_later"),
        )
        .agg(count("*").alias("active_patients"))
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    with_cohort_size = active_counts.withColumn("cohort_size", cohort_size)
    return with_cohort_size.withColumn(
        "retention", expr("active_patients / cohort_size")
    )
