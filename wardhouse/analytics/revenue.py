"""Visit and charge aggregates by clinic, time and procedure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    grouping,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
    year,
)

from wardhouse.functions.conditions import first_matching_label
from wardhouse.functions.numeric import sum_money
from wardhouse.functions.temporal import to_calendar_date, month_id
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.lookups import lookup, lookup_as_of
from wardhouse.operators.periods import fill_missing_days
from wardhouse.operators.snapshots import history_window
from wardhouse.warehouse.calendar import CALENDAR
from wardhouse.warehouse.facts import site_to_clinic_id


def prepare_clinic_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with a site and a date within the calendar; add ``clinic_id`` and ``visit_date``."""
    valid_visits = visits.filter(
        col("site_id").isNotNull() & CALENDAR.contains("visit_ts")
    )
    return valid_visits.withColumns(
        {
            "clinic_id": site_to_clinic_id("site_id"),
            "visit_date": to_calendar_date("visit_ts"),
        }
    )


def rollup(visits: DataFrame) -> DataFrame:
    """Roll up visits, distinct patients and charges by clinic, year and month, with a grand total.

    A distinct count under a rollup would shuffle every visit once per grain. Instead, a patient is
    counted in the month they first appear in each coarser group, which makes the counts additive.
    """
    grains = {"month": "month_id", "year": "year_id", "clinic": "clinic_id"}
    rollup_keys = ["clinic_id", "year_id", "month_id"]
    patient_months = (
        prepare_clinic_visits(visits)
        .groupBy("patient_id", "clinic_id", month_id("visit_date").alias("month_id"))
        .agg(count("*").alias("visits"), F.sum("charge").alias("charges"))
        .withColumn("year_id", expr("int(month_id div 100)"))
    )
    # Window skew is bounded: even the walk-in account has only one row per clinic and month here.
    previous_keys = lag(struct(*rollup_keys)).over(
        Window.partitionBy("patient_id").orderBy(*rollup_keys)
    )
    first_seen_conditions = {
        "month": "true",
        "year": "(before.clinic_id, before.year_id) != (clinic_id, year_id)",
        "clinic": "before.clinic_id IS DISTINCT FROM clinic_id",
        "all": "before IS NULL",
    }
    patient_counts_sql = ", ".join(
        f"'{grain}', count(patient_id) FILTER (WHERE {condition})"
        for grain, condition in first_seen_conditions.items()
    )
    # This placeholder row doesn't affect the totals, but ensures a grand total for empty input.
    placeholder = visits.sparkSession.sql("SELECT 0L AS visits")
    totals = (
        union_by_name([patient_months.withColumn("before", previous_keys), placeholder])
        .rollup(*rollup_keys)
        .agg(
            F.sum("visits").alias("visit_count"),
            expr(f"map({patient_counts_sql}) AS patients"),
            sum_money("charges").alias("charge_total"),
            grouping("clinic_id").alias("overall"),
        )
        .filter("visit_count > 0 OR overall = 1")
    )
    grain = first_matching_label(
        {name: isnotnull(column) for name, column in grains.items()}, "all"
    )
    return totals.withColumn("grain", grain).selectExpr(
        "grain",
        *rollup_keys,
        "visit_count",
        "patients[grain] AS patient_count",
        "charge_total",
    )


def compute_daily_trend(visits: DataFrame) -> DataFrame:
    """Compute gap-filled daily totals per clinic, with rolling 7-day visits and YTD charges."""
    daily_totals = (
        prepare_clinic_visits(visits)
        .groupBy("clinic_id", "visit_date")
        .agg(count("*").alias("visit_count"), sum_money("charge").alias("charge_total"))
    )
    rolling_7d_window = (
        Window.partitionBy("clinic_id").orderBy("visit_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("clinic_id", year("visit_date")).orderBy(
        "visit_date"
    )
    return (
        fill_missing_days(daily_totals, "clinic_id", "visit_date")
        .fillna(0, ["visit_count", "charge_total"])
        .withColumn("visits_7d", F.sum("visit_count").over(rolling_7d_window))
        .withColumn("charge_ytd", F.sum("charge_total").over(ytd_window))
    )


def get_top_procedures(
    visits: DataFrame, procedures: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` procedures by charges per clinic and year, with their latest names."""
    totals = (
        prepare_clinic_visits(visits)
        .filter("procedure_id IS NOT NULL AND charge IS NOT NULL")
        .groupBy("clinic_id", year("visit_date").alias("year_id"), "procedure_id")
        .agg(count("*").alias("visit_count"), sum_money("charge").alias("charge_total"))
    )
    rank_window = Window.partitionBy("clinic_id", "year_id").orderBy(
        desc("charge_total"), "procedure_id"
    )
    top_procedures = totals.withColumn(
        "rank_no", row_number().over(rank_window)
    ).filter(col("rank_no") <= top_n)
    latest_names = procedures.groupBy("procedure_id").agg(
        max_by("procedure_name", "extract_date").alias("procedure_name")
    )
    return lookup(top_procedures, latest_names, "procedure_id").select(
        "clinic_id",
        "year_id",
        "rank_no",
        "procedure_id",
        "procedure_name",
        "visit_count",
        "charge_total",
    )


def compare_to_list_prices(visits: DataFrame, procedures: DataFrame) -> DataFrame:
    """Compare charges per procedure and month with the list prices in effect on each visit date.

    A visit that predates a procedure's first price is compared with that price.
    """
    price_window = history_window("procedure_id")
    effective_date = col("extract_date")
    prices = procedures.filter("charge IS NOT NULL").select(
        "procedure_id",
        col("charge").alias("list_price"),
        when(row_number().over(price_window) > 1, effective_date).alias("valid_from"),
        lead(effective_date).over(price_window).alias("valid_until"),
    )
    billed_visits = visits.filter("charge IS NOT NULL")
    return (
        lookup_as_of(
            billed_visits, prices, "procedure_id", to_calendar_date("visit_ts"), "inner"
        )
        .groupBy("procedure_id", month_id("visit_ts").alias("month_id"))
        .agg(
            count("*").alias("visit_count"),
            sum_money("charge").alias("charged_total"),
            sum_money("list_price", 4).alias("list_total"),
            expr("count_if(charge > list_price) AS above_count"),
            expr("count_if(charge < list_price) AS below_count"),
        )
    )
