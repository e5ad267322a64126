"""Forecast daily visits per clinic four weeks ahead for shift planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    least,
    lit,
    ln,
    map_from_entries,
    struct,
    when,
)

from wardhouse.models import past_visits
from wardhouse.session import cut_lineage
from wardhouse.warehouse.facts import site_to_clinic_id

FORECAST_HORIZON_DAYS = 28
_WEEKS_PER_YEAR = 52
_DAYS_PER_YEAR = 7 * _WEEKS_PER_YEAR

# Prior weights: the number of visits needed to move an estimate halfway from the global weekday
# distribution to a clinic's own, and from no seasonal effect to the observed one.
_WEEKDAY_PRIOR_WEIGHT = 500
_SEASON_PRIOR_WEIGHT = 100


def forecast_demand(extract: DataFrame) -> DataFrame:
    """Return forecast and actual visits per clinic for the last 28 days, training on earlier days.

    The forecast is the clinic's mean weekly visits over a year, times the weekday share, times a
    seasonal factor. That factor is estimated across all clinics from the last four training weeks
    and the four weeks a year before the forecast period.
    """
    clinics_df = cut_lineage(_build_clinic_histories(extract))
    seasonality = col("chain")
    yearly_visits = col("yearly")
    weekday = col("days_ago") % 7
    smoothed_count = (
        col("by_weekday")[weekday]
        + _WEEKDAY_PRIOR_WEIGHT * seasonality["shares"][weekday]
    )
    share = smoothed_count / (yearly_visits + _WEEKDAY_PRIOR_WEIGHT)
    return (
        clinics_df.withColumn("chain", _estimate_global_seasonality(clinics_df))
        .select("*", explode("held_out").alias("days_ago", "actual_visits"))
        .select(
            "clinic_id",
            date_sub("extract_date", "days_ago").alias("visit_date"),
            "actual_visits",
            (yearly_visits / _WEEKS_PER_YEAR * share * seasonality["season"]).alias(
                "forecast_visits"
            ),
        )
    )


def _build_clinic_histories(extract: DataFrame) -> DataFrame:
    """Return past-year and daily holdout visit counts, one row per clinic with training data."""
    daily_counts_df = (
        past_visits(extract)
        .filter("site_id IS NOT NULL")
        .groupBy(
            site_to_clinic_id("site_id").alias("clinic_id"), "extract_date", "days_ago"
        )
        .count()
    )

    def sum_visits(min_days: int, max_days: int, condition: str = "true") -> Column:
        """Sum the visits from ``min_days`` to ``max_days`` days before the holdout period."""
        in_period = (
            f"days_ago - {FORECAST_HORIZON_DAYS} BETWEEN {min_days} AND {max_days}"
        )
        return expr(f"sum(if({in_period} AND {condition}, count, 0))")

    weekday_counts = (
        sum_visits(1, _DAYS_PER_YEAR, f"days_ago % 7 = {weekday}")
        for weekday in range(7)
    )
    holdout_entry = when(
        col("days_ago") <= FORECAST_HORIZON_DAYS, struct("days_ago", "count")
    )
    zero_fill_sql = f"transform(sequence(1, {FORECAST_HORIZON_DAYS}), day -> (day, coalesce(recent[day], 0)))"
    return (
        daily_counts_df.groupBy("clinic_id", "extract_date")
        .agg(
            F.max("days_ago").alias("oldest"),
            sum_visits(1, _DAYS_PER_YEAR).alias("yearly"),
            sum_visits(1, FORECAST_HORIZON_DAYS).alias("lately"),
            sum_visits(
                _DAYS_PER_YEAR - FORECAST_HORIZON_DAYS + 1, _DAYS_PER_YEAR
            ).alias("a_year_ago"),
            array(*weekday_counts).alias("by_weekday"),
            map_from_entries(collect_list(holdout_entry)).alias("recent"),
        )
        .filter(col("oldest") > FORECAST_HORIZON_DAYS)
        .withColumn("held_out", map_from_entries(expr(zero_fill_sql)))
    )


def _estimate_global_seasonality(clinics_df: DataFrame) -> Column:
    """Estimate the seven weekday ``shares`` and the ``season`` factor across all clinics."""
    yearly_visits = F.sum("yearly")
    shares = (
        (F.sum(col("by_weekday")[day]) + 1 / 7) / (yearly_visits + 1)
        for day in range(7)
    )

    def compute_seasonal_index(period_col: str) -> Column:
        """Return the ratio of the period's volume to the baseline, shrunk smoothly towards 1.

        Increases always contribute logarithmically. Decreases are down-weighted as volume nears
        zero, which indicates missing data rather than seasonality.
        """
        baseline = yearly_visits * FORECAST_HORIZON_DAYS / _DAYS_PER_YEAR
        ratio = (F.sum(period_col) + _SEASON_PRIOR_WEIGHT) / (
            baseline + _SEASON_PRIOR_WEIGHT
        )
        return 1 + least(ratio, lit(1)) * ln(ratio)

    seasonal_factor = (
        1 + compute_seasonal_index("lately") + compute_seasonal_index("a_year_ago")
    ) / 3
    seasonality = struct(
        array(*shares).alias("shares"), seasonal_factor.alias("season")
    )
    return clinics_df.select(seasonality).scalar()
