"""Estimate expected visit charges to help detect anomalies in recent billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, lit

from wardhouse.models import past_visits
from wardhouse.operators.lookups import lookup
from wardhouse.session import materialise

_FACTORS = ("procedure_id", "site_id", "time_slot")
_POLISH_ORDER = (*_FACTORS, "procedure_id", "site_id")


def expected_charges(extract: DataFrame, held_out_days: int = 90) -> DataFrame:
    """Predict ``expected_charge`` for each visit in the holdout period, training on earlier visits.

    A charge is modelled as the procedure price times a site factor and a time slot factor (hour of
    day, split by weekday or weekend). Unseen sites and time slots default to a factor of 1, and
    unseen procedures to the median price.
    """
    billed_df = (
        past_visits(extract)
        .filter("site_id IS NOT NULL AND procedure_id IS NOT NULL AND charge > 0")
        .withColumn(
            "time_slot", expr("hour(visit_ts) + if(weekday(visit_ts) >= 5, 24, 0)")
        )
    )
    training_df = billed_df.filter(col("days_ago") > held_out_days)
    effects_df = materialise(_median_polish(training_df), "charge-effects")
    scored_df = holdout_df = billed_df.filter(col("days_ago") <= held_out_days)
    for factor in _FACTORS:
        levels_df = effects_df.filter(col("factor") == factor).drop("factor")
        scored_df = lookup(
            scored_df,
            levels_df.toDF(factor, f"{factor}_effect"),
            factor,
            like=holdout_df,
        )
    procedure_effects_df = effects_df.filter("factor = 'procedure_id'")
    median_log_price = procedure_effects_df.selectExpr(
        "median(round(effect, 2))"
    ).scalar()
    log_price = coalesce("procedure_id_effect", median_log_price, lit(0))
    log_markup = expr("coalesce(site_id_effect, 0) + coalesce(time_slot_effect, 0)")
    return scored_df.select(
        "visit_id", "charge", exp(log_price + log_markup).alias("expected_charge")
    )


def _median_polish(training_df: DataFrame) -> DataFrame:
    """Fit Tukey's median polish to log charges; it is robust to outliers such as mistyped amounts.

    A single scan aggregates the visits to a median per procedure, site and time slot. The polish
    iterates over those cells, whose count depends on the catalogue and sites rather than on visit
    volume. Returns the ``effect`` of each ``level`` of each ``factor``.
    """
    # Quantising to 1% steps leaves a few thousand values, so an exact median needs little memory.
    cells_df = training_df.groupBy(*_FACTORS).agg(
        expr("median(rint(100 * ln(charge))) / 100 AS residual"),
        *(lit(0.0).alias(f"{factor}_effect") for factor in _FACTORS),
    )
    for factor in _POLISH_ORDER:
        median = col("middle")
        effect_col = f"{factor}_effect"
        cells_df = cells_df.withColumn(
            "middle", F.median("residual").over(Window.partitionBy(factor))
        ).withColumns(
            {effect_col: col(effect_col) + median, "residual": col("residual") - median}
        )
    stack_args = ", ".join(
        f"'{factor}', bigint({factor}), {factor}_effect" for factor in _FACTORS
    )
    effects_df = cells_df.selectExpr(
        f"stack({len(_FACTORS)}, {stack_args}) AS (factor, level, effect)"
    )
    return effects_df.distinct()
