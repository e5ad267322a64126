"""Predict which patients will return, so that clinics can send recall reminders to the rest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from wardhouse.models import past_visits
from wardhouse.session import cut_lineage

# Two synthetic training examples act as a prior: a frequent patient who returned, and a patient
# with one old visit who did not. They determine the fit when there is no real training data, and
# their influence decreases as data is added.
_PRIOR_EXAMPLES = """
    VALUES (4L, 10, 200, true), (1L, 400, 400, false)
    AS prior(visit_days, since_last, since_first, came_back)
"""

# Smoothing term added to each history's length, so a single visit doesn't imply a daily visit rate.
_GRACE_DAYS = 60


def predict_returns(extract: DataFrame, window_days: int = 90) -> DataFrame:
    """Predict each existing patient's probability of a visit in the last ``window_days``.

    The result includes the actual outcome. A logistic regression is trained on the preceding
    window to avoid data leakage from the prediction window.
    """
    patients_df = cut_lineage(
        past_visits(extract)
        .filter("patient_id IS NOT NULL")
        .groupBy("patient_id", "days_ago")
        .count()
        .groupBy("patient_id")
        .agg(
            _aggregate_visit_history(window_days, window_days).alias("now"),
            _aggregate_visit_history(2 * window_days, window_days).alias("earlier"),
        )
        .filter("now.prior_visits > 0")
    )
    features = _build_features(window_days)
    intercept, weights = _fit_model(
        patients_df.select("earlier.*").filter("prior_visits > 0"), features
    )
    logit = sum(
        (weight * x for weight, x in zip(weights, features, strict=True)),
        lit(intercept),
    )
    return patients_df.select("patient_id", "now.*").select(
        "patient_id",
        "prior_visits",
        "came_back",
        (1 / (1 + exp(-logit))).alias("return_probability"),
    )


def _aggregate_visit_history(cutoff: int, window_days: int) -> Column:
    """Aggregate a patient's daily counts into pre-cutoff statistics and a return label."""
    prior_filter = f"FILTER (WHERE days_ago > {cutoff})"
    return expr(f"""
        struct(
            sum(count) {prior_filter} AS prior_visits,
            count(*) {prior_filter} AS visit_days,
            min(days_ago) {prior_filter} - {cutoff} AS since_last,
            max(days_ago) {prior_filter} - {cutoff} AS since_first,
            bool_or(days_ago BETWEEN {cutoff - window_days + 1} AND {cutoff}) AS came_back)
    """)


def _build_features(window_days: int) -> list[Column]:
    """Build features for recency, visit rate and the number of visits overdue at that rate."""
    active_days = f"(since_first - since_last + {_GRACE_DAYS})"
    return [
        expr(f"sqrt(since_last / {window_days})"),
        expr(f"ln(visit_days / (since_first + {_GRACE_DAYS}))"),
        expr(f"log1p(since_last * visit_days / {active_days})"),
    ]


def _fit_model(
    history_df: DataFrame, features: list[Column]
) -> tuple[float, list[float]]:
    prior_df = history_df.sparkSession.sql(_PRIOR_EXAMPLES)
    training_df = (
        history_df.select(*prior_df.columns)
        .union(prior_df)
        .select(
            array_to_vector(array(*features)).alias("features"),
            col("came_back").cast("double").alias("label"),
        )
    )
    model = LogisticRegression(
        regParam=1 / training_df.count(), maxIter=25, tol=1e-4
    ).fit(training_df)
    return model.intercept, model.coefficients.toArray().tolist()
