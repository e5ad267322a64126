"""Tests for model accuracy against simple baselines and for leakage from the holdout period."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import create_df, collect_sorted_rows, run_duckdb
from wardhouse.crosscheck import build_duckdb_sql
from wardhouse.models import queries
from wardhouse.models.charges import expected_charges
from wardhouse.models.demand import forecast_demand
from wardhouse.models.recalls import predict_returns
from wardhouse.models.segments import segment_patients
from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.sources.extracts import Sources


@pytest.fixture(params=["sample_folder", "larger_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def visits(folder):
    return run_duckdb(folder, build_duckdb_sql("past_visits")).to_pandas()


def to_indexed_pandas(df, key):
    return df.toArrow().to_pandas().set_index(key).sort_index()


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_segments_have_low_within_cluster_variance(spark, folder, visits):
    predictions = to_indexed_pandas(
        queries.patient_segments(spark, folder), "patient_id"
    )
    features = visits.groupby("patient_id").agg(
        {"days_ago": "min", "visit_id": len, "charge": "sum"}
    )
    np.testing.assert_allclose(
        predictions.drop(columns="segment").astype(float), features, atol=1e-6
    )
    log_features = np.log1p(features.clip(lower=0).to_numpy(float))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = predictions.segment.to_numpy() - 1
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95


def test_charge_model_beats_procedure_mean_baseline(spark, folder, visits):
    billed = visits[visits.charge > 0].dropna(subset=["site_id", "procedure_id"])
    training = billed[billed.days_ago > 90]
    holdout = billed[billed.days_ago <= 90].set_index("visit_id").sort_index()
    procedure_means = training.groupby("procedure_id").charge.mean()
    baseline = holdout.procedure_id.map(procedure_means).fillna(training.charge.mean())
    predictions = to_indexed_pandas(
        queries.visit_charge_model(spark, folder), "visit_id"
    ).expected_charge
    assert list(predictions.index) == list(holdout.index)
    model_error, baseline_error = (
        np.log(estimate / holdout.charge).abs().to_numpy()
        for estimate in (predictions, baseline)
    )
    assert model_error.mean() <= 0.8 * baseline_error.mean()


def test_forecast_error_is_comparable_to_prior_year_weekday_baseline(
    spark, folder, visits
):
    predictions = to_indexed_pandas(
        queries.clinic_demand_forecast(spark, folder), ["clinic_id", "visit_date"]
    )
    assert len(predictions) == 28 * visits[visits.days_ago > 28].clinic_id.nunique()
    daily_counts = visits.groupby(["clinic_id", "visit_date"]).size()
    assert list(predictions.actual_visits) == [
        daily_counts.get(key, 0) for key in predictions.index
    ]
    prior_year = visits[visits.days_ago.between(29, 28 + 364)]
    weekday_means = (
        prior_year.groupby(
            ["clinic_id", prior_year.visit_date.map(date.weekday)]
        ).size()
        / 52
    )
    baseline = [
        weekday_means.get((clinic, day.weekday()), 0)
        for clinic, day in predictions.index
    ]
    model_error = ((predictions.actual_visits - predictions.forecast_visits) ** 2).sum()
    assert (predictions.forecast_visits >= 0).all()
    assert model_error <= 1.05 * ((predictions.actual_visits - baseline) ** 2).sum()


def test_return_model_auc_is_comparable_to_recency_baseline(spark, folder, visits):
    predictions = to_indexed_pandas(
        queries.patient_return_model(spark, folder), "patient_id"
    )
    prior_visits = visits[visits.days_ago > 90].groupby("patient_id").days_ago
    assert list(predictions.prior_visits) == list(prior_visits.size())
    assert list(predictions.came_back) == list(
        predictions.index.isin(visits[visits.days_ago <= 90].patient_id)
    )
    assert predictions.return_probability.between(0, 1).all()
    labels = predictions.came_back.to_numpy()
    baseline_auc = roc_auc(-prior_visits.min(), labels)
    assert roc_auc(predictions.return_probability, labels) >= baseline_auc - 0.01


@pytest.mark.parametrize(
    ("model", "days", "tampering", "key", "prediction"),
    [
        (expected_charges, 90, ("charge", "charge * 2"), "visit_id", "expected_charge"),
        (
            forecast_demand,
            28,
            ("site_id", "100"),
            "(clinic_id, visit_date)",
            "forecast_visits",
        ),
        (predict_returns, 90, ("patient_id", "1"), "patient_id", "return_probability"),
    ],
)
def test_holdout_visits_do_not_leak_into_predictions(
    spark, sample_folder, model, days, tampering, key, prediction
):
    extract_df = get_latest_extract(Sources(spark, sample_folder)["visits"])
    column, value = tampering
    perturbed_col = expr(
        f"if(datediff(extract_date, visit_ts) <= {days}, {value}, {column})"
    )
    before, after = (
        dict(collect_sorted_rows(model(df), key, prediction))
        for df in (extract_df, extract_df.withColumn(column, perturbed_col))
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    "days", [[], [datetime(2024, 6, 30)], [datetime(2023, 1, 1)] * 3]
)
@pytest.mark.parametrize(
    "model", [segment_patients, expected_charges, forecast_demand, predict_returns]
)
def test_models_handle_empty_or_minimal_input(spark, model, days):
    rows = [
        (i, date(2024, 7, 1), day, 100, i, 1, 1, Decimal(5))
        for i, day in enumerate(days)
    ]
    assert all(
        0 <= row[-1] < np.inf
        for row in collect_sorted_rows(model(create_df(spark, "visits", rows)))
    )


def create_visits_extract(spark, visits):
    """Create a single-site extract from (patient id, days before the extract date) pairs."""
    extract_ts = datetime(2024, 7, 1)
    rows = [
        (
            visit_id,
            extract_ts.date(),
            extract_ts - timedelta(days_ago),
            100,
            patient_id,
            1,
            1,
            Decimal(1),
        )
        for visit_id, (patient_id, days_ago) in enumerate(visits)
    ]
    return create_df(spark, "visits", rows)


def test_small_single_class_training_set_shifts_return_probability(spark):
    def predict_probability(*days):
        other_visits = [(patient_id, day) for patient_id in range(1, 9) for day in days]
        extract_df = create_visits_extract(spark, [(0, 100), *other_visits])
        return collect_sorted_rows(
            predict_returns(extract_df).where("patient_id = 0"), "return_probability"
        )[0][0]

    none_returned = predict_probability(190)
    no_examples = predict_probability()
    all_returned = predict_probability(190, 120)
    assert 0 < none_returned < no_examples < all_returned < 1


def test_forecast_increases_smoothly_as_demand_doubles(spark):
    def forecast_total(extra_visits):
        days = [*range(29, 29 + 364)] * 10 + [30] * extra_visits
        forecast_df = forecast_demand(
            create_visits_extract(spark, ((1, day) for day in days))
        )
        return collect_sorted_rows(forecast_df, "sum(forecast_visits)")[0][0]

    baseline, just_under_double, just_over_double = map(forecast_total, (0, 445, 455))
    assert (
        1.25 * baseline
        < just_under_double
        < just_over_double
        < 1.01 * just_under_double
    )
