"""Model queries, trained on the latest visits extract in a folder of source tables.

Predictions cover a holdout period of the most recent days and are returned with the actual values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.models.charges import expected_charges
from wardhouse.models.demand import forecast_demand
from wardhouse.models.recalls import predict_returns
from wardhouse.models.segments import segment_patients
from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.sources.extracts import Sources


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patients into five segments by recency, frequency and monetary value (RFM)."""
    return segment_patients(get_latest_extract(Sources(spark, folder)["visits"]))


def visit_charge_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the expected charge for each visit in the last 90 days from earlier billing data."""
    return expected_charges(get_latest_extract(Sources(spark, folder)["visits"]))


def clinic_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily visits per clinic four weeks ahead."""
    return forecast_demand(get_latest_extract(Sources(spark, folder)["visits"]))


def patient_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each patient's probability of returning within 90 days."""
    return predict_returns(get_latest_extract(Sources(spark, folder)["visits"]))
