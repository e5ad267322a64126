"""Patient segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from wardhouse.functions.numeric import sum_money
from wardhouse.models import past_visits
from wardhouse.session import cut_lineage

_RFM_FEATURES = ("recency_days", "visit_count", "charge_total")
_CELLS_PER_STDDEV = 16


def segment_patients(extract: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each patient's RFM features and k-means ``segment``; segment 1 is the most recent."""
    patients_df = cut_lineage(
        past_visits(extract)
        .filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.min("days_ago").alias("recency_days"),
            count("*").alias("visit_count"),
            sum_money("charge").alias("charge_total"),
        )
    )
    features = _standardise_features(patients_df)
    distances = [
        " + ".join(
            f"pow({expr} - {value!r}D, 2)"
            for expr, value in zip(features, centroid, strict=True)
        )
        for centroid in _fit_centroids(patients_df, features, segments, seed)
    ]
    candidates = ", ".join(
        f"({dist} AS gap, {n} AS segment)" for n, dist in enumerate(distances, 1)
    )
    return patients_df.selectExpr(
        "*", f"array_min(array({candidates})).segment AS segment"
    )


def _standardise_features(patients_df: DataFrame) -> list[str]:
    """Return SQL for the z-score of each log-transformed feature, or 0 for a constant feature."""
    log_exprs = [f"log1p(double(greatest({feature}, 0)))" for feature in _RFM_FEATURES]
    stats = patients_df.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in log_exprs)
    ).first()
    return [
        f"({x} - {mean!r}D) / {stddev!r}D" if (stddev or 0) > 1e-12 else "0D"
        for x, (mean, stddev) in zip(log_exprs, stats, strict=True)
    ]


def _fit_centroids(
    patients_df: DataFrame, features: list[str], segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means on the non-empty cells of a fine grid, weighted by patient count.

    A single pass bins any number of patients into a few thousand cells for k-means to iterate over.
    """
    cell_sql = ", ".join(f"floor({expr} * {_CELLS_PER_STDDEV})" for expr in features)
    cell_mean = array(*(F.expr(f"avg({expr})") for expr in features))
    cells_df = cut_lineage(
        patients_df.groupBy(F.expr(f"array({cell_sql}) AS cell"))
        .agg(array_to_vector(cell_mean).alias("features"), count("*").alias("weight"))
        .sortWithinPartitions("cell")
    )
    if cells_df.isEmpty():
        return [[0.0] * len(features)]
    # The block solver fails if there are fewer cells than segments.
    k_means = KMeans(
        k=segments, weightCol="weight", maxIter=50, tol=5e-3, seed=seed, solver="row"
    )
    return sorted(
        centroid.tolist() for centroid in k_means.fit(cells_df).clusterCenters()
    )
