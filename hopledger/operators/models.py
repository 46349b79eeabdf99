"""Small models fitted on large datasets. Each fitted model is a column expression, so scoring runs in Spark SQL."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    stddev_pop,
    struct,
)

from hopledger.sources.scratch import stage

# The last digits of a floating-point sum depend on row order. Fitted values are rounded well above that
# noise so that reruns are reproducible.
STABLE_DIGITS = 6
RIDGE_PENALTY = 1e-3

GRID_CELLS_PER_AXIS = 32
KMEANS_RESTARTS = 12
MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 0.02


def _fit_linear_predictor(
    examples_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column,
    **options: str | bool
) -> Column | None:
    """Fit a generalized linear model and return its linear predictor, or None if the label is constant."""
    feature_array = array(*[feature.cast("double") for feature in features.values()])
    training_df = stage(
        examples_df.select(feature_array, label.cast("double"), weight).toDF(
            "values", "label", "weight"
        )
    )
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    estimator = GeneralizedLinearRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4, **options
    )
    model = estimator.fit(training_df.withColumn("features", array_to_vector("values")))
    terms = zip(
        model.coefficients.toArray().round(STABLE_DIGITS).tolist(), features.values()
    )
    return sum(
        (feature * coefficient for coefficient, feature in terms),
        lit(round(model.intercept, STABLE_DIGITS)),
    )


def fit_probability(
    examples_df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability, or the smoothed base rate if the label is constant."""
    log_odds = _fit_linear_predictor(
        examples_df, features, label, lit(1.0), family="binomial"
    )
    if log_odds is None:
        return lit(examples_df.agg((count_if(label) + 1) / (count("*") + 2)).first()[0])
    return 1 / (1 + exp(-log_odds))


def fit_amount(
    examples_df: DataFrame,
    features: Mapping[str, Column],
    amount: Column,
    weight: Column,
    fallback: Column,
) -> Column:
    """Predict a non-negative amount by weighted least squares with no intercept, using `fallback` if no model can be fitted."""
    prediction = _fit_linear_predictor(
        examples_df, features, amount, weight, family="gaussian", fitIntercept=False
    )
    return greatest(fallback if prediction is None else prediction, lit(0.0))


def fit_clusters(
    points_df: DataFrame, feature_cols: Sequence[str], num_clusters: int, seed: int
) -> Column:
    """Fit k-means on two or three standardised features and return each point's cluster id.

    Spark first aggregates the points into a fixed-size grid. Multiple initialisations run on that small summary,
    which is independent of partitioning, and the best result is refined on the full dataset.
    """
    stats = points_df.agg(
        *[
            array(avg(name), stddev_pop(name), F.min(name), F.max(name))
            for name in feature_cols
        ]
    ).first()
    if stats[0][0] is None:
        return lit(0)
    coordinates, cell_id = [], lit(0)
    for name, (mean, stddev, low, high) in zip(feature_cols, stats):
        stddev = round(stddev, STABLE_DIGITS) or 1.0
        coordinates.append((col(name) - round(mean, STABLE_DIGITS)) / stddev)
        cell_id = cell_id * (GRID_CELLS_PER_AXIS + 1) + floor(
            (col(name) - low) / (high - low or 1) * GRID_CELLS_PER_AXIS
        )

    centroids = _fit_best_centroids(
        *_compute_group_means(points_df, coordinates, cell_id), num_clusters, seed
    )
    for _ in range(MAX_ITERATIONS):
        new_centroids, _ = _compute_group_means(
            points_df, coordinates, _nearest_centroid(coordinates, centroids)
        )
        converged = (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() < CONVERGENCE_TOLERANCE
        )
        centroids = new_centroids
        if converged:
            break
    return _nearest_centroid(coordinates, centroids[np.lexsort(centroids.T[::-1])])


def _compute_group_means(
    points_df: DataFrame, coordinates: Sequence[Column], group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(
        points_df.groupBy(group_key.alias("group"))
        .agg(count("*"), *map(avg, coordinates))
        .collect()
    )
    group_stats = np.array(rows, dtype=float)
    return group_stats[:, 2:].round(STABLE_DIGITS), group_stats[:, 1]


def _nearest_centroid(coordinates: Sequence[Column], centroids: np.ndarray) -> Column:
    squared_distances = [
        sum((x - c) ** 2 for x, c in zip(coordinates, centroid))
        for centroid in centroids.tolist()
    ]
    candidates = [
        struct(distance.alias("far"), lit(cluster_id).alias("number"))
        for cluster_id, distance in enumerate(squared_distances)
    ]
    return array_min(array(*candidates))["number"]


def _fit_best_centroids(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Run weighted k-means on the grid cells from several k-means++ initialisations and return the best centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    results = []
    for _ in range(KMEANS_RESTARTS):
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            labels, previous_centroids = (
                squared_distances(centroids).argmin(axis=1),
                centroids,
            )
            centroids = np.array(
                [
                    np.average(cells[labels == label], 0, weights[labels == label])
                    for label in np.unique(labels)
                ]
            )
            if np.array_equal(centroids, previous_centroids):
                break
        results.append(centroids)
    return min(
        results,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
