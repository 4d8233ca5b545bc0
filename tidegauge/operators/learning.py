"""Fit Spark ML models and convert them to native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# L2 penalty as a prior sample size. Regularises small training sets; negligible for large ones.
_PRIOR_SAMPLE_SIZE = 10


def fit_log_odds(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression on the SQL condition ``label`` and return a log-odds column.

    ``features`` must be non-null SQL expressions. An empty training set gives log odds of 0.
    """
    return _fit_linear(
        LogisticRegression(family="binomial", tol=1e-5), train_df, features, label
    )


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a ridge regression on the SQL expression ``label`` and return a prediction column.

    ``features`` must be non-null SQL expressions. An empty training set gives a prediction of 0.
    """
    return _fit_linear(LinearRegression(solver="normal"), train_df, features, label)


def _fit_linear(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
) -> Column:
    num_samples = train_df.count()
    if not num_samples:
        return lit(0.0)
    assembled = train_df.select(
        _assemble_features(features), expr(f"double({label}) AS label")
    )
    model = estimator.setRegParam(_PRIOR_SAMPLE_SIZE / num_samples).fit(assembled)
    terms = (
        f"{_double_literal_sql(w)} * ({feature})"
        for w, feature in zip(model.coefficients, features)
    )
    return expr(" + ".join([_double_literal_sql(model.intercept), *terms]))


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, output_col: str
) -> DataFrame:
    """Run k-means on standardised features and add each row's cluster ID as ``output_col``.

    All ``k`` cluster IDs are used if there are at least ``k`` distinct points. ``df`` is evaluated
    several times, so checkpoint it first.
    """
    moments = df.selectExpr(
        *(f"struct(avg({f}), stddev_pop({f}))" for f in features)
    ).first()
    scaled = [
        f"({feature} - {_double_literal_sql(mean)}) / {_double_literal_sql(stddev)}"
        for feature, (mean, stddev) in zip(features, moments)
        if stddev
    ]
    if not scaled:
        return df.withColumn(output_col, lit(0))
    model = KMeans(k=k, maxIter=60, tol=0.02, seed=0).fit(
        df.select(_assemble_features(scaled))
    )
    centroids = [
        c for c, size in zip(model.clusterCenters(), model.summary.clusterSizes) if size
    ]
    # With many duplicate points, k-means may initialise too few centroids. Add the farthest points.
    while len(centroids) < k:
        distance_and_point = f"struct(array_min({_squared_distances_sql(scaled, centroids)}), array({', '.join(scaled)}))"
        squared_distance, farthest_point = df.selectExpr(
            f"max({distance_and_point})"
        ).first()[0]
        if squared_distance < 1e-20:
            break
        centroids.append(farthest_point)
    distances_df = df.selectExpr(
        "*", f"{_squared_distances_sql(scaled, centroids)} AS _distances"
    )
    nearest_cluster = "int(array_position(_distances, array_min(_distances))) - 1"
    return distances_df.selectExpr(
        "* EXCEPT (_distances)", f"{nearest_cluster} AS {output_col}"
    )


def _squared_distances_sql(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({feature} - {_double_literal_sql(coord)}, 2)"
            for feature, coord in zip(features, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _assemble_features(features: Sequence[str]) -> Column:
    doubles = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(expr(f"array({doubles})")).alias("features")


def _double_literal_sql(number: float) -> str:
    return f"double('{float(number)!r}')"
