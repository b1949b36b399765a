"""Least-squares regression over a whole DataFrame or per group."""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.events import log_event

# Minimal L2 regularisation to keep the fit stable when features are collinear.
_RIDGE_PENALTY = 1e-4

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_linear(train_df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Regress `label` on the non-null `features` and return the prediction as a column expression.

    Fits in a single pass. If there are too few training rows, logs a warning and predicts 0.
    """
    if len(train_df.select(F.lit(1)).take(len(features) + 1)) <= len(features):
        log_event(
            "model_not_fitted",
            level=logging.WARNING,
            features=features,
            why="too few rows",
        )
        return F.lit(0.0)
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    examples = train_df.select(vector.alias("features"), label.alias("label"))
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))


def fit_per_group(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a separate linear regression for each `key`.

    Returns the row count (`rows`), `intercept`, a coefficient named after each feature, and `r2`.

    Covariances are computed in a single aggregation, so groups can be of any size. The normal
    equations are then solved within each aggregated row by Gauss-Jordan elimination. All fit
    results are null if the solution is not unique; `r2` is also null if the label is constant.
    """
    cols = [*features, label]
    num_cols, label_index = len(cols), len(features)

    def entry(i: int, j: int) -> Column:
        return F.col(f"c{i}_{j}")

    covariances = {}
    for i, j in combinations_with_replacement(range(num_cols), 2):
        covariances[f"c{i}_{j}"] = covariances[f"c{j}_{i}"] = F.covar_pop(
            cols[i], cols[j]
        )
    # Detect constant columns by min and max, since rounding can make their variance non-zero.
    variances = [
        F.when(F.min(name) < F.max(name), F.covar_pop(name, name)) for name in cols
    ]
    system = df.groupBy(key).agg(
        F.count("*").alias("rows"),
        F.array(*[F.avg(name) for name in cols]).alias("mean"),
        F.array(*variances).alias("variance"),
        *[covariance.alias(name) for name, covariance in covariances.items()],
    )
    mean, variance = F.col("mean"), F.col("variance")
    for p in range(label_index):
        # A null pivot propagates to every result.
        pivot = F.when(entry(p, p) > variance[p] * _COLLINEARITY_TOLERANCE, entry(p, p))
        eliminated = {}
        for j in range(p + 1, num_cols):
            scaled = entry(p, j) / pivot
            for i in range(num_cols):
                eliminated[f"c{i}_{j}"] = (
                    scaled if i == p else entry(i, j) - entry(i, p) * scaled
                )
        system = system.withColumns(eliminated)
    slopes = [entry(i, label_index) for i in range(label_index)]
    return system.select(
        key,
        "rows",
        (
            mean[label_index] - sum(slope * mean[i] for i, slope in enumerate(slopes))
        ).alias("intercept"),
        *[slope.alias(name) for slope, name in zip(slopes, features)],
        (
            1 - F.try_divide(entry(label_index, label_index), variance[label_index])
        ).alias("r2"),
    )
