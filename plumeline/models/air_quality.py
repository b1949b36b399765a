"""Air quality index (AQI) models: weather regression, classification and station clustering."""

import logging
from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.functions.dates import date_literal
from plumeline.functions.ratings import (
    AQI_BUCKETS,
    AQI_LEVEL_NAMES,
    aqi_level,
    null_if_implausible,
    is_plausible,
    level_label,
)
from plumeline.models.linear import fit_per_group
from plumeline.schemas import POLLUTANTS, WEATHER_MEASURES
from plumeline.sources.cleaning import has_key
from plumeline.workspace import checkpoint_with_metric

MIN_REGRESSION_PAIRS = 30
MIN_PROFILE_DAYS = 14
STATION_TYPES = 4

_SEED = 1

# Lower than any valid concentration, so the tree can split on a pollutant being missing.
_MISSING_SENTINEL = -1.0


def fit_weather_effects(
    station_days: DataFrame, min_pairs: int = MIN_REGRESSION_PAIRS
) -> DataFrame:
    """Fit a linear regression of AQI on temperature, humidity and precipitation for each city.

    Only station-days with all four values present and plausible are used.
    """
    is_valid = has_key()
    for name in ("aqi", *WEATHER_MEASURES):
        is_valid &= is_plausible(name)
    fits = fit_per_group(station_days.where(is_valid), "city", WEATHER_MEASURES, "aqi")
    column_renames = {
        "rows": "pair_count",
        "temp_c": "temp_coef",
        "humidity": "humidity_coef",
        "precip_mm": "precip_coef",
    }
    return fits.where(F.col("rows") >= min_pairs).withColumnsRenamed(column_renames)


def predict_aqi_buckets(readings: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict the AQI category from pollutants alone for all readings outside the training set.

    A decision tree suits this because the index is a step function of the pollutants and stations
    have different sensors. If there is no training data, all readings default to the worst
    category, as they do in the KPIs, and a warning is logged.
    """
    levels = [
        F.when(F.col(n) >= 0, F.col(n)).otherwise(_MISSING_SENTINEL) for n in POLLUTANTS
    ]
    label = aqi_level(null_if_implausible("aqi"))
    examples = readings.select(
        "reading_id",
        F.array(*levels).alias("levels"),
        label.alias("label"),
        (label.isNotNull() & (F.col("date") < date_literal(train_cutoff))).alias(
            "teaches"
        ),
    )
    examples, n_train = checkpoint_with_metric(examples, F.count_if("teaches"))
    examples = examples.withColumn("features", array_to_vector(F.col("levels")))
    inference_df = examples.where("NOT teaches")
    if n_train:
        tree = DecisionTreeClassifier(
            maxDepth=7, maxBins=128, minInstancesPerNode=5, seed=_SEED
        )
        predictions = tree.fit(examples.where("teaches")).transform(inference_df)
    else:
        log_event(
            "model_not_fitted",
            level=logging.WARNING,
            features=POLLUTANTS,
            why="no rows",
        )
        predictions = inference_df.withColumn("prediction", F.lit(len(AQI_BUCKETS) - 1))
    return predictions.select(
        "reading_id",
        level_label(F.col("label")).alias("aqi_bucket"),
        level_label(F.col("prediction").cast("int")).alias("predicted_bucket"),
    )


def cluster_station_profiles(
    readings: DataFrame,
    n_clusters: int = STATION_TYPES,
    min_days: int = MIN_PROFILE_DAYS,
) -> DataFrame:
    """Compute each station's share of days per AQI category and cluster the shares with k-means."""
    level = aqi_level(F.col("aqi"))
    shares = [
        F.avg((level == i).cast("int")).alias(n) for i, n in enumerate(AQI_LEVEL_NAMES)
    ]
    profiles = readings.groupBy("station_id").agg(F.count("aqi").alias("days"), *shares)
    profiles, n_profiles = checkpoint_with_metric(
        profiles.where(F.col("days") >= min_days).drop("days")
    )
    if not n_profiles:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*AQI_LEVEL_NAMES))
    )
    # The default solver fails if there are fewer distinct profiles than clusters.
    model = KMeans(k=n_clusters, solver="row", seed=_SEED, maxIter=50, tol=1e-3).fit(
        features_df
    )
    return (
        model.transform(features_df)
        .withColumnRenamed("prediction", "cluster")
        .drop("features")
    )
