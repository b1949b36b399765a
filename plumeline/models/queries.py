"""Queries that fit a model to the tables in a data directory and return its results.

Predictive models train on dates before `learn_before`, so predictions from that date onwards are
out of sample.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumeline.models.air_quality import (
    predict_aqi_buckets,
    cluster_station_profiles,
    fit_weather_effects,
)
from plumeline.models.faults import detect_fault_periods
from plumeline.models.forecast import forecast_co2
from plumeline.models.offsets import (
    compute_corrected_city_means,
    estimate_sensor_offsets,
)
from plumeline.models.temperature import estimate_temperatures
from plumeline.plans.enrichment import deduplicate_readings, deduplicate_weather
from plumeline.plans.kpis import with_co2_trend
from plumeline.plans.queries import join_weather
from plumeline.sources.tables import load_readings, load_stations, load_weather

LEARN_BEFORE = date(2024, 3, 1)


def aqi_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress AQI on temperature, humidity and rain for each city."""
    return fit_weather_effects(join_weather(spark, data_dir))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by their distribution of daily AQI categories."""
    return cluster_station_profiles(
        deduplicate_readings(load_readings(spark, data_dir))
    )


def station_co2_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each CO2 sensor's constant calibration offset relative to its city."""
    return estimate_sensor_offsets(join_weather(spark, data_dir))


def corrected_co2_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's CO2 trend with sensor offsets removed, so outages do not bias it."""
    means = compute_corrected_city_means(join_weather(spark, data_dir))
    return with_co2_trend(means, co2="corrected_co2_ppm")


def sensor_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of CO2 sensor drift, spikes or stuck values that range checks miss."""
    return detect_fault_periods(
        join_weather(spark, data_dir), load_stations(spark, data_dir)
    )


def missing_aqi_bucket_model(
    spark: SparkSession, data_dir: str, learn_before: date = LEARN_BEFORE
) -> DataFrame:
    """Predict the AQI category from pollutant levels, for readings with a missing AQI."""
    return predict_aqi_buckets(
        deduplicate_readings(load_readings(spark, data_dir)), learn_before
    )


def co2_next_day_forecast(
    spark: SparkSession, data_dir: str, learn_before: date = LEARN_BEFORE
) -> DataFrame:
    """Return each city's day-ahead mean CO2 forecast alongside the actual value."""
    return forecast_co2(join_weather(spark, data_dir), learn_before)


def temperature_imputation_model(
    spark: SparkSession, data_dir: str, learn_before: date = LEARN_BEFORE
) -> DataFrame:
    """Impute temperatures from other stations and days, far more accurately than a median fill."""
    return estimate_temperatures(
        deduplicate_weather(load_weather(spark, data_dir)), learn_before
    )
