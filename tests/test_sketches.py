"""Tests that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumeline.analytics import queries
from plumeline.analytics.sketches import (
    compute_approx_medians,
    estimate_reporting_stations,
)
from tests.support import reference_table, collect_sorted


def test_missing_values_are_imputed_with_approx_median(spark, any_dir, tmp_path):
    summary = queries.approx_median_imputation(spark, any_dir, str(tmp_path)).collect()
    weather = reference_table("typed_weather", any_dir).sort_values("weather_id")
    imputed_df = spark.read.parquet(f"{tmp_path}/weather_filled")
    assert [row.measure for row in summary] == ["temp_c", "humidity", "precip_mm"]
    for measure, value_count, filled_count, fill_value in summary:
        values = weather[measure].dropna()
        assert (value_count, filled_count) == (len(values), len(weather) - len(values))
        assert max((values < fill_value).mean(), (values > fill_value).mean()) <= 0.501
        actual = [
            value for _, value in collect_sorted(imputed_df, "weather_id", measure)
        ]
        assert actual == list(weather[measure].fillna(fill_value))


def test_approx_median_is_within_error_bound_at_high_cardinality(spark):
    df = (
        spark.range(300_000)
        .selectExpr("double(id) AS x", "double(NULL) AS y")
        .repartition(7)
    )
    x_stats, y_stats = compute_approx_medians(df, ["x", "y"]).collect()
    assert x_stats.fill_value == pytest.approx(150_000, abs=300_000 * 0.0002)
    assert tuple(y_stats) == ("y", 0, 300_000, None)


def test_city_percentiles_are_within_one_percent_rank_error(spark, any_dir):
    result_df = queries.approx_city_aqi_percentiles(spark, any_dir)
    estimates = {row.city: row for row in result_df.collect()}
    aqi_by_city = (
        reference_table("join_weather", any_dir)
        .dropna(subset="aqi")
        .groupby("city")
        .aqi
    )
    assert set(estimates) == set(aqi_by_city.groups)
    for city, values in aqi_by_city:
        _, count, *percentiles = estimates[city]
        assert count == len(values)
        assert (
            values.min()
            <= percentiles[0]
            <= percentiles[1]
            <= percentiles[2]
            <= values.max()
        )
        for quantile, estimate in zip((0.5, 0.9, 0.98), percentiles):
            assert np.sum(values < estimate) <= (quantile + 0.01) * count + 1
            assert np.sum(values > estimate) <= (1.01 - quantile) * count + 1


def test_small_station_counts_are_exact(spark, any_dir):
    readings = reference_table("typed_readings", any_dir).dropna(
        subset=["station_id", "date"]
    )
    days = readings.date.map(str)
    periods = {"day": days, "month": days.str[:7], "all": days.map(lambda _: "all")}
    expected = [
        (level, period, len(station_ids), station_ids.nunique())
        for level, labels in periods.items()
        for period, station_ids in readings.station_id.groupby(labels)
    ]
    assert collect_sorted(queries.approx_reporting_stations(spark, any_dir)) == sorted(
        expected
    )


def test_large_station_counts_are_within_tolerance_and_ignore_duplicates(spark):
    readings_df = spark.range(300_000).select(
        (F.col("id") % 100_000).cast("string").alias("station_id"),
        F.date_add(F.to_date(F.lit("2025-03-01")), (F.col("id") % 3).cast("int")).alias(
            "date"
        ),
    )
    baseline = collect_sorted(
        estimate_reporting_stations(readings_df), "period", "station_count"
    )
    result_df = estimate_reporting_stations(
        readings_df.union(readings_df).repartition(5)
    )
    assert [count for _, count in baseline] == pytest.approx([100_000] * 5, rel=0.05)
    assert collect_sorted(result_df, "period", "station_count") == baseline
