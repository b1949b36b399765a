"""Test the models against brute-force solutions, holdout data and injected faults."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plumeline.functions.ratings import AQI_BUCKETS, AQI_LEVEL_NAMES
from plumeline.models import offsets, queries
from plumeline.models.air_quality import predict_aqi_buckets, cluster_station_profiles
from plumeline.models.faults import detect_fault_periods
from plumeline.models.forecast import forecast_co2
from plumeline.models.linear import fit_per_group
from plumeline.models.temperature import estimate_temperatures
from plumeline.plans.enrichment import deduplicate_readings, deduplicate_weather
from plumeline.plans.queries import join_weather
from plumeline.sources.tables import load_readings, load_weather
from tests.support import (
    assert_same_rows,
    day,
    reference_table,
    make_df,
    collect_sorted,
    write_tables,
)

LEARN_BEFORE = queries.LEARN_BEFORE
STATION_DAY_SCHEMA = "station_id string, date date, city string, co2_ppm double"


def load_rows_with_keys(name: str, data_dir: str) -> pd.DataFrame:
    return reference_table(name, data_dir).dropna(subset=["station_id", "date"])


def brute_force_offsets(readings: pd.DataFrame) -> dict[tuple[str, str], float]:
    """Solve least squares on one-hot days and stations, with an L2 penalty on station offsets."""
    sensor_offsets = {}
    for city, rows in readings.groupby("city"):
        days, stations = pd.get_dummies(rows.date), pd.get_dummies(rows.station_id)
        n_stations = stations.shape[1]
        design = np.block(
            [
                [days, stations],
                [np.zeros((n_stations, days.shape[1])), np.eye(n_stations)],
            ]
        )
        solution = np.linalg.lstsq(design, np.r_[rows.co2_ppm, np.zeros(n_stations)])[0]
        sensor_offsets |= {
            (station, city): x
            for station, x in zip(stations.columns, solution[-n_stations:])
        }
    return sensor_offsets


def comparable_readings(data_dir: str) -> pd.DataFrame:
    readings = load_rows_with_keys("join_weather", data_dir)
    return readings[
        readings.co2_ppm.between(250, 5000) & ~readings.city.isin(["", "Unknown"])
    ]


def test_offsets_match_penalised_least_squares(spark, any_dir):
    readings = comparable_readings(any_dir)
    fitted = queries.station_co2_offsets(spark, any_dir).collect()
    counts = readings.groupby(["station_id", "city"]).size().to_dict()
    assert {row[:2]: row.reading_count for row in fitted} == counts
    expected = pytest.approx(brute_force_offsets(readings), abs=1e-5)
    assert {row[:2]: row.offset_ppm for row in fitted} == expected


def test_corrected_trend_averages_offset_adjusted_readings(spark, any_dir):
    readings = comparable_readings(any_dir)
    exact_offsets = brute_force_offsets(readings)
    corrected = readings.co2_ppm - [
        exact_offsets[sensor] for sensor in zip(readings.station_id, readings.city)
    ]
    city_days = readings.assign(corrected=corrected).groupby(
        ["city", "date"], as_index=False
    )
    daily = city_days.agg(
        n=("city", "size"), plain=("co2_ppm", "mean"), mean=("corrected", "mean")
    )
    daily["average"] = (
        daily.groupby("city")["mean"].rolling(7, 1).mean().droplevel("city")
    )
    daily["change"] = (daily.average - daily.groupby("city").average.shift()).fillna(0)
    trend = queries.corrected_co2_trend(spark, any_dir)
    assert_same_rows(trend.collect(), list(daily.itertuples(index=False)))


def test_offsets_match_reference_when_city_exceeds_task_limit(spark, monkeypatch):
    monkeypatch.setattr(offsets, "MAX_STATIONS_PER_TASK", 10)
    rng = random.Random(8)
    rows = [
        (
            f"S{station}",
            day(n),
            "Large" if station < 300 else "Small",
            rng.gauss(400 + n, 9),
        )
        for station in range(304)
        for n in rng.sample(range(6), rng.randrange(1, 6))
    ]
    df = make_df(spark, STATION_DAY_SCHEMA, [*rows, ("hermit", day(1), "Alone", 777.0)])
    fitted = {
        row[:2]: row.offset_ppm for row in offsets.estimate_sensor_offsets(df).collect()
    }
    assert fitted == pytest.approx(brute_force_offsets(df.toPandas()), abs=1e-5)
    assert fitted["hermit", "Alone"] == 0


def test_group_fits_match_numpy_and_are_null_if_rank_deficient(spark):
    x, z, w, noise = np.random.default_rng(9).normal(20, 5, (4, 40))
    y = 3 + 2 * x - z + w / 2 + noise
    constant = np.full(40, 0.1)
    groups = {
        "plain": (x, z, w, y),
        "flat label": (x, z, w, constant),
        "flat feature": (x, z, constant, y),
        "collinear": (x, z, 0.3 * x - z + 1, y),
    }
    rows = [
        (name, *values) for name, columns in groups.items() for values in zip(*columns)
    ]
    df = make_df(spark, "name string, x double, z double, w double, y double", rows)
    fits = {
        row.name: row[2:] for row in fit_per_group(df, "name", "xzw", "y").collect()
    }

    solution, (residual_ss,), *_ = np.linalg.lstsq(np.c_[np.ones(40), x, z, w], y)
    assert fits["plain"] == pytest.approx([*solution, 1 - residual_ss / (40 * y.var())])
    assert fits["flat label"] == pytest.approx([0.1, 0, 0, 0, None])
    assert fits["flat feature"] == fits["collinear"] == (None,) * 5


def test_station_profiles_are_exact_and_assigned_to_nearest_centroid(spark, any_dir):
    stations = (
        queries.station_profile_clusters(spark, any_dir)
        .toPandas()
        .set_index("station_id")
    )
    readings = load_rows_with_keys("kept_readings", any_dir).dropna(subset="aqi")
    counts = pd.crosstab(
        readings.station_id, np.searchsorted([50, 100, 150], readings.aqi)
    )
    counts = counts[counts.sum(axis=1) >= 14]
    assert sorted(stations.index) == list(counts.index)
    stations = stations.loc[counts.index]
    shares = stations[list(AQI_LEVEL_NAMES)]
    cluster = stations.cluster
    assert np.allclose(shares, counts.div(counts.sum(axis=1), axis=0))

    centroids = shares.groupby(cluster).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(squared_distances.argmin(axis=1) == cluster) >= 0.95


def test_clusters_explain_most_variance(spark, realistic_dir):
    stations = queries.station_profile_clusters(spark, realistic_dir).toPandas()
    shares = stations[list(AQI_LEVEL_NAMES)]
    residuals = shares - shares.groupby(stations.cluster).transform("mean")
    assert (residuals**2).sum().sum() <= 0.4 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()


def test_identical_station_profiles_form_one_cluster(spark):
    readings = make_df(
        spark, "station_id string, aqi double", [("A", 10.0), ("B", 20.0)] * 14
    )
    assert collect_sorted(cluster_station_profiles(readings), "cluster") == [(0,), (0,)]


def test_predicts_bucket_for_every_non_training_reading(spark, odd_dir):
    readings = load_rows_with_keys("kept_readings", odd_dir)
    is_training = readings.aqi.between(0, 500) & (readings.date < LEARN_BEFORE)
    predicted = queries.missing_aqi_bucket_model(spark, odd_dir).collect()
    assert sorted(row.reading_id for row in predicted) == sorted(
        readings.reading_id[~is_training]
    )
    assert {row.predicted_bucket for row in predicted} <= set(AQI_BUCKETS)
    unlabelled = {row.reading_id for row in predicted if row.aqi_bucket is None}
    assert unlabelled == set(readings.reading_id[~readings.aqi.between(0, 500)])


def test_bucket_predictions_are_accurate_on_holdout_days(spark, realistic_dir):
    labelled = (
        queries.missing_aqi_bucket_model(spark, realistic_dir).toPandas().dropna()
    )
    assert np.mean(labelled.aqi_bucket == labelled.predicted_bucket) >= 0.8


def test_bucket_predictions_have_no_target_leakage(spark, sample_dir):
    readings = deduplicate_readings(load_readings(spark, sample_dir))
    masked_aqi = F.when(F.col("date") < LEARN_BEFORE, F.col("aqi")).otherwise(7.0)
    before, after = (
        collect_sorted(
            predict_aqi_buckets(df, LEARN_BEFORE), "reading_id", "predicted_bucket"
        )
        for df in (readings, readings.withColumn("aqi", masked_aqi))
    )
    assert before == after


def test_forecasts_cover_days_with_previous_day_measurement(spark, odd_dir):
    readings = reference_table("join_weather", odd_dir)
    means = (
        readings[readings.co2_ppm.between(250, 5000)]
        .groupby(["city", "date"])
        .co2_ppm.mean()
    )
    actual = {
        (city, row_date.toordinal()): mean for (city, row_date), mean in means.items()
    }
    forecasts = queries.co2_next_day_forecast(spark, odd_dir).collect()
    cutoff_ordinal = LEARN_BEFORE.toordinal()
    expected = [
        (city, n)
        for city, n in actual
        if n >= cutoff_ordinal and (city, n - 1) in actual
    ]
    assert sorted((row.city, row.date.toordinal()) for row in forecasts) == sorted(
        expected
    )
    for city, row_date, *values, forecast in forecasts:
        assert values == pytest.approx(
            [actual[city, row_date.toordinal() - lag] for lag in (0, 1)]
        )
        assert np.isfinite(forecast)


def test_forecasts_outperform_persistence_baseline(spark, realistic_dir):
    forecasts = queries.co2_next_day_forecast(spark, realistic_dir).toPandas()
    mae = (forecasts.forecast - forecasts.actual).abs().mean()
    assert mae <= 0.95 * (forecasts.previous - forecasts.actual).abs().mean()


def test_forecasts_have_no_lookahead_leakage(spark, sample_dir):
    readings = join_weather(spark, sample_dir)
    cutoff = date(2024, 3, 12)
    perturbed_co2 = F.col("co2_ppm") + F.when(F.col("date") >= cutoff, 50).otherwise(0)
    before, after = (
        collect_sorted(
            forecast_co2(df, LEARN_BEFORE).where(F.col("date") <= cutoff), "forecast"
        )
        for df in (readings, readings.withColumn("co2_ppm", perturbed_co2))
    )
    assert before and np.allclose(before, after, rtol=0, atol=1e-8)


def test_every_non_training_station_day_has_finite_estimate(spark, odd_dir):
    weather = load_rows_with_keys("kept_weather", odd_dir)
    is_training = weather.temp_c.between(-90, 60) & (weather.date < LEARN_BEFORE)
    estimates = queries.temperature_imputation_model(spark, odd_dir).toPandas()
    assert sorted(estimates.weather_id) == sorted(weather.weather_id[~is_training])
    assert np.isfinite(estimates.estimate).all()


def test_temperature_estimates_outperform_median_baseline(spark, realistic_dir):
    weather = load_rows_with_keys("kept_weather", realistic_dir)
    is_training = weather.temp_c.between(-90, 60) & (weather.date < LEARN_BEFORE)
    median = weather.temp_c[is_training].median()
    holdout = (
        queries.temperature_imputation_model(spark, realistic_dir).toPandas().dropna()
    )
    mae = (holdout.estimate - holdout.temp_c).abs().mean()
    assert mae <= 0.4 * (median - holdout.temp_c).abs().mean()


def test_temperature_estimates_have_no_target_leakage(spark, sample_dir):
    weather = deduplicate_weather(load_weather(spark, sample_dir))
    first_holdout_day = weather.where(
        (F.col("date") == LEARN_BEFORE) & F.col("temp_c").between(-20, 30)
    )
    is_target = (
        F.col("weather_id") == first_holdout_day.agg(F.min("weather_id")).first()[0]
    )
    perturbed = weather.withColumn(
        "temp_c", F.when(is_target, 59.0).otherwise(F.col("temp_c"))
    )
    before, after = (
        estimate_temperatures(df, LEARN_BEFORE).where(is_target).first()
        for df in (weather, perturbed)
    )
    assert after.temp_c == 59.0
    assert after.estimate == pytest.approx(before.estimate, abs=1e-9)


def test_models_fall_back_without_training_data(spark, odd_dir, events):
    early_cutoff = date(2000, 1, 1)
    buckets = queries.missing_aqi_bucket_model(spark, odd_dir, early_cutoff)
    forecasts = queries.co2_next_day_forecast(spark, odd_dir, early_cutoff).toPandas()
    estimates = queries.temperature_imputation_model(
        spark, odd_dir, early_cutoff
    ).toPandas()
    assert set(collect_sorted(buckets, "predicted_bucket")) == {("Unhealthy+",)}
    assert len(forecasts) and forecasts.forecast.equals(forecasts.previous)
    assert len(estimates) and np.isfinite(estimates.estimate).all()
    assert [event["level"] for event in events("model_not_fitted")] == ["WARNING"] * 3


def test_detects_injected_faults_and_ignores_city_wide_shift(spark):
    rng = random.Random(10)
    fault_injectors = {
        "drifting": lambda n, value: value + max(0, n - 50) * 0.5,
        "spiking": lambda n, value: value + (60 if n == 40 else 0),
        "stuck": lambda n, value: 421.0 if 30 <= n < 38 else value,
    }
    rows = [
        ("lone", day(n), "Village", rng.gauss(420, 4) + 40 * (n >= 70))
        for n in range(100)
    ]
    rows += [(None, day(1), "Town", 900.0), ("sound0", None, "Town", 900.0)]
    rows += [("sound0", day(100), "Town", 9999.0), ("sound1", day(100), "Town", None)]
    levels = [rng.gauss(420, 5) + 80 * (60 <= n < 80) for n in range(100)]
    for station in [*fault_injectors, *[f"sound{number}" for number in range(8)]]:
        offset, inject_fault = rng.gauss(0, 8), fault_injectors.get(
            station, lambda n, value: value
        )
        city = "Unknown" if station == "drifting" else "Town"
        values = [
            inject_fault(n, rng.gauss(level + offset, 2))
            for n, level in enumerate(levels)
        ]
        rows += [(station, day(n), city, value) for n, value in enumerate(values)]
    stations = make_df(spark, "station_id string, city string", [("drifting", "Town")])

    periods = detect_fault_periods(
        make_df(spark, STATION_DAY_SCHEMA, rows), stations
    ).collect()

    assert sorted(
        (row.station_id, row.fault, row.compared_with) for row in periods
    ) == [
        ("drifting", "drift", "city"),
        ("lone", "drift", "history"),
        ("spiking", "spike", "city"),
        ("stuck", "stuck", "city"),
    ]
    date_ranges = {row.station_id: (row.first_date, row.last_date) for row in periods}
    assert (date_ranges["spiking"], date_ranges["stuck"]) == (
        (day(40), day(40)),
        (day(30), day(37)),
    )
    assert day(50) < date_ranges["drifting"][0] < day(70) and date_ranges["drifting"][
        1
    ] == day(99)


def test_detects_faults_anywhere_in_series_and_on_days_without_peers(spark, tmp_path):
    rng = random.Random(3)
    drift_days = {
        "early": range(1, 21),
        "middle": range(61, 81),
        "late": range(101, 121),
    }
    values = {
        (station, "Town", n): rng.gauss(420 + n / 10, 2)
        + 60 * (n in drift_days.get(station, ()))
        for station in [*drift_days, *[f"sound{number}" for number in range(8)]]
        for n in range(1, 121)
    }
    # Peer sensors P and Q have no readings on the day that R spikes.
    values |= {
        (s, "Village", n): rng.gauss(400, 2)
        for s in "PQR"
        for n in range(60)
        if n != 30
    }
    values["R", "Village", 30] = 480.0
    values |= {("seldom", "Farm", n): 415.0 for n in range(1, 121, 20)}
    rows = [
        {"station_id": station, "city": city, "date": day(n), "co2_ppm": str(value)}
        for (station, city, n), value in values.items()
    ]
    data_dir = write_tables(
        tmp_path,
        air_quality=[
            row | {"reading_id": n, "date": str(row["date"])}
            for n, row in enumerate(rows)
        ],
        weather=[row | {"weather_id": n} for n, row in enumerate(rows)],
    )

    periods = queries.sensor_fault_detection(spark, data_dir)
    assert collect_sorted(
        periods, "station_id", "fault", "compared_with", "first_date", "last_date"
    ) == [
        ("R", "spike", "history", day(30), day(30)),
        ("early", "drift", "city", day(1), day(20)),
        ("late", "drift", "city", day(101), day(120)),
        ("middle", "drift", "city", day(61), day(80)),
    ]
