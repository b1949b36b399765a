"""Analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.analytics import cities, places, requests, sketches, stations
from plumeline.operators.medians import fill_nulls
from plumeline.plans.enrichment import deduplicate_readings, deduplicate_weather
from plumeline.plans.kpis import city_day_means, with_co2_trend
from plumeline.plans.queries import alignment_daily, join_weather
from plumeline.schemas import RUN_REQUESTS, STATION_DAY, WEATHER_MEASURES
from plumeline.sinks.files import write_parquet
from plumeline.sources.tables import (
    load_readings,
    load_shares,
    load_stations,
    load_weather,
    read_table,
)
from plumeline.workspace import checkpoint, output_folder


def city_day_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's calendar days per air-quality category, based on its daily mean AQI."""
    return cities.count_days_per_category(city_day_means(join_weather(spark, data_dir)))


def co2_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's CO2 trend over seven calendar days, which suits series with gaps."""
    return cities.compute_calendar_co2_trend(
        city_day_means(join_weather(spark, data_dir))
    )


def monthly_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals by city and month, with city and month subtotals and a grand total."""
    return cities.compute_monthly_rollup(join_weather(spark, data_dir))


def unhealthy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's periods of consecutive days with a mean AQI above the alignment limit."""
    return cities.find_pollution_episodes(city_day_means(join_weather(spark, data_dir)))


def alignment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city's clean-energy alignment status changes."""
    return cities.find_alignment_changes(alignment_daily(spark, data_dir))


def worst_cities_per_day(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the `count` cities with the highest mean AQI on each day."""
    return cities.rank_most_polluted_cities(join_weather(spark, data_dir), count)


def aqi_by_renewable_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare air quality and CO2 across cities grouped by renewable share band."""
    return cities.aggregate_by_share_band(
        join_weather(spark, data_dir), load_shares(spark, data_dir)
    )


def station_co2_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-row CO2 moving average and its change for each station."""
    series = deduplicate_readings(load_readings(spark, data_dir)).select(
        *STATION_DAY, "co2_ppm"
    )
    return with_co2_trend(series, key="station_id", co2="co2_ppm")


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_days: int = stations.MIN_STUCK_DAYS
) -> DataFrame:
    """Find periods in which a sensor reported an identical CO2 value on consecutive days."""
    return stations.find_stuck_periods(
        deduplicate_readings(load_readings(spark, data_dir)), min_days
    )


def station_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's city assignment history from the weather feed."""
    return stations.build_city_history(
        deduplicate_weather(load_weather(spark, data_dir))
    )


def interpolate_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each station's temperature series by linear interpolation."""
    return stations.interpolate_temperatures(
        deduplicate_weather(load_weather(spark, data_dir))
    )


def run_station_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected station-days for each run request and flag those with a reading."""
    run_requests = read_table(spark, data_dir, RUN_REQUESTS)
    return requests.expand_expected_station_days(
        run_requests, load_readings(spark, data_dir)
    )


def run_request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and mean AQI and CO2 for each run request's stations and date window."""
    run_requests = read_table(spark, data_dir, RUN_REQUESTS)
    return requests.compute_kpis_per_request(
        run_requests, load_readings(spark, data_dir)
    )


def nearest_station_weather(
    spark: SparkSession,
    data_dir: str,
    max_distance_m: int = places.MAX_NEIGHBOUR_DISTANCE_M,
) -> DataFrame:
    """Impute a temperature for readings without weather from the nearest station that has one."""
    inputs = [
        load(spark, data_dir) for load in (load_readings, load_weather, load_stations)
    ]
    return places.impute_nearest_temperatures(*inputs, max_distance_m)


def colocated_station_sites(
    spark: SparkSession, data_dir: str, link_m: float = places.SITE_LINK_DISTANCE_M
) -> DataFrame:
    """Cluster stations into sites to identify locations overrepresented in a city's mean."""
    return places.cluster_stations_into_sites(load_stations(spark, data_dir), link_m)


def approx_median_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weather with nulls imputed by approximate medians; return an imputation summary."""
    weather = load_weather(spark, data_dir)
    summary = checkpoint(sketches.compute_approx_medians(weather, WEATHER_MEASURES))
    fill_values = {row.measure: row.fill_value for row in summary.collect()}
    path = f"{output_folder(spark, output_dir)}/weather_filled"
    write_parquet(fill_nulls(weather, fill_values), path)
    return summary


def approx_city_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper AQI percentiles per city, over all its station-days."""
    return sketches.compute_aqi_percentiles(join_weather(spark, data_dir))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting stations per day, per month and overall."""
    return sketches.estimate_reporting_stations(load_readings(spark, data_dir))
