"""Detect CO2 sensor faults in readings that pass range validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.analytics.stations import MIN_STUCK_DAYS
from plumeline.functions.parsing import city_or_unknown, is_known_city
from plumeline.functions.ratings import is_plausible
from plumeline.operators.joins import Lookup
from plumeline.operators.medians import approx_median
from plumeline.operators.series import date_ordered_window, with_run_ids
from plumeline.schemas import CITY_DAY, STATION_DAY
from plumeline.sources.cleaning import has_key
from plumeline.workspace import checkpoint

# Minimum stations per city-day for a majority to identify the faulty sensor.
MIN_STATIONS_TO_COMPARE = 3

# Minimum days with peer data needed to estimate a sensor's baseline offset from its city.
MIN_DAYS_TO_COMPARE = 14

# Thresholds are multiples of a sensor's noise estimate, which is at least NOISE_FLOOR_PPM.
DRIFT_THRESHOLD = 3.0
SPIKE_THRESHOLD = 8.0
NOISE_FLOOR_PPM = 2.0

# Without peers, drift looks like a real pollution episode, so it must last longer to be reported.
MIN_DRIFT_DAYS = 7
MIN_DRIFT_DAYS_WITHOUT_PEERS = 15

_SENSOR_KEY = ["station_id", "city"]

# Converts median absolute deviation (MAD) to standard deviation, assuming Gaussian noise.
_MAD_TO_SIGMA = 1.4826


def detect_fault_periods(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per sensor fault period.

    `fault` is 'drift' for a sustained deviation from the baseline, 'spike' for a single-day outlier
    relative to both adjacent readings, or 'stuck' for a value repeated on consecutive days. The
    baseline is the sensor's dominant level over its full history in a city, so faults can be
    detected anywhere in that history.

    Each reading is compared with the sensor's 'city', which cancels out real air quality changes,
    or with its own 'history' if it has no peers. `compared_with` is the reference used on most days
    of the period. `severity` is the maximum absolute deviation in multiples of the sensor's noise.
    """
    readings = _resolve_reading_cities(station_days, stations)
    flagged = _with_faults(_with_deviation(_with_city_level(readings))).where(
        "fault IS NOT NULL"
    )
    mostly_by_city = F.count_if("by_city") * 2 >= F.count("*")
    runs = with_run_ids(flagged, "station_id", same=["city", "fault", "episode"])
    periods = runs.groupBy("station_id", "run", "city", "fault").agg(
        F.when(mostly_by_city, "city").otherwise("history").alias("compared_with"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("days"),
        F.avg("deviation").alias("mean_deviation_ppm"),
        F.max(F.abs("score")).alias("severity"),
    )
    has_peers = F.col("compared_with") == "city"
    min_days = F.when(has_peers, MIN_DRIFT_DAYS).otherwise(MIN_DRIFT_DAYS_WITHOUT_PEERS)
    meets_min_duration = (F.col("fault") != "drift") | (F.col("days") >= min_days)
    return periods.where(meets_min_duration).drop("run")


def _resolve_reading_cities(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Return plausible readings, using the registered city when the weather city is unknown."""
    registry = stations.select("station_id", F.col("city").alias("registered_city"))
    city = city_or_unknown(
        F.when(is_known_city(F.col("city")), F.col("city")), "registered_city"
    )
    valid_readings = station_days.where(has_key() & is_plausible("co2_ppm"))
    joined = valid_readings.join(registry, "station_id", "left")
    return joined.select(*STATION_DAY, city.alias("city"), "co2_ppm")


def _with_city_level(readings: DataFrame) -> DataFrame:
    """Add each city-day's CO2 `level`, estimated with Tukey's median polish.

    Sensors have offsets, so a plain median would shift whenever one misses a day. The second pass
    recomputes the median after subtracting the offsets estimated from the first.
    """
    co2 = F.col("co2_ppm")

    def run_polish_pass(df: DataFrame, offset: Column) -> DataFrame:
        df = checkpoint(df.select(*readings.columns, (co2 - offset).alias("adjusted")))
        levels = (
            df.where(is_known_city(F.col("city")))
            .groupBy(*CITY_DAY)
            .agg(
                F.count("*").alias("stations"), approx_median("adjusted").alias("level")
            )
            .where(F.col("stations") >= MIN_STATIONS_TO_COMPARE)
        )
        return Lookup(levels, CITY_DAY).attach(df, spread_by=["station_id"])

    offset = F.median(co2 - F.col("level")).over(Window.partitionBy(*_SENSOR_KEY))
    return run_polish_pass(run_polish_pass(readings, F.lit(0.0)), offset)


def _with_deviation(readings: DataFrame) -> DataFrame:
    """Add each reading's `deviation` from its sensor's baseline and a noise-normalised `score`."""
    co2 = F.col("co2_ppm")
    excess = F.col("co2_ppm") - F.col("level")
    # A sensor has one reading per day, so the array size is bounded by the date range.
    days = F.array_sort(F.collect_list(F.struct("date", co2, excess.alias("excess"))))
    sensors = (
        readings.repartition("station_id").groupBy(*_SENSOR_KEY).agg(days.alias("days"))
    )
    for name in ("co2_ppm", "excess"):
        sorted_values = F.sort_array(F.array_compact(f"days.{name}"))
        sensors = sensors.withColumn(f"{name}_sorted", sorted_values)
        sensors = sensors.withColumn(
            f"{name}_normal", _shortest_half_median(F.col(f"{name}_sorted"))
        )

    # With peers, estimate noise from week-over-week differences, which are robust to slow drift.
    # Without peers, the series also includes seasonality, so use its overall spread.
    excesses = F.array_compact("days.excess")
    co2_values = F.col("days.co2_ppm")
    week_later = F.slice(excesses, MIN_DRIFT_DAYS + 1, F.size(excesses))
    diffs = F.array_compact(
        F.zip_with(excesses, week_later, lambda current, later: later - current)
    )
    noise_exprs = {
        "excess_noise": F.when(
            F.size(excesses) >= MIN_DAYS_TO_COMPARE, _robust_stddev(diffs) / 2**0.5
        ),
        "co2_ppm_noise": _robust_stddev(
            F.transform(co2_values, lambda x: x - F.col("co2_ppm_normal"))
        ),
    }
    baseline_cols = ["excess_normal", "co2_ppm_normal", *noise_exprs]
    exploded = sensors.withColumns(noise_exprs).select(
        *_SENSOR_KEY, *baseline_cols, F.inline("days")
    )

    def select_metric(suffix: str) -> Column:
        return F.expr(f"if(by_city, excess{suffix}, co2_ppm{suffix})")

    return (
        exploded.withColumn(
            "by_city", F.isnotnull("excess") & F.isnotnull("excess_noise")
        )
        .withColumn("deviation", select_metric("") - select_metric("_normal"))
        .withColumn(
            "noise", F.greatest(select_metric("_noise"), F.lit(NOISE_FLOOR_PPM))
        )
        .withColumn("score", F.col("deviation") / F.col("noise"))
    )


def _shortest_half_median(sorted_values: Column) -> Column:
    """Return the median of the shortest half of a sorted array, which is robust to outliers."""
    half = (F.size(sorted_values) / 2).cast("int")
    widths = F.transform(
        sorted_values, lambda low, index: F.get(sorted_values, index + half) - low
    )
    start_index = F.array_position(widths, F.array_min(widths)) - 1
    return F.get(sorted_values, (start_index + half / 2).cast("int"))


def _robust_stddev(deviations: Column) -> Column:
    """Estimate the standard deviation from the median absolute deviation."""
    abs_deviations = F.sort_array(
        F.transform(deviations, lambda deviation: F.abs(deviation))
    )
    return F.get(abs_deviations, (F.size(deviations) / 2).cast("int")) * _MAD_TO_SIGMA


def _with_faults(readings: DataFrame) -> DataFrame:
    """Add each day's `fault` and an `episode` ID that increments on every fault-free day."""
    window = date_ordered_window(*_SENSOR_KEY)
    score = F.col("score")
    rise = score - F.lag(score).over(window)
    fall = score - F.lead(score).over(window)
    is_spike = (rise * fall > 0) & (
        F.least(F.abs(rise), F.abs(fall), F.abs(score)) > SPIKE_THRESHOLD
    )
    # Clip scores so that a single outlier is not misclassified as a week of drift.
    clipped = F.signum(score) * F.least(F.abs(score), F.lit(2 * DRIFT_THRESHOLD))
    drift_window = window.rowsBetween(-(MIN_DRIFT_DAYS // 2), MIN_DRIFT_DAYS // 2)
    days_unchanged = F.count("*").over(Window.partitionBy("station_id", "run"))
    fault = (
        F.when(days_unchanged >= MIN_STUCK_DAYS, "stuck")
        .when(F.abs(F.avg(clipped).over(drift_window)) > DRIFT_THRESHOLD, "drift")
        .when(is_spike, "spike")
    )
    episode = F.count_if(F.col("fault").isNull()).over(window)
    runs = with_run_ids(readings, "station_id", same=["co2_ppm"], max_step_days=1)
    return runs.withColumn("fault", fault).withColumn("episode", episode)
