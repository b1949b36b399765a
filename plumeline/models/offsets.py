"""Estimate each CO2 sensor's constant offset relative to the other stations in its city.

A reading is modelled as its city-day level plus its station offset. The fit minimises the squared
errors plus the squared offsets (a ridge penalty), which makes the solution unique.

Given the levels, a station's offset is the sum of its residuals divided by `n + 1`, where `n` is
its reading count. Substituting this back gives one small linear system per city, with one unknown
per day: `(diag(stations) - A'A) levels = net`. `A` is the weighted station-by-day incidence matrix
(`attendance`), with `1 / sqrt(n + 1)` wherever a station has a reading. Only `A'A` is needed, so
large cities are compressed per shard by QR decomposition until they fit in a single task. No
iteration over the readings is required.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.parsing import is_known_city
from plumeline.functions.ratings import is_plausible
from plumeline.operators.joins import Lookup
from plumeline.operators.partitioning import repartition_by_keys
from plumeline.sources.cleaning import has_key
from plumeline.workspace import checkpoint, checkpoint_with_metric

MAX_STATIONS_PER_TASK = 2_000

_INCIDENCE_SCHEMA = (
    "city string, station_id string, days array<int>, weights array<double>"
)
_LEVELS_SCHEMA = "city string, day int, stations long, avg_co2_ppm double, level double"

# Pickle this module's UDFs by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def estimate_sensor_offsets(station_days: DataFrame) -> DataFrame:
    """Return `reading_count` and `offset_ppm` per station and city, using plausible readings."""
    readings, levels = _fit(station_days)
    offset = F.sum(F.col("co2_ppm") - F.col("level")) / (F.count("*") + 1)
    return (
        Lookup(levels.select("city", "day", "level"), ["city", "day"])
        .attach(readings, spread_by=["station_id"])
        .groupBy("station_id", "city")
        .agg(
            F.count("*").alias("reading_count"),
            (F.round(offset, 6) + 0.0).alias("offset_ppm"),
        )
    )


def compute_corrected_city_means(station_days: DataFrame) -> DataFrame:
    """Return the raw `avg_co2_ppm` and offset-adjusted `corrected_co2_ppm` for each city-day.

    The raw mean shifts whenever a biased sensor misses a day; the corrected mean does not. Both
    are computed only from the readings included in the fit.
    """
    _, levels = _fit(station_days)
    return levels.select(
        "city",
        F.date_from_unix_date("day").alias("date"),
        F.col("stations").alias("station_count"),
        "avg_co2_ppm",
        F.col("level").alias("corrected_co2_ppm"),
    )


def _fit(station_days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the readings used in the fit and the fitted level for each city-day."""
    is_valid = has_key() & is_plausible("co2_ppm") & is_known_city(F.col("city"))
    reading = F.struct(F.unix_date("date").alias("day"), "co2_ppm")
    # A station has at most one reading per day, so the array size is bounded by the date range.
    grouped = station_days.where(is_valid).groupBy("station_id", "city")
    stations = checkpoint(
        grouped.agg(
            F.collect_list(reading).alias("series"),
            (F.count("*") + 1).alias("divisor"),
            F.sum("co2_ppm").alias("total"),
        )
    )
    readings = stations.select("*", F.inline("series")).drop("series")
    return readings, _estimate_city_day_levels(stations, readings)


def _estimate_city_day_levels(stations: DataFrame, readings: DataFrame) -> DataFrame:
    city_days = readings.groupBy("city", "day").agg(
        F.count("*").alias("stations"),
        F.avg("co2_ppm").alias("avg_co2_ppm"),
        F.sum(F.col("co2_ppm") - F.col("total") / F.col("divisor")).alias("net"),
    )
    city_days, num_days = checkpoint_with_metric(
        city_days, F.array_size(F.collect_set("day"))
    )
    attendance = stations.select(
        "city",
        "station_id",
        F.col("series.day").alias("days"),
        F.array_repeat(1 / F.sqrt("divisor"), F.array_size("series")).alias("weights"),
    )
    # A shard compresses to one row per day, so it needs several times that many rows to benefit.
    attendance = _compress_large_cities(
        attendance, max(MAX_STATIONS_PER_TASK, 4 * num_days)
    )
    # Both sides share lineage, so re-alias the columns to avoid an ambiguous `city` reference.
    attendance = repartition_by_keys(attendance.toDF(*attendance.columns), "city")
    cogrouped = (
        repartition_by_keys(city_days, "city")
        .groupBy("city")
        .cogroup(attendance.groupBy("city"))
    )
    return cogrouped.applyInArrow(_solve_levels, _LEVELS_SCHEMA)


def _compress_large_cities(attendance: DataFrame, max_rows: int) -> DataFrame:
    while True:
        shard_counts = attendance.groupBy("city").agg(
            F.ceil(F.count("*") / max_rows).alias("shards")
        )
        large_cities = Lookup(shard_counts.where("shards > 1"), ["city"])
        if large_cities.is_empty:
            return attendance
        tagged = large_cities.attach(attendance, spread_by=["station_id"])
        tagged = tagged.withColumn("shard", F.pmod(F.xxhash64("station_id"), "shards"))
        shards = tagged.where("shard IS NOT NULL").groupBy("city", "shard")
        unsharded = tagged.where("shard IS NULL").select(*attendance.columns)
        attendance = checkpoint(
            unsharded.unionByName(
                shards.applyInArrow(_compress_shard, _INCIDENCE_SCHEMA)
            )
        )


def _compress_shard(shard: pa.Table) -> pa.Table:
    days = np.unique(pc.list_flatten(shard["days"]))
    matrix = _build_incidence_matrix(shard, days)
    keys = shard.select(["city", "station_id"]).slice(0, len(matrix)).to_pydict()
    return pa.table({**keys, "days": [days] * len(matrix), "weights": list(matrix)})


def _solve_levels(city_days: pa.Table, attendance: pa.Table) -> pa.Table:
    """Solve one city's levels, using the Woodbury identity to reduce to min(stations, days) unknowns."""
    city_days = city_days.sort_by("day")
    station_counts = city_days["stations"].to_numpy()
    net = city_days["net"].to_numpy()
    matrix = _build_incidence_matrix(attendance, city_days["day"].to_numpy())
    scaled = matrix / station_counts
    correction = np.linalg.solve(np.eye(len(matrix)) - scaled @ matrix.T, scaled @ net)
    levels = net / station_counts + scaled.T @ correction
    return city_days.drop_columns("net").append_column("level", pa.array(levels))


def _build_incidence_matrix(attendance: pa.Table, days: np.ndarray) -> np.ndarray:
    """Build `A` with one column per day. If it is tall, return its R factor, which preserves `A'A`."""
    row_indices = pc.list_parent_indices(attendance["days"].combine_chunks())
    col_indices = np.searchsorted(days, pc.list_flatten(attendance["days"]))
    matrix = np.zeros((len(attendance), len(days)))
    matrix[row_indices, col_indices] = pc.list_flatten(attendance["weights"])
    return np.linalg.qr(matrix, mode="r") if len(matrix) > len(days) else matrix
