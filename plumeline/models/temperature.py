"""Leave-one-out estimation of daily station temperatures."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.dates import date_literal
from plumeline.functions.parsing import is_known_city
from plumeline.functions.ratings import null_if_implausible
from plumeline.models.linear import fit_linear
from plumeline.operators.joins import Lookup
from plumeline.schemas import CITY_DAY, STATION_DAY
from plumeline.workspace import checkpoint, checkpoint_with_metric

# Leave-one-out means subtract a row's value from a total. Integer thousandths of a degree make
# this exact, so the value cannot leak into its own estimate through floating-point error.
_FIXED_POINT_SCALE = 1000

_BASE_COLUMNS = ["weather_id", *STATION_DAY, "temp_c"]


def estimate_temperatures(weather: DataFrame, learn_before: date) -> DataFrame:
    """Return an `estimate` for each station-day with no temperature or after the training period.

    The baseline (`guess`) is the same-day mean of the city's other stations plus the station's mean
    offset from them. Without peers, it falls back to linear interpolation between the station's
    nearest observations, then to the network mean. A linear model predicts a correction to the
    baseline from the remaining features.
    """
    temperature = F.col("temp_c")
    is_training = temperature.isNotNull() & (F.col("date") < date_literal(learn_before))
    df = weather.withColumn("temp_c", null_if_implausible("temp_c"))
    df, network_mean = checkpoint_with_metric(
        df.select(*_BASE_COLUMNS, "city", is_training.alias("teaches")),
        F.avg(F.when(F.col("teaches"), temperature)),
    )
    peer_mean, offset, interpolated, baseline = map(
        F.col, ("peers", "offset", "between", "guess")
    )
    features = {
        "offset_used": F.when(peer_mean.isNotNull(), offset),
        "towards_own_days": interpolated - baseline,
        "towards_own_mean": F.when(peer_mean.isNull(), F.col("own_mean") - baseline),
    }
    examples = checkpoint(
        _with_station_history(_with_peer_mean(df))
        .withColumn(
            "guess",
            F.coalesce(
                peer_mean + offset, peer_mean, interpolated, F.lit(network_mean or 0.0)
            ),
        )
        .withColumns(features)
        .fillna(0.0, list(features))
        .select(*_BASE_COLUMNS, "teaches", "guess", *features)
    )
    correction = fit_linear(
        examples.where("teaches"), list(features), temperature - baseline
    )
    return examples.where("NOT teaches").select(
        *_BASE_COLUMNS, (baseline + correction).alias("estimate")
    )


def _with_peer_mean(df: DataFrame) -> DataFrame:
    """Add `peers`, the mean temperature of the other stations in the same city on that day."""
    scaled = _to_fixed_point(F.col("temp_c"))
    city_days = df.where(is_known_city(F.col("city"))).groupBy(*CITY_DAY)
    totals = city_days.agg(
        F.sum(scaled).alias("city_sum"), F.count(scaled).alias("city_count")
    )
    joined = Lookup(totals, CITY_DAY).attach(df, spread_by=["station_id"])
    return joined.withColumn(
        "peers", _leave_one_out_mean(scaled, F.col("city_sum"), F.col("city_count"))
    )


def _with_station_history(df: DataFrame) -> DataFrame:
    """Add `between` (interpolated), `own_mean` and the peer `offset` from the station's other days.

    Training rows only use other training rows, so held-out values cannot leak into the model.
    """
    window = Window.partitionBy("station_id")
    temperature = F.col("temp_c")
    is_training = F.col("teaches")

    def training_mean(value: Column) -> Column:
        scaled = _to_fixed_point(F.when(is_training, value))
        return _leave_one_out_mean(
            scaled, F.sum(scaled).over(window), F.count(scaled).over(window)
        )

    def nearest_observation(order: Column) -> Column:
        observed = F.when(
            temperature.isNotNull(), F.struct("date", "temp_c", "teaches")
        )
        preceding_window = window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.last(observed, ignorenulls=True).over(preceding_window)

    before = F.col("before")
    after = F.when(F.col("after.teaches") | ~is_training, F.col("after"))
    fraction = F.datediff("date", before.date) / F.datediff(after.date, before.date)
    interpolated = before.temp_c + (after.temp_c - before.temp_c) * fraction
    history = {
        "before": nearest_observation(F.asc("date")),
        "after": nearest_observation(F.desc("date")),
        "own_mean": training_mean(temperature),
        "offset": training_mean(temperature - F.col("peers")),
    }
    return df.withColumns(history).withColumn(
        "between", F.coalesce(interpolated, before.temp_c, after.temp_c)
    )


def _to_fixed_point(degrees: Column) -> Column:
    return F.rint(degrees * _FIXED_POINT_SCALE).cast("long")


def _leave_one_out_mean(value: Column, total: Column, count: Column) -> Column:
    other_count = count - value.isNotNull().cast("long")
    return F.try_divide(
        total - F.coalesce(value, F.lit(0)), other_count * _FIXED_POINT_SCALE
    )
