"""Forecast each city's mean CO2 one day ahead."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.dates import date_literal
from plumeline.functions.ratings import is_plausible
from plumeline.models.linear import fit_linear
from plumeline.schemas import CITY_DAY
from plumeline.workspace import checkpoint

# Lag feature windows as inclusive (start, end) days ago. Each is compared with the previous day.
_LAG_WINDOWS = {
    "two_days_ago": (2, 2),
    "a_week_ago": (7, 7),
    "eight_days_ago": (8, 8),
    "last_week": (7, 1),
    "last_eight_weeks": (56, 1),
}


def forecast_co2(station_days: DataFrame, learn_before: date) -> DataFrame:
    """Return `forecast`, `actual` and `previous` CO2 for each city-day on or after `learn_before`.

    A single linear model for all cities predicts the day-over-day change from the weekday and from
    lagged means relative to the previous day. This captures the weekend dip and mean reversion.
    Features only use readings from before the forecast date.
    """
    daily_means = (
        station_days.where(F.col("date").isNotNull() & is_plausible("co2_ppm"))
        .groupBy(*CITY_DAY)
        .agg(F.avg("co2_ppm").alias("actual"))
    )
    previous = _lagged_mean(1, 1)
    features = {
        name: F.coalesce(_lagged_mean(*lags) - previous, F.lit(0.0))
        for name, lags in _LAG_WINDOWS.items()
    }
    features |= {
        f"weekday_{day}": (F.weekday("date") == day).cast("double") for day in range(6)
    }
    examples = checkpoint(
        daily_means.withColumns({"previous": previous, **features}).dropna()
    )
    is_training = F.col("date") < date_literal(learn_before)
    change = F.col("actual") - F.col("previous")
    predicted_change = fit_linear(examples.where(is_training), list(features), change)
    forecast = (F.col("previous") + predicted_change).alias("forecast")
    return examples.where(~is_training).select(
        *CITY_DAY, "actual", "previous", forecast
    )


def _lagged_mean(max_lag: int, min_lag: int) -> Column:
    city_window = Window.partitionBy("city").orderBy(F.unix_date("date"))
    return F.avg("actual").over(city_window.rangeBetween(-max_lag, -min_lag))
