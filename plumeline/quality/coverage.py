"""Station-day coverage and gap detection for each feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.dates import day_count
from plumeline.operators.days import date_spine
from plumeline.operators.series import date_ordered_window, with_run_ids
from plumeline.operators.stacking import union_by_name
from plumeline.plans.grid import station_date_grid
from plumeline.plans.selection import DEFAULT_WINDOW_DAYS
from plumeline.schemas import STATION_DAY
from plumeline.sources.cleaning import has_key


def reported_days(df: DataFrame) -> DataFrame:
    """Return the distinct station-days present in a feed."""
    return df.where(has_key()).select(*STATION_DAY).distinct()


def rows_per_calendar_day(weather: DataFrame) -> DataFrame:
    """Return `weather_rows` and `station_count` for every date in range, including empty dates."""
    counts = weather.groupBy("date").agg(
        F.count("*").alias("weather_rows"),
        F.count_distinct("station_id").alias("station_count"),
    )
    return date_spine(weather).join(counts, "date", "left").fillna(0)


def missing_days(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the days without weather per registered station, over the feed's full date range."""
    expected = station_date_grid(stations.select("station_id"), weather)
    return expected.join(reported_days(weather), STATION_DAY, "left_anti")


def build_backfill_windows(
    missing: DataFrame, max_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Group each station's `missing` days into the fewest contiguous windows up to `max_days`."""
    runs = with_run_ids(missing, "station_id", max_step_days=1).groupBy(
        "station_id", "run"
    )
    gaps = runs.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    offsets = F.sequence(
        F.lit(0), F.datediff("last_date", "first_date"), F.lit(max_days)
    )
    start = F.date_add("first_date", "offset")
    windows = gaps.withColumn("offset", F.explode(offsets)).select(
        "station_id",
        start.alias("date_from"),
        F.least(F.date_add(start, max_days - 1), "last_date").alias("date_to"),
    )
    return windows.withColumn("days", day_count("date_from", "date_to"))


def integrity_summary(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row with the null temperature counts, date range and `missing_days` count.

    That count is the grid size minus the covered station-days, which avoids building the grid.
    """
    days_per_station = (
        reported_days(weather).groupBy("station_id").agg(F.count("*").alias("days"))
    )
    station_coverage = stations.select("station_id").join(
        days_per_station, "station_id", "left"
    )
    metrics = union_by_name(
        weather.agg(
            F.count_if(F.col("temp_c").isNull()).alias("null_temp_c"),
            F.count_if(F.col("temp_f").isNull()).alias("null_temp_f"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        ),
        station_coverage.agg(
            F.count("*").alias("stations"), F.sum("days").alias("covered")
        ),
    )
    totals = metrics.agg(*[F.max(name).alias(name) for name in metrics.columns]).fillna(
        0
    )
    expected = F.col("stations") * F.coalesce(
        day_count("first_date", "last_date"), F.lit(0)
    )
    summary = totals.withColumn("missing_pairs", expected - F.col("covered"))
    return summary.drop("stations", "covered")


def find_outages(df: DataFrame) -> DataFrame:
    """Return the date gaps between each station's consecutive reports."""
    previous_date = F.lag("date").over(date_ordered_window("station_id"))
    gaps = reported_days(df).select(
        "station_id",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
    )
    return gaps.withColumn("gap_days", day_count("gap_start", "gap_end")).where(
        "gap_days > 0"
    )


def feed_counts(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Count reading and weather rows per station-day in either feed, including null keys."""
    combined = union_by_name(
        readings.select(*STATION_DAY, F.lit(True).alias("is_reading")),
        weather.select(*STATION_DAY, F.lit(False).alias("is_reading")),
    )
    return combined.groupBy(*STATION_DAY).agg(
        F.count_if("is_reading").alias("reading_rows"),
        F.count_if(~F.col("is_reading")).alias("weather_rows"),
    )


def daily_join_coverage(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Count matched and unmatched station-days per date.

    `joined_rows` is the row count of a left join of readings to weather without deduplication.
    """
    has_air = F.col("reading_rows") > 0
    has_weather = F.col("weather_rows") > 0
    joined_rows = F.col("reading_rows") * F.greatest("weather_rows", F.lit(1))
    per_date = feed_counts(readings, weather).groupBy("date")
    return per_date.agg(
        F.count_if(has_air & has_weather).alias("matched"),
        F.count_if(~has_weather).alias("air_only"),
        F.count_if(~has_air).alias("weather_only"),
        F.sum(joined_rows).alias("joined_rows"),
    )


def completeness(
    stations: DataFrame, readings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count the days covered by each feed for every station in any input.

    `completeness` is the fraction of days from a station's first to last date that have both feeds.
    """
    has_date = F.col("date").isNotNull()
    has_air = has_date & (F.col("reading_rows") > 0)
    has_weather = has_date & (F.col("weather_rows") > 0)
    registered_stations = stations.select("station_id", F.lit(True).alias("listed"))
    counts = (
        union_by_name(feed_counts(readings, weather), registered_stations)
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            (F.count("listed") > 0).alias("registered"),
            F.count_if(has_air).alias("air_days"),
            F.count_if(has_weather).alias("weather_days"),
            F.count_if(has_air & has_weather).alias("both_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    total_days = day_count("first_date", "last_date")
    return counts.withColumn("completeness", F.col("both_days") / total_days)
