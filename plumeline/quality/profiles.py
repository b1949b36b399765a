"""Source data profiling: missing values, duplicates, arrival delays and imputation counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.parsing import city_or_unknown
from plumeline.operators.dedup import keep_last
from plumeline.operators.medians import exact_medians, unpivot_measures
from plumeline.operators.stacking import union_by_name
from plumeline.plans.enrichment import deduplicate_readings, deduplicate_shares
from plumeline.schemas import READING_MEASURES, STATION_DAY, WEATHER_MEASURES
from plumeline.sources.cleaning import cleaned_columns, has_key


def count_missing_values(raw: DataFrame) -> DataFrame:
    """Count the nulls and unparseable values in each column of a raw table."""
    typed_columns = cleaned_columns(raw)
    row_count = F.count("*")
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - F.count(name)).alias("null_count"),
            (F.count(name) - F.count(typed_columns.get(name, name))).alias(
                "unreadable_count"
            ),
        )
        for name in raw.columns
    ]
    return raw.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def measure_medians(*tables: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Return the count and exact median of each given measure, including those with no values."""
    medians = exact_medians(
        union_by_name(*[unpivot_measures(df, names) for df, names in tables])
    )
    measure_col = F.explode(F.lit([name for _, names in tables for name in names]))
    measures = medians.sparkSession.range(1, numPartitions=1).select(
        measure_col.alias("measure")
    )
    return measures.join(medians, "measure", "left").fillna({"value_count": 0})


def find_duplicate_station_days(readings: DataFrame) -> DataFrame:
    """Find station-days with multiple readings and flag where keeping the first loses the AQI.

    `versions` counts distinct (AQI, CO2) pairs, so 1 means the same values were re-sent.
    """
    versions = readings.groupBy(*STATION_DAY, *READING_MEASURES).agg(
        F.count("*").alias("rows"),
        F.min("reading_id").alias("first_id"),
        F.max("reading_id").alias("last_id"),
    )
    station_days = versions.groupBy(*STATION_DAY).agg(
        F.min("first_id").alias("kept_reading_id"),
        F.sum("rows").alias("row_count"),
        F.max("last_id").alias("last_reading_id"),
        F.count("*").alias("versions"),
        (F.min_by("aqi", "first_id").isNull() & (F.count("aqi") > 0)).alias(
            "loses_aqi"
        ),
    )
    return station_days.where("row_count > 1").select(
        "kept_reading_id",
        *STATION_DAY,
        "row_count",
        "last_reading_id",
        "versions",
        "loses_aqi",
    )


def correction_effects(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify how each station-day's latest correction affects the reading used in the KPIs.

    `effect` is 'adds' for a new station-day, 'erases' if a value becomes null, 'changes' for any
    other difference in AQI or CO2, and 'repeats' otherwise.
    """

    def prefix_measures(df: DataFrame, id_column: str, prefix: str) -> DataFrame:
        measures = [F.col(name).alias(f"{prefix}_{name}") for name in READING_MEASURES]
        return df.select(*STATION_DAY, id_column, *measures)

    latest_updates = keep_last(updates.where(has_key()), STATION_DAY, ["update_id"])
    is_erased = is_changed = F.lit(False)
    for name in READING_MEASURES:
        old = F.col(f"old_{name}")
        new = F.col(f"new_{name}")
        is_erased |= old.isNotNull() & new.isNull()
        is_changed |= ~old.eqNullSafe(new)
    effect = (
        F.when(F.col("reading_id").isNull(), "adds")
        .when(is_erased, "erases")
        .when(is_changed, "changes")
        .otherwise("repeats")
    )
    current = prefix_measures(deduplicate_readings(readings), "reading_id", "old")
    joined = prefix_measures(latest_updates, "update_id", "new").join(
        current, STATION_DAY, "left"
    )
    return joined.withColumn("effect", effect)


def arrival_delays(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and cumulative share of rows per feed and arrival delay in days."""
    delay = F.datediff(F.to_date("loaded_at"), "date").alias("delay_days")
    tagged = [
        df.select(F.lit(name).alias("source"), delay) for name, df in feeds.items()
    ]
    delays = union_by_name(*tagged).dropna()
    counts = delays.groupBy("source", "delay_days").agg(F.count("*").alias("row_count"))
    window = Window.partitionBy("source")
    running_total = F.sum("row_count").over(window.orderBy("delay_days"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("row_count").over(window)
    )


def count_imputed_values(station_days: DataFrame, shares: DataFrame) -> DataFrame:
    """Count the nulls in `station_days` that median imputation would fill, per city and measure."""
    null_counts = [
        F.count_if(F.col(name).isNull()).alias(f"filled_{name}")
        for name in WEATHER_MEASURES
    ]
    cities = station_days.groupBy("city").agg(
        F.count("*").alias("station_days"),
        F.count_if(F.col("weather_rows") == 0).alias("no_weather"),
        *null_counts,
    )
    share_filled = F.col("renewable_share").isNull().alias("share_filled")
    return cities.join(deduplicate_shares(shares), "city", "left").select(
        *cities.columns, share_filled
    )


def find_cities_missing_share(weather: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the cities whose renewable share would be imputed with the median, and the reason.

    `near_line_no` is the first line whose city name differs only in case or padding. It is always
    one of the first two spellings of the normalized name, so only those are compared.
    """
    city = city_or_unknown("city").alias("city")
    normalized_city = F.lower(F.trim("city")).alias("folded")
    deduplicated_shares = deduplicate_shares(shares)
    reason = F.when(F.col("line_no").isNull(), "not_listed").otherwise("not_numeric")
    cities_without_share = (
        weather.groupBy(city)
        .agg(F.count("*").alias("weather_rows"))
        .join(deduplicated_shares, "city", "left")
        .where(F.col("renewable_share").isNull())
        .select("city", reason.alias("reason"), "weather_rows", normalized_city)
    )
    spellings = (
        deduplicated_shares.select(
            normalized_city, F.col("city").alias("spelling"), "line_no"
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("folded").orderBy("line_no"))
        )
        .where("rank <= 2")
    )
    near_match_line = F.min(
        F.when(F.col("spelling") != F.col("city"), F.col("line_no"))
    )
    joined = cities_without_share.join(spellings, "folded", "left")
    return joined.groupBy("city", "reason", "weather_rows").agg(
        near_match_line.alias("near_line_no")
    )
