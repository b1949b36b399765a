"""Streaming jobs that monitor station liveness and weather data quality."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.concurrency import run_concurrently
from plumeline.functions.parsing import is_blank
from plumeline.functions.ratings import aqi_bucket
from plumeline.operators.dedup import keep_last
from plumeline.quality.validation import with_weather_violations
from plumeline.schemas import (
    AIR_QUALITY,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    WEATHER,
    struct_of,
)
from plumeline.sinks.files import read_parquet_or_empty, write_parquet
from plumeline.sinks.upsert_table import UpsertTable
from plumeline.sources.cleaning import clean, has_key
from plumeline.streaming.job import StreamJob


class StationStatus(StreamJob):
    """Tracks each station's latest reading, AQI category and last load time.

    The streaming aggregation keeps one row per station in Spark's state store. It emits only
    the stations that a batch updated, and those are upserted into the output table.
    """

    tables = (AIR_QUALITY,)
    output_mode = "update"

    _BUCKETS = 16

    _SCHEMA = struct_of(
        station_id=TEXT,
        row_count=LONG,
        last_loaded_at=TIMESTAMP,
        last_date=DATE,
        aqi=DOUBLE,
        aqi_bucket=TEXT,
    )

    def transform(self, *streams: DataFrame) -> DataFrame:
        readings = clean(*streams).where(has_key())
        latest_day_first = F.struct(-F.unix_date("date"), "reading_id")
        status = readings.groupBy("station_id").agg(
            F.count("*").alias("row_count"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.max("date").alias("last_date"),
            F.min_by("aqi", latest_day_first).alias("aqi"),
        )
        return status.withColumn("aqi_bucket", aqi_bucket(F.col("aqi")))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table().merge(
            batch_df, lambda df: keep_last(df, ["station_id"], ["row_count"])
        )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        bucket = F.pmod(F.hash("station_id"), F.lit(self._BUCKETS)).cast("string")
        path = f"{self.path}/status"
        return UpsertTable(
            self.spark, path, self._SCHEMA, ["station_id"], "bucket", bucket
        )


class WeatherValidation(StreamJob):
    """Routes weather rows to `<path>/accepted` or `<path>/quarantine` and counts them by load hour.

    Each batch writes its own partition of each table, so a retry overwrites only that partition.
    """

    tables = (WEATHER,)

    _COUNTS = ("accepted", "bad_key", "out_of_range", "null_temp_c")

    def transform(self, *streams: DataFrame) -> DataFrame:
        bad_key = F.col("date").isNull() | is_blank(F.col("station_id"))
        reason = F.when(bad_key, "bad_key").when(~F.col("is_valid"), "out_of_range")
        validated = with_weather_violations(clean(*streams))
        return validated.withColumn("reason", reason).drop("is_valid")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reason, zero = F.col("reason"), F.lit(0)
        # Avoid `date_trunc`, which converts via the session time zone and is affected by DST gaps.
        time_parts = [
            extract("loaded_at") for extract in (F.year, F.month, F.day, F.hour)
        ]
        hourly = batch_df.groupBy(
            F.make_timestamp_ntz(*time_parts, zero, zero).alias("hour_start")
        ).agg(
            F.count_if(reason.isNull()).alias("accepted"),
            F.count_if(reason == "bad_key").alias("bad_key"),
            F.count_if(reason == "out_of_range").alias("out_of_range"),
            F.count_if(F.col("temp_c").isNull()).alias("null_temp_c"),
        )
        outputs = {
            "accepted": batch_df.where(reason.isNull()).drop("reason", "violations"),
            "quarantine": batch_df.where(reason.isNotNull()),
            "hourly": hourly,
        }
        writes = {
            name: partial(write_parquet, df, f"{self.path}/{name}/load={batch_id}")
            for name, df in outputs.items()
        }
        run_concurrently(self.spark, **writes)

    def result(self) -> DataFrame:
        schema = struct_of(hour_start=TIMESTAMP, **dict.fromkeys(self._COUNTS, LONG))
        by_hour = read_parquet_or_empty(
            self.spark, f"{self.path}/hourly", schema
        ).groupBy("hour_start")
        return by_hour.agg(*[F.sum(name).alias(name) for name in self._COUNTS])
