"""Streaming jobs that upsert into tables keyed by station and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.parsing import city_or_unknown
from plumeline.jobs.upserts import READING_VALUES, StationDayStore
from plumeline.operators.stacking import union_by_name
from plumeline.schemas import (
    AIR_QUALITY,
    API_RESPONSES,
    DATE,
    DOUBLE,
    INT,
    LONG,
    READING_MEASURES,
    STATION_DAY,
    TEXT,
    WEATHER,
    WEATHER_MEASURES,
    struct_of,
)
from plumeline.sinks.dated_table import DatedTable
from plumeline.sinks.files import write_parquet
from plumeline.sources.cleaning import clean
from plumeline.sources.responses import ingest_responses
from plumeline.streaming.job import StreamJob
from plumeline.workspace import Workspace


class ReadingUpserts(StreamJob):
    """Upserts readings, keeping the one with the highest id for each station-day."""

    tables = (AIR_QUALITY,)

    def __init__(self, spark: SparkSession, landing_dir: str, path: str):
        super().__init__(spark, landing_dir, path)
        columns = {"reading_id": LONG, **READING_VALUES}
        self._store = StationDayStore(spark, path, ["reading_id"], **columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.upsert(batch_df, load=str(batch_id))

    def result(self) -> DataFrame:
        return self._store.read()


class ResponseUpserts(StreamJob):
    """Upserts the latest API record for each station-day.

    Responses that yield no records are written to `<path>/unusable`, with the reason. If
    `max_records` is set, a response's elements beyond that limit go to `<path>/records_over_limit`.
    """

    tables = (API_RESPONSES,)

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        path: str,
        max_records: int | None = None,
    ):
        super().__init__(spark, landing_dir, path)
        self._max_records = max_records
        value_columns = dict.fromkeys(["lat", "lon", *WEATHER_MEASURES], DOUBLE)
        columns = {"response_id": LONG, "position": INT, "city": TEXT, **value_columns}
        self._store = StationDayStore(
            spark, path, ["response_id", "position"], **columns
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark) as workspace:
            ingested = ingest_responses(batch_df, workspace, self._max_records)
            write_parquet(ingested.unusable, f"{self.path}/unusable/load={batch_id}")
            weather = ingested.set_overflow_aside(
                f"{self.path}/records_over_limit/load={batch_id}"
            )
            self._store.upsert(weather, load=str(batch_id))

    def result(self) -> DataFrame:
        return self._store.read()


class JoinedFeeds(StreamJob):
    """Joins each station-day's first reading to its first weather row, regardless of arrival order.

    A stored row has reading columns and weather columns, and a batch may fill or update either set.
    Unmatched weather rows stay in the table but are excluded from `result` until a reading arrives.
    """

    tables = (AIR_QUALITY, WEATHER)

    _READING_HALF = {"reading_id": LONG, **dict.fromkeys(READING_MEASURES, DOUBLE)}
    _WEATHER_HALF = {
        "weather_id": LONG,
        "city": TEXT,
        **dict.fromkeys(WEATHER_MEASURES, DOUBLE),
    }

    def __init__(self, spark: SparkSession, landing_dir: str, path: str):
        super().__init__(spark, landing_dir, path)
        schema = struct_of(
            station_id=TEXT, date=DATE, **self._READING_HALF, **self._WEATHER_HALF
        )
        self._table = DatedTable(spark, f"{path}/rows", schema, STATION_DAY)

    def transform(self, *streams: DataFrame) -> DataFrame:
        return union_by_name(*map(clean, streams))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.min_by(name, "reading_id").alias(name) for name in self._READING_HALF
        ]
        agg_exprs += [
            F.min_by(name, "weather_id").alias(name) for name in self._WEATHER_HALF
        ]
        self._table.merge_load(
            batch_df, lambda df: df.groupBy(*STATION_DAY).agg(*agg_exprs)
        )

    def result(self) -> DataFrame:
        joined = self._table.read().where(F.col("reading_id").isNotNull())
        with_city = joined.withColumn("city", city_or_unknown("city"))
        return with_city.select(
            "reading_id", *STATION_DAY, *READING_MEASURES, *self._WEATHER_HALF
        )
