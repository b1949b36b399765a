"""Base class for streaming jobs: landing directory, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumeline.events import log_event
from plumeline.schemas import Table


class StreamJob(ABC):
    """A job that reads Parquet files from `<landing_dir>/<table name>` and writes under `path`.

    Spark reprocesses a micro-batch that failed before it was committed to the checkpoint, so
    `process` must be idempotent.
    """

    tables: ClassVar[tuple[Table, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, landing_dir: str, path: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.path = path

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the stream that feeds `process`, given one input stream for each of `tables`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def landing(self, table: Table) -> str:
        """Return the landing directory for `table`."""
        return f"{self.landing_dir}/{table.name}"

    def start(
        self, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint, reading at most `max_files` per table per batch.

        If `every` is a trigger interval such as '10 minutes', the query keeps running. Otherwise
        it stops after processing the files that are currently available.
        """
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        streams = [
            self.spark.readStream.schema(table.schema).load(
                self.landing(table), "parquet", **options
            )
            for table in self.tables
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(self._process_and_log)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, max_files: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(max_files=max_files).awaitTermination()

    def _process_and_log(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, batch_id)
        log_event(
            "batch_processed", job=type(self).__name__, path=self.path, batch=batch_id
        )
