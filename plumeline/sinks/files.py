"""Parquet and CSV writers that overwrite a directory and count rows during the write."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.filesystem import Location
from plumeline.sources.csv_files import CSV_DIALECT

# Limit the file size: fields may contain line breaks, and multiline CSV is not splittable.
_MAX_CSV_ROWS_PER_FILE = 2_000_000


def write_parquet(rows: DataFrame, path: str) -> int:
    """Overwrite `path` with `rows` as Parquet and return the row count."""
    return _overwrite(rows, path, "parquet")


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite `path` with `rows` as CSV with a header and return the row count.

    Sort order is preserved within each file, and across files in file name order.
    """
    return _overwrite(
        rows, path, "csv", **CSV_DIALECT, maxRecordsPerFile=_MAX_CSV_ROWS_PER_FILE
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist yet."""
    paths = [path] if Location(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths)


def _overwrite(rows: DataFrame, path: str, file_format: str, **options: object) -> int:
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.mode("overwrite").format(file_format).options(**options).save(
        path
    )
    return observation.get["rows"]
