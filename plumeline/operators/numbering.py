"""Global row numbering without shuffling the data into a single partition."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.schemas import LONG, struct_of
from plumeline.workspace import checkpoint


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add `id_column` if it is missing, with ids that increase in the current row order."""
    if id_column in df.columns:
        return df
    # Checkpoint to keep the ids stable, since recomputation could assign different ones.
    return checkpoint(df.select(F.monotonically_increasing_id().alias(id_column), "*"))


def with_sorted_row_numbers(
    df: DataFrame, order_by: list[str], output_column: str
) -> DataFrame:
    """Add `output_column` with 1-based row numbers, sorted ascending by `order_by`."""
    return _number_by_chunk(
        df.orderBy(*order_by), F.spark_partition_id(), output_column
    )


def with_file_order_row_numbers(df: DataFrame, output_column: str) -> DataFrame:
    """Add 1-based row numbers, ordered by file path and then by position within the file.

    `df` must come directly from a file reader.
    """
    block_key = F.format_string(
        "%s\t%020d", "_metadata.file_path", "_metadata.file_block_start"
    )
    return _number_by_chunk(df, block_key, output_column)


def _number_by_chunk(df: DataFrame, chunk_key: Column, output_column: str) -> DataFrame:
    """Number rows by adding a per-chunk offset to ids that are consecutive within each chunk."""
    with_ids = checkpoint(
        df.withColumns(
            {"_chunk": chunk_key, output_column: F.monotonically_increasing_id()}
        )
    )
    # Only one row per partition or file block is collected and broadcast.
    chunk_stats = (
        with_ids.groupBy("_chunk").agg(F.min(output_column), F.count("*")).collect()
    )
    chunk_ids, offsets, next_number = [], [], 1
    for chunk_id, first_id, row_count in sorted(chunk_stats):
        chunk_ids.append(chunk_id)
        offsets.append(next_number - first_id)
        next_number += row_count
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_chunk": chunk_ids, "_shift": offsets}),
        struct_of(_chunk=with_ids.schema["_chunk"].dataType, _shift=LONG),
    )
    with_offsets = with_ids.join(F.broadcast(offsets_df), "_chunk")
    return with_offsets.withColumn(
        output_column, F.col(output_column) + F.col("_shift")
    ).drop("_chunk", "_shift")
