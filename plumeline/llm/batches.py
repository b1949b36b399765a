"""Run vectorised code inside Spark tasks on batches of bounded byte size."""

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline.llm.ragged import Ragged, run_starts

Columns = Sequence[np.ndarray | pa.Array | list]

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` with `mapInArrow`. It must yield plain columns in `schema` order."""
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for columns in func(batches):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Ragged], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Call `func` with each chunk of rows and the bytes of its `text` column."""
    return map_batches(
        df,
        lambda batches: (func(*chunk) for chunk in iter_text_chunks(batches)),
        schema,
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield chunks of about `CHUNK_BYTES` of text to limit memory use. Texts are never split."""
    for batch in batches:
        offsets = Ragged.of_bytes(batch["text"]).offsets
        start = 0
        while start < batch.num_rows:
            num_rows = (
                int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES)) - start
            )
            chunk = batch.slice(start, min(num_rows, CHUNK_ROWS))
            yield chunk, Ragged.of_bytes(chunk["text"])
            start += chunk.num_rows


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int = 0
) -> Iterator[pa.Table]:
    """Split rows sorted by `key` at group boundaries.

    Each yielded table contains a single group or about `target_bytes` of data.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0.0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        bytes_per_row = batch.nbytes / batch.num_rows
        continues_group = bool(buffer) and buffer[-1][key][-1].as_py() == keys[0]
        offset = 0
        for group_start in run_starts(keys)[int(continues_group) :].tolist():
            if buffered_bytes + (group_start - offset) * bytes_per_row > target_bytes:
                yield pa.Table.from_batches([*buffer, batch[offset:group_start]])
                buffer = []
                buffered_bytes = 0.0
                offset = group_start
        buffer.append(batch[offset:])
        buffered_bytes += (batch.num_rows - offset) * bytes_per_row
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_arrow_array(
    column: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.Array):
        return column.cast(arrow_type)
    if isinstance(column, np.ndarray) and column.dtype == np.uint64:
        column = column.view(np.int64)  # Spark has no unsigned type for hashes.
    return pa.array(column, arrow_type)


def _release_memory() -> None:
    """Return freed pages to the OS so reused workers don't retain earlier tasks' peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _prepare_workers(spark: SparkSession) -> None:
    """Add this package to local workers' PYTHONPATH and default to a small Arrow batch size."""
    environment = spark.sparkContext.environment
    paths = list(filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)))
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
