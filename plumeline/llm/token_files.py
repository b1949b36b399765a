"""On-disk storage of token ids in a format that can be memory-mapped for training.

A dataset is a folder of shards in Arrow's IPC file format: a stream of record batches, followed by
a footer with their offsets. Each row is one fixed-length sequence:

    input_ids       fixed_size_list<uint16 or uint32>   the documents' token ids, concatenated
    attention_mask  fixed_size_list<bool>               false where a shard's last row is padded
    doc_ids         list<int64>                         the documents that start in this row
    doc_offsets     list<int32>                         their start offsets within the row

`manifest.json` lists the shards in order. It is written last and references only the files of
successful task attempts, so a lost executor leaves at worst an orphaned file.
"""

import json
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from plumeline.filesystem import Location
from plumeline.llm.batches import Columns, map_batches, iter_text_chunks
from plumeline.llm.documents import select_texts
from plumeline.llm.id_ranges import IdRanges
from plumeline.llm.ragged import Ragged
from plumeline.llm.tokenization import LibraryEncoder

MANIFEST = "manifest.json"

TOKENS_PER_BATCH = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shards: int | None = None,
) -> None:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    `folder` must be accessible to all executors through PyArrow. At most `shards` files are
    written, by default one per shuffle partition. An existing manifest is overwritten.

    A null or empty text produces only `end_id`, and a long text spans as many rows as needed.
    Rows are deduplicated by `doc_id`, rows with a null id are dropped, and other columns are
    ignored. Empty input produces a dataset with no shards.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    location = Location(spark, folder)
    location.make_folder()
    folder = location.absolute()
    encoder = LibraryEncoder(tokenizer_path)
    layout = {
        "sequence_length": sequence_length,
        "rows_per_batch": math.ceil(TOKENS_PER_BATCH / sequence_length),
        "id_type": (
            "uint16" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "uint32"
        ),
    }
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = (
            (
                chunk["doc_id"].to_numpy(),
                broadcast_encoder.value.encode(texts).append(end_id),
            )
            for chunk, texts in iter_text_chunks(batches)
        )
        if first := next(encoded, None):
            name = (
                f"shard-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.arrow"
            )
            yield [name], [
                _write_shard(f"{folder}/{name}", chain([first], encoded), **layout)
            ]

    ranges = IdRanges.of(texts, shards)
    sorted_df = texts.repartitionById(len(ranges), ranges.index()).sortWithinPartitions(
        "doc_id"
    )
    # Only one small row per file is collected to the driver.
    shard_rows = map_batches(
        sorted_df, write_shard, "file string, n_tokens long"
    ).collect()
    manifest = {
        **layout,
        "end_id": end_id,
        "shards": [row.asDict() for row in sorted(shard_rows)],
    }
    location.child(MANIFEST).write_text(json.dumps(manifest, indent=1))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    The token ids are encoded as little-endian uint32 and include the end-of-document id.
    """
    dataset = TokenDataset(Location(spark, folder).absolute())
    broadcast_dataset = spark.sparkContext.broadcast(dataset)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            token_offset = broadcast_dataset.value.first_tokens[shard]
            for doc_ids, ids in broadcast_dataset.value.documents(shard):
                ids_uint32 = Ragged(ids.values.astype("<u4"), ids.offsets)
                yield doc_ids, token_offset + ids.starts, ids.lengths, ids_uint32.to_binary()
                token_offset += len(ids.values)

    shards = spark.range(len(dataset.files), numPartitions=max(1, len(dataset.files)))
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenDataset:
    """Random access to a dataset's sequences without Spark. Local files are memory-mapped."""

    def __init__(self, folder: str):
        with _open_input_file(f"{folder}/{MANIFEST}") as source:
            manifest = json.loads(source.read())
        self.sequence_length = manifest["sequence_length"]
        self.files = [f"{folder}/{shard['file']}" for shard in manifest["shards"]]
        sizes = [shard["n_tokens"] for shard in manifest["shards"]]
        self.first_tokens = [0, *accumulate(sizes)]
        self._first_rows = [
            0,
            *accumulate(-(-size // self.sequence_length) for size in sizes),
        ]
        self._rows_per_batch = manifest["rows_per_batch"]
        self._latest: tuple[int, pa.ipc.RecordBatchFileReader] | None = None

    def __len__(self) -> int:
        return self._first_rows[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        if not 0 <= index < len(self):
            raise IndexError(f"there is no sequence {index} among {len(self)}")
        shard = bisect_right(self._first_rows, index) - 1
        batch_index, row = divmod(index - self._first_rows[shard], self._rows_per_batch)
        batch = self._reader(shard).get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, shard: int) -> Iterator[tuple[np.ndarray, Ragged]]:
        """Yield a shard's document ids and their tokens, one batch at a time."""
        reader = self._reader(shard)
        buffer = _TokenBuffer()
        for batch_index in range(reader.num_record_batches):
            batch = reader.get_batch(batch_index)
            ids, mask, doc_ids, offsets = (
                column.flatten().to_numpy(zero_copy_only=False)
                for column in batch.columns
            )
            rows = batch["doc_ids"].value_parent_indices().to_numpy()
            buffer.add(ids[mask], doc_ids, rows * self.sequence_length + offsets)
            # The last buffered document may continue in the next batch.
            is_last = batch_index == reader.num_record_batches - 1
            if flush_size := buffer.size if is_last else buffer.starts[-1]:
                ids, doc_ids, starts = buffer.take(flush_size)
                yield doc_ids, Ragged(ids, np.append(starts, flush_size))

    def _reader(self, shard: int) -> pa.ipc.RecordBatchFileReader:
        if not self._latest or self._latest[0] != shard:
            self._latest = shard, pa.ipc.open_file(_open_input_file(self.files[shard]))
        return self._latest[1]


class _TokenBuffer:
    """A FIFO token buffer that tracks document ids and their start offsets."""

    def __init__(self):
        self.size = 0
        self.starts = self._doc_ids = np.empty(0, np.int64)
        self._parts: list[np.ndarray] = []

    def add(self, ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> None:
        self._parts.append(ids)
        self._doc_ids = np.append(self._doc_ids, doc_ids)
        self.starts = np.append(self.starts, self.size + starts)
        self.size += len(ids)

    def take(self, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Remove the first `count` tokens and return them as `(ids, doc_ids, starts)`."""
        ids = np.concatenate(self._parts) if len(self._parts) > 1 else self._parts[0]
        n_docs = np.searchsorted(self.starts, count)
        result = ids[:count], self._doc_ids[:n_docs], self.starts[:n_docs]
        self._parts, self._doc_ids = [ids[count:]], self._doc_ids[n_docs:]
        self.starts, self.size = self.starts[n_docs:] - count, self.size - count
        return result


def _write_shard(
    path: str,
    encoded: Iterable[tuple[np.ndarray, Ragged]],
    sequence_length: int,
    rows_per_batch: int,
    id_type: str,
) -> int:
    """Write one shard and return its token count."""
    schema = pa.schema(
        {
            "input_ids": pa.list_(pa.type_for_alias(id_type), sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_offsets": pa.list_(pa.int32()),
        }
    )

    def build_batch(
        ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
    ) -> pa.RecordBatch:
        padded = np.pad(ids.astype(id_type), (0, -len(ids) % sequence_length))
        mask = np.arange(len(padded)) < len(ids)
        list_offsets = np.searchsorted(
            starts, np.arange(0, len(padded) + 1, sequence_length)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, sequence_length),
            pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            pa.ListArray.from_arrays(list_offsets, doc_ids),
            pa.ListArray.from_arrays(list_offsets, starts % sequence_length),
        ]
        return pa.record_batch(columns, names=schema.names).cast(schema)

    filesystem, path = _resolve_file_system(path)
    buffer = _TokenBuffer()
    n_tokens = 0
    batch_tokens = rows_per_batch * sequence_length
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for doc_ids, ids in encoded:
            buffer.add(ids.values, doc_ids, ids.starts)
            n_tokens += len(ids.values)
            while buffer.size > batch_tokens:
                writer.write_batch(build_batch(*buffer.take(batch_tokens)))
        writer.write_batch(build_batch(*buffer.take(buffer.size)))
    return n_tokens


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_file_system(uri)
    return (
        pa.memory_map(path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(path)
    )


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Spark-style URI to a PyArrow file system and path."""
    if ":/" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), safe=":/@"))
