"""A log-frequency Bloom filter: approximate counts in a few bits per key.

See Talbot and Osborne, "Smoothed Bloom filter language models" (EMNLP 2007). A count is quantised
to a level on a logarithmic scale, and the filter stores the items (key, 1) through (key, level). A
lookup probes successive levels until one is absent. Errors are one-sided: a level can only be
overestimated, and each additional level of error requires another false positive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, map_batches
from plumeline.llm.words import GOLDEN_GAMMA, mix64

# Each item sets six bits in one 64-bit cell, so a probe needs a single memory read. At this many
# bits per item, the false positive rate is about 1 in 200.
BITS_PER_ITEM = 16

_CELLS_PER_SHARD = 1 << 18

# 4,096 bitmasks with three random bits set. Each item's mask combines two of them.
_RANDOM_HASHES = mix64(np.arange(3 << 12, dtype=np.uint64) + GOLDEN_GAMMA).reshape(
    3, -1
)
_THREE_BIT_MASKS = np.bitwise_or.reduce(np.uint64(1) << (_RANDOM_HASHES & 63))


@dataclass(frozen=True)
class LogScale:
    """Floating-point-style quantisation of counts, with `2^precision` levels per doubling."""

    precision: int

    def level(self, count: Column) -> Column:
        """Return the 1-based quantisation level of a positive count."""
        shift = self._shift(count)
        leading_bits = F.call_function("shiftright", count, shift)
        return (shift * (1 << self.precision) + leading_bits).cast("int")

    def rounded(self, count: Column) -> Column:
        """Round a positive count to its dequantised value, the midpoint of its level."""
        bin_width = F.pow(2, self._shift(count))
        return F.floor(count / bin_width) * bin_width + (bin_width - 1) / 2

    def count(self, levels: np.ndarray) -> np.ndarray:
        """Dequantise each level to its midpoint. Level 0 maps to 0."""
        all_levels = np.arange(levels.max(initial=0) + 1)
        shifts = np.maximum((all_levels >> self.precision) - 1, 0)
        midpoints = (all_levels - (shifts << self.precision) + 0.5) * 2.0**shifts - 0.5
        return midpoints[levels]

    def _shift(self, count: Column) -> Column:
        return F.greatest(bit_length(count) - 1 - self.precision, F.lit(0))


def bit_length(count: Column) -> Column:
    """Return the bit length of a positive count, avoiding the rounding error of a logarithm."""
    return F.length(F.bin(count))


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A sharded Bloom filter with one row of `cells` per shard. A key's items share one shard."""

    cells: np.ndarray

    @classmethod
    def build(cls, entries: DataFrame, items: int) -> "LogFrequencyFilter":
        """Build a filter from the `key` and `level` columns. `items` is the sum of all levels.

        Each task builds one shard, so only the finished filter is collected to the driver.
        """
        num_cells = max(1, math.ceil(items * BITS_PER_ITEM / 64))
        num_shards = math.ceil(num_cells / _CELLS_PER_SHARD) | 1
        shard_size = math.ceil(num_cells / num_shards)

        def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            shard_filter = cls(np.zeros((1, shard_size), np.uint64))
            shard_id = None
            for batch in batches:
                keys = batch["key"].to_numpy()
                shard_filter.add(keys, batch["level"].to_numpy())
                shard_id = int(keys[0] % num_shards)
            if shard_id is not None:
                yield [shard_id], [shard_filter.cells.tobytes()]

        partition_id = F.pmod("key", F.lit(num_shards)).cast("int")
        partitioned = entries.select("key", "level").repartitionById(
            num_shards, partition_id
        )
        bloom_filter = cls(np.zeros((num_shards, shard_size), np.uint64))
        for batch in (
            map_batches(partitioned, build_shard, "shard int, cells binary")
            .toArrow()
            .to_batches()
        ):
            for shard_id, shard_cells in zip(*batch.columns):
                bloom_filter.cells[shard_id.as_py()] = np.frombuffer(
                    shard_cells.as_buffer(), np.uint64
                )
        return bloom_filter

    def add(self, keys: np.ndarray, levels: np.ndarray) -> None:
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            cell_indices, masks = self._items(self._shard_starts(keys), keys, level)
            np.bitwise_or.at(self.cells.ravel(), cell_indices, masks)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's level by counting consecutive successful probes."""
        levels = np.zeros(len(keys), np.int64)
        active = np.arange(len(keys))
        shard_starts = self._shard_starts(keys)
        level = 0
        while len(active):
            level += 1
            cell_indices, masks = self._items(shard_starts, keys, level)
            hits = ((self.cells.take(cell_indices) & masks) == masks).nonzero()[0]
            active = active.take(hits)
            shard_starts = shard_starts.take(hits)
            keys = keys.take(hits)
            levels[active] = level
        return levels

    def _shard_starts(self, keys: np.ndarray) -> np.ndarray:
        num_shards, shard_size = self.cells.shape
        return keys % num_shards * shard_size

    def _items(
        self, shard_starts: np.ndarray, keys: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell index and bitmask for each key at `level`."""
        hashes = mix64(
            keys.view(np.uint64) + np.uint64(level * int(GOLDEN_GAMMA) % 2**64)
        )
        cell_offsets = ((hashes >> 32) * np.uint64(self.cells.shape[1]) >> 32).view(
            np.int64
        )
        signed_hashes = hashes.view(np.int64)
        masks = _THREE_BIT_MASKS.take(signed_hashes & 0xFFF) | _THREE_BIT_MASKS.take(
            signed_hashes >> 12 & 0xFFF
        )
        return shard_starts + cell_offsets, masks
