"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np

from plumeline.llm.ragged import Ragged, lengths_to_offsets, span_indices

SPACE = ord(" ")

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# `LOW_BYTE_MASKS[n]` selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Translation tables that lowercase A-Z and map word separators to a space.
_BYTES = [bytes([code]) for code in range(256)]
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte.lower() for byte in _BYTES)
ALPHANUMERIC_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


@dataclass(frozen=True)
class Words:
    """Word spans in lowercased `data`. Text `i` contains the words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, table: bytes = WHITESPACE_TABLE) -> "Words":
        data = translate(texts.values, table)
        in_word = data != SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends - starts, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> Ragged:
        """Return the 64-bit hashes of each text's words, in order."""
        return Ragged(hash_spans(self.data, self.starts, self.lengths), self.offsets)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through the lookup `table`."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def sliding_uint64(data: np.ndarray, beyond: int = 1) -> np.ndarray:
    """Return each 8-byte sliding window as a uint64, zero-padded for `beyond` extra positions."""
    padded = np.concatenate([data, np.zeros(beyond + 7, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a platform-independent 64-bit hash over all bytes of each span."""
    windows = sliding_uint64(data)
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = 8 * span_indices(1, extra_blocks)
    block_sizes = np.minimum(np.repeat(lengths[long_spans], extra_blocks) - offsets, 8)
    terms = mix64(
        windows[np.repeat(starts[long_spans], extra_blocks) + offsets]
        & LOW_BYTE_MASKS[block_sizes]
    )
    terms += offsets.astype(np.uint64) * GOLDEN_GAMMA
    hashes[long_spans] += np.add.reduceat(
        mix64(terms), lengths_to_offsets(extra_blocks)[:-1]
    )
    return mix64(hashes)
