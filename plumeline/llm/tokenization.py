"""Tokenization with a cache that avoids re-encoding common words.

A tokenizer encodes each word independently. Texts are therefore split into fragments at guaranteed
pre-tokenizer boundaries, and each worker caches the token ids of the fragments it has seen.
"""

import json
import os
import string
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plumeline.llm.ragged import Ragged
from plumeline.llm.words import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    SPACE,
    sliding_uint64,
    mix64,
    translate,
)

# The pre-tokenizer config of tokenizers that drop whitespace, as it appears in `tokenizer.json`.
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = bytes(chr(code) in string.ascii_letters for code in range(256))
_IS_DELIMITER = bytes(chr(code) in ",.;:!?\n" for code in range(256))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """Encodes texts with a `tokenizer.json` file. Broadcast it: only the file's text is sent."""

    def __init__(self, path: str):
        self.source = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.source)
        added_tokens = config["added_tokens"]
        self.vocabulary_size = max(
            [len(config["model"]["vocab"]), *(t["id"] + 1 for t in added_tokens)]
        )
        self._may_cut = _supports_word_splitting(config)
        # Whitespace before an added token ends a text segment, so it is split differently.
        word_start_bytes = _NON_SPACE_LEAD_BYTES - {
            token["content"].encode()[0] for token in added_tokens
        }
        self._is_solid = bytes(code in word_start_bytes for code in range(256))

    @abstractmethod
    def encode_fragments(self, fragments: list[str]) -> Ragged:
        """Encode each fragment as an independent text and return its token ids."""

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as uint32 token ids without adding special tokens."""
        starts = self._fragment_starts(texts)
        fragments = Ragged(texts.values, np.append(starts, len(texts.values)))
        ids = self._memory.recall(fragments, self.encode_fragments)
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)])

    @cached_property
    def _memory(self) -> "FragmentMemory":
        return FragmentMemory()

    def _fragment_starts(self, texts: Ragged) -> np.ndarray:
        """Find split points before a word's leading space and between a letter and a delimiter."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[:-2] = (data[:-1] == SPACE) & translate(
                data[1:], self._is_solid
            ).view(bool)
            after_word = translate(data[:-1], _IS_LETTER) & translate(
                data[1:], _IS_DELIMITER
            )
            is_boundary[1:-1] |= after_word.view(bool)
            # Don't split at a text's last byte: its lookahead byte belongs to the next text.
            is_boundary[texts.offsets[1:] - 1] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary[:-1])


class LibraryEncoder(Encoder):
    """Encodes with the `tokenizers` library, with truncation and padding disabled."""

    def encode_fragments(self, fragments: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            fragments, add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        return Ragged.of_lengths(
            flat_ids, np.fromiter(map(len, ids), np.int64, len(ids))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class FragmentMemory:
    """A fixed-size cache (about 80 MB) mapping short fragments to their token ids.

    A key packs the fragment's bytes and length into two integers, so there are no false hits. The
    cache is two-way set-associative: the first slot keeps the earliest fragment, which is likely
    a common one, and the second holds the most recent.
    """

    MAX_KEY_BYTES = 15

    def __init__(self, slot_bits: int = 21, max_ids: int = 1 << 23):
        self._slot_bits = slot_bits
        self._max_ids = max_ids
        self._clear()

    def recall(self, fragments: Ragged, encode) -> Ragged:
        """Return each fragment's token ids, calling `encode` once for all cache misses."""
        if self._used > self._max_ids:
            self._clear()
        low, high = self._keys(fragments)
        slots, packed_spans = self._find(low, high)
        starts = packed_spans >> 16
        counts = packed_spans & 0xFFFF

        misses = np.flatnonzero(packed_spans < 0)
        uncached = fragments.to_binary().take(misses).dictionary_encode()
        ids = encode(uncached.dictionary.cast(pa.large_string()).to_pylist())
        indices = uncached.indices.to_numpy()
        starts[misses], counts[misses] = (
            self._store(ids.values) + ids.starts[indices],
            ids.lengths[indices],
        )

        misses = misses[high[misses] >> 56 <= self.MAX_KEY_BYTES]
        packed_spans = (starts[misses] << 16 | counts[misses]).astype(np.uint64)
        self._slots[slots[misses]] = np.column_stack(
            [low[misses], high[misses], packed_spans]
        )
        return Ragged.of_spans(self._ids, starts, counts)

    def _clear(self) -> None:
        self._slots = np.zeros((1 << self._slot_bits, 3), np.uint64)
        self._ids = np.empty(2 * self._max_ids, np.uint32)
        self._used = 0

    def _keys(self, fragments: Ragged) -> tuple[np.ndarray, np.ndarray]:
        windows = sliding_uint64(fragments.values, beyond=8)
        starts = fragments.starts
        lengths = np.minimum(fragments.lengths, self.MAX_KEY_BYTES + 1)
        low = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        high = windows[starts + 8] & LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
        return low, high | lengths.astype(np.uint64) << 56

    def _find(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot and the packed offset and count of its ids (-1 on a miss)."""
        slots = (
            mix64(low + high * GOLDEN_GAMMA) >> (65 - self._slot_bits) << 1
        ).astype(np.int64)
        first = self._slots.take(slots, axis=0)
        packed_spans = first[:, 2].astype(np.int64)
        misses = np.flatnonzero((first[:, 0] != low) | (first[:, 1] != high))
        slots[misses] += first[misses, 1] != 0
        second = self._slots.take(slots[misses], axis=0)
        is_hit = (second[:, 0] == low[misses]) & (second[:, 1] == high[misses])
        packed_spans[misses] = np.where(is_hit, second[:, 2].astype(np.int64), -1)
        return slots, packed_spans

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return start


def _supports_word_splitting(config: dict) -> bool:
    """Return whether splitting is known to preserve token ids. If not, texts are encoded whole."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def is_safe_normalizer(normalizer: dict) -> bool:
        collapses_spaces = normalizer == {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return normalizer["type"] in ("NFC", "Lowercase") or (
            collapses_spaces and drops_spaces
        )

    def is_safe_token(token: dict) -> bool:
        has_delimiter = any(
            code == SPACE or _IS_DELIMITER[code] for code in token["content"].encode()
        )
        options = ("lstrip", "rstrip", "single_word", "normalized")
        return not has_delimiter and not any(map(token.get, options))

    *splitters, last = get_steps(config["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    if (
        last["type"] != "ByteLevel"
        or last["add_prefix_space"]
        or config["model"].get("dropout")
    ):
        return False
    drops_spaces = splitters == [_WORD_SPLITTER]
    return (
        (drops_spaces or (not splitters and last.get("use_regex", True)))
        and all(map(is_safe_normalizer, get_steps(config["normalizer"], "normalizers")))
        and all(map(is_safe_token, config["added_tokens"]))
    )
