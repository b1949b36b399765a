"""Byte-pair encoding and decoding with the vocabulary and merges of a `tokenizer.json` file.

A short word is a contiguous array of its parts, beside an array with the merge rank of each
boundary between them. The lowest rank is found by a scan, its boundary is deleted, and only the
two neighbouring ranks are looked up anew. Words with equally many parts take each step together.

The `tokenizers` library supplies only the file's rules for normalising and splitting text, as
those depend on its Unicode tables. Merging and decoding are done here.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumeline.llm.batches import Columns, map_batches, map_texts
from plumeline.llm.documents import select_texts
from plumeline.llm.ragged import Ragged, find_sorted
from plumeline.llm.tokenization import Encoder

# Scanning is quadratic in word length, so longer words use a heap instead.
MAX_SHORT_WORD_LENGTH = 48

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_FIRST_UNUSED_CODE_POINT = 256 + len(_NON_PRINTABLE_BYTES)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Return each `doc_id` with its token `ids`, plus the `decoded` text if `decode` is set.

    Special tokens are not added, but any that appear literally in a text are mapped to their IDs.
    Null and empty texts produce no tokens, and nothing is truncated. Rows are deduplicated by
    `doc_id`, rows with a null ID are dropped, other columns are ignored, and empty input produces
    no rows.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))

    def encode_chunk(chunk: pa.RecordBatch, texts: Ragged) -> Columns:
        ids = codec.value.encode(texts)
        return [
            chunk["doc_id"],
            ids.to_lists(),
            *([codec.value.decode(ids)] if decode else []),
        ]

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return map_texts(select_texts(docs), encode_chunk, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each `doc_id` with the `decoded` text of its `ids`, including special tokens.

    Null and out-of-vocabulary token IDs are skipped. A null array decodes to an empty string.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            id_lists = batch["ids"]
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            ids = Ragged.of_lengths(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths
            )
            yield batch["doc_id"], codec.value.decode(ids)

    df = encoded.select("doc_id", F.col("ids").cast("array<long>"))
    return map_batches(df, decode_batches, "doc_id long, decoded string")


class MergeRules:
    """BPE merge rules, given as pairs of token IDs in rank order."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self._never = len(pairs)
        self._pairs, self._ranks = pairs[order], np.append(order, self._never)
        self._merged = merged

    def apply(self, words: Ragged) -> Ragged:
        """Merge each word's symbols until no rule applies, breaking rank ties left to right."""
        lengths = words.lengths
        result = np.full(len(words.values), -1)
        self._merge_short(words, result)
        for start, length in zip(
            *(
                array[lengths > MAX_SHORT_WORD_LENGTH]
                for array in (words.starts, lengths)
            )
        ):
            symbols = self._merge_long(words.values[start : start + length].tolist())
            result[start : start + len(symbols)] = symbols
        return Ragged(result, words.offsets).where(result >= 0)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        return self._ranks[find_sorted(self._pairs, pairs.ravel())].reshape(pairs.shape)

    def _merge_short(self, words: Ragged, result: np.ndarray) -> None:
        """Merge each short word and write its final symbols to `result` at the word's offset.

        Words are batched by length, longest first. Each merge shortens a word by one symbol, which
        moves it into the next batch.
        """
        lengths = words.lengths
        max_length = int(lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=1))
        offsets = np.empty(0, np.int64)
        symbols = np.empty((0, max_length), np.int64)
        ranks = np.empty((0, max_length - 1), np.int64)
        for length in range(max_length, 0, -1):
            new_offsets = words.starts[lengths == length]
            new_symbols = words.values[new_offsets[:, None] + np.arange(length)]
            offsets = np.concatenate([offsets, new_offsets])
            symbols = np.concatenate([symbols, new_symbols])
            ranks = np.concatenate(
                [ranks, self._rank(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            done = ranks.min(axis=1, initial=self._never) == self._never
            result[offsets[done, None] + np.arange(length)] = symbols[done]
            if length > 1:
                offsets = offsets[~done]
                symbols, ranks = self._merge_once(symbols[~done], ranks[~done])

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each word and recompute the adjacent ranks."""
        num_words, length = symbols.shape
        word_indices = np.arange(num_words)
        best_pair = ranks.argmin(axis=1)
        symbols[word_indices, best_pair + 1] = self._merged[
            ranks[word_indices, best_pair]
        ]
        keep_mask = np.arange(length) != best_pair[:, None]
        symbols = symbols[keep_mask].reshape(num_words, length - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(num_words, length - 2)
        for neighbour in (best_pair - 1, best_pair):
            in_bounds = (neighbour >= 0) & (neighbour < length - 2)
            rows = word_indices[in_bounds]
            cols = neighbour[in_bounds]
            ranks[rows, cols] = self._rank(symbols[rows, cols], symbols[rows, cols + 1])
        return symbols, ranks

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge a long word using a heap and a linked list, in the same order as `_merge_short`.

        Symbols removed by a merge are marked with -1.
        """
        length = len(symbols)
        prev_index = list(range(-1, length))
        next_index = list(range(1, length + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or symbols[left] < 0 or next_index[left] == length:
                return None
            return self._rank_of_pair.get(
                symbols[left] << 32 | symbols[next_index[left]]
            )

        heap = sorted(
            (rank, left)
            for left in range(length)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            right = next_index[left]
            symbols[left], symbols[right] = int(self._merged[rank]), -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for neighbour in (prev_index[left], left):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [symbol for symbol in symbols if symbol >= 0]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


class BytePairCodec(Encoder):
    """A byte-level BPE tokenizer with an optional end-of-word suffix."""

    def __init__(self, path: str):
        super().__init__(path)
        config = json.loads(self.source)
        model = config["model"]
        decoder = config["decoder"] or {"type": "ByteLevel"}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        is_byte_level = '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or not is_byte_level
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        if decoder["type"] != "ByteLevel":
            raise ValueError(
                f"{path} has a decoder of the unknown type {decoder['type']}"
            )

    def encode_fragments(self, fragments: list[str]) -> Ragged:
        vocabulary = self._vocabulary
        fragment_words = [vocabulary.words_of(fragment) for fragment in fragments]
        ids = vocabulary.merges.apply(
            vocabulary.letters([word for words in fragment_words for word in words])
        )
        word_offsets = np.cumsum([0, *map(len, fragment_words)])
        return Ragged(ids.values, ids.offsets[word_offsets])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to text. If no decoder is configured, join the tokens with spaces."""
        vocabulary = self._vocabulary
        valid_ids = ids.where((ids.values >= 0) & (ids.values < self.vocabulary_size))
        token_bytes = vocabulary.spellings.take(valid_ids.values)
        tokens = pa.LargeListArray.from_arrays(valid_ids.offsets, token_bytes)
        if not vocabulary.decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @cached_property
    def _vocabulary(self) -> "_Vocabulary":
        return _Vocabulary(json.loads(self.source), self.vocabulary_size)


class _Vocabulary:
    """Lookup tables that each worker builds from the tokenizer config.

    Each added token is represented as a one-character word using an otherwise unused code point.
    """

    def __init__(self, config: dict, vocab_size: int):
        model = config["model"]
        vocab = model["vocab"]
        added_tokens = {t["content"]: t["id"] for t in config["added_tokens"]}
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeRules(*np.array(rules, np.int64).reshape(-1, 3).T)

        self._added = {
            token: chr(_FIRST_UNUSED_CODE_POINT + n)
            for n, token in enumerate(added_tokens)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        alphabet = list(map(chr, range(_FIRST_UNUSED_CODE_POINT)))
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    *(vocab.get(char + suffix, -1) for char in alphabet),
                    *added_tokens.values(),
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )

        preprocessor_config = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalise = (
            preprocessor.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

        self.decodes_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self.spellings = pa.array(
            [self._spelling(id_to_token.get(n, "")) for n in range(vocab_size)]
        )

    def words_of(self, text: str) -> list[str]:
        words = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                words.append(self._added[segment])
            else:
                words += [word for word, _ in self._split(self._normalise(segment))]
        return words

    def letters(self, words: list[str]) -> Ragged:
        """Return each word's initial symbol IDs, one per byte, skipping out-of-vocabulary bytes."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = Ragged.of_lengths(
            self._inner_ids[code_points], np.fromiter(map(len, words), np.int64)
        )
        last_indices = symbols.offsets[1:] - 1
        symbols.values[last_indices] = self._final_ids[code_points[last_indices]]
        return symbols.where(symbols.values >= 0)

    def _spelling(self, token: str) -> bytes:
        if self.decodes_bytes and all(char in _CHAR_TO_BYTE for char in token):
            return bytes(map(_CHAR_TO_BYTE.get, token))
        return token.encode()
