"""Suffix array (SA-IS) and longest common prefix (LCP) construction for one shard of bytes.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (DCC
2009), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (CPM 2009).
"""

import numpy as np

from plumeline.llm.ragged import lengths_to_offsets, run_starts, span_indices
from plumeline.llm.words import sliding_uint64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of `data` in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, in text order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous
    position. Only the remaining (irreducible) positions need a byte comparison.
    """
    size = len(data)
    phi = np.empty(size, np.int32)
    phi[suffix_array] = np.append(size, suffix_array[:-1])
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (phi[1:] != phi[:-1] + 1) | (data[:-1] != data[phi[1:] - 1])
    positions = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[positions] = positions + _match_lengths(data, positions, phi[positions])
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build a suffix array with SA-IS. `text` needs two or more symbols and a unique trailing 0."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)
    l_pass = _InducedSortPass(text, ~is_s_type)
    s_pass = _InducedSortPass(text.max() - text, is_s_type)
    is_leftmost_l = np.append(False, ~is_s_type[1:] & is_s_type[:-1])

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the L-type and S-type suffixes, each in the order induced by the LMS seeds."""
        l_suffixes = l_pass.induce(seeds)
        return l_suffixes, np.append(
            seeds[:1], s_pass.induce(l_suffixes[is_leftmost_l[l_suffixes]][::-1])[::-1]
        )

    lms_by_symbol = np.sort(text[lms].astype(np.int64) << 32 | lms).astype(np.int32)
    _, partially_sorted = induce(lms_by_symbol)
    seeds = partially_sorted[is_lms[partially_sorted]]
    names = _name_lms_substrings(
        text, lms, (np.cumsum(is_lms, dtype=np.int32) - 1)[seeds]
    )
    if names.max() + 1 < len(names):
        seeds = lms[_sort_suffixes(names)].astype(np.int32)

    # Among suffixes with the same first symbol, L-type sorts before S-type.
    l_suffixes, s_suffixes = induce(seeds)
    is_s_slot = np.zeros(len(text), bool)
    is_s_slot[
        np.arange(len(s_suffixes)) + np.cumsum(l_pass.sizes)[text[s_suffixes]]
    ] = True
    suffix_array = np.empty(len(text), np.int32)
    suffix_array[is_s_slot], suffix_array[~is_s_slot] = s_suffixes, l_suffixes
    return suffix_array


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). Runs of one symbol take their last type."""
    starts = run_starts(text)
    run_is_s_type = np.append(np.diff(text[starts]) > 0, True)
    return np.repeat(run_is_s_type, np.diff(starts, append=len(text)))


def _name_lms_substrings(
    text: np.ndarray, lms: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring by its dense rank; equal ones share a name."""
    starts = lms[lms_order]
    lengths = np.diff(lms, append=lms[-1])[lms_order] + 1
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[candidates]
    left, right = (
        text[span_indices(starts[candidates + step], sizes)] for step in (0, 1)
    )
    is_new = np.arange(len(lms_order)) > 0
    is_new[candidates + 1] = np.logical_or.reduceat(
        left != right, lengths_to_offsets(sizes)[:-1]
    )
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = np.cumsum(is_new)
    return names


class _InducedSortPass:
    """One induced-sorting pass, which sorts the suffixes in `type_mask` into their `buckets`."""

    def __init__(self, buckets: np.ndarray, type_mask: np.ndarray):
        self._buckets = buckets
        self._bucket_before = np.append(
            np.int32(-1), np.where(type_mask[:-1], buckets[:-1], -1)
        )
        self._wanted = type_mask
        self.sizes = np.bincount(self._bucket_before + 1, minlength=buckets.max() + 2)[
            1:
        ]

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Scan the buckets, inserting each predecessor of this pass's type at its bucket head.

        All slots before the first empty one are final, so they are processed as one batch. Each
        slot is processed once, so the work is linear apart from a small sort per batch.
        """
        seed_buckets = self._buckets[seeds]
        heads = lengths_to_offsets(
            self.sizes + np.bincount(seed_buckets, minlength=len(self.sizes))
        )
        slots = np.full(heads[-1], -1, np.int32)
        slots[np.arange(len(seeds)) + np.cumsum(self.sizes)[seed_buckets]] = seeds

        cursor = 0
        lookahead = 1024
        indices = np.arange(len(slots))
        while cursor < len(slots):
            batch = slots[cursor : cursor + lookahead]
            if batch[first_empty := batch.argmin()] < 0:
                batch = batch[:first_empty]
            cursor = cursor + len(batch)
            lookahead = 2 * len(batch) + 1024
            targets = self._bucket_before.take(batch)
            selected = (targets >= 0).nonzero()[0]
            keys = np.left_shift(targets.take(selected), 32, dtype=np.int64) | selected
            keys.sort()
            targets = keys >> 32
            dest_slots = (
                heads.take(targets)
                + indices[: len(keys)]
                - targets.searchsorted(targets)
            )
            slots[dest_slots] = batch.take(keys & 0xFFFFFFFF) - 1
            heads[targets] = dest_slots + 1
        return slots[self._wanted[slots]]


def _match_lengths(
    data: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, doubling the comparison window each round."""
    windows, size = sliding_uint64(data), len(data)
    limits = size - np.maximum(left_pos, right_pos)
    lengths = _count_equal_low_bytes(windows[left_pos] ^ windows[right_pos])
    active, width = np.flatnonzero(lengths == 8), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(width)
        left, right = (
            windows[np.minimum(pos[active, None] + offsets, size)]
            for pos in (left_pos, right_pos)
        )
        diffs = left ^ right
        first = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(active)), first]
        lengths[active] += np.where(
            first_diff, 8 * first + _count_equal_low_bytes(first_diff), 8 * width
        )
        active, width = (
            active[(first_diff == 0) & (lengths[active] < limits[active])],
            2 * width,
        )
    return np.minimum(lengths, limits)


def _count_equal_low_bytes(diffs: np.ndarray) -> np.ndarray:
    return (np.bitwise_count((diffs - 1) & ~diffs) >> 3).astype(np.int64)
