"""Suffix sorting for a block of text within a single task."""

from collections.abc import Iterator

import numpy as np

from playlake.llm.batches import run_starts

# A difference cover: every remainder modulo the period is the difference of two of these numbers.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

# Maximum number of symbols compared per step.
_COMPARE_BATCH_SIZE = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    n = len(symbols)
    order = np.argsort(symbols)
    unresolved = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    keys, prefix_length = symbols[order], 1
    while len(unresolved):
        is_run_start = run_starts(keys)
        rank[order[unresolved]] = (
            np.maximum.accumulate(np.where(is_run_start, unresolved, 0)) + 1
        )
        unresolved = unresolved[_tie_mask(is_run_start)]
        starts = order[unresolved]
        keys = rank[starts] * (n + 1) + rank[np.minimum(starts + prefix_length, n)]
        key_order = np.argsort(keys)
        order[unresolved], keys, prefix_length = (
            starts[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in `order` and its predecessor.

    Symbols must be non-negative. If two adjacent suffixes continue a match that began one symbol earlier, their
    LCP is that match's length minus one. Only the remaining (irreducible) pairs are compared, which keeps the
    runtime near linear even for `a a a a ...`.
    """
    n = len(symbols)
    padded = np.append(symbols, -1)
    predecessor = np.empty(n, np.int64)
    predecessor[order] = np.append(n, order)[:-1]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        padded[predecessor[:-1]] == symbols[:-1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(n, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        padded, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends)[order] - order


def _match_lengths(
    padded: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    lengths = (padded[left_starts] == padded[right_starts]).astype(np.int64)
    matching, width = np.flatnonzero(lengths), 1
    while len(matching):
        width = max(1, min(2 * width, _COMPARE_BATCH_SIZE // len(matching)))
        offsets = lengths[matching, None] + np.arange(width)
        left, right = (
            padded.take(starts[matching, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        is_equal = left == right
        all_equal = is_equal.all(axis=1)
        lengths[matching] += np.where(all_equal, width, is_equal.argmin(axis=1))
        matching = matching[all_equal]
    return lengths


def _tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to runs longer than one."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


class BlockwiseSorter:
    """Sorts suffixes of UTF-8 bytes one bucket at a time (Kärkkäinen, "Fast BWT in small space", 2007).

    Ranks are precomputed only for the difference cover sample. Any two suffixes reach sampled positions at a
    common offset below `COVER_PERIOD`, so a tie of any length is resolved by comparing two ranks.
    """

    def __init__(self, data: np.ndarray):
        # UTF-8 never uses 255, so adding one frees 0 as the end-of-text sentinel.
        self._text = np.concatenate([data + 1, np.zeros(3 * COVER_PERIOD, np.uint8)])
        self._random = np.random.default_rng(0)
        remainders = np.arange(COVER_PERIOD)
        in_cover = np.isin(
            (remainders[:, None] + remainders) % COVER_PERIOD, DIFFERENCE_COVER
        )
        self._steps_to_cover = (in_cover[:, None] & in_cover).argmax(axis=2)
        self._cover_row = np.searchsorted(DIFFERENCE_COVER, remainders)
        sample = np.add.outer(
            DIFFERENCE_COVER, COVER_PERIOD * np.arange(len(data) // COVER_PERIOD + 2)
        )
        _, prefix_ranks = np.unique(
            self._view(f"S{COVER_PERIOD}")[sample.ravel()], return_inverse=True
        )
        self._ranks = np.empty(sample.shape, np.int64)
        self._ranks.ravel()[suffix_array(prefix_ranks)] = np.arange(sample.size)

    def buckets(self, starts: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffixes at `starts` in sorted order, in consecutive buckets of at most `bucket_size`."""
        pending = [starts]
        while pending:
            bucket = pending.pop()
            if len(bucket) > bucket_size:
                is_less = self._below(bucket, self._random.choice(bucket))
                pending += [bucket[~is_less], bucket[is_less]]
            elif len(bucket):
                yield self._sorted(bucket)

    def same_as_next(self, order: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix except the last shares its first `length` bytes with the next one."""
        return ~run_starts(self._view(f"S{length}")[order])[1:]

    def _view(self, dtype: str) -> np.ndarray:
        """Return a strided view of the text with one `dtype` value starting at each byte offset."""
        return np.ndarray(
            len(self._text) - np.dtype(dtype).itemsize + 1,
            dtype,
            self._text,
            strides=(1,),
        )

    def _break_tie(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        """Compare suffixes that share their first `COVER_PERIOD` bytes, returning -1, 0 or 1 for each pair."""
        steps = self._steps_to_cover[
            left_starts % COVER_PERIOD, right_starts % COVER_PERIOD
        ]
        left, right = (
            self._ranks[self._cover_row[pos % COVER_PERIOD], pos // COVER_PERIOD]
            for pos in (left_starts + steps, right_starts + steps)
        )
        return np.sign(left - right)

    def _below(self, starts: np.ndarray, pivot: np.int64) -> np.ndarray:
        words = self._view(">u8")
        is_less = np.zeros(len(starts), bool)
        unresolved = np.arange(len(starts))
        for depth in range(0, COVER_PERIOD, words.itemsize):
            suffix_words = words[starts[unresolved] + depth]
            pivot_word = words[pivot + depth]
            is_less[unresolved] = suffix_words < pivot_word
            unresolved = unresolved[suffix_words == pivot_word]
        is_less[unresolved] = self._break_tie(starts[unresolved], pivot) < 0
        return is_less

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first `COVER_PERIOD` bytes, then quicksort all tied runs at once by difference cover rank."""
        prefixes = self._view(f"S{COVER_PERIOD}")[starts]
        prefix_order = np.argsort(prefixes)
        order = starts[prefix_order]
        is_run_start = run_starts(prefixes[prefix_order])
        unresolved = np.flatnonzero(_tie_mask(is_run_start))
        while len(unresolved):
            tied = order[unresolved]
            run_ids = np.cumsum(is_run_start[unresolved]) - 1
            run_offsets = np.flatnonzero(is_run_start[unresolved])
            pivots = tied[
                self._random.integers(
                    run_offsets, np.append(run_offsets[1:], len(unresolved))
                )
            ]
            keys = 3 * run_ids + self._break_tie(tied, pivots[run_ids])
            key_order = np.argsort(keys, kind="stable")
            order[unresolved], is_run_start[unresolved] = tied[key_order], run_starts(
                keys[key_order]
            )
            unresolved = unresolved[_tie_mask(is_run_start[unresolved])]
        return order
