"""Suffix and LCP array construction by external induced sorting (Bingmann, Fischer and Osipov, ALENEX 2013).

An LMS (leftmost S-type) position is one where the symbols stop decreasing and start to increase. Once the LMS suffixes
are sorted, two passes over a priority queue induce the order of the rest: popping a suffix pushes the one that starts
a symbol earlier, along with the length of its longest common prefix (LCP) with its neighbour. The LMS suffixes are
sorted by ranking the substrings between LMS positions and recursing on the reduced text of ranks, which is at most
half as long. The recursion stops when suffixes average only a few symbols.

Entries are popped in batches, cut off where a newly pushed entry could sort first. All arrays respect the memory budget
and spill to disk when large. Symbols are read from the memory-mapped text instead of being stored in queue entries.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from counterflow.llm import arrays
from counterflow.llm.spilling import MemoryBudget, SpillingQueue, SpillableArray

MAX_STRING_LENGTH = np.iinfo(np.int16).max - 1

# A key packs a bucket, a seed flag bit and a rank; a payload packs a position and an LCP length.
_RANK_BITS = 31
_HALF_BITS = 32
_LOW_HALF_MASK = 2**_HALF_BITS - 1
_KEY_BITS = 63
_SHORT_SUFFIX_LENGTH = 8

Suffixes = tuple[np.ndarray, np.ndarray]


def sort_suffixes(text: np.ndarray, budget: MemoryBudget) -> Suffixes:
    """Return the suffix array of `text` and the LCP length of each suffix with its predecessor.

    `text` is a concatenation of zero-terminated strings of positive symbols, each at most `MAX_STRING_LENGTH` long.
    A suffix stops at the end of its string, and equal suffixes are ordered by position.
    """
    if len(text) >= 2**_RANK_BITS:
        raise ValueError("A text of 2**31 symbols or more must be split into shards.")
    n_buckets = int(text.max(initial=0)) + 1
    ends = _find_string_ends(text, budget)
    if _total_suffix_length(ends, budget) <= _SHORT_SUFFIX_LENGTH * len(text):
        return _sort_short_suffixes(text, n_buckets, ends, budget)
    lms_positions = _find_lms_positions(text, budget)
    reduced_suffixes = sort_suffixes(
        _rank_substrings(text, n_buckets, lms_positions, lms_positions[1:], budget),
        budget,
    )
    starts, lcp = _induce_suffixes(
        text,
        n_buckets,
        _iter_sorted_lms_suffixes(text, lms_positions, reduced_suffixes, budget),
        budget,
        upwards=True,
    )
    l_type_suffixes = (
        (starts[block], lcp[block]) for block in budget.blocks(len(starts))
    )
    return _induce_suffixes(text, n_buckets, l_type_suffixes, budget, upwards=False)


def _find_string_ends(text: np.ndarray, budget: MemoryBudget) -> np.ndarray:
    ends = SpillableArray(np.int32, budget)
    for block in budget.blocks(len(text)):
        ends.append(block.start + np.flatnonzero(text[block] == 0))
    return ends.values


def _total_suffix_length(ends: np.ndarray, budget: MemoryBudget) -> int:
    total = 0
    for block in budget.blocks(len(ends)):
        lengths = np.diff(
            ends[block], prepend=ends[block.start - 1] if block.start else -1
        ).astype(np.int64)
        total += int(lengths @ (lengths - 1)) // 2
    return total


def _sort_short_suffixes(
    text: np.ndarray, n_buckets: int, ends: np.ndarray, budget: MemoryBudget
) -> Suffixes:
    """Sort short suffixes directly by ranking each one as a complete substring."""
    suffix_starts = SpillableArray(np.int32, budget)
    suffix_ends = SpillableArray(np.int32, budget)
    queue = SpillingQueue(budget)
    for block in budget.blocks(len(text)):
        positions = (block.start + np.flatnonzero(text[block])).astype(np.int32)
        suffix_starts.append(positions)
        suffix_ends.append(ends[ends.searchsorted(positions)])
    ranks = _rank_substrings(
        text, n_buckets, suffix_starts.values, suffix_ends.values, budget
    )
    for block in budget.blocks(len(ranks)):
        queue.push(
            _pack_queue_entries(
                ranks[block].astype(np.int64),
                suffix_starts.values[block],
                suffix_starts.values[block],
                0,
            )
        )

    suffix_array = SpillableArray(np.int32, budget)
    lcp_array = SpillableArray(np.int16, budget)
    prev_start = len(text) - 1
    for _, payloads in queue.drain():
        starts = payloads >> _HALF_BITS
        suffix_array.append(starts)
        lcp_array.append(
            _common_prefix_lengths(text, starts, np.append(prev_start, starts[:-1]))
        )
        prev_start = starts[-1]
    return suffix_array.values, lcp_array.values


def _find_lms_positions(text: np.ndarray, budget: MemoryBudget) -> np.ndarray:
    """Return the start of each run of equal symbols that is a local minimum, including string terminators."""
    lms_positions = SpillableArray(np.int32, budget)
    run_starts = np.zeros(0, np.int64)
    for block in budget.blocks(len(text)):
        symbols = np.append(text[block.start - 1], text[block])
        run_starts = np.append(
            run_starts[-2:], block.start + np.flatnonzero(symbols[1:] != symbols[:-1])
        )
        run_symbols = text[run_starts]
        lms_positions.append(
            run_starts[1:-1][
                (run_symbols[:-2] > run_symbols[1:-1])
                & (run_symbols[1:-1] < run_symbols[2:])
            ]
        )
    lms_positions.append(run_starts[-1:])
    return lms_positions.values


def _rank_substrings(
    text: np.ndarray,
    n_buckets: int,
    starts: np.ndarray,
    ends: np.ndarray,
    budget: MemoryBudget,
) -> np.ndarray:
    """Rank the substrings from `starts` to `ends` inclusive, a few symbols per sort pass. Terminators keep rank 0.

    Symbols increase after a substring's final LMS position, so it ranks above any longer substring it is a prefix of.
    """
    ranks = budget.zeros(len(starts), np.int32)
    pending = SpillableArray(np.int64, budget)
    for block in budget.blocks(len(starts)):
        ranks[block] = text[starts[block]] > 0
        pending.append(block.start + np.flatnonzero(ranks[block]))

    symbol_bits, depth = n_buckets.bit_length(), 0
    while len(pending.values):
        n_symbols = (_KEY_BITS - int(ranks.max()).bit_length()) // symbol_bits
        queue = SpillingQueue(budget)
        for block in budget.blocks(len(pending.values)):
            indices = pending.values[block]
            keys, block_starts, block_ends = (
                ranks[indices].astype(np.int64),
                starts[indices],
                ends[indices],
            )
            for positions in (
                block_starts + offset for offset in range(depth, depth + n_symbols)
            ):
                keys = keys << symbol_bits | np.where(
                    positions <= block_ends,
                    text.take(positions, mode="clip"),
                    np.int64(n_buckets),
                )
            queue.push(np.stack([keys, indices]).take(np.argsort(keys), axis=1))

        depth += n_symbols
        pending = SpillableArray(np.int64, budget)
        old_classes = _RunStartTracker()
        new_classes = _RunStartTracker()
        for keys, indices in queue.drain():
            ranks[indices] += new_classes.starts(keys) - old_classes.starts(
                keys >> n_symbols * symbol_bits
            )
            pending.append(indices[ends[indices] - starts[indices] + 1 >= depth])
    return ranks


def _iter_sorted_lms_suffixes(
    text: np.ndarray,
    lms_positions: np.ndarray,
    reduced_suffixes: Suffixes,
    budget: MemoryBudget,
) -> Iterator[Suffixes]:
    """Yield the string terminators, then the sorted suffixes of the reduced text mapped back to the original text."""
    for block in budget.blocks(len(lms_positions)):
        ends = lms_positions[block][text[lms_positions[block]] == 0]
        yield ends, np.zeros(len(ends), np.int16)
    (lms_indices, reduced_lcp), prev_start = reduced_suffixes, len(text) - 1
    for block in budget.blocks(len(lms_indices)):
        starts = lms_positions[lms_indices[block]]
        known_lcp = lms_positions[lms_indices[block] + reduced_lcp[block]] - starts
        yield starts, known_lcp + _common_prefix_lengths(
            text, starts + known_lcp, np.append(prev_start, starts[:-1]) + known_lcp
        )
        prev_start = starts[-1]


def _induce_suffixes(
    text: np.ndarray,
    n_buckets: int,
    seeds: Iterable[Suffixes],
    budget: MemoryBudget,
    upwards: bool,
) -> Suffixes:
    """Induce suffixes from sorted seeds and return them in reverse order, ready for the next pass.

    The upward pass induces L-type suffixes from LMS suffixes and returns only the L-type ones. The downward pass
    induces S-type suffixes from those and returns all suffixes. In each bucket, induced suffixes precede the seeds.
    """

    def to_buckets(symbols: np.ndarray) -> np.ndarray:
        return (
            symbols.astype(np.int64)
            if upwards
            else n_buckets - symbols.astype(np.int64)
        )

    queue, n_seeds = SpillingQueue(budget), 0
    for starts, lcp in seeds:
        ranks = np.arange(n_seeds, n_seeds + len(starts)) | 1 << _RANK_BITS
        queue.push(_pack_queue_entries(to_buckets(text[starts]), ranks, starts, lcp))
        n_seeds += len(starts)

    suffix_array = SpillableArray(np.int32, budget)
    lcp_array = SpillableArray(np.int16, budget)
    lcp_tracker = _InducedLcpTracker(n_buckets, budget)
    batch_size = budget.block
    prev_subbucket = -1
    prev_start = 0
    while (entries := queue.peek(batch_size)).size:
        subbuckets = entries[0] >> _RANK_BITS
        starts = entries[1] >> _HALF_BITS
        preceding_symbols = text[starts - 1]
        target_buckets = to_buckets(preceding_symbols)
        can_induce = (preceding_symbols > 0) & (2 * target_buckets >= subbuckets)
        is_out_of_order = subbuckets > 2 * np.minimum.accumulate(
            np.where(can_induce, target_buckets, n_buckets + 1)
        )
        n = int(is_out_of_order.argmax()) or len(subbuckets)
        queue.drop(n)
        batch_size = min(batch_size // 2 + 2 * n, budget.block)

        subbuckets = subbuckets[:n]
        starts = starts[:n]
        lcp = entries[1, :n].astype(np.int16)
        # The LCP of a bucket's first seed is relative to the previous seed, so recompute it after an induced suffix.
        first_seeds = np.flatnonzero(
            subbuckets ^ np.concatenate([[prev_subbucket], subbuckets[:-1]]) == 1
        )
        lcp[first_seeds] = _common_prefix_lengths(
            text,
            starts[first_seeds],
            np.where(first_seeds > 0, starts[first_seeds - 1], prev_start),
        )
        prev_subbucket = subbuckets[-1]
        prev_start = starts[-1]
        output_selector = subbuckets % 2 == 0 if upwards else slice(None)
        suffix_array.append(starts[output_selector])
        lcp_array.append(lcp[output_selector])

        inducers = np.flatnonzero(can_induce[:n])
        sorted_keys = np.sort(target_buckets[inducers] << _HALF_BITS | inducers)
        target_buckets = sorted_keys >> _HALF_BITS
        inducers = sorted_keys & _LOW_HALF_MASK
        ranks = lcp_tracker.n_popped + inducers
        queue.push(
            _pack_queue_entries(
                target_buckets,
                ranks,
                starts[inducers] - 1,
                lcp_tracker.advance(lcp, inducers, target_buckets),
            )
        )
    lcp_array.append(np.zeros(1, np.int16))
    return suffix_array.values[::-1], lcp_array.values[:0:-1]


def _pack_queue_entries(
    buckets: np.ndarray, ranks: np.ndarray, starts: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    return np.array(
        [
            buckets << _HALF_BITS | ranks,
            starts.astype(np.int64, copy=False) << _HALF_BITS | lcp,
        ]
    )


def _common_prefix_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left_starts), np.int16)
    matching = np.arange(len(left_starts))
    offset = 0
    while len(matching):
        symbols = text[left_starts[matching] + offset]
        matching = matching[
            (symbols == text[right_starts[matching] + offset]) & (symbols > 0)
        ]
        offset += 1
        lengths[matching] = offset
    return lengths


class _InducedLcpTracker:
    """Compute the LCP of adjacent suffixes in a bucket as one plus the minimum LCP popped between their inducers.

    Popped values are tracked in a monotonic stack, which retains only those with no smaller value after them.
    """

    def __init__(self, n_buckets: int, budget: MemoryBudget):
        self.n_popped = 0
        self._after_last_inducer = budget.zeros(n_buckets + 1, np.int32)
        self._ranks = np.zeros(1, np.int64)
        self._minima = np.full(1, MAX_STRING_LENGTH, np.int16)

    def advance(
        self, lcp: np.ndarray, inducers: np.ndarray, target_buckets: np.ndarray
    ) -> np.ndarray:
        """Consume the LCPs of a popped batch and return those of the induced suffixes, ordered by target bucket."""
        lcp = np.concatenate([lcp, self._minima[-1:]])
        min_lcp = np.empty(len(inducers), np.int16)
        min_lcp[1:] = np.minimum.reduceat(lcp, inducers + 1)[:-1]
        bucket_starts = np.flatnonzero(arrays.run_start_mask(target_buckets))
        range_starts = self._after_last_inducer[target_buckets[bucket_starts]]
        prev_minima = np.where(
            range_starts > 0, self._minima[self._ranks.searchsorted(range_starts)], -1
        )
        min_lcp[bucket_starts] = np.minimum(
            prev_minima, np.minimum.accumulate(lcp)[inducers[bucket_starts]]
        )
        self._after_last_inducer[target_buckets] = self.n_popped + 1 + inducers

        ranks = np.concatenate(
            [self._ranks[:-1], np.arange(self.n_popped, self.n_popped + len(lcp))]
        )
        minima = np.minimum.accumulate(np.concatenate([self._minima[:-1], lcp])[::-1])
        minima_indices = np.flatnonzero(arrays.run_start_mask(minima))[::-1]
        self._ranks, self._minima = ranks[-1 - minima_indices], minima[minima_indices]
        self.n_popped += len(lcp) - 1
        return min_lcp + 1


class _RunStartTracker:
    """Track the start index of each value's run across successive blocks of a sorted sequence."""

    def __init__(self):
        self._n_seen = 0
        self._last_value = -1
        self._last_start = 0

    def starts(self, values: np.ndarray) -> np.ndarray:
        is_run_start = values != np.concatenate([[self._last_value], values[:-1]])
        starts = np.maximum.accumulate(
            np.where(
                is_run_start, self._n_seen + np.arange(len(values)), self._last_start
            )
        )
        self._n_seen, self._last_value, self._last_start = (
            self._n_seen + len(values),
            values[-1],
            starts[-1],
        )
        return starts
