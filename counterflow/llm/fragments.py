"""Co-locate equal substrings of a corpus in the same shard without shuffling every substring.

A window is a substring of the target length. Its anchor is its minimizer (the k-gram with the lowest hash), so equal
windows have equal anchors. Consecutive windows usually share an anchor and are shuffled together as one fragment.
Corpus chunks first exchange short tags of their anchors. A fragment whose anchor occurs in no other document cannot be
a duplicate and is pruned before the shuffle. There are no false negatives: a tag collision only shuffles extra data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from counterflow.llm import arrays
from counterflow.llm.tallying import (
    MAX_COUNT,
    TagCountExchange,
    TagCounts,
    merge_tag_counts,
)

# An anchor in more documents than this would skew its shard, so each of its windows is routed by its own hash.
HOT_ANCHOR_THRESHOLD = 8192

FRAGMENT_SCHEMA = (
    "route bigint, fragment binary, rank bigint, chunk int, start int, length int"
)

_HASH_BATCH_SIZE = 2**15
_WINDOW_BATCH_SIZE = 2**16


class Chunk:
    """The distinct texts of a set of rows, concatenated into one byte array independently of input row order.

    `ranks` holds the minimum row rank for each text, and `text_of_row` maps each of `rows` to its text index.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("rank", "ascending"), ("content", "ascending")])
        texts = self.rows["content"].combine_chunks().fill_null(b"").dictionary_encode()
        self.text_of_row = texts.indices.to_numpy()
        self.data, self.bounds = arrays.flatten_bytes(texts.dictionary)
        self.ranks = self.rows["rank"].to_numpy()[
            np.unique(self.text_of_row, return_index=True)[1]
        ]
        self.number = rows["chunk"][0].as_py()

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def anchored_runs(
        self, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor of each run of consecutive windows sharing an anchor."""
        n_truncated = np.minimum(np.diff(self.bounds), window_size - 1)
        is_valid_start = np.ones(len(self.data), bool)
        is_valid_start[
            arrays.concat_ranges(self.bounds[1:] - n_truncated, n_truncated)
        ] = False
        words = arrays.sliding_uint64(
            np.append(self.data, np.zeros(window_size, np.uint8))
        )
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for offset in range(0, len(self.data), _HASH_BATCH_SIZE):
            batch_mask = is_valid_start[offset : offset + _HASH_BATCH_SIZE]
            minimizers = (
                _window_minimizers(
                    words[offset : offset + len(batch_mask) + window_size - 8],
                    window_size,
                )
                | 1
            ) * batch_mask
            run_starts = np.flatnonzero(arrays.run_start_mask(minimizers))
            starts.append(offset + run_starts)
            anchors.append(minimizers[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        starts = starts[arrays.run_start_mask(anchors)]
        anchors = anchors[arrays.run_start_mask(anchors)]
        has_anchor = anchors > 0
        return (
            starts[has_anchor],
            np.diff(starts, append=len(self.data))[has_anchor],
            arrays.mix64(anchors[has_anchor]),
        )


def find_shared_fragments(
    chunks: DataFrame, exchange: TagCountExchange, window_size: int, hot_threshold: int
) -> DataFrame:
    """Return fragments covering every window that occurs in multiple texts. Equal windows get the same `route`.

    `chunks` has columns `chunk`, `rank` and `content`. `start` is the fragment's byte offset in its `Chunk`. `fragment`
    is null if the chunk has an identical one with a lower rank, so a hot passage is shuffled only once per chunk.
    """
    repeated_tags = exchange.repeated_tags(
        chunks, lambda rows: _count_anchors(Chunk(rows), window_size, exchange)
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(repeated_tags)
        .applyInArrow(
            lambda rows, tag_counts: _split_into_fragments(
                Chunk(rows),
                merge_tag_counts(tag_counts),
                window_size,
                exchange,
                hot_threshold,
            ),
            FRAGMENT_SCHEMA,
        )
    )


def _window_minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum k-gram hash of each window, where k is about half the window size."""
    n_words = min(max(window_size // 16, 1), 4)
    hashes = words = arrays.mix64(np.ascontiguousarray(words))
    for word_index in range(1, n_words):
        hashes = hashes[:-8] * arrays.GOLDEN_RATIO_64 + words[8 * word_index :]
    n_covered = 1
    n_kgrams = window_size - 8 * n_words + 1
    while step := min(n_covered, n_kgrams - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _count_anchors(
    chunk: Chunk, window_size: int, exchange: TagCountExchange
) -> TagCounts:
    """Return the chunk's anchor tags and the number of its texts that contain each tag."""
    starts, _, anchors = chunk.anchored_runs(window_size)
    distinct_tags_per_text, _ = arrays.distinct_per_segment(
        exchange.tags_of(anchors), np.searchsorted(starts, chunk.bounds)
    )
    return np.unique(distinct_tags_per_text, return_counts=True)


def _split_into_fragments(
    chunk: Chunk,
    tag_counts: TagCounts,
    window_size: int,
    exchange: TagCountExchange,
    hot_threshold: int,
) -> pa.Table:
    repeated_tags, n_texts = tag_counts
    starts, n_windows, anchors = chunk.anchored_runs(window_size)
    tags = exchange.tags_of(anchors)
    tag_order = np.argsort(tags)
    tag_starts, tag_ends = (
        np.searchsorted(tags[tag_order], repeated_tags, side)
        for side in ("left", "right")
    )
    candidates = tag_order[arrays.concat_ranges(tag_starts, tag_ends - tag_starts)]
    is_hot = np.repeat(n_texts >= min(hot_threshold, MAX_COUNT), tag_ends - tag_starts)
    runs = np.stack(
        [
            starts[candidates],
            n_windows[candidates],
            anchors[candidates].view(np.int64),
            is_hot,
        ]
    )
    return pa.concat_tables(
        [
            _build_fragment_table(chunk, batch, window_size)
            for batch in _split_long_runs(runs, window_size)
        ]
    )


def _split_long_runs(runs: np.ndarray, window_size: int) -> Iterator[np.ndarray]:
    """Yield bounded batches of runs, splitting the long runs of periodic text, and hot runs into single windows."""

    def split_runs(batch: np.ndarray, max_windows: np.ndarray) -> np.ndarray:
        n_parts = -(-batch[1] // max_windows)
        parts = np.repeat(batch, n_parts, axis=1)
        max_windows = np.repeat(max_windows, n_parts)
        offsets = max_windows * arrays.concat_ranges(0, n_parts)
        parts[0] += offsets
        parts[1] = np.minimum(parts[1] - offsets, max_windows)
        return parts

    runs = split_runs(runs, np.full(runs.shape[1], window_size))
    _, n_windows, _, is_hot = runs
    yield runs[:, :0]
    for run_slice in arrays.slice_by_total_length(
        arrays.lengths_to_bounds(np.where(is_hot, n_windows, 1)), _WINDOW_BATCH_SIZE
    ):
        yield split_runs(
            runs[:, run_slice], np.where(is_hot[run_slice], 1, window_size)
        )


def _build_fragment_table(chunk: Chunk, runs: np.ndarray, window_size: int) -> pa.Table:
    starts, n_windows, routes, is_hot = runs
    lengths = n_windows + window_size - 1
    ranks = chunk.ranks[chunk.text_at(starts)]
    data = chunk.data[arrays.concat_ranges(starts, lengths)]
    bounds = arrays.lengths_to_bounds(lengths)
    hot_indices = np.flatnonzero(is_hot)
    routes[hot_indices] = arrays.span_hashes(
        data, bounds[hot_indices], bounds[hot_indices + 1]
    ).view(np.int64)

    fragments = arrays.to_binary_array(data, bounds)
    fragment_ids = fragments.dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(fragment_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, fragment_ids, ranks)
    has_min_rank = ranks == min_ranks[fragment_ids]
    duplicate_starts, duplicate_ends = merge_spans(
        starts[~has_min_rank], (starts + lengths)[~has_min_rank], chunk.bounds
    )
    duplicate_routes = (
        arrays.mix64(duplicate_starts.astype(np.uint64)).view(np.int64) ^ chunk.number
    )
    return pa.table(
        {
            "route": np.append(routes[has_min_rank], duplicate_routes),
            "fragment": pa.concat_arrays(
                [
                    fragments.filter(has_min_rank),
                    pa.nulls(len(duplicate_starts), pa.binary()),
                ]
            ),
            "rank": np.append(ranks[has_min_rank], np.zeros_like(duplicate_starts)),
            "chunk": np.full(
                has_min_rank.sum() + len(duplicate_starts), chunk.number, np.int32
            ),
            "start": np.append(starts[has_min_rank], duplicate_starts).astype(np.int32),
            "length": np.append(
                lengths[has_min_rank], duplicate_ends - duplicate_starts
            ).astype(np.int32),
        }
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] + np.isin(starts[1:], text_bounds) > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
