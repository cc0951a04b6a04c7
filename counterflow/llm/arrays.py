"""Texts as flat NumPy arrays, for the steps that run inside tasks.

A list of lists is a flat array with `bounds`: item `i` is `flat[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Small enough that the temporary arrays of one step stay in the processor's cache.
SLICE_BYTES = 2**19

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and their bounds. A null is empty."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`, for items of any type."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column into runs of whole texts of at most `n_bytes`. A longer text is a run of its own."""
    return slice_by_total_length(flatten_bytes(texts)[1], n_bytes)


def slice_by_total_length(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose lengths add up to at most `limit`, with at least one item in each."""
    first = 0
    while first < len(bounds) - 1:
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, end)
        first = end


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers `start, start + 1, ...` of every range, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def count_per_segment(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of true flags in each item."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def distinct_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each item's values, sorted and without repeats, and their new bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:end].sort()
    is_new = run_start_mask(values)
    is_new[bounds[bounds < len(values)]] = True
    return values[is_new], lengths_to_bounds(count_per_segment(is_new, bounds))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def word_spans(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the runs of anything but ASCII white space start and end, and which of them each text has."""
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    ends = np.flatnonzero(in_word & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At every position the next eight bytes as one number, with zeros past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span."""
    words = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        (words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    longer = np.flatnonzero(lengths > 8)
    n_more = (lengths[longer] - 1) // 8
    span = np.repeat(longer, n_more)
    skipped = 8 * concat_ranges(1, n_more)
    more = (
        words[starts[span] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    hashes[longer] += np.add.reduceat(
        mix64(mix64(more) + skipped.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_bounds(n_more)[:-1],
    )
    return hashes


def shingle_hashes(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every `width` consecutive word hashes of each text. A shorter text with words is one shingle."""
    n_words = np.diff(bounds)
    n_left = np.repeat(bounds[1:], n_words) - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    hashes = words
    for step in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[step : step + len(words)] * (
            n_left > step
        )
    is_shingle = n_left >= width
    is_shingle[bounds[:-1][n_words > 0]] = True
    return mix64(hashes[is_shingle]), lengths_to_bounds(
        np.maximum(n_words - width + 1, n_words > 0)
    )
