"""Sets of word shingles and their MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from counterflow.llm import arrays
from counterflow.llm.memory import release_memory

# Signatures store only the low bits of each minimum hash.
SIGNATURE_DTYPE = np.dtype(np.uint16)


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the sorted, distinct 64-bit hashes of all shingles of `shingle_words` words, after ASCII lowercasing.

    A text with fewer words yields one shingle. A null text or one without words yields none.
    """

    @arrow_udf("array<bigint>")
    def shingle_set_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            flat_shingle_sets(texts[chunk], shingle_words)
            for chunk in arrays.slice_by_bytes(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
                for hashes, offsets in chunks
            ]
        )

    return shingle_set_udf(text)


def sketch(text: Column | str, shingle_words: int, n_hashes: int) -> Column:
    """Return a struct with the size (`n_shingles`), 128-bit `digest` and MinHash `signature` of a text's shingle set."""

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        hashes, offsets = flat_shingle_sets(texts, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(hashes, offsets[1:-1])
        ]
        signatures = _minhash_signatures(hashes, offsets, n_hashes)
        packed = arrays.to_binary_array(
            signatures.ravel(), np.arange(len(offsets)) * n_hashes
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, packed], ["n_shingles", "digest", "signature"]
        )

    @arrow_udf("n_shingles bigint, digest binary, signature binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sketches = pa.concat_arrays(
            [sketch_chunk(texts[chunk]) for chunk in arrays.slice_by_bytes(texts)]
        )
        release_memory()
        return sketches

    return sketch_udf(text)


def meets_jaccard_threshold(
    left_text: Column | str,
    right_text: Column | str,
    shingle_words: int,
    threshold_pct: int,
) -> Column:
    """Check whether the exact Jaccard similarity of two texts' shingle sets is at least `threshold_pct` percent."""

    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in arrays.slice_by_bytes(texts):
            hashes, offsets = flat_shingle_sets(texts[chunk], shingle_words)
            yield from np.split(hashes, offsets[1:-1])

    def meets_threshold(a: np.ndarray, b: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * n_shared >= threshold_pct * (len(a) + len(b) - n_shared)

    @arrow_udf("boolean")
    def meets_threshold_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                meets_threshold,
                iter_shingle_sets(left_texts),
                iter_shingle_sets(right_texts),
            ),
            pa.bool_(),
        )

    return meets_threshold_udf(left_text, right_text)


def flat_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `shingle_set` of each text as one flat array of hashes, with the offsets that delimit each set."""
    data, byte_offsets = arrays.flatten_bytes(texts)
    starts, ends, word_offsets = arrays.word_spans(data, byte_offsets)
    word_hashes = arrays.span_hashes(arrays.ascii_lower(data), starts, ends)
    return arrays.distinct_per_segment(
        *arrays.shingle_hashes(word_hashes, word_offsets, shingle_words)
    )


def _minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute one signature per set. Shingle hashes are already random, so odd multipliers suffice as permutations."""
    multipliers = (
        arrays.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes32 = hashes.astype(np.uint32)
    starts = offsets[non_empty]
    permuted = np.empty_like(hashes32)
    minima = np.empty((n_hashes, len(non_empty)), np.uint32)
    for multiplier, row in zip(multipliers, minima, strict=True):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(offsets) - 1, n_hashes), SIGNATURE_DTYPE)
    signatures[non_empty] = minima.T
    return signatures
