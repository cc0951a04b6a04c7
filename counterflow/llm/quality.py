"""Text quality classifier: an additive model with pairwise interactions over document-level features.

Spark joins labels to documents and extracts the features; only a bounded sample is collected to the driver for
fitting. The model is a few kilobytes of lookup tables, so scoring takes a single pass with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from counterflow.llm import arrays
from counterflow.llm.additive_model import AdditiveModel, fit_additive_model

MAX_EXAMPLES = 30_000
MIN_QUALITY_SCORE = 0.7

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = {
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "sentence_marks": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}

FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
)

_SHORT_WORD_BYTES = (2, 3)
_LONG_WORD_BYTES = 16
_PHRASE_WORDS = 3


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Train on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Sampling is hash-based, so the model does not depend on partitioning or row order. Null ids and labels are
    ignored. Multiple labels for an id are resolved by majority vote, with ties going to 1. With fewer than two
    classes the model predicts a constant score, and with no labels that score passes the quality threshold.
    """
    votes = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((avg("quality") >= 0.5).alias("label"))
    )
    sample = (
        votes.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        bounds = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(bounds, extract_text_features(texts).ravel())

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(
            xxhash64("doc_id", "text").alias("lot"),
            "label",
            extract_features("text").alias("features"),
        )
        .distinct()
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy().astype(float))


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability, from 0 to 1, that the text is high quality. A null text is treated as empty.

    Empty input yields no scores. Memory per task is one batch of texts plus a small multiple of the longest text.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return score(text)


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return rows scoring at least `min_score`, unchanged. Rows are scored independently and not deduplicated."""
    return docs.filter(quality_score(model) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for an empty text."""
    features = np.zeros((len(texts), len(FEATURES)))
    for chunk in arrays.slice_by_bytes(texts):
        data, bounds = arrays.flatten_bytes(texts[chunk])
        features[chunk] = np.column_stack(
            [*_byte_class_ratios(data, bounds), *_word_statistics(data, bounds)]
        )
    return features


def _byte_class_ratios(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    classes = np.frombuffer(data.tobytes().translate(byte_to_class.tobytes()), np.uint8)
    n_bytes = np.maximum(np.diff(bounds), 1)
    return [
        arrays.count_per_segment(classes == class_id, bounds) / n_bytes
        for class_id in range(len(BYTE_CLASSES))
    ]


def _word_statistics(data: np.ndarray, byte_bounds: np.ndarray) -> list[np.ndarray]:
    starts, ends, bounds = arrays.word_spans(data, byte_bounds)
    word_hashes = arrays.span_hashes(arrays.ascii_lower(data), starts, ends)
    lengths = ends - starts
    repeats_previous = ~arrays.run_start_mask(word_hashes)
    repeats_previous[bounds[bounds < len(word_hashes)]] = False
    n_words = np.maximum(np.diff(bounds), 1)
    return [
        np.log1p(np.diff(bounds)),
        np.log1p(np.diff(arrays.lengths_to_bounds(lengths)[bounds]) / n_words),
        arrays.count_per_segment(np.isin(lengths, _SHORT_WORD_BYTES), bounds) / n_words,
        arrays.count_per_segment(lengths >= _LONG_WORD_BYTES, bounds) / n_words,
        arrays.count_per_segment(repeats_previous, bounds) / n_words,
        _repetition_ratio(word_hashes, bounds),
        _repetition_ratio(*arrays.shingle_hashes(word_hashes, bounds, _PHRASE_WORDS)),
    ]


def _repetition_ratio(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n_distinct = np.diff(arrays.distinct_per_segment(values, bounds)[1])
    return (np.diff(bounds) - n_distinct) / np.maximum(np.diff(bounds), 1)
