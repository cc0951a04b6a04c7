"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows drawn with Spark. Prediction is a single pass with no
shuffle: each text is covered by fixed-length windows, whose predictions are weighted by their fraction of the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from counterflow.llm import arrays
from counterflow.llm.byte_network import (
    PADDING_BYTE,
    MAX_FILTER_WIDTH,
    WINDOW_BYTES,
    ByteNetwork,
    train_byte_network,
)
from counterflow.operators.joins import lookup_join
from counterflow.workspace import staged

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 900
MAX_DOCUMENTS = 50_000
WINDOWS_PER_DOCUMENT = 8
STEPS_PER_LANGUAGE = 200
MAX_STEPS = 20_000

# Windows overlap so that every filter sees every position of a text.
_STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the length-weighted mean of the window probabilities for each text and language."""
        mean_probs = np.zeros((len(texts), len(self.languages)))
        for text_slice in arrays.slice_by_bytes(texts):
            data, bounds = arrays.flatten_bytes(texts[text_slice])
            n_bytes = np.diff(bounds)
            n_windows = -(-n_bytes // _STRIDE)
            text_indices = np.repeat(np.arange(len(n_bytes)), n_windows)
            starts = bounds[text_indices] + _STRIDE * arrays.concat_ranges(0, n_windows)
            weights = (
                np.minimum(bounds[text_indices + 1] - starts, _STRIDE)
                / n_bytes[text_indices]
            )
            window_probs = self.network.probabilities(
                _extract_windows(data, starts, bounds[text_indices + 1])
            )
            np.add.at(
                mean_probs[text_slice], text_indices, window_probs * weights[:, None]
            )
        return mean_probs


def train_language_model(
    docs: DataFrame,
    per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_documents: int = MAX_DOCUMENTS,
    windows_per_document: int = WINDOWS_PER_DOCUMENT,
    max_steps: int = MAX_STEPS,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`. Rows with a null language or no letters are ignored.

    Samples about `per_language` documents per language by text hash, up to `max_documents` in total, and takes up to
    `windows_per_document` evenly spaced windows from each. Duplicates count once. Training runs a fixed number of
    steps per language, capped at `max_steps`. Empty input returns a model with no languages.
    """
    content = col("text").cast("binary")
    n_windows = least(ceil(length(content) / WINDOW_BYTES), lit(windows_per_document))
    windows = transform(
        sequence(lit(0), n_windows - 1),
        lambda i: substring(
            content,
            (i * length(content) / n_windows).cast("int") + 1,
            lit(WINDOW_BYTES),
        ),
    )
    labelled_docs = docs.filter(col("lang").isNotNull() & _has_letter(col("text")))
    hashed_docs = labelled_docs.select("lang", xxhash64("text").alias("lot"), "text")
    language_counts = staged(
        hashed_docs.groupBy("lang").agg(approx_count_distinct("lot").alias("n_texts"))
    )
    # Estimate the rank each text would have if its language's texts were sorted by hash (`lot`).
    expected_rank = (col("lot") / 2.0**64 + 0.5) * col("n_texts")
    sample = (
        lookup_join(hashed_docs, language_counts, ["lang"])
        .filter(expected_rank < per_language)
        .select("lang", expected_rank.alias("rank"), windows.alias("windows"))
        .dropDuplicates(["lang", "rank"])
        .orderBy("rank", "lang")
        .limit(max_documents)
        .select("lang", explode("windows").alias("window"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("window", "ascending")])
    )
    if not len(sample):
        return LanguageModel((), None)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    data, bounds = arrays.flatten_bytes(sample["window"])
    n_steps = min(STEPS_PER_LANGUAGE * len(labels.dictionary), max_steps)
    network = train_byte_network(
        _extract_windows(data, bounds[:-1], bounds[1:]),
        labels.indices.to_numpy(),
        n_steps,
    )
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Return a struct of the most likely language, `lang_pred`, and its probability, `score`.

    Returns `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties resolve
    to the first language in code point order. Each task holds in memory the windows for half a megabyte of texts,
    or for a single longer text.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probabilities.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )

    return when(_has_letter(text), predict(text)).otherwise(undetermined)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one fixed-length row of lowercased bytes per start offset, padded from the matching end offset."""
    padded = np.concatenate(
        [arrays.ascii_lower(data), np.zeros(WINDOW_BYTES, np.uint8)]
    )
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    short_rows = np.flatnonzero(ends - starts < WINDOW_BYTES)
    windows[short_rows] = np.where(
        np.arange(WINDOW_BYTES) < (ends - starts)[short_rows, None],
        windows[short_rows],
        PADDING_BYTE,
    )
    return windows
