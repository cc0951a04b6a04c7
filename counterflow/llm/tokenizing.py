"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from counterflow.llm import arrays
from counterflow.llm.columns import text_or_empty
from counterflow.llm.memory import with_memory_release

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_SLICE_BYTES = 2**20
_REMEMBERED_WORDS = 2**20

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,]?)")

# Tokenizer steps that encode each word independently: any of these normalizers, and a split into letters, digits
# and punctuation that drops whitespace, followed by the byte-level mapping of bytes to characters.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# An added token of this form can neither span words nor occur inside a plain word.
_CONTROL_TOKEN = re.compile(r"<[!-~]+>|\[[!-~]+\]")


def get_tokenizer_path(file_name: str) -> str:
    """Return the path of `file_name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / file_name)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the result into pieces of at most `max_tokens` tokens.

    Returns `doc_id`, the zero-based `piece` index, the piece's `start` offset in its document, its `length`, and its
    `ids` as little-endian uint32 values. A null or empty text yields only `end_id`. Rows with null or duplicate ids
    are encoded too. `tokenizer_file` is in the `tokenizers` format and is read only on the driver.
    Empty input yields no rows. A task holds the token ids of one megabyte of text at a time, or of one longer text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids, bounds = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                n_ids = np.diff(bounds) + 1
                n_pieces = -(-n_ids // max_tokens)
                doc_idx = np.repeat(np.arange(len(n_ids)), n_pieces)
                piece_idx = arrays.concat_ranges(0, n_pieces)
                lengths = np.minimum(
                    n_ids[doc_idx] - piece_idx * max_tokens, max_tokens
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * max_tokens,
                        "length": lengths,
                        "ids": arrays.to_binary_array(
                            ids, arrays.lengths_to_bounds(lengths)
                        ),
                    }
                )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(with_memory_release(tokenize_batches), PIECE_SCHEMA)


class Encoder:
    """Encodes text columns as token ids.

    If the tokenizer's config shows that it encodes words independently, each distinct word is encoded once and
    cached. Words of Latin letters then go directly to the model, skipping the normalization and pre-tokenization
    that dominate the runtime. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = [
            self._as_the_model_sees(chr(code_point)) for code_point in range(256)
        ]
        self._mark_ids = {
            punctuation: self._text_ids(punctuation) for punctuation in ("", ".", ",")
        }
        self._by_word = _is_wordwise(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of the text boundaries."""
        if not self._by_word:
            return _encode_texts(self._text_ids, texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._entries_of(words.dictionary)[words.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_bounds(lengths)[word_lists.offsets.to_numpy()],
        )

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any that are missing."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, bounds = _encode_texts(
            self._word_ids, new_words.to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + bounds[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        if plain_match := _PLAIN_WORD.fullmatch(word):
            tokens = self._model.tokenize(plain_match[1].translate(self._spelling))
            return [token.id for token in tokens] + self._mark_ids[plain_match[2]]
        return self._text_ids(word)

    def _as_the_model_sees(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char = char if normalizer is None else normalizer.normalize_str(char)
        return (
            char
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(char))
        )


def _is_wordwise(config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            _CONTROL_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _encode_texts(
    encode_fn: Callable[[str], list[int]], texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = [], [0]
    for text in texts:
        ids += encode_fn(text)
        bounds.append(len(ids))
    return np.array(ids, np.uint32), np.array(bounds)
