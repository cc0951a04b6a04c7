import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from counterflow.llm import queries, tables, tokenizing
from counterflow.llm.packing import OpenBins, assemble_sequences, pack_pieces
from counterflow.llm.tokenizing import Encoder, tokenize_and_split, get_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
)
from tests.support import data_dir, get_query_plan, rows

# Synthetic inputs: characters that tokenizers treat specially, and a special token embedded in ordinary text.
SNIPPETS = [
    *"aZéÉßªµ.,'s19 \t\n\x0b\x0c\r\x1c\x85\xa0́Σİ漢!",
    "<|endoftext|>",
    "Word",
    "n't",
]


def expected_pieces(records, file_name, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file_name))
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), max_tokens):
            piece = np.array(ids[start : start + max_tokens], "<u4")
            yield doc_id, start // max_tokens, start, len(piece), piece.tobytes()


def get_validated_sequence_lengths(packed, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and fit within `capacity`."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(0, capacity))
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, sizes = case
    bins, bin_loads = OpenBins(capacity), {}
    for size in sizes:
        best_fit_load = max(
            (load for load in bin_loads.values() if load + size <= capacity),
            default=None,
        )
        bin_id, offset = bins.add(size)
        assert (bin_loads.get(bin_id), offset) == (best_fit_load, best_fit_load or 0)
        bin_loads[bin_id] = offset + size


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file_name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(get_tokenizer_path(file_name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    latin_text = st.text(
        st.characters(max_codepoint=255, categories=["L"], include_characters=" .,")
    )

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(SNIPPETS)).map("".join) | latin_text | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_same_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_same_token_ids()


def test_edge_case_documents_round_trip_through_packing(spark):
    pieces = tokenize_and_split(
        create_documents_df(spark, make_edge_case_documents()),
        get_tokenizer_path(queries.TOKENIZER_FILE),
        500,
        end_id=1,
    )
    packed = pack_pieces(pieces, 500, pieces_per_group=200)
    sequences = dict(rows(assemble_sequences(packed), "sequence_id", "ids"))
    unpacked = [
        (*piece, sequences[sequence_id][4 * offset : 4 * (offset + piece[-1])])
        for *piece, sequence_id, offset in rows(packed.drop("ids"))
    ]
    assert sort_nulls_first(unpacked) == sort_nulls_first(
        expected_pieces(make_edge_case_documents(), queries.TOKENIZER_FILE, 500)
    )


def test_grouped_packing_adds_at_most_one_sequence_per_group(spark):
    rng = random.Random(0)
    lengths = [
        None,
        *[30] * 1000,
        *(int(rng.triangular(1, 101, 5)) for _ in range(2000)),
    ]
    pieces = create_documents_df(
        spark,
        [(1, "", length, -1) for length in lengths],
        ", length bigint, offset int",
    )
    packed = pack_pieces(pieces, 100, pieces_per_group=500)
    assert packed.count() == len(lengths)
    single_group_bins = OpenBins(100)
    n_sequences = len(
        {
            single_group_bins.add(length)[0]
            for length in sorted(lengths[1:], reverse=True)
        }
    )
    assert len(get_validated_sequence_lengths(packed, 100)) <= n_sequences + math.ceil(
        len(lengths) / 500
    )


def test_packing_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(create_documents_df(spark, [(1, "", 11)], ", length bigint"), 10)


def test_empty_table(spark):
    assert rows(queries.packing_plan(create_documents_df(spark, []))) == []


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark):
    input_dir = data_dir("sf0.001")
    packed = queries.packed_sequences(spark, input_dir)
    pieces = expected_pieces(
        rows(tables.documents(spark, input_dir), "doc_id", "text"),
        queries.TOKENIZER_FILE,
        4096,
    )
    assert rows(packed.drop("sequence_id", "offset")) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    ]
    sequence_lengths = get_validated_sequence_lengths(packed, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


@pytest.mark.parametrize("added", ["cyclepath", "cycle path", "path.", "<tool>"])
def test_encoder_supports_added_tokens(added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    tokenizer.add_tokens([added])
    text = f"One {added} here, and another{added}"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert Encoder(tokenizer.to_str()).encode(pa.array([text]))[0].tolist() == expected
    assert tokenizer.token_to_id(added) in expected


def test_production_tokenizer_uses_per_word_encoding():
    assert Encoder(
        Path(get_tokenizer_path(queries.TOKENIZER_FILE)).read_text(encoding="utf-8")
    )._by_word


def test_packing_udf_receives_only_lengths_and_downstream_filter_preserves_placement(
    spark,
):
    pieces = spark.range(300).selectExpr(
        "id", "id * 37 % 64 + 1 AS length", "binary(string(id)) AS ids"
    )
    packed = pack_pieces(pieces, 64, n_groups=2)
    (udf_node,) = (
        line
        for line in get_query_plan(packed, "simple").splitlines()
        if "place(" in line
    )
    assert "size#" in udf_node and "row#" not in udf_node and "ids#" not in udf_node
    assert rows(packed, *pieces.columns) == rows(pieces)
    assert rows(packed.filter("length < 9")) == [
        row for row in rows(packed) if row[1] < 9
    ]
