import hashlib
import heapq
import math
import re
import tracemalloc
from operator import mul
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterflow.llm import queries, tables
from counterflow.llm.induced_sort import sort_suffixes
from counterflow.llm.spilling import MemoryBudget, SpillingQueue
from counterflow.llm.suffix_dedup import remove_repeated_passages
from counterflow.session import temporary_settings
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
)
from tests.support import data_dir, rows

DISK_SPILL_BUDGET = MemoryBudget(array_bytes=64, block=5)
# Repeated and varied segments, long enough to trigger several levels of recursion.
REPEATED_SEQUENCES = st.builds(
    mul, st.lists(st.integers(1, 3), max_size=20), st.integers(1, 8)
)
STRINGS = st.lists(REPEATED_SEQUENCES, max_size=6).map(
    lambda segments: sum(segments, [])
)


def brute_force_suffix_dedup(records, min_bytes):
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in records
    ]
    min_rank_by_substring = {}
    for rank, data in sorted(texts):
        for offset in range(len(data) - min_bytes + 1):
            min_rank_by_substring.setdefault(data[offset : offset + min_bytes], rank)
    for (doc_id, _), (rank, data) in zip(records, texts, strict=True):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if min_rank_by_substring[data[offset : offset + min_bytes]] < rank:
                duplicate_mask[offset : offset + min_bytes] = b"x" * min_bytes
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


@settings(max_examples=150, deadline=None)
@given(
    st.lists(STRINGS, max_size=5), st.sampled_from([MemoryBudget(), DISK_SPILL_BUDGET])
)
def test_suffix_and_lcp_arrays_match_naive_sort(strings, budget):
    text = [symbol for string in strings + strings[:2] for symbol in (*string, 0)]
    expected = sorted(
        (text[offset : text.index(0, offset)], offset)
        for offset, symbol in enumerate(text)
        if symbol
    )
    suffix_array, lcp_array = sort_suffixes(np.array(text, np.uint16), budget)
    assert suffix_array.tolist() == [offset for _, offset in expected]
    suffixes = [suffix for suffix, _ in expected]
    assert lcp_array.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes, strict=False)
    ]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 30), max_size=120), st.integers(1, 40)),
        max_size=12,
    )
)
def test_spilling_queue_matches_heap_order(steps):
    queue, heap = SpillingQueue(DISK_SPILL_BUDGET), []
    for keys, batch_size in steps:
        queue.push(np.array([keys, [-key for key in keys]], np.int64))
        heap = sorted(heap + keys)
        popped, payloads = queue.peek(batch_size)
        queue.drop(len(popped))
        assert bool(len(popped)) == bool(heap)
        assert (
            popped.tolist()
            == (-payloads).tolist()
            == [heapq.heappop(heap) for _ in popped]
        )
    assert [key for keys, _ in queue.drain() for key in keys] == sorted(heap)


def test_external_sort_peak_memory_is_below_suffix_array_size():
    text = np.random.default_rng(0).integers(1, 5, (12_000, 64)).astype(np.uint16)
    text[:, -1] = 0
    tracemalloc.start()
    suffix_array, lcp_array = sort_suffixes(
        text.ravel(), MemoryBudget(array_bytes=2**14, block=2**10)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < suffix_array.nbytes / 2
    in_memory = sort_suffixes(text.ravel(), MemoryBudget())
    assert np.array_equal(suffix_array, in_memory[0]) and np.array_equal(
        lcp_array, in_memory[1]
    )


@pytest.mark.parametrize(
    ("min_bytes", "crowded_from", "fanout"),
    [(50, 8192, 256), (50, 4, 256), (9, 20, 256), (50, 4, 2)],
)
def test_passage_deduplication_matches_brute_force(
    spark, min_bytes, crowded_from, fanout
):
    passage = generate_text(20, 40)
    texts = [
        *(
            f"{generate_text(100 + i, i % 9)}{passage[i % 7 : 45 + i]}{generate_text(200 + i, i % 5)}"
            for i in range(90)
        ),
        *(apply_random_edits(generate_text(21, 200), 6, seed=i) for i in range(12)),
        *(generate_text(300 + i, 60, letters="ab") for i in range(12)),
        *[
            "ab" * 400,
            "ba" * 30,
            "a" * 50,
            "a" * 49,
            "é" * 40,
            generate_text(22, 20) * 3,
            *[generate_text(23, 15), "short"] * 40,
        ],
    ]
    records = [
        *make_edge_case_documents(),
        *((100 + 37 * i % len(texts), text) for i, text in enumerate(texts)),
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        result = remove_repeated_passages(
            create_documents_df(spark, records),
            min_bytes,
            100_000,
            crowded_from,
            MemoryBudget(array_bytes=4096, block=512),
            fanout,
        )
        assert rows(result) == sort_nulls_first(
            brute_force_suffix_dedup(records, min_bytes)
        )


def test_many_chunks_are_grouped_into_few_partitions(spark):
    passages = [generate_text(400 + i, 15) for i in range(20)]
    records = [
        (
            i,
            f"{generate_text(500 + i, 30)} {passages[i % 20]} {generate_text(900 + i, 10)}",
        )
        for i in range(200)
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, records), 50, chunk_bytes=1000, fanout=5
    )
    actual = [
        (row.doc_id, row.n_bytes, row.removed, row.kept) for row in result.collect()
    ]
    assert sorted(actual) == sorted(brute_force_suffix_dedup(records, 50))
    assert result.rdd.getNumPartitions() == 4


def test_matches_do_not_cross_document_boundaries(spark):
    docs = create_documents_df(
        spark,
        [(1, "abcdefgh"), (2, "ijklmnop"), (3, "efghijkl"), (4, "-abcdefghijklmnop-")],
    )
    assert rows(remove_repeated_passages(docs, 8), "doc_id", "removed", "kept")[2:] == [
        (3, [], b"efghijkl"),
        (4, [(1, 17)], b"--"),
    ]


def test_empty_table(spark):
    assert rows(remove_repeated_passages(create_documents_df(spark, []), 50)) == []


def test_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    expected = brute_force_suffix_dedup(
        rows(tables.documents(spark, input_dir), "doc_id", "text"), 50
    )
    assert rows(queries.repeated_passages(spark, input_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in expected
    ]
