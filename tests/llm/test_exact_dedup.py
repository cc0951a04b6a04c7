import hashlib
from collections import defaultdict

import pytest

from counterflow.llm import plain_sql, queries
from counterflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from counterflow.session import temporary_settings
from tests.llm.corpus import (
    create_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
)
from tests.support import assert_same_table, data_dir, rows, run_sql

# One duplicate group spans several range partitions, and many texts share a prefix longer than a range boundary key.
RECORDS = [
    *make_edge_case_documents(),
    *(
        (100 + i, "hot" if i % 3 else "same start " * 20 + str(i % 50))
        for i in range(600)
    ),
]


def brute_force_exact_dedup(records, keep):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = {"smallest": min, "largest": max}[keep](
            (i for i in ids if i is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(
                keep_id
            ), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_spanning_partitions_and_batches_match_brute_force(
    spark, spread_out, keep
):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert rows(
            find_exact_duplicates(create_documents_df(spark, RECORDS), keep)
        ) == sort_nulls_first(brute_force_exact_dedup(RECORDS, keep))


def test_deduplication_keeps_one_unchanged_row_per_text(spark, spread_out):
    docs = create_documents_df(spark, RECORDS)
    deduplicated = drop_exact_duplicates(docs)
    assert rows(deduplicated, "doc_id") == sort_nulls_first(
        (row[0],) for row in brute_force_exact_dedup(RECORDS, "smallest") if row[3]
    )
    assert deduplicated.columns == docs.columns
    assert set(rows(deduplicated)) <= set(rows(docs))


def test_deduplicates_on_normalised_text_and_preserves_original(spark):
    docs = create_documents_df(spark, [(2, "A  b"), (3, " a B\n"), (4, "ab")])
    deduplicated = drop_exact_duplicates(docs, normalise=fold_case_and_space)
    assert rows(deduplicated, "doc_id", "text") == [(2, "A  b"), (4, "ab")]


def test_empty_table(spark):
    docs = create_documents_df(spark, [])
    assert rows(find_exact_duplicates(docs)) == rows(drop_exact_duplicates(docs)) == []


def test_query_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    expected = run_sql(plain_sql.EXACT_DUPLICATES_SQL, folder)
    assert_same_table(queries.exact_duplicates(spark, folder).toArrow(), expected)
