from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

import corpus_pipeline
from counterflow.llm.queries import N_SHARDS, SEQUENCE_TOKENS, TOKENIZER_FILE
from counterflow.workspace import scratch_scope, staged
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_packing import expected_pieces
from tests.support import rows, create_df


def write_folder(spark, directory, records, labels):
    docs = create_documents_df(spark, records).withColumn(
        "source", (col("doc_id") % 2).cast("string")
    )
    docs.write.parquet(f"{directory}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(100 + i, generate_text(100 + i, 200 + i)) for i in range(40)]
    # Synthetic, deliberately low-quality text.
    spam = [(200 + i, "BUY!! " * (200 + i)) for i in range(40)]
    duplicates = [(300, clean[0][1]), clean[1]]
    near_duplicates = [(400, apply_random_edits(clean[2][1], 1, seed=0))]
    labels = [
        *((i, 1) for i, _ in clean[:30] + make_edge_case_documents()),
        *((i, 0) for i, _ in spam[:30]),
    ]
    docs = write_folder(
        spark,
        tmp_path,
        [*make_edge_case_documents(), *clean, *spam, *duplicates, *near_duplicates],
        labels,
    )

    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        previous_docs, docs = docs, staged(stage(spark, docs, str(tmp_path)))
        assert docs.columns == previous_docs.columns and set(rows(docs)) <= set(
            rows(previous_docs)
        )
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert id_counts[0] - id_counts[1] == Counter(i for i, _ in spam)
    assert id_counts[1] - id_counts[2] == {300: 1, 101: 1, 2: 1, 7: 2, None: 2}
    assert id_counts[2] - id_counts[3] == {400: 1, 5: 1}
    assert id_counts[4] != id_counts[3] and max(id_counts[4].values()) == 2

    packed = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, str(tmp_path))
    assert (
        Counter(row.doc_id for row in packed.filter("piece = 0").collect())
        == id_counts[4]
    )


def test_empty_input_tables(spark, tmp_path):
    write_folder(spark, tmp_path, [], [])
    assert (
        rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id") == []
    )


def test_shards_persist_after_scratch_cleanup_and_contain_all_token_ids(
    spark, tmp_path
):
    records = [(2 * n, generate_text(n, 50 + 70 * n)) for n in range(30)]
    write_folder(spark, tmp_path, records, [])
    with scratch_scope(spark):
        result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "shards"))
    sequences = pq.read_table(tmp_path / "shards").to_pylist()
    stored_pieces = [
        (*piece, sequence["ids"][4 * offset : 4 * (offset + piece[-1])])
        for sequence in sequences
        for *piece, offset in map(dict.values, sequence["pieces"])
    ]
    # The only source is upsampled 1.5x, so every document appears once or twice.
    assert set(stored_pieces) == set(
        expected_pieces(records, TOKENIZER_FILE, SEQUENCE_TOKENS)
    )
    assert set(Counter(stored_pieces).values()) == {1, 2} and sorted(
        stored_pieces
    ) == rows(result.drop("sequence_id", "offset"))
    assert {sequence["shard"] for sequence in sequences} == set(range(N_SHARDS))
    assert max(len(sequence["ids"]) for sequence in sequences) == 4 * SEQUENCE_TOKENS
