import pytest
from pyspark.sql.functions import col, size

from counterflow.llm import queries
from counterflow.llm.spot_signatures import (
    MATCH_THRESHOLD,
    find_candidate_sets,
    find_matches,
    fingerprint,
    likeness,
    parse_fingerprint,
    spot_signatures,
)
from counterflow.workspace import staged
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
    spot_chains,
    spot_signature_similarity,
)
from tests.support import get_query_plan, rows, create_df


def test_chains_start_at_anchor_words_and_ignore_boilerplate(spark):
    article = "A rally to kick off the weeklong campaign"
    pairs = [
        (1, article, f"Home | News | {article.upper()}! Login | Help"),
        # Both have "a rally kick" and "to kick off"; their third chains differ.
        (2, article, article.replace("campaign", "holiday")),
        (3, "the of and", "The, of, and"),
        (4, "###", "$$$"),
        (5, None, ""),
        (6, None, article),
    ]
    left = spot_signatures(col("one"))
    right = spot_signatures(col("other"))
    similarities = create_df(spark, pairs, "n int, one string, other string").select(
        "n", size(left), likeness(left, right), likeness(left, right, threshold=0.6)
    )
    assert rows(similarities) == [
        (1, 3, 1, 1),
        (2, 3, 0.5, 0),
        (3, 3, 1, 1),
        (4, 1, 0, 0),
        (5, 0, 1, 1),
        (6, 0, 0, 0),
    ]


def test_edge_case_signatures_match_chain_count_and_round_trip_through_fingerprint(
    spark,
):
    signatures_df = create_documents_df(spark, make_edge_case_documents()).withColumn(
        "signatures", spot_signatures(col("text"))
    )
    round_trip_matches = parse_fingerprint(fingerprint(col("signatures"))) == col(
        "signatures"
    )
    expected = [
        (doc_id, len(spot_chains(text)), True)
        for doc_id, text in make_edge_case_documents()
    ]
    assert rows(
        signatures_df.select("doc_id", size("signatures"), round_trip_matches)
    ) == sort_nulls_first(expected)
    assert "Python" not in get_query_plan(signatures_df)


@pytest.mark.parametrize("threshold", [0.44, 1.0])
def test_pruned_similarity_join_matches_brute_force(spark, threshold):
    texts = [
        apply_random_edits(generate_text(i % 6, 20 + 7 * i % 150), i % 5, seed=i)
        for i in range(150)
    ]
    records = [
        *(record for record in make_edge_case_documents() if record[0] != 8),
        *enumerate(texts, start=100),
    ]
    probes = records[:40]
    scored_pairs = (
        (a, b, spot_signature_similarity(text_a, text_b))
        for a, text_a in set(probes)
        for b, text_b in set(records)
    )
    actual = find_matches(
        create_documents_df(spark, probes),
        create_documents_df(spark, records),
        threshold,
    )
    assert rows(actual) == sort_nulls_first(
        pair for pair in scored_pairs if pair[2] >= threshold
    )


def test_shared_footer_produces_no_false_candidates(spark):
    footer = generate_text(0, 60)
    pages = create_documents_df(
        spark, [(i, f"{generate_text(i, 250)} {footer}") for i in range(1, 201)]
    )
    signature_sets = staged(
        pages.select(
            col("doc_id").alias("set"), spot_signatures(col("text")).alias("signatures")
        )
    )
    assert rows(find_candidate_sets(signature_sets, signature_sets, 0.44)) == [
        (i, i) for i in range(1, 201)
    ]


def test_empty_table(spark):
    assert (
        rows(
            find_matches(
                create_documents_df(spark, [(1, "the end")]),
                create_documents_df(spark, []),
            )
        )
        == []
    )


@pytest.mark.parametrize(("n_words", "margin"), [(1000, 0.01), (25, 0.25)])
def test_english_footer_does_not_dominate_similarity_of_non_english_text(
    spark, n_words, margin
):
    text_a, text_b = (
        " ".join(f"слово{seed}ж{n}" for n in range(n_words)) for seed in (1, 2)
    )
    footer = " Powered by Example Press"
    pairs = create_df(
        spark,
        [(text_a + footer, text_b + footer), (text_a + footer, text_a)],
        "one string, other string",
    )
    (unrelated_score,), (duplicate_score,) = rows(
        pairs.select(likeness(*(spot_signatures(col(name)) for name in pairs.columns)))
    )
    assert unrelated_score < margin / 5 and duplicate_score > 1 - margin


def test_equivalence_classes_and_similar_pairs_match_brute_force(spark, tmp_path):
    texts = [
        apply_random_edits(generate_text(i % 7, 60 + i % 3), i % 4, seed=i % 90)
        for i in range(300)
    ]
    texts += [
        None,
        "",
        *[generate_text(9, 20)] * 48,
        generate_text(4, 110_000),
        apply_random_edits(generate_text(4, 110_000), 50, seed=0),
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    class_id_by_chains = {
        frozenset(spot_chains(text)): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    class_ids = [class_id_by_chains[frozenset(spot_chains(text))] for text in texts]
    scored_pairs = (
        (a, b, spot_signature_similarity(texts[a], texts[b]))
        for a in set(class_ids[::50])
        for b in set(class_ids) - {a}
    )
    assert rows(queries.fingerprint_matches(spark, str(tmp_path))) == [
        *sorted(
            ("match", *pair) for pair in scored_pairs if pair[2] >= MATCH_THRESHOLD
        ),
        *(
            ("member", doc_id, class_id, 1.0)
            for doc_id, class_id in enumerate(class_ids)
        ),
    ]
