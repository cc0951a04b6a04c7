import random
from collections import Counter

import pytest

from counterflow.llm import queries, tables
from counterflow.llm.mixing import plan_mix
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tests.support import data_dir, rows


def compute_expected_targets(sizes, weights, share):
    """Compute per-source targets, capping at twice the source size and redistributing the excess until stable."""
    targets = {}
    while True:
        remaining = share * sum(sizes.values()) - sum(targets.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in targets
        }
        quotas = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, quota in quotas.items()
            if quota > 2 * sizes[source]
        }
        if not capped:
            return targets | quotas
        targets |= capped


def create_documents_with_source(spark, records):
    return create_documents_df(spark, records, ", source string")


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    # Z, a, é and null get weights 5, 2, 1 and 5. Z is capped at 20 of the 300 words, and the others share 280.
    sizes = {"a": 40, None: 100, "é": 50, "Z": 10}
    docs = create_documents_with_source(
        spark,
        [(i, "word", source) for source, size in sizes.items() for i in range(size)],
    )
    report = plan_mix(docs, (5, 2, 1), [1.5]).report(1.5)
    totals = rows(report.groupBy("source_size", "target").sum("taken"))
    assert totals == [(10, 20.0, 20), (40, 70.0, 70), (50, 35.0, 35), (100, 175.0, 175)]


def test_threshold_samples_match_sort_based_reference_and_are_nested(spark, spread_out):
    rng = random.Random(0)
    other_sources = ["a", "b", None]
    records = [
        (i, "w " * rng.randint(1, 30), "hot" if i % 4 else rng.choice(other_sources))
        for i in range(24_000)
    ]
    weights = {"hot": 3, "a": 2, None: 0.1, "absent": 9}
    shares = (0.2, 0.21, 1.4)
    mix = plan_mix(create_documents_with_source(spark, records), weights, shares)
    docs = mix.sizes.toPandas().sort_values("lot").set_index("doc_id")
    sizes = docs.groupby("source")["size"].sum().to_dict()
    copies = [
        mix.report(share).toPandas().set_index("doc_id").copies[docs.index]
        for share in shares
    ]
    assert (copies[0] <= copies[1]).all() and (copies[1] <= copies[2]).all()
    for share, copy_counts in zip(shares, copies, strict=True):
        for source, target in compute_expected_targets(
            sizes, {"+hot": 3, "+a": 2, "+b": 0, "-": 0.1}, share
        ).items():
            doc_sizes = docs[docs.source == source]["size"]
            epochs, remainder = divmod(round(target), sizes[source])
            assert (
                copy_counts[doc_sizes.index]
                == epochs + (doc_sizes.cumsum() - doc_sizes / 2 < remainder)
            ).all()


def test_mix_preserves_edge_case_rows_and_matches_report(spark):
    docs = create_documents_with_source(
        spark,
        [
            (doc_id, text, "text" if text else None)
            for doc_id, text in make_edge_case_documents()
        ],
    )
    mix = plan_mix(docs, [1], [1.5])
    mixed = rows(mix.apply(docs, 1.5))
    planned_counts = Counter()
    for doc_id, copies in rows(mix.report(1.5), "doc_id", "copies"):
        planned_counts[doc_id] += copies
    assert Counter(row[0] for row in mixed) == planned_counts
    assert set(mixed) == {row for row in rows(docs) if row[1]}


def test_empty_table(spark):
    docs = create_documents_with_source(spark, [])
    mix = plan_mix(docs, [1], [1.5])
    assert rows(mix.report(1.5)) == rows(mix.apply(docs, 1.5)) == []


def test_query_meets_every_target_within_half_a_document(spark):
    input_dir = data_dir("sf0.01")
    docs = (
        queries.source_mix(spark, input_dir)
        .join(tables.documents(spark, input_dir), "doc_id")
        .toPandas()
    )
    assert docs["size"].tolist() == [len(text.encode().split()) for text in docs.text]
    assert (docs.taken <= 2 * docs["size"]).all()
    sizes = docs.groupby("source")["size"].sum().to_dict()
    targets = compute_expected_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}, 1.5
    )
    for source, source_docs in docs.groupby("source"):
        assert source_docs.target.tolist() == pytest.approx(
            [targets[source]] * len(source_docs)
        )
        assert (
            abs(source_docs.taken.sum() - targets[source])
            <= source_docs["size"].max() / 2 + 0.5
        )


def test_apply_rejects_unplanned_share(spark):
    docs = create_documents_df(spark, [(1, "two words", "web")], ", source string")
    with pytest.raises(ValueError, match="planned"):
        plan_mix(docs, [1], [2.0]).apply(docs, 1.0)
