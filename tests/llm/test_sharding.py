import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from counterflow.llm import queries
from counterflow.llm.sharding import (
    _sample_hypergeometric,
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
)
from tests.support import get_query_plan, rows, create_df


@pytest.mark.parametrize(("n_rows", "n_shards"), [(0, 4), (3, 16), (515, 7), (20, 1)])
def test_shards_have_balanced_sizes_and_contiguous_slots(
    spark, spread_out, n_rows, n_shards
):
    docs = create_documents_df(
        spark, [*make_edge_case_documents(), *[(1, "copy")] * 500][:n_rows]
    )
    sharded = shuffle_into_shards(
        docs.withColumn("slot", lit("old")), n_shards, rows_per_target=20
    )
    actual = rows(sharded)
    assert [row[:-2] for row in actual] == rows(docs)
    sizes = [sum(row[-2] == shard for row in actual) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(row[-2:] for row in actual) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


@pytest.mark.parametrize(
    ("good", "bad", "draws"), [(5, 7, 9), (3, 1000, 400), (0, 4, 2), (6, 2, 8)]
)
def test_samples_match_hypergeometric_pmf(spark, good, bad, draws):
    params = (lit(n).cast("bigint") for n in (good, bad, draws))
    counts = Counter(
        dict(
            rows(
                spark.range(20_000)
                .groupBy(_sample_hypergeometric(*params, col("id")))
                .count()
            )
        )
    )
    for k in range(draws + 1):
        probability = comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws)
        assert counts[k] / 20_000 == pytest.approx(probability, abs=0.012)


@pytest.mark.parametrize(
    ("good", "bad", "draws"),
    [(600, 700, 500), (70, 10**4, 900), (80 * 10**3, 10**9, 10**6)],
)
def test_samples_match_hypergeometric_cdf_for_large_parameters(spark, good, bad, draws):
    params = (lit(n).cast("bigint") for n in (good, bad, draws))
    counts = np.bincount(
        spark.range(20_000)
        .select(_sample_hypergeometric(*params, col("id")))
        .toArrow()[0]
    )
    k = np.arange(min(good, 2 * len(counts), draws))
    weights = np.cumprod(
        [1, *((good - k) / (k + 1) * (draws - k) / (bad - draws + k + 1))]
    )
    assert (
        np.abs(
            counts.cumsum() / 20_000 - (weights.cumsum() / weights.sum())[: len(counts)]
        ).max()
        < 0.012
    )


def test_matrix_preserves_marginals_and_has_expected_variance(spark):
    origin_counts = [
        (origin, 64 * (10**8 if origin < 2 else 1000)) for origin in range(11)
    ]
    rows_per_target = sum(n for _, n in origin_counts) // 64
    origins = create_df(spark, origin_counts, "origin int, n bigint")
    matrix = sample_communication_matrix(
        origins, 64, lambda target: target * rows_per_target, seed=1
    )
    counts = (
        matrix.toPandas().pivot(index="origin", columns="target", values="n").to_numpy()
    )
    assert counts.sum(axis=1).tolist() == [n for _, n in origin_counts]
    assert set(counts.sum(axis=0)) == {rows_per_target}
    assert counts[2:].var() == pytest.approx(1000, rel=0.2)


def test_shuffle_order_is_random_reproducible_and_preserved_on_write(spark, tmp_path):
    def collect_ordered_ids(sharded):
        return [row_id for *_, row_id in rows(sharded, "shard", "slot", "id")]

    baseline_df, same_seed_df, other_seed_df = (
        shuffle_into_shards(spark.range(4000, numPartitions=5), 4, seed, 300)
        for seed in (1, 1, 2)
    )
    order = collect_ordered_ids(baseline_df)
    assert (
        order == collect_ordered_ids(same_seed_df) != collect_ordered_ids(other_seed_df)
    )
    decile_counts = np.histogram2d(np.arange(4000), order, bins=10)[0]
    assert 45 < ((decile_counts - 40) ** 2 / 40).sum() < 125
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.05
    assert "Python" not in get_query_plan(baseline_df)

    write_shards(baseline_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ] == order


def test_matrix_refined_on_both_axes_matches_random_permutation_distribution(spark):
    origin_counts = [(3 * origin, 4000) for origin in range(100)]
    matrix = sample_communication_matrix(
        create_df(spark, origin_counts, "origin int, n bigint"),
        40,
        lambda n: n * 10_000,
        seed=1,
    )
    counts = (
        matrix.toPandas().pivot(index="origin", columns="target", values="n").to_numpy()
    )
    assert set(counts.sum(axis=1)) == {4000} and set(counts.sum(axis=0)) == {10_000}
    assert counts.var() == pytest.approx(100 * 0.99 * 0.975, rel=0.07)
    assert counts.reshape(20, 5, 10, 4).sum(axis=(1, 3)).var() == pytest.approx(
        2000 * 0.95 * 0.9, rel=0.3
    )
    assert "hashpartitioning(origin" in get_query_plan(
        matrix
    ) and "hashpartitioning(target" in get_query_plan(matrix)


def test_query_reports_length_and_checksum_for_every_document(spark, tmp_path):
    create_documents_df(spark, make_edge_case_documents()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    contents = (
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_documents()
    )
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert rows(
        queries.shuffled_shards(spark, str(tmp_path)).drop("shard", "slot")
    ) == sort_nulls_first(expected)
