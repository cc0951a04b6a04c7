import random
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col, collect_list, lit, size, sort_array

from counterflow.llm import plain_sql, queries, tiling
from counterflow.llm.linking import find_connected_components, find_local_components
from counterflow.llm.lsh_forest import LshForest
from counterflow.llm.minhash import SIGNATURE_DTYPE, shingle_set, sketch
from counterflow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from counterflow.llm.settling import find_remaining_edges
from counterflow.session import temporary_settings
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_table, data_dir, rows, run_sql, create_df

# Near-duplicates on both sides of the threshold, so the cluster has a dense core and many loosely connected members.
NEAR_DUPLICATE_TEXTS = [
    apply_random_edits(generate_text(10, 120), 1 + i % 5, seed=i) for i in range(240)
]


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components(texts, width):
    """Return each text's connected component in the similarity graph as a set of indexes."""
    shingle_sets = [shingles(text, width) for text in texts]
    groups = [{i} for i in range(len(texts))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and 180 * len(left & right) >= 80 * (len(left) + len(right))
            and groups[i] is not groups[j]
        ):
            groups[i] |= groups[j]
            for member in groups[j]:
                groups[member] = groups[i]
    return groups


def brute_force_near_dedup(records, width):
    for (doc_id, text), group in zip(
        records, components([text for _, text in records], width), strict=True
    ):
        min_doc_id = min(
            (records[i][0] for i in group if records[i][0] is not None), default=None
        )
        yield doc_id, len(shingles(text, width)), min_doc_id, doc_id == min_doc_id


def test_large_clusters_chains_and_boilerplate_match_brute_force(spark, spread_out):
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[start : start + 93]) for start in range(0, 300, 10)]
    boilerplate = [
        f"{generate_text(11, 60)} {generate_text(1000 + i, i % 40)}" for i in range(120)
    ]
    records = [
        *make_edge_case_documents(),
        *enumerate(
            [
                *NEAR_DUPLICATE_TEXTS,
                *chain,
                *boilerplate,
                *[generate_text(12, 30)] * 200,
            ],
            start=100,
        ),
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = rows(
            find_near_duplicates(create_documents_df(spark, records), shingle_words=4)
        )
    assert actual == sort_nulls_first(brute_force_near_dedup(records, 4))


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    # With five-word shingles, the first pair has a Jaccard similarity of exactly 0.8, and the second 0.75.
    at_threshold = [(21, "a b c d e f g h"), (20, "a b c d e f g h i")]
    below_threshold = [(22, "j k l m n o p"), (23, "j k l m n o p q")]
    docs = create_documents_df(
        spark, [*make_edge_case_documents(), *at_threshold, *below_threshold]
    )
    deduplicated = rows(drop_near_duplicates(docs))
    assert [row[0] for row in deduplicated] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        20,
        22,
        23,
    ]
    assert set(deduplicated) <= set(rows(docs))


def test_empty_table(spark):
    assert rows(drop_near_duplicates(create_documents_df(spark, []))) == []


def test_lsh_collision_rate_is_consistent_with_independent_hashes(spark):
    forest = LshForest()
    texts = [
        (2 * i + side, " ".join(f"{i}.{10 * side + k}" for k in range(90)))
        for i in range(300)
        for side in (0, 1)
    ]
    signatures_df = create_documents_df(spark, texts).select(
        "doc_id", sketch("text", 1, forest.n_hashes).signature
    )
    hashes = np.array(
        [
            np.frombuffer(signature, SIGNATURE_DTYPE)
            for _, signature in rows(signatures_df)
        ]
    )
    hash_matches = (hashes[::2] == hashes[1::2])[:, : forest.n_trees * forest.min_depth]
    n_collisions = hash_matches.reshape(300, forest.n_trees, -1).all(axis=2).sum(axis=1)
    probability = 0.8**forest.min_depth
    assert abs(n_collisions.mean() - forest.n_trees * probability) < 0.5
    assert n_collisions.var() < 1.3 * forest.n_trees * probability * (1 - probability)


def test_forest_uses_longer_prefixes_for_dense_buckets(spark):
    forest = LshForest()
    texts = [
        *(apply_random_edits(generate_text(10, 300), 1, seed=i) for i in range(200)),
        generate_text(13, 100),
        apply_random_edits(generate_text(13, 100), 3, 0),
    ]
    signature = sketch("text", 4, forest.n_hashes).signature.alias("signature")
    signatures_df = create_documents_df(spark, list(enumerate(texts))).select(
        col("doc_id").alias("node"), signature
    )
    neighbours = forest.neighbours(signatures_df).dropna().toPandas()
    assert neighbours.groupby("node").size().max() <= forest.n_trees
    assert (neighbours.partner < neighbours.node).all()
    assert neighbours[neighbours.node < 200].depth.median() == forest.max_depth
    assert neighbours[neighbours.node == 201].depth.min() == forest.min_depth


def test_remaining_edges_complete_components_across_many_tiles(spark):
    docs = create_documents_df(spark, list(enumerate(NEAR_DUPLICATE_TEXTS)))
    texts = docs.select(
        col("doc_id").alias("node"),
        size(shingle_set("text", 4)).alias("n_shingles"),
        "text",
    )
    groups = components(NEAR_DUPLICATE_TEXTS, 4)
    core = sorted(max(groups, key=len))[:40]
    initial_members = [
        (node, 0, core[0] if node in core else node)
        for node in range(len(NEAR_DUPLICATE_TEXTS))
    ]
    members = create_df(
        spark, initial_members, "node bigint, region bigint, component bigint"
    )
    edges = rows(find_remaining_edges(members, texts, 4, 80, block_shingles=8000))
    _, roots = find_local_components(
        *np.array(
            [*edges, *((node, component) for node, _, component in initial_members)]
        ).T
    )
    assert roots.tolist() == [min(group) for group in groups]


def test_connected_components_when_edges_exceed_task_limit(spark):
    edges = [
        *((i, i + 1) for i in range(30)),
        *((100, 101 + i) for i in range(30)),
        (200, 200),
    ]
    roots = find_connected_components(
        create_df(spark, edges, "a bigint, b bigint"), links_per_task=25
    )
    members = roots.groupBy("root").agg(sort_array(collect_list("node")).alias("nodes"))
    assert rows(members, "nodes") == [
        (list(range(31)),),
        (list(range(100, 131)),),
        ([200],),
    ]


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    expected = run_sql(plain_sql.NEAR_DUPLICATES_SQL, input_dir)
    assert_same_table(queries.near_duplicates(spark, input_dir).toArrow(), expected)


def test_templated_pages_match_brute_force_with_bounded_comparisons_and_text_shuffle(
    spark, monkeypatch
):
    rng = random.Random(0)
    paragraphs = [generate_text(2000 + n, 35 + n % 30) for n in range(200)]
    pages = [
        " ".join([generate_text(20, 310), *rng.sample(paragraphs, 4)])
        for _ in range(700)
    ]
    pages += [
        apply_random_edits(page, 9 + n % 12, seed=n)
        for n, page in enumerate(pages[:48])
    ]
    docs = create_documents_df(spark, list(enumerate(pages)))
    texts = docs.select(
        col("doc_id").alias("node"),
        size(shingle_set("text", 4)).alias("n_shingles"),
        "text",
    )
    members = texts.select(
        "node", lit(0).alias("region"), col("node").alias("component")
    )
    tiled_dfs, original_tiles = [], tiling.tiles
    monkeypatch.setattr(
        tiling,
        "tiles",
        lambda *args: tiled_dfs.append(original_tiles(*args)) or tiled_dfs[-1],
    )

    edges = rows(find_remaining_edges(members, texts, 4, 80, block_shingles=2**15))
    _, roots = find_local_components(
        *np.array([*edges, *((node, node) for node in range(len(pages)))]).T
    )
    assert (
        roots.tolist() == [min(group) for group in components(pages, 4)]
        and 10 < len(set(roots)) - 690 < 50
    )
    pruning_tile_sizes, comparison_tile_sizes = (
        np.array(rows(df.groupBy("tile").count(), "count")) for df in tiled_dfs
    )
    assert (pruning_tile_sizes**2).sum() < len(pages) ** 2 / 8
    assert comparison_tile_sizes.sum() < len(pages) / 2 and (
        comparison_tile_sizes**2
    ).sum() < 2 * len(pages)
