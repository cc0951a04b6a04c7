from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from counterflow.llm import queries, tables
from counterflow.llm.additive_model import (
    LEAF_PENALTY,
    LEARNING_RATE,
    fit_additive_model,
)
from counterflow.llm.byte_network import (
    PADDING_BYTE,
    MAX_FILTER_WIDTH,
    WINDOW_BYTES,
    ByteNetwork,
    train_byte_network,
)
from counterflow.llm.language import (
    LanguageModel,
    predict_language,
    train_language_model,
)
from counterflow.llm.quality import (
    FEATURES,
    filter_by_quality,
    quality_score,
    extract_text_features,
    train_quality_model,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import data_dir, rows, create_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_pairwise_terms_learn_interactions_that_main_effects_cannot():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    pairwise_model, main_effects_model = (
        fit_additive_model(features[:3000], labels[:3000], n_pairs=n_pairs)
        for n_pairs in (1, 0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean((pairwise_model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        > 0.95
    )
    assert (
        np.mean(
            (main_effects_model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )
        < 0.6
    )


def test_boosting_step_matches_brute_force_tree_search():
    rng = np.random.default_rng(1)
    features = rng.uniform(0, 1, (600, 1))
    labels = (np.sin(9 * features[:, 0]) > rng.normal(0, 0.5, 600)).astype(float)
    model = fit_additive_model(features, labels, n_cycles=1, n_pairs=0)
    (term,), base_rate = model.terms, 1 / (1 + np.exp(-model.intercept))

    def compute_leaf_value(mask):
        return (labels[mask] - base_rate).sum() / (
            mask.sum() * base_rate * (1 - base_rate) + LEAF_PENALTY
        )

    def find_best_split(mask):
        splits = [
            (mask & (features[:, 0] <= edge), mask & (features[:, 0] > edge))
            for edge in term.edges[0]
        ]
        valid_splits = (
            split for split in splits if all(child.any() for child in split)
        )
        return max(
            valid_splits,
            key=lambda split: sum(
                compute_leaf_value(child) * (labels[child] - base_rate).sum()
                for child in split
            ),
        )

    for leaf in (
        grandchild
        for child in find_best_split(np.ones(600, bool))
        for grandchild in find_best_split(child)
    ):
        assert term.table[term.cells(features[leaf])] == pytest.approx(
            LEARNING_RATE * compute_leaf_value(leaf)
        )


def test_log_odds_equal_intercept_plus_term_contributions():
    features = np.random.default_rng(2).uniform(-1, 1, (300, 3))
    model = fit_additive_model(
        features, (features.prod(axis=1) > 0).astype(float), n_cycles=5, n_pairs=2
    )
    for row, probability in zip(
        1.2 * features, model.probabilities(1.2 * features), strict=True
    ):
        log_odds = model.intercept
        for term in model.terms:
            bins = (
                sum(edges < row[feature])
                for feature, edges in zip(term.features, term.edges, strict=True)
            )
            log_odds += term.table[tuple(bins)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_text_features_are_independent_of_adjacent_rows():
    features = extract_text_features(
        pa.array(["go", None, "Go go go go\nnow!", "", "now!"])
    )
    assert not features[[1, 3]].any()
    assert {
        name: value for name, value in zip(FEATURES, features[2], strict=True) if value
    } == pytest.approx(
        {
            "upper_case": 1 / 16,
            "symbols": 1 / 16,
            "line_breaks": 1 / 16,
            "log_words": np.log(6),
            "mean_word_length": np.log(1 + 12 / 5),
            "short_words": 4 / 5,
            "doubled_words": 3 / 5,
            "repeated_words": 3 / 5,
            "repeated_phrases": 1 / 3,
        }
    )


def test_quality_filter_scores_full_text_and_handles_edge_case_rows_and_labels(spark):
    # Synthetic, deliberately low-quality text.
    low_quality = [(200 + i, "buy now " * (20 + i)) for i in range(40)]
    high_quality = [(100 + i, generate_text(i, 40 + 2 * i)) for i in range(40)]
    unlabelled = [
        (300, generate_text(300, 80)),
        (300, generate_text(300, 80)),
        (301, generate_text(301, 80) + " buy now" * 4000),
    ]
    docs = create_documents_df(
        spark, [*make_edge_case_documents(), *high_quality, *low_quality, *unlabelled]
    )
    labels = [
        *((i, 1) for i, _ in high_quality),
        *((i, 0) for i, _ in low_quality),
        (None, 0),
        (7, None),
        (100, 0),
        (999, 0),
    ]
    model = train_quality_model(
        docs, create_df(spark, labels, LABEL_SCHEMA), max_examples=70
    )
    filtered = filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    assert (
        rows(filtered.where("doc_id >= 100"), "doc_id", "text")
        == high_quality + unlabelled[:2]
    )
    scores = dict(rows(docs.select("text", quality_score(model))))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(
    "records", [[], make_edge_case_documents()], ids=["empty", "odd"]
)
def test_models_without_labels_keep_all_rows_and_predict_undetermined_language(
    spark, records
):
    docs = create_documents_df(spark, records).withColumn(
        "lang", lit(None).cast("string")
    )
    assert filter_by_quality(
        docs, train_quality_model(docs, create_df(spark, [], LABEL_SCHEMA))
    ).count() == len(records)
    predicted = docs.select(predict_language(train_language_model(docs), col("text")))
    assert rows(predicted) == [(("und", 0.0),)] * len(records)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 110, (6, WINDOW_BYTES)).astype(np.uint8)
    classes = np.arange(6) % 3
    trained = train_byte_network(windows, classes, n_steps=2)
    network = ByteNetwork(
        **{name: values.astype(float) for name, values in vars(trained).items()}
    )

    def compute_loss(name, delta):
        perturbed = ByteNetwork(
            **vars(network) | {name: getattr(network, name) + delta}
        )
        return -np.log(perturbed.probabilities(windows)[np.arange(6), classes]).mean()

    for name, gradient in network.gradients(windows, classes).items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (step * gradient).sum(), rel=0.02
        )


def test_language_probabilities_match_weighted_average_of_window_forward_passes(spark):
    windows = (
        np.random.default_rng(0).integers(97, 123, (6, WINDOW_BYTES)).astype(np.uint8)
    )
    network = train_byte_network(windows, np.arange(6) % 3, n_steps=5)

    def forward(window):
        window = list(window.ljust(WINDOW_BYTES, bytes([PADDING_BYTE])))
        patches = [
            network.embedding[window[offset : offset + MAX_FILTER_WIDTH]].ravel()
            for offset in range(WINDOW_BYTES - MAX_FILTER_WIDTH + 1)
        ]
        max_pooled = [
            max(patch @ weights for patch in patches) for weights in network.filters.T
        ]
        exp_logits = np.exp(
            np.maximum(max_pooled + network.filter_bias, 0) @ network.output
            + network.output_bias
        )
        return exp_logits / exp_logits.sum()

    def average_over_windows(content, stride=WINDOW_BYTES - MAX_FILTER_WIDTH + 1):
        windows = (
            content[start : start + WINDOW_BYTES]
            for start in range(0, len(content), stride)
        )
        return sum(forward(window) * len(window[:stride]) for window in windows) / len(
            content
        )

    texts = ["A", "Ünï 漢字 " * 30, generate_text(1, 150).upper(), "x" * 124]
    model = LanguageModel(("de", "en", "fr"), network)
    expected = np.array([average_over_windows(text.encode().lower()) for text in texts])
    assert model.probabilities(pa.array(texts)) == pytest.approx(expected, abs=1e-5)

    uniform_model = replace(
        model,
        network=replace(network, output=0 * network.output, output_bias=np.zeros(3)),
    )
    assert rows(
        spark.range(1).select(predict_language(uniform_model, lit("tie")).lang_pred)
    ) == [("de",)]


def test_predicts_dominant_language(spark):
    alphabets = {"latin": "abcdefgh", "greek": "αβγδεζηθ"}
    training_records = [
        (i, generate_text(i, 5 + i, letters), lang)
        for lang, letters in alphabets.items()
        for i in range(30)
    ]
    unusable_records = [
        (None, None, "latin"),
        (1, "12 34", "digits"),
        *((*record, None) for record in make_edge_case_documents()),
    ]
    model = train_language_model(
        create_documents_df(
            spark, training_records * 2 + unusable_records, ", lang string"
        ),
        per_language=20,
    )
    assert model.languages == ("greek", "latin")

    mostly_greek = f"{generate_text(1, 3000, alphabets['latin'])} {generate_text(2, 90_000, alphabets['greek'])}"
    texts = [None, "", "12 + 3 = 15!", "BAD CAFE", "βαθεα γηδε", mostly_greek]
    docs = create_documents_df(spark, list(enumerate(texts)))
    predicted = [
        row
        for _, row in rows(docs.select("doc_id", predict_language(model, col("text"))))
    ]
    assert [row.lang_pred for row in predicted] == [
        "und",
        "und",
        "und",
        "latin",
        "greek",
        "greek",
    ]
    assert [0.5 < row.score <= 1 for row in predicted] == [False] * 3 + [True] * 3


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "wrong_label"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0),
        (queries.document_languages, "documents", "lang", "lang_pred", "xx"),
    ],
)
def test_queries_are_accurate_on_held_out_labels(
    spark, tmp_path, query, table, label, prediction, wrong_label
):
    inputs = {
        name: spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    }
    corrupted = inputs[table].withColumn(
        label, when(tables.held_out(), wrong_label).otherwise(col(label))
    )
    for name, df in (inputs | {table: corrupted}).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result = (
        query(spark, str(tmp_path))
        .join(inputs[table].select("doc_id", label), "doc_id", "left")
        .toPandas()
    )
    assert (
        len(result) == inputs["documents"].count() and result.score.between(0, 1).all()
    )
    held_out = result[result.held_out].dropna()
    assert (held_out[label] == held_out[prediction]).groupby(
        held_out[label]
    ).mean().mean() > 0.93
