"""Tests for the additive quality model, using held-out accuracy on synthetic low-quality texts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm.additive_model import AdditiveParams, fit_additive_model
from creditloom.llm.corpus import sample_labelled_examples
from creditloom.llm.quality import QualityModel, fit_quality_model, score_quality
from creditloom.llm.text_features import FEATURE_NAMES, extract_text_features
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.samples import make_df

LABELS_SCHEMA = "doc_id LONG, quality INT"
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(9)),
]


@pytest.fixture(scope="module")
def corpus():
    texts = [generate_text(doc_id, 30 + doc_id % 70) for doc_id in range(400)]
    return [
        (
            (doc_id, text, 1)
            if doc_id % 4
            else (doc_id, TEXT_CORRUPTIONS[doc_id % 3](text), 0)
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    train_labels = [(doc_id, label) for doc_id, _, label in corpus if doc_id % 5]
    labels = make_df(spark, [*train_labels, (None, 0), (5, None)], LABELS_SCHEMA)
    return fit_quality_model(documents(spark, corpus), labels)


def test_text_features_match_hand_computed_values():
    matrix = extract_text_features(pa.array(["", " No no no |\n\nNo no no |", "x"]))
    features = dict(zip(FEATURE_NAMES, matrix[:, 1]))
    assert not matrix[:, 0].any()
    assert features["log_words"] == pytest.approx(np.log(9))
    assert features["symbol_share"] == features["upper_case_share"] == 2 / 23
    assert (
        features["letterless_word_share"] == 2 / 8
        and features["top_word_share"] == 4 / 8
    )
    assert (
        features["distinct_word_share"] == 3 / 8
        and features["echoed_word_share"] == 2 / 7
    )
    assert (
        features["distinct_pair_share"] == 4 / 7
        and features["distinct_line_share"] == 1
    )


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (5, 6_000))
    labels = (features[1] * features[3] > 0).astype(int)

    def held_out_accuracy(params: AdditiveParams) -> float:
        fitted_model = fit_additive_model(features[:, :4_000], labels[:4_000], params)
        assert [term.features for term in fitted_model.terms[5:]] == [
            (1, 3)
        ] * params.pairs
        return np.mean(
            (fitted_model.probabilities(features[:, 4_000:]) > 0.5) == labels[4_000:]
        )

    pairwise_params = AdditiveParams(pairs=1)
    assert held_out_accuracy(pairwise_params) > 0.93
    assert held_out_accuracy(replace(pairwise_params, pairs=0)) < 0.6


def test_reloaded_model_classifies_held_out_documents(spark, corpus, model, tmp_path):
    model.save(spark, str(tmp_path / "tables.json"))
    reloaded = QualityModel.load(spark, str(tmp_path / "tables.json"))
    scored = score_quality(documents(spark, corpus), reloaded)
    assert rows(
        scored.select("doc_id", "predicted", scored["score"] == model.score())
    ) == [(doc_id, label, True) for doc_id, _, label in corpus]


def test_edge_case_rows_are_scored_by_text(spark, model):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, ""),
        (0, None),
        (99, generate_text(0, 100_000)),
    ]
    scored = score_quality(documents(spark, edge_cases), model).collect()
    assert len(scored) == len(edge_cases) and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labelled, expected):
    docs = documents(spark, [(1, "some words"), (2, None)])
    constant_model = fit_quality_model(docs, make_df(spark, labelled, LABELS_SCHEMA))
    scores = [row.score for row in score_quality(docs, constant_model).collect()]
    assert scores == pytest.approx([expected] * 2)
    assert score_quality(documents(spark, []), constant_model).collect() == []


def test_sampling_is_bounded_and_independent_of_partitioning(spark, corpus):
    labels = make_df(
        spark, [(doc_id, label) for doc_id, _, label in corpus], LABELS_SCHEMA
    )
    single_partition_sample, multi_partition_sample = (
        rows(
            sample_labelled_examples(
                documents(spark, corpus, n), labels.repartition(n), "quality", 50
            )
        )
        for n in (1, 4)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 50
    )
