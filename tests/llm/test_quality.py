"""Test the attention model's gradients and its accuracy on held-out synthetic documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    records,
)
from tillbook.llm.attention import AttentionModel
from tillbook.llm.passages import PASSAGE_BYTES, extract_passage_features
from tillbook.llm.quality import fit_quality_model, score_quality


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def test_gradients_equal_finite_differences():
    rng = random.Random(4)
    bags = extract_passage_features(pa.array([generate_text(rng, 300), "", "x " * 700]))
    labels = np.array([1, 0, 1])
    model = AttentionModel.untrained()
    model.weights["output"] += np.linspace(-1, 1, len(model.weights["output"]))

    def compute_loss(name, delta):
        perturbed_model = AttentionModel(
            model.weights | {name: model.weights[name] + delta}
        )
        scores = perturbed_model.apply(bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        step = np.random.default_rng(0).normal(0, 1e-6, gradient.shape)
        finite_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert finite_diff == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        ), name


def test_passage_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a a a a", "b" * (3 * PASSAGE_BYTES + 1)]
    batched = extract_passage_features(pa.array(texts))
    unbatched = [
        extract_passage_features(pa.array([text], pa.string())).features
        for text in texts
    ]
    assert np.array_equal(batched.features, np.concatenate(unbatched))
    assert np.diff(batched.offsets).tolist() == [1] * 8 + [4]
    assert unbatched[-2][0, -4:-1] ** 2 == pytest.approx([3 / 4, 3 / 4, 1 / 4])


def test_attention_detects_single_spam_passage(spark):
    rng = random.Random(5)
    spam = " BUY!! $$$ NOW" * 36

    def make_document(doc_id, num_words):
        return generate_text(rng, num_words) + (spam if doc_id % 3 == 0 else "")

    rows = [
        (doc_id, make_document(doc_id, rng.randint(20, 600))) for doc_id in range(400)
    ]
    rows += [(600, make_document(600, 8_000)), (601, make_document(601, 60_000))]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS]
    docs_df = make_documents_df(spark, rows + edge_case_rows + rows[:2]).withColumn(
        "score", lit("clash")
    )
    train_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    model = fit_quality_model(
        docs_df,
        make_labels_df(spark, [*train_labels, train_labels[0], (301, None), (None, 1)]),
    )

    scored_rows = records(score_quality(docs_df, model))
    assert len(scored_rows) == len(rows) + len(edge_case_rows) + 2
    for row in scored_rows:
        assert 0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(
            1, abs=1e-4
        )
        if (row["doc_id"] or 0) >= 300:
            has_spam = row["text"].endswith(spam)
            assert (row["score"] < 0.3) == has_spam, row["doc_id"]
            assert not has_spam or sum(row["attention"][-2:]) > 0.5


def test_score_defaults_to_half_without_training_examples(spark):
    docs_df = make_documents_df(spark, [(1, "long " * 999)])
    labels_df = make_labels_df(spark, [(1, 0)])
    model = fit_quality_model(docs_df, labels_df, max_passages=3)
    assert values(score_quality(docs_df, model), "score") == [0.5]

    empty_df = make_documents_df(spark, [])
    assert score_quality(
        empty_df, fit_quality_model(empty_df, make_labels_df(spark, []))
    ).isEmpty()
