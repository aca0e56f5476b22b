"""Tests for the quality classifier and its FTRL optimiser."""

import numpy as np
import pytest

from gaugeline.llm import plans
from gaugeline.llm.corpus import read_corpus_table
from gaugeline.llm.quality import QualityModel, fit_quality, score_quality
from gaugeline.llm.training import (
    Ftrl,
    FtrlSettings,
    sample_labelled_documents,
    sigmoid,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import LABELS_SCHEMA, EDGE_CASE_ROWS, make_documents
from tests.made_up import make_dataframe


def test_per_class_recall_on_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    scores = plans.quality_scores(spark, data_dir)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    held_out_df = scores.filter("held_out").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    hits_by_class = held_out_df.selectExpr(
        "quality", "int(predicted = quality) AS hit"
    ).groupBy("quality")
    recall_by_class = dict(hits_by_class.avg("hit").collect())
    assert recall_by_class[1] > 0.97 and recall_by_class[0] > 0.9


def test_ftrl_without_regularisation_matches_adagrad():
    optimiser = Ftrl(FtrlSettings(alpha=0.5, beta=1, l1=0, l2=0), np.zeros((2, 3)))
    weights = np.zeros(3)
    squared_gradient_sum = np.zeros(3)
    for gradient in np.random.default_rng(0).normal(size=(20, 3)):
        optimiser.update(np.arange(3), gradient)
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / (1 + np.sqrt(squared_gradient_sum))
    assert optimiser.weights() == pytest.approx(weights)


def test_ftrl_keeps_coordinates_below_l1_threshold_at_zero():
    optimiser = Ftrl(FtrlSettings(alpha=1, beta=1, l1=1, l2=0), np.zeros((2, 2)))
    optimiser.update(np.arange(2), np.array([0.9, -3.0]))
    assert optimiser.weights().tolist() == [0, 0.5]


def test_sample_respects_limit_and_excludes_held_out_labels(spark, labelled):
    docs = read_corpus_table(spark, labelled, "documents")
    sample = sample_labelled_documents(
        docs, plans.read_training_labels(spark, labelled), "quality", 50
    )
    assert (
        sample.count() == sample.filter("crc32(string(doc_id)) % 5 != 0").count() == 50
    )


def test_sample_skips_nulls_and_deduplicates_ids(spark, odd):
    labels = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(1, 0, 0), (2, None, 0), (4, 0, 0), (4, 1, 0), (None, 1, 0)],
    )
    assert_rows_equal(
        sample_labelled_documents(odd, labels, "quality", 9).drop("text"),
        [(1, 0), (4, 1)],
    )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark):
    model = QualityModel(np.random.default_rng(0).normal(size=2**10 + 3), 10, 2)
    texts = [
        "one two",
        "two one",
        "word " * 300_000,
        "word " * 300_000 + "end",
        "",
        "one two",
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(make_documents(spark, texts), model)
        )
    ]
    assert len(set(scores)) == 5 and scores[0] == scores[5]
    assert scores[4] == pytest.approx(sigmoid(model.weights[-1]))


def test_model_fitted_without_labels_scores_edge_case_rows_one_half(spark, odd, empty):
    model = fit_quality(odd, make_dataframe(spark, LABELS_SCHEMA, []))
    assert_rows_equal(
        score_quality(odd, model), [(row[0], 0.5) for row in EDGE_CASE_ROWS]
    )
    assert score_quality(empty, model).isEmpty()
