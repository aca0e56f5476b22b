"""Test the conditional random field against brute force, and the tagger on synthetic insults."""

from itertools import product

import numpy as np
import pytest

from gaugeline.llm import plans
from gaugeline.llm.chain import compute_marginals
from gaugeline.llm.corpus import read_corpus_table
from gaugeline.llm.cues import deduplicate_sample
from gaugeline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from gaugeline.llm.training import is_held_out
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import (
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
)
from tests.made_up import make_dataframe


@pytest.fixture(scope="module")
def model(spark, labelled):
    docs = read_corpus_table(spark, labelled, "documents")
    return fit_toxicity(docs, plans.read_training_labels(spark, labelled))


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_marginals_match_brute_force_enumeration(length):
    emissions, transitions = np.random.default_rng(length).normal(0, 3, (2, length))
    tags = np.array(list(product([0, 1], repeat=length)))
    pairs = tags * np.pad(tags[:, :-1], ((0, 0), (1, 0)))
    potentials = np.exp(tags @ emissions + pairs @ transitions)
    tag_marginals, pair_marginals = compute_marginals(emissions, transitions)
    assert tag_marginals == pytest.approx(potentials @ tags / potentials.sum())
    assert pair_marginals == pytest.approx(potentials @ pairs / potentials.sum())


def test_long_chain_with_extreme_scores_is_numerically_stable():
    emissions = np.tile([-500.0, 500.0, 500.0], 100_000)
    tag_marginals, _ = compute_marginals(emissions, np.full(len(emissions), 4.0))
    assert np.array_equal(tag_marginals.round(), emissions > 0)


def test_held_out_documents_are_classified_correctly(spark, labelled, model):
    held_out_df = read_corpus_table(spark, labelled, "documents").filter(is_held_out())
    clean_df = (
        read_corpus_table(spark, labelled, "labels")
        .filter("toxic = 0")
        .filter(is_held_out())
    )
    assert_rows_equal(
        drop_toxic(held_out_df, model).select("doc_id"),
        collect_sorted_rows(clean_df.select("doc_id")),
    )


def test_spans_use_code_point_offsets_in_short_and_long_texts(spark, model):
    prefixes = generate_text(1, 20), LONG_TEXT
    texts = [f"🙂 İ {prefix}, FLÜRBLE grobnitz! ka (snarkwit)" for prefix in prefixes]
    for row in score_toxicity(make_documents(spark, texts), model).collect():
        span_texts = [texts[row.doc_id][span.start : span.end] for span in row.spans]
        assert span_texts == ["FLÜRBLE grobnitz", "snarkwit"] and row.score > 0.5


def test_surrounding_clean_text_does_not_dilute_toxicity_score(spark, model):
    # The insults are made up for the test.
    passage = "ka grobnitz lo snarkwit mi zibblet su"
    texts = [
        passage,
        f"{passage} {LONG_TEXT}",
        f"{LONG_TEXT} {passage} {generate_text(1)}",
        LONG_TEXT,
    ]
    docs = make_documents(spark, texts)
    lenient_model = model._replace(clean_rate=2e-4)
    scored_df = score_toxicity(docs, lenient_model)
    passage_score, start_score, middle_score, clean_score = (
        row.score for row in sorted(scored_df.collect())
    )
    assert passage_score > 0.5 > clean_score and [
        start_score,
        middle_score,
    ] == pytest.approx([passage_score, passage_score], abs=1e-3)
    assert scored_df.columns == ["doc_id", "score", "n_words", "toxic_words", "spans"]
    assert_rows_equal(drop_toxic(docs, lenient_model).select("doc_id"), [(3,)])


def test_toxic_words_below_clean_rate_do_not_accumulate(spark, model):
    # The insult is made up for the test.
    passage = f"ka grobnitz {generate_text(2, 2000)} "
    docs = make_documents(spark, [passage, passage * 20])
    single, repeated = score_toxicity(docs, model._replace(clean_rate=1e-3)).collect()
    assert repeated.score == pytest.approx(single.score)


def test_near_duplicates_are_removed_from_training_sample(spark):
    near_duplicates = [(n, f"{generate_text('copied', 300)} {n}", 1) for n in range(30)]
    unique_rows = [(30, generate_text(30), 1), (31, "short", 1), (32, "brief", 1)]
    sample = make_dataframe(
        spark, "doc_id long, text string, label int", near_duplicates + unique_rows
    )
    assert_rows_equal(deduplicate_sample(sample).select("doc_id"), zip([0, 30, 31, 32]))


def test_edge_case_rows_are_scored_and_kept_unchanged(odd, empty, model):
    scores = score_toxicity(odd, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and not any(row.spans for row in scores)
    assert {row.score for row in scores if row.doc_id in (1, 2, 3)} == {0}
    assert_rows_equal(drop_toxic(odd, model), collect_sorted_rows(odd))
    assert score_toxicity(empty, model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(4, 1, 1)], [(1, 1, 1), (4, 1, 0), (2, 1, None)]]
)
def test_no_rows_are_dropped_when_labels_yield_no_cues(spark, odd, labels):
    assert drop_toxic(
        odd, fit_toxicity(odd, make_dataframe(spark, LABELS_SCHEMA, labels))
    ).count() == len(EDGE_CASE_ROWS)


@pytest.mark.slow
def test_held_out_accuracy_on_the_recorded_corpus(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scores = plans.toxicity_scores(spark, data_dir).filter("held_out")
    held_out_df = scores.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_class = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_class[1] > 0.9 and positive_rate_by_class[0] < 0.01
