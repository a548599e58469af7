"""Tests for the language model against a stepwise reference RNN and unigram counts."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from meander.llm.jobs import language_model_scores
from meander.llm.language_model import (
    LanguageModelParams,
    fit_language_model,
    score_documents,
)
from meander.llm.recurrent import END, Network
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    collect_records,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

SMALL_MODEL_PARAMS = LanguageModelParams(
    hidden=4, shortlist=8, shipped_words=20, stages=2, shard_tokens=20_000
)


@pytest.fixture(params=[3, 4])
def network(request) -> Network:
    untrained = Network.untrained(np.arange(12.0, 0, -1), hidden=request.param, seed=1)
    return replace(
        untrained,
        weights=np.random.default_rng(2).normal(0, 0.7, len(untrained.weights)),
    )


def stepwise_log_likelihood(network: Network, symbols: list[int]) -> float:
    input_weights, recurrent_weights, class_weights, output_weights = network.layers
    state = np.zeros(network.hidden)
    log_likelihood = 0.0
    for input_id, target_id in zip([END, *symbols], symbols):
        update_gate, reset_gate = 1 / (
            1 + np.exp(-input_weights[:2, input_id] - state @ recurrent_weights[:2])
        )
        candidate_state = np.tanh(
            input_weights[2, input_id] + reset_gate * (state @ recurrent_weights[2])
        )
        state = (1 - update_gate) * state + update_gate * candidate_state
        class_id = np.searchsorted(network.class_bounds, target_id, "right") - 1
        start, end = network.class_bounds[class_id : class_id + 2]
        for weights, target_index in (
            (class_weights, class_id),
            (output_weights[start:end], target_id - start),
        ):
            exp_logits = np.exp(weights @ np.append(state, 1))
            log_likelihood += math.log(exp_logits[target_index] / exp_logits.sum())
    return log_likelihood


def test_hidden_state_resets_only_between_texts(network):
    rng = np.random.default_rng(0)
    texts = [
        [*rng.integers(1, 12, size), END] for size in (0, 9000, 3, 40, 8000, 1, 2500)
    ]
    scores = network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert scores == pytest.approx(
        [stepwise_log_likelihood(network, text) for text in texts]
    )


def test_backpropagation_matches_finite_differences(network):
    batch = [[[3, 11, END], [5, 1, END]], [[7, 7, 2, 9, 4, END]]]
    targets = np.array([sum(sequence, []) for sequence in batch]).T
    inputs = np.roll(targets, 1, axis=0)
    initial_state = np.zeros((2, network.hidden))
    gradient, _ = network.gradient(inputs, targets, initial_state)

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = replace(network, weights=network.weights + delta)
        texts = (text for sequence in batch for text in sequence)
        return (
            -sum(stepwise_log_likelihood(perturbed, text) for text in texts)
            / targets.size
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-5
        for step in 1e-5 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_large_logits_do_not_overflow(network):
    text = np.array([3, 11, 5, END])
    expected = network.log_likelihoods(text, np.array([4]))
    network.layers.symbols[:, -1] += 1000
    assert network.log_likelihoods(text, np.array([4])) == pytest.approx(expected)


def test_token_counts_and_base_scores_on_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, 80, 300)) for seed in range(20)),
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, "No id")]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, rows[:-6]), "lot", "shard"),
        SMALL_MODEL_PARAMS,
    )
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, rows), "score", "row"), model
    )

    corpus_counts = Counter(
        token for _, text in rows[:-6] for token in [*words_of(text), ""]
    )
    smoothed_total = corpus_counts.total() + len(corpus_counts) + 1

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_counts = [corpus_counts[token] for token in [*words_of(text), ""]]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        return doc_id, len(token_counts), sum(map(bool, token_counts)), base_score

    assert model.tokens == corpus_counts.total()
    results = collect_sorted_rows(scored_df)
    assert_same_rows(
        [row[:-1] for row in results], [build_expected_row(*row) for row in rows]
    )
    assert all(-math.inf < row[-1] < 0 for row in results)


def test_scores_are_independent_of_partitioning_and_shipped_words_param(spark):
    docs_df = documents(
        spark, [(seed, " ".join(generate_words(seed, 60, 90))) for seed in range(60)]
    )
    params = replace(SMALL_MODEL_PARAMS, shard_tokens=500)
    expected = collect_by_doc_id(
        score_documents(docs_df, fit_language_model(docs_df.coalesce(1), params))
    )
    model = fit_language_model(
        docs_df.repartition(5), replace(params, shipped_words=1000)
    )
    for doc_id, row in collect_by_doc_id(
        score_documents(docs_df.repartition(3), model)
    ).items():
        assert row == pytest.approx(expected[doc_id], rel=1e-5)


@pytest.mark.parametrize("distinct", [0, 100, 3000])
def test_shortlist_grows_to_meet_token_coverage(spark, distinct):
    docs_df = documents(spark, [(0, " ".join(f"w{i}" for i in range(distinct)))])
    model = fit_language_model(docs_df, LanguageModelParams(hidden=4, stages=1))
    assert model.lexicon.shortlist == distinct * 3 // 5


def test_learns_word_order(spark):
    cycle = "red green blue black white "
    model = fit_language_model(
        documents(spark, [(doc_id, cycle * 40) for doc_id in range(40)]),
        SMALL_MODEL_PARAMS,
    )
    test_rows = [(0, cycle * 4), (1, " ".join(reversed((cycle * 4).split())))]
    scores = collect_by_doc_id(score_documents(documents(spark, test_rows), model))
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[1]["score"] < scores[0]["base_score"] < scores[0]["score"] - 5


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_rows = [
        row
        for row in collect_records(language_model_scores(spark, sample_dir))
        if row["held_out"]
    ]
    assert np.mean([row["score"] > row["base_score"] for row in held_out_rows]) > 0.95


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []), SMALL_MODEL_PARAMS)
    assert score_documents(documents(spark, []), model).count() == 0
    (row,) = collect_records(
        score_documents(documents(spark, [(1, "never seen")]), model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0)
