"""Tests for the attention model's invariants, and the unigram baseline against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_only_adds_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.gradients import assert_gradients
from wagelens.llm.adam import Adam
from wagelens.llm.attention import AttentionShape, ForwardPass, Windows, init_weights
from wagelens.llm.attention_lm import AttentionLm
from wagelens.llm.lm_scoring import LmScorer
from wagelens.llm.ragged import Ragged, lengths_to_offsets
from wagelens.llm.subwords import BYTE_BPE, get_tokenizer_path
from wagelens.llm.word_baseline import with_baseline_score, count_words

SHAPE = AttentionShape(
    context=8, overlap=3, width=16, hidden=32, classes=6, embedded_tokens=7
)
TOKEN_BYTES = [bytes([letter]) for letter in b"abcdefghi"]


def to_ragged(rows):
    values = np.array([value for row in rows for value in row], np.int32)
    return Ragged(values, lengths_to_offsets(np.array([len(row) for row in rows])))


@pytest.mark.parametrize(("windows", "unscored"), [(5, 0), (16, 3)])
def test_gradients_match_finite_differences(windows, unscored):
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float) for name, value in init_weights(SHAPE, 1).items()
    }
    inputs = rng.integers(13, size=(windows, 8))
    score_mask = rng.random((windows, 8)) < 0.8
    score_mask[:, :unscored] = False
    classes = rng.integers(6, size=score_mask.sum())

    def compute_loss():
        forward = ForwardPass(weights, inputs, score_mask)
        return -forward.log10_probabilities(classes).mean() * np.log(10)

    assert_gradients(
        weights,
        ForwardPass(weights, inputs, score_mask).gradients(classes),
        compute_loss,
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("steepness", [1, 1000])
def test_forward_pass_matches_reference_and_is_numerically_stable(steepness):
    def softmax(logits):
        exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    rng = np.random.default_rng(4)
    weights = init_weights(SHAPE, 1)
    weights["query"] *= steepness
    weights["output"] *= steepness
    inputs = rng.integers(13, size=(9, 8))
    classes = rng.integers(6, size=45)
    score_mask = np.tile(np.arange(8) >= 3, (9, 1))

    embedded = weights["embedding"][inputs].astype(float) + weights["position"]
    queries, keys, values = (
        embedded @ weights[name] for name in ("query", "key", "value")
    )
    attention = softmax(np.where(np.tri(8), queries @ keys.swapaxes(1, 2), -np.inf))
    hidden = (embedded + attention @ values) @ weights["hidden"].T + weights[
        "hidden_bias"
    ].T
    expected_probs = softmax(hidden.clip(0) @ weights["output"].T)[score_mask][
        np.arange(45), classes
    ]

    log_probs = ForwardPass(weights, inputs, score_mask).log10_probabilities(classes)
    assert np.isfinite(log_probs).all()
    assert log_probs.clip(-15) == pytest.approx(
        np.log10(expected_probs.clip(1e-15)), abs=2e-3
    )


def test_attention_is_causal():
    inputs = np.array([[1, 2, 3, 4, 5, 6, 7, 8], [1, 2, 3, 4, 9, 6, 7, 8]])
    forward = ForwardPass(init_weights(SHAPE, 1), inputs, np.ones((2, 8), bool))
    first, second = forward.log10_probabilities(np.zeros(16, int)).reshape(2, 8)
    assert first[:4] == pytest.approx(second[:4], abs=1e-6)
    assert (abs(first - second)[4:] > 1e-5).all()


@pytest.mark.parametrize("overlap", [0, 3, 7])
def test_windows_score_each_token_once_without_crossing_documents(overlap):
    tokens = to_ragged([range(length) for length in range(1, 30)])
    windows = Windows.over(tokens, 8, overlap)
    assert windows.positions[windows.scored].tolist() == list(range(len(tokens.values)))
    assert (tokens.row_at(windows.positions) == windows.texts[:, None]).all()
    context_lengths = np.nonzero(windows.scored)[1]
    assert (context_lengths >= np.minimum(overlap, tokens.values)).all()


def test_sequence_probabilities_sum_to_one():
    model = AttentionLm.untrained([b"a"], to_ragged([[0], []] * 50), SHAPE, 1)
    sequences = to_ragged([[0] * length for length in range(400)])
    assert (10 ** model.log10_probabilities(sequences)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(2)
    periodic_sequences = to_ragged(
        [rng.integers(4, size=2).tolist() * 20 for _ in range(400)]
    )
    model = AttentionLm.untrained(TOKEN_BYTES, periodic_sequences, SHAPE, 1)
    optimiser = Adam(model.weights)
    for _ in range(40):
        model.learn(periodic_sequences, optimiser, 0.02, rng)
    log_prob_per_token = model.log10_probabilities(periodic_sequences).mean() / 41
    assert 10**-log_prob_per_token < 2


def test_fit_counts_all_tokens_and_gives_in_domain_text_lowest_perplexity(
    spark, byte_tokenizer
):
    texts = [generate_text(seed, 400) for seed in range(60)]
    scorer = LmScorer.fit(
        make_documents_df(spark, texts), get_tokenizer_path(BYTE_BPE), warm_up_texts=30
    )
    encodings = byte_tokenizer.encode_batch(texts)
    expected = Counter(token_id for encoding in encodings for token_id in encoding.ids)
    expected[scorer.model.end_id] = len(texts)
    assert {
        token_id: count for token_id, count in enumerate(scorer.model.counts) if count
    } == expected

    held_out = generate_text(100, 400)
    ids = byte_tokenizer.encode(held_out).ids
    shuffled = byte_tokenizer.decode(random.Random(1).sample(ids, len(ids)))
    rows = sorted(
        scorer.score(
            make_documents_df(spark, [held_out, shuffled, "Quite other words."])
        ).collect()
    )
    assert rows[0].n_subwords == len(ids) + 1
    assert 2 * rows[0].perplexity < rows[1].perplexity < rows[2].perplexity


def test_scores_edge_case_rows_even_with_empty_training_set(odd_docs, no_docs):
    for train_df in (odd_docs, no_docs):
        scorer = LmScorer.fit(train_df, get_tokenizer_path(BYTE_BPE))
        scored_df = scorer.score(odd_docs)
        score_by_text = {}
        for row in scored_df.collect():
            assert -math.inf < row.score < 0
            assert score_by_text.setdefault(row.text or "", row.score) == pytest.approx(
                row.score
            )
    assert_only_adds_columns(scored_df, odd_docs, "score", "n_subwords", "perplexity")
    assert scorer.score(no_docs).collect() == []


@pytest.mark.parametrize("head_words", [0, 50, 10**6])
def test_baseline_matches_brute_force_for_any_broadcast_size(odd_docs, head_words):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token
        for doc_id, text in make_edge_case_rows()
        if doc_id and doc_id > 4
        for token in tokenize(text)
    )
    total = counts.total()
    docs = odd_docs.withColumn("original", odd_docs.text)
    result = with_baseline_score(
        docs, count_words(docs.filter("doc_id > 4")), head_words=head_words
    )
    assert_only_adds_columns(
        result, docs.drop("text"), "n_tokens", "n_known", "train_tokens", "base_score"
    )
    for row in result.collect():
        frequencies = [counts[token] for token in tokenize(row.original)]
        expected_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in frequencies
        )
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert (row.train_tokens, row.base_score) == (
            total,
            pytest.approx(expected_score, rel=1e-10),
        )
