"""Tests for the language model: numerics and token counts against reference implementations, and held-out likelihood."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from partyframe.llm import language_model, log_bilinear, queries
from partyframe.llm.language_model import (
    TrainingConfig,
    read_model,
    score_documents,
    score_tokens,
    train,
    write_model,
)
from partyframe.llm.log_bilinear import Network, contrast_gradients
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, read_rows

SMALL_RECIPE = TrainingConfig(
    embedded_words=30, classes=4, rounds=2, learner_tokens=2000
)


def reference_tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), None]


def reference_unigram_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    corpus_size = counts.total()
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in reference_tokenize(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), corpus_size, math.fsum(
            math.log10((n + 1) / denominator) for n in freqs
        )


def generate_sequential_text(rng, length):
    """Generate synthetic words where each word ID is usually followed by the next ID."""
    word_ids = [rng.randrange(25)]
    while len(word_ids) < length:
        word_ids.append(
            (word_ids[-1] + 1) % 25 if rng.random() < 0.9 else rng.randrange(25)
        )
    return [f"w{word_id}" for word_id in word_ids]


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    priors = 1 / np.arange(1, 13)
    untrained = Network.untrained(
        priors / priors.sum(), classes=3, context=2, dimensions=4, seed=0
    )
    return replace(untrained, parameters=rng.normal(size=untrained.parameters.shape))


def prediction(network, context):
    position_weights = network.parameters[network.first_position_row :]
    return np.append(
        1, (network.parameters[context] * position_weights).sum(axis=0)[1:]
    )


def test_context_does_not_cross_document_boundary(network):
    assert network.contexts(np.array([5, 6, 7, 0, 8, 0])).tolist() == [
        [0, 5, 6, 7, 0, 8],
        [0, 0, 5, 6, 0, 0],
    ]


def test_batched_probabilities_match_reference(network, monkeypatch):
    monkeypatch.setattr(log_bilinear, "_SCORED_AT_ONCE", 5)
    exp_logits = np.exp(network.parameters @ prediction(network, [3, 9]))
    classes = np.split(np.arange(12), network.class_starts[1:-1])
    class_weights = np.array(
        [
            network.priors[members].sum() * exp_logits[24 + n]
            for n, members in enumerate(classes)
        ]
    )
    word_weights = [
        network.priors[members] * exp_logits[12 + members] for members in classes
    ]
    expected = np.concatenate(
        [
            prob * w / w.sum()
            for prob, w in zip(class_weights / class_weights.sum(), word_weights)
        ]
    )
    actual = np.exp(
        network.log_probabilities(np.arange(12)[::-1], np.tile([[3], [9]], 12))
    )
    assert actual[::-1] == pytest.approx(expected) and actual.sum() == pytest.approx(1)


def test_softmax_is_numerically_stable_for_large_logits(network):
    scaled = replace(network, parameters=50 * network.parameters)
    assert np.exp(
        scaled.log_probabilities(np.arange(12), np.tile([[3], [9]], 12))
    ).sum() == pytest.approx(1)


def test_contrastive_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 12, (2, 3))
    contexts = rng.integers(0, 12, (2, 2, 3))
    shared_rows = rng.integers(12, 27, (2, 5))
    is_token = np.array([[True, True, True], [True, False, False]])

    def log_likelihood(parameters):
        perturbed = replace(network, parameters=parameters)
        total = 0
        for group, pos in np.argwhere(is_token):
            candidates = parameters[[12 + symbols[group, pos], *shared_rows[group]]]
            scores = candidates @ prediction(perturbed, contexts[:, group, pos])
            data_probs = np.exp(scores) / (np.exp(scores) + log_bilinear._NOISE_DRAWS)
            total += np.log(data_probs[:2]).sum() + np.log(1 - data_probs[2:]).sum()
        return total

    gradient = np.zeros_like(network.parameters)
    params = network.parameters
    np.add.at(
        gradient, *contrast_gradients(network, symbols, contexts, shared_rows, is_token)
    )
    steps = 1e-6 * np.eye(params.size).reshape(-1, *params.shape)
    numerical_gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in steps
    ]
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_edge_case_counts_are_exact_with_broadcast_or_joined_vocabulary(spark):
    rng = Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "A\x0bB\x0cÉ",
        *(prose(rng, 40) for _ in range(100)),
    ] * 2
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a b é É", prose(rng, 150_000)]),
        (None, "x"),
        (None, "x"),
        (1, train_texts[-1]),
    ]
    docs = documents(spark, rows).selectExpr("*", "1 AS score", "2 AS row", "3 AS word")
    scores = []
    for common_words in (150, 10**6):
        model = train(
            documents(spark, train_texts).selectExpr("*", "1 AS symbols"),
            SMALL_RECIPE,
            common_words,
        )
        scores.append(score_documents(docs, model).collect())
        assert_same_rows(
            [row[:5] for row in scores[-1]], reference_unigram_scores(train_texts, rows)
        )
    assert_same_rows(*scores)
    for row in scores[0]:
        assert row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / row.n_tokens)
        )


def test_probabilities_sum_to_one_over_vocabulary(spark):
    rng = Random(1)
    texts = [prose(rng, 20) for _ in range(40)]
    model = train(documents(spark, texts), SMALL_RECIPE, common_words=60)
    words = ["", "unseen", *sorted({word for text in texts for word in text.split()})]
    scores = np.array(
        [
            row.score
            for row in sorted(score_documents(documents(spark, words), model).collect())
        ]
    )
    # A one-word text is scored as the word plus the end-of-sequence (EOS) token, so divide out the EOS probability.
    embedded = model.lexicon.value[0].to_pylist()[:30]
    network = model.network
    symbols = np.array(
        [[embedded.index(word) if word in embedded else 30, 0] for word in words[1:]]
    ).ravel()
    eos_probs = np.exp(network.log_probabilities(symbols, network.contexts(symbols)))[
        1::2
    ]
    assert 10 ** scores[0] + (10 ** scores[1:] / eos_probs).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_distributed_training_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_NETWORKS_PER_AVERAGE", 2)
    rng = Random(2)
    config = replace(SMALL_RECIPE, learner_tokens=50_000)
    texts = [" ".join(generate_sequential_text(rng, 99)) for _ in range(3000)]
    model, repartitioned_model = (
        train(documents(spark, texts, partitions), config) for partitions in (2, 7)
    )
    assert np.array_equal(
        model.network.parameters, repartitioned_model.network.parameters
    )
    held_out_words = generate_sequential_text(rng, 500)
    docs = documents(
        spark, [" ".join(held_out_words), " ".join(rng.sample(held_out_words, 500))]
    )
    ordered, shuffled = sorted(score_documents(docs, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 4 and shuffled.perplexity > 25


def test_reloaded_model_token_scores_sum_to_document_scores(spark, tmp_path):
    rng = Random(3)
    model_path = str(tmp_path / "model[1]")
    model = train(
        documents(spark, [*EDGE_CASE_TEXTS * 9, *(prose(rng, 30) for _ in range(50))]),
        SMALL_RECIPE,
        common_words=150,
    )
    write_model(model, model_path)
    reloaded_model = read_model(spark, model_path)
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(rng, 20_000)]), (None, "no id")]
    docs = documents(spark, rows).selectExpr("*", "1 AS pos", "2 AS count", "3 AS word")
    assert_same_rows(
        score_documents(docs, reloaded_model),
        doc_scores := score_documents(docs, model).collect(),
    )

    tokens = score_tokens(docs, reloaded_model)
    expected = [
        (doc_id, pos, (word or b"").decode())
        for doc_id, text in rows
        for pos, word in enumerate(reference_tokenize(text))
    ]
    assert_same_rows(tokens.drop("score"), expected)
    assert_same_rows(
        tokens.groupBy("doc_id").sum("score"),
        [(row.doc_id, row.score) for row in doc_scores],
    )
    assert (
        tokens.filter("score >= 0").isEmpty()
        and score_tokens(docs.limit(0), reloaded_model).isEmpty()
    )


def test_model_trained_on_empty_corpus_treats_all_words_as_unknown(spark):
    scored = score_documents(documents(spark, ["a b"]), train(documents(spark, [])))
    assert_same_rows(scored, [(0, 3, 0, 0, 0.0, math.log10(1 / 8), 2.0)], 1e-6)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    actual = queries.language_model_scores(spark, data_dir).collect()
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in actual],
        reference_unigram_scores(train_texts, rows),
    )
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9
