import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opsloom.llm import lm_scoring
from opsloom.llm.attention import Architecture, AttentionNetwork
from opsloom.llm.jobs import language_model_scores
from opsloom.llm.lm_scoring import (
    LanguageModel,
    encode_corpus,
    score_documents,
    train_language_model,
    with_bigram_counts,
)
from opsloom.llm.word_frequencies import unigram_scores
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_nulls_first, generate_text
from tests.support import rows

TINY_ARCHITECTURE = Architecture(
    window=5, stride=3, symbols=8, width=4, hidden=6, classes=3
)
TOKEN_FREQUENCIES = np.array([0.3, 0.2, 0.1, 0.15, 0.05, 0.2])
TOKEN_CLASSES = np.array([0, 0, 1, 1, 2, 2])


@pytest.fixture
def model():
    prior = np.bincount(TOKEN_CLASSES, TOKEN_FREQUENCIES)
    n_parameters = len(AttentionNetwork.untrained(TINY_ARCHITECTURE, prior).parameters)
    network = AttentionNetwork(
        TINY_ARCHITECTURE,
        prior,
        np.random.default_rng(1).standard_normal(n_parameters) / 2,
    )
    return LanguageModel(
        np.array([1, 2, 3, 4, 5, 6, 0]),
        np.append(TOKEN_CLASSES, 0),
        np.log(TOKEN_FREQUENCIES),
        network,
    )


def log_probability(model, token_ids):
    return model.log_probabilities(
        np.array(token_ids, np.uint8), np.array([0, len(token_ids)])
    )[0]


def reference_next_token_probs(model, context):
    weights = model.network.weights
    embeddings = weights.embedding[model.symbol_of[context]]
    attention = np.exp(
        embeddings @ (embeddings[-1] @ weights.query)
        + weights.distance_bias[: len(context)][::-1]
    )
    hidden = (
        embeddings[-1] @ weights.from_own
        + attention @ embeddings / attention.sum() @ weights.from_attended
    )
    unnormalized_probs = (
        TOKEN_FREQUENCIES
        * np.exp(np.maximum(hidden, 0) @ weights.output)[TOKEN_CLASSES]
    )
    return unnormalized_probs / unnormalized_probs.sum()


def test_batched_windows_score_each_token_once_from_preceding_context(model):
    rng = random.Random(2)
    sequences = [rng.choices(range(6), k=length) for length in (1, 2, 3, 4, 7, 900)]
    expected = []
    for token_ids in sequences:
        padded = [6, 6, 6, *token_ids]
        contexts = (
            padded[position - position % TINY_ARCHITECTURE.stride : position + 3]
            for position in range(len(token_ids))
        )
        expected.append(
            sum(
                math.log(reference_next_token_probs(model, c)[token])
                for c, token in zip(contexts, token_ids)
            )
        )
    actual = model.log_probabilities(
        np.array(sum(sequences, []), np.uint8), np.cumsum([0, *map(len, sequences)])
    )
    assert actual == pytest.approx(expected)


def test_continuation_probabilities_sum_to_prefix_probability(model):
    prefix = [3, 0, 5, 1]
    total = sum(
        math.exp(log_probability(model, [*prefix, token])) for token in range(6)
    )
    assert total == pytest.approx(math.exp(log_probability(model, prefix)))


def test_bigram_counts_reweight_within_class_and_respect_document_boundaries(model):
    bigram_counts = np.zeros((8, 8))
    bigram_counts[3, 2] = 8
    bigram_model = with_bigram_counts(model, bigram_counts)
    ratios = [
        math.exp(
            log_probability(bigram_model, [2, token])
            - log_probability(model, [2, token])
        )
        for token in range(6)
    ]
    # After subword 2, the first class's within-class probabilities change from 0.6 and 0.4 to 0.12 and 0.88.
    assert ratios == pytest.approx([0.2, 2.2, 1, 1, 1, 1])
    separate_docs = np.array([2, 1], np.uint8), np.array([0, 1, 2])
    assert bigram_model.log_probabilities(*separate_docs) == pytest.approx(
        model.log_probabilities(*separate_docs)
    )


def test_bigram_counts_at_or_below_discount_have_no_effect(model):
    bigram_model = with_bigram_counts(
        model, np.random.default_rng(4).integers(4, size=(8, 8)), discount=3
    )
    assert bigram_model.pair_gains == pytest.approx(0)


@pytest.mark.parametrize("discount", [0, 2])
@pytest.mark.parametrize("start", [[], [3, 0, 5, 1]])
def test_probabilities_stay_normalized_with_bigram_counts(model, start, discount):
    bigram_model = with_bigram_counts(
        model, np.random.default_rng(4).poisson(2, (8, 8)), discount
    )
    total = sum(
        math.exp(log_probability(bigram_model, [*start, token])) for token in range(6)
    )
    assert total == pytest.approx(
        math.exp(log_probability(bigram_model, start)) if start else 1
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_data):
    # The unigram baseline does not have to encode unknown words as subwords, so it wins on the smaller samples.
    held_out_df = language_model_scores(spark, str(sample_data / "sf0.1")).where(
        "held_out"
    )
    [(score, baseline_score)] = rows(
        held_out_df.agg(F.sum("score"), F.sum("base_score"))
    )
    assert baseline_score < score < 0


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(3)
    network = model.network
    inputs = rng.integers(8, size=(4, 5))
    targets = rng.integers(3, size=(4, 3))
    loss_mask = rng.random((4, 3)) < 0.8

    def loss(delta):
        perturbed = AttentionNetwork(
            TINY_ARCHITECTURE, network.prior, network.parameters + delta
        )
        return -(perturbed.log_gains(inputs, targets) * loss_mask).sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.parameters))
    ]
    assert network.gradient(inputs, targets, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def generate_long_range_text(seed, faithful=True):
    """Generate text in which each animal name repeats three words later, a dependency only attention can capture.

    If ``faithful`` is False, the second animal is sampled independently of the first.
    """
    rng = random.Random(seed)
    animals = "cat dog fox owl bee cow".split()
    pairs = (
        (first, first if faithful else rng.choice(animals))
        for first in rng.choices(animals, k=200)
    )
    return " ".join(f"one {first} and another {second}" for first, second in pairs)


def test_distributed_training_learns_dependency_three_tokens_back(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_TASK", 150_000)
    records = [(n, generate_long_range_text(n)) for n in range(400)] + [
        (1000, generate_long_range_text("new")),
        (1001, generate_long_range_text("new", faithful=False)),
    ]
    corpus = encode_corpus(documents(spark, records))
    trained_model = train_language_model(corpus.where(col("doc_id") < 1000), epochs=3)
    held_out = corpus.where(col("doc_id") >= 1000)
    (_, repeated_perplexity), (_, random_perplexity) = rows(
        score_documents(held_out, trained_model), "doc_id", "perplexity"
    )
    # Perplexity is 1.43 if one animal per five tokens is unpredictable, and 2.05 if both are.
    assert repeated_perplexity < 1.7 < 2.05 < random_perplexity


def test_edge_case_rows_get_finite_scores(spark):
    corpus = encode_corpus(documents(spark, EDGE_CASE_ROWS))
    scored_rows = rows(
        score_documents(corpus, train_language_model(corpus)),
        "doc_id",
        "n_subwords",
        "score",
    )
    assert [doc_id for doc_id, _, _ in scored_rows] == [
        doc_id for doc_id, _ in sort_nulls_first(EDGE_CASE_ROWS)
    ]
    assert all(-math.inf < score < 0 for _, _, score in scored_rows)
    assert [
        n_subwords
        for doc_id, n_subwords, _ in scored_rows
        if doc_id in (9001, 9002, 9003)
    ] == [1, 1, 1]


def test_empty_training_set_gives_uniform_subword_distribution(spark):
    empty_corpus = encode_corpus(documents(spark, []))
    corpus = encode_corpus(documents(spark, [(1, "a cat")]))
    untrained_model = train_language_model(
        empty_corpus, architecture=replace(TINY_ARCHITECTURE, symbols=64)
    )
    assert rows(score_documents(empty_corpus, untrained_model)) == []
    assert rows(score_documents(corpus, untrained_model), "perplexity") == [
        (pytest.approx(corpus.vocabulary_size, 1e-4),)
    ]


@pytest.mark.parametrize("max_common_words", [0, 20, 100_000])
def test_unigram_scores_match_reference_implementation(spark, max_common_words):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    records = EDGE_CASE_ROWS + [(n, generate_text(80, n).title()) for n in range(20)]
    train_records = records[1::2]
    counts = Counter(token for _, text in train_records for token in tokenize(text))
    result_df = unigram_scores(
        documents(spark, records),
        documents(spark, train_records),
        max_common_words=max_common_words,
    )

    def reference_score(text):
        return sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokenize(text)
        )

    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            reference_score(text),
        )
        for doc_id, text in records
    ]
    assert rows(result_df.drop("doc_key")) == list(
        map(pytest.approx, sort_nulls_first(expected))
    )


def test_unigram_scores_handle_empty_input(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "word")])
    assert rows(unigram_scores(empty_df, single_doc_df)) == []
    assert rows(unigram_scores(single_doc_df, empty_df).drop("doc_key")) == [
        (1, 2, 0, 0, 0.0)
    ]
