"""Train a causal self-attention language model on a corpus and use it to score documents.

A subword's probability is the probability of its class, which the network predicts from the preceding subwords,
times its probability within that class given the previous subword, which is estimated from training counts
(predictive clustering; Goodman, 2001). This keeps the output layer small while the probabilities still
sum to one over the whole vocabulary.

Training is data parallel and uses every training token. Documents are split into phases of increasing size.
In each phase, every task updates the current weights on its own partition, and the results are averaged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from opsloom.llm.attention import Adam, Architecture, AttentionNetwork
from opsloom.llm.batches import (
    split_batches,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
    segment_indices,
)
from opsloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    select_text_columns,
    deterministic_uniform,
)
from opsloom.llm.subwords import SubwordEncoder, make_encoder_provider, read_tokenizer
from opsloom.session import stage_to_parquet

WINDOWS_PER_STEP = 256
LEARNING_RATE = 0.03

# Token count of the first phase, and the target minimum per task in later phases.
TOKENS_PER_TASK = 1_000_000
PHASE_GROWTH_FACTOR = 8

# Training documents are scored too; without a discount, their own rare bigrams would inflate their scores.
BIGRAM_DISCOUNT = 15

# Rare subwords are clustered into shared symbols by their preceding ids, which are hashed into this many bins.
_CONTEXT_BINS = 61
_KMEANS_ITERATIONS = 20


class EncodedCorpus(NamedTuple):
    """A tokenized corpus with rows of `doc_key`, `n_subwords` and packed `ids`, ending in the end-of-text id."""

    rows: DataFrame
    vocabulary_size: int

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits every subword id plus the padding id."""
        return np.min_scalar_type(self.vocabulary_size)

    def where(self, condition: Column) -> "EncodedCorpus":
        """Filter the documents by a condition on `doc_id`."""
        return self._replace(rows=self.rows.where(condition))


@dataclass(frozen=True)
class LanguageModel:
    """A network plus lookup tables from subword id to input symbol, class and unigram log probability.

    The last id is padding, which fills the context before a text and is never predicted. `pair_gains` holds,
    for each symbol bigram, the log of the factor by which the first scales the second's within-class probability.
    """

    symbol_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    network: AttentionNetwork
    pair_gains: np.ndarray | None = None

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        frames, text_indices = self._frames(ids, offsets)
        frame_log_gains = np.empty(len(frames))
        for start in range(0, len(frames), WINDOWS_PER_STEP):
            batch_slice = slice(start, start + WINDOWS_PER_STEP)
            inputs, targets, mask = self._examples(frames[batch_slice])
            frame_log_gains[batch_slice] = (
                self.network.log_gains(inputs, targets) * mask
            ).sum(axis=1, dtype=float)
        token_log_probs = self.log_share.take(ids)
        if self.pair_gains is not None:
            token_log_probs += self.pair_gains.take(
                _bigram_indices(self.symbol_of, len(self.pair_gains), ids, offsets)
            )
        return np.bincount(text_indices, frame_log_gains) + np.add.reduceat(
            token_log_probs, offsets[:-1]
        )

    def learn(self, ids: np.ndarray, offsets: np.ndarray, optimizer: Adam) -> None:
        """Train on all windows of the given texts in shuffled mini-batches."""
        frames, _ = self._frames(ids, offsets)
        order = np.random.default_rng(len(ids)).permutation(len(frames))
        for batch_indices in np.array_split(
            order, math.ceil(len(order) / WINDOWS_PER_STEP)
        ):
            optimizer.step(
                self.network.gradient(
                    *self._examples(frames.take(batch_indices, axis=0))
                )
            )

    def _frames(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping windows of ids, each extended by the next id, and the index of each window's text.

        The last `stride` ids of a frame are its targets, so each id is a target exactly once. The rest is context.
        """
        window = self.network.architecture.window
        stride = self.network.architecture.stride
        left_padding = window - stride + 1
        lengths = np.diff(offsets)
        frame_counts = -(-lengths // stride)
        starts = lengths_to_offsets(left_padding + frame_counts * stride)
        padded = np.full(starts[-1], len(self.class_of) - 1, ids.dtype)
        padded[
            np.arange(len(ids))
            + np.repeat(starts[:-1] + left_padding - offsets[:-1], lengths)
        ] = ids
        text_indices, frame_indices = segment_indices(frame_counts)
        return (
            sliding_window_view(padded, window + 1)[
                starts[text_indices] + frame_indices * stride
            ],
            text_indices,
        )

    def _examples(
        self, frames: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        targets = frames[:, -self.network.architecture.stride :]
        return (
            self.symbol_of.take(frames[:, :-1]),
            self.class_of.take(targets),
            targets != len(self.class_of) - 1,
        )


def encode_corpus(
    docs: DataFrame, *, tokenizer_path: str | None = None
) -> EncodedCorpus:
    """Tokenize each full text once for both training and scoring. Null or empty text yields only the end-of-text id."""
    definition = read_tokenizer(tokenizer_path)
    end_id = SubwordEncoder(definition).tokenizer.get_vocab_size()
    corpus = EncodedCorpus(select_text_columns(docs), end_id + 1)
    id_type = corpus.id_type
    get_encoder = make_encoder_provider(docs.sparkSession, definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            packed = pack_binary(ids.astype(id_type), offsets)
            yield pa.record_batch(
                {DOC_KEY: batch[DOC_KEY], "n_subwords": np.diff(offsets), "ids": packed}
            )

    rows = stage_to_parquet(
        corpus.rows.mapInArrow(encode, f"{DOC_KEY_DDL}, n_subwords long, ids binary")
    )
    return corpus._replace(rows=rows.withColumn("doc_id", col(DOC_KEY).doc_id))


def train_language_model(
    corpus: EncodedCorpus,
    *,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    bigram_discount: float = BIGRAM_DISCOUNT,
) -> LanguageModel:
    """Train on every token of `corpus`, including duplicate rows. An empty corpus gives a uniform model.

    `bigram_discount` keeps the scores of seen and unseen texts comparable. If a small corpus is only used to
    score other texts, a discount of 0 gives better predictions.
    """
    counts = _count_contexts(corpus)
    symbols = architecture.symbols
    symbol_of = _assign_input_symbols(counts, architecture)
    tokens = int(counts.sum())
    bigram_counts = _count_tokens(
        corpus, (symbols, symbols), partial(_bigram_indices, symbol_of, symbols)
    )
    model = _initialize_model(
        counts.sum(axis=1), symbol_of, bigram_counts, architecture
    )
    sample_key = deterministic_uniform(DOC_KEY)
    n_files = len(corpus.rows.inputFiles())
    for phase, (start, end) in enumerate(_training_phases(tokens, epochs)):
        rows = corpus.rows.where(
            (sample_key >= start / tokens) & (sample_key < end / tokens)
        ).select("ids")
        if (n_tasks := math.ceil((end - start) / TOKENS_PER_TASK)) < n_files:
            rows = rows.repartition(n_tasks)
        model = _train_phase(model, rows, corpus.id_type, LEARNING_RATE / (1 + phase))
    return with_bigram_counts(model, bigram_counts, bigram_discount)


def with_bigram_counts(
    model: LanguageModel, bigram_counts: np.ndarray, discount: float = 0
) -> LanguageModel:
    """Return a model whose within-class probabilities follow `bigram_counts` (row: previous symbol, column: next).

    They are interpolated with the unigram probabilities by Witten-Bell smoothing, so an unseen context has no effect.
    The first `discount` occurrences of each bigram only add to the weight of the unigram probabilities.
    """
    symbol_of = model.symbol_of[:-1]
    class_of = model.class_of[:-1]
    symbol_probs = np.bincount(symbol_of, np.exp(model.log_share))
    gains = np.zeros(bigram_counts.shape, np.float32)
    for class_id in np.unique(class_of):
        members = np.unique(symbol_of[class_of == class_id])
        counts = bigram_counts[:, members]
        unigram_probs = symbol_probs[members] / symbol_probs[members].sum()
        discounted = np.maximum(counts - discount, 0)
        backoff = 1 + (counts - discounted + (counts > 0)).sum(axis=1, keepdims=True)
        gains[:, members] = np.log(
            (discounted / unigram_probs + backoff)
            / (discounted.sum(axis=1, keepdims=True) + backoff)
        )
    return replace(model, pair_gains=gains)


def score_documents(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return `doc_key`, `doc_id`, `n_subwords`, `score` (the log10 probability of the full text) and `perplexity`.

    Each input row yields one output row, including duplicates and null ids. Empty input gives an empty result.
    """
    id_type = corpus.id_type

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            scores = model.log_probabilities(
                *unpack_binary(batch["ids"], id_type)
            ) / math.log(10)
            yield batch.drop_columns("ids").append_column("score", pa.array(scores))

    rows = corpus.rows.select(DOC_KEY, "doc_id", "n_subwords", "ids")
    scored = rows.mapInArrow(
        score, f"{DOC_KEY_DDL}, doc_id long, n_subwords long, score double"
    )
    return scored.withColumn("perplexity", expr("pow(10, -score / n_subwords)"))


def _count_contexts(corpus: EncodedCorpus) -> np.ndarray:
    """Count how often each subword follows a subword from each bin. The result size depends only on the tokenizer."""

    def get_cell_indices(ids: np.ndarray, _: np.ndarray) -> np.ndarray:
        return ids * np.int64(_CONTEXT_BINS) + np.roll(ids, 1) % _CONTEXT_BINS

    return _count_tokens(
        corpus, (corpus.vocabulary_size, _CONTEXT_BINS), get_cell_indices
    )


def _bigram_indices(
    symbol_of: np.ndarray, symbols: int, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each id's flat index in the (previous symbol, current symbol) matrix. Padding precedes each text."""
    current = symbol_of.take(ids)
    previous = np.roll(current, 1)
    previous[offsets[:-1]] = symbol_of[-1]
    return previous * symbols + current


def _count_tokens(
    corpus: EncodedCorpus,
    shape: tuple[int, int],
    get_cell_indices: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Count tokens into a fixed-shape matrix, using `get_cell_indices` to map each token to a cell."""
    id_type = corpus.id_type
    n_cells = math.prod(shape)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in split_batches(batches, "ids"):
            np.add.at(
                counts, get_cell_indices(*unpack_binary(batch["ids"], id_type)), 1
            )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero, "count": counts[nonzero]})

    partial_counts = corpus.rows.select("ids").mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), n_cells
    ).reshape(shape)


def _assign_input_symbols(counts: np.ndarray, architecture: Architecture) -> np.ndarray:
    """Map each id to an input symbol. The most frequent subwords get their own, the rest share a few; padding is 0."""
    symbol_of = _cluster_rows(counts, architecture.classes) + 1
    frequent_ids = _most_frequent_rows(
        counts, architecture.symbols - architecture.classes - 1
    )
    symbol_of[frequent_ids] = architecture.classes + 1 + np.arange(len(frequent_ids))
    return np.append(symbol_of, 0)


def _initialize_model(
    unigram_counts: np.ndarray,
    symbol_of: np.ndarray,
    bigram_counts: np.ndarray,
    architecture: Architecture,
) -> LanguageModel:
    """Create a model that predicts unigram probabilities, with symbols clustered into classes by preceding context."""
    class_of = _cluster_rows(bigram_counts.T, architecture.classes)[symbol_of]
    # As in Witten-Bell smoothing, the weight reserved for unseen subwords is the number of distinct seen subwords.
    smoothed = unigram_counts + (1 + np.count_nonzero(unigram_counts)) / len(
        unigram_counts
    )
    unigram_probs = smoothed / smoothed.sum()
    network = AttentionNetwork.untrained(
        architecture, np.bincount(class_of[:-1], unigram_probs, architecture.classes)
    )
    return LanguageModel(symbol_of, class_of, np.log(unigram_probs), network)


def _most_frequent_rows(counts: np.ndarray, number: int) -> np.ndarray:
    return np.argsort(-counts.sum(axis=1), kind="stable")[:number]


def _cluster_rows(counts: np.ndarray, classes: int) -> np.ndarray:
    """Cluster rows with similar count distributions using k-means with Kullback-Leibler divergence.

    The most frequent rows each seed a class and stay pinned to it, so the network can always distinguish them.
    """
    seen = counts.any(axis=1)
    seeds = _most_frequent_rows(counts, classes)
    seen_counts = counts[seen]
    centroids = counts[seeds]
    class_of = np.zeros(len(counts), np.int64)
    for _ in range(_KMEANS_ITERATIONS):
        log_likelihoods = (
            seen_counts
            @ np.log((centroids + 1) / (centroids + 1).sum(axis=1, keepdims=True)).T
        )
        class_of[seen] = log_likelihoods.argmax(axis=1)
        class_of[seeds] = np.arange(len(seeds))
        centroids = np.eye(len(seeds))[class_of[seen]].T @ seen_counts
    return class_of


def _training_phases(tokens: int, epochs: int) -> Iterator[tuple[int, int]]:
    """Yield each phase's range of shuffled tokens.

    Early phases are short because weight averaging only works well near convergence.
    """
    start, end = 0, TOKENS_PER_TASK
    while start < tokens:
        # Avoid a short final phase, which would bias the weights toward a few documents.
        end = end if 2 * end <= tokens else tokens
        yield start, end
        start, end = end, end * PHASE_GROWTH_FACTOR
    if tokens:
        yield from [(0, tokens)] * (epochs - 1)


def _train_phase(
    model: LanguageModel, rows: DataFrame, id_type: np.dtype, rate: float
) -> LanguageModel:
    trained = rows.mapInArrow(
        partial(_train_partition, model, id_type, rate),
        "place long, value float, tokens long",
    )
    # Safe to collect: one row per parameter.
    averaged = (
        trained.groupBy("place")
        .agg(expr("sum(double(value) * tokens) / sum(tokens) AS value"))
        .toArrow()
    )
    return (
        _with_parameters(model, averaged.sort_by("place")["value"].to_numpy())
        if len(averaged)
        else model
    )


def _train_partition(
    model: LanguageModel,
    id_type: np.dtype,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Train a copy, because a worker may reuse the same model object for its next task.
    model = _with_parameters(model, model.network.parameters)
    parameters, tokens = model.network.parameters, 0
    optimizer = Adam(parameters, rate)
    for batch in split_batches(batches, "ids"):
        ids, offsets = unpack_binary(batch["ids"], id_type)
        model.learn(ids, offsets, optimizer)
        tokens += len(ids)
    if tokens:
        indices = np.arange(len(parameters))
        yield pa.record_batch(
            {
                "place": indices,
                "value": parameters,
                "tokens": np.full_like(indices, tokens),
            }
        )


def _with_parameters(model: LanguageModel, parameters: np.ndarray) -> LanguageModel:
    network = model.network
    return replace(
        model,
        network=AttentionNetwork(
            network.architecture, network.prior, parameters.astype(np.float32)
        ),
    )
