"""A small causal self-attention network in NumPy, with backpropagation and an optimiser.

The network takes a context window of tokens and predicts the class of the next token at each of the last
`stride` positions. It has one attention head with a learned relative position bias, followed by one
hidden layer. With a single head, the key and value projections can be absorbed into the adjacent weight
matrices, so the embeddings serve as both keys and values.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Scores are clipped to this magnitude before exponentiation, which is cheaper than subtracting the row maximum.
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. The defaults train and score a full corpus on CPUs at about a microsecond per token."""

    window: int = 16
    stride: int = 12
    symbols: int = 2048
    width: int = 8
    hidden: int = 16
    classes: int = 32

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.window or self.symbols <= self.classes:
            raise ValueError(
                "the stride must lie within the window, and there must be more symbols than classes"
            )

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shape of each `Weights` field, in order."""
        w_hidden = (self.width, self.hidden)
        w_output = (self.hidden, self.classes)
        return [
            (self.symbols, self.width),
            (self.width, self.width),
            (self.window,),
            w_hidden,
            w_hidden,
            w_output,
        ]


class Weights(NamedTuple):
    """Views into a flat parameter vector, or the corresponding gradients."""

    embedding: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    from_own: np.ndarray
    from_attended: np.ndarray
    output: np.ndarray


class _ForwardPass(NamedTuple):
    embedded: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class AttentionNetwork:
    """Reweights the `prior` class probabilities into probabilities conditioned on the preceding tokens."""

    def __init__(
        self, architecture: Architecture, prior: np.ndarray, parameters: np.ndarray
    ):
        self.architecture = architecture
        self.parameters = parameters.copy()
        self.prior = prior.astype(parameters.dtype)
        parts = np.split(
            self.parameters,
            np.cumsum([math.prod(shape) for shape in architecture.shapes]),
        )
        self.weights = Weights(*map(np.reshape, parts, architecture.shapes))
        window = architecture.window
        stride = architecture.stride
        # Query position minus key position. Negative distances are future tokens, which are masked.
        self._distances = np.arange(window - stride, window)[:, None] - np.arange(
            window
        )

    @classmethod
    def untrained(
        cls, architecture: Architecture, prior: np.ndarray, seed: int = 0
    ) -> "AttentionNetwork":
        """Create a randomly initialised network with a zeroed output layer, so it initially predicts the prior."""
        num_params = sum(map(math.prod, architecture.shapes))
        parameters = (
            np.random.default_rng(seed).standard_normal(num_params, np.float32)
            / architecture.width**0.5
        )
        network = cls(architecture, prior, parameters)
        network.weights.output[:] = 0
        network.weights.distance_bias[:] = (
            -np.abs(np.arange(architecture.window) - 1) ** 0.5
        )
        return network

    def log_gains(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return ln(predicted probability / prior) for each target class, with one row per window."""
        odds = self._forward(inputs, self.weights).odds
        return np.log(odds.ravel()[self._cells(targets)] / (odds @ self.prior)).reshape(
            targets.shape
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the targets selected by `loss_mask`."""
        weights, (batch_size, stride), vocab_size = (
            self.weights,
            targets.shape,
            self.architecture.symbols,
        )
        embedded, own, queries, attention, attended, hidden, d_logits = self._forward(
            inputs, weights
        )
        loss_mask = loss_mask.ravel().astype(hidden.dtype)

        d_logits *= np.dot(
            (loss_mask / (d_logits @ self.prior))[:, None], self.prior[None]
        )
        d_logits.ravel()[self._cells(targets)] -= loss_mask
        d_hidden = d_logits @ weights.output.T
        d_hidden *= hidden > 0

        d_attended = (d_hidden @ weights.from_attended.T).reshape(
            batch_size, stride, -1
        )
        d_scores = d_attended @ embedded.mT
        d_scores -= _row_sums(d_scores * attention)
        d_scores *= attention
        d_queries = (d_scores @ embedded).reshape(own.shape)

        d_embedded = attention.mT @ d_attended
        d_embedded += d_scores.mT @ queries
        d_embedded[:, -stride:] += (
            d_hidden @ weights.from_own.T + d_queries @ weights.query.T
        ).reshape(queries.shape)
        token_grads = [
            np.bincount(inputs.ravel(), col, vocab_size)
            for col in d_embedded.reshape(inputs.size, -1).T
        ]
        gradients = Weights(
            embedding=np.column_stack(token_grads),
            query=own.T @ d_queries,
            distance_bias=np.bincount(
                self._distances.clip(0).ravel(), d_scores.sum(axis=0).ravel()
            ),
            from_own=own.T @ d_hidden,
            from_attended=attended.T @ d_hidden,
            output=hidden.T @ d_logits,
        )
        return np.concatenate(gradients, axis=None, dtype=self.parameters.dtype)

    def _forward(self, inputs: np.ndarray, weights: Weights) -> _ForwardPass:
        stride = self.architecture.stride
        embed_dim = self.architecture.width
        embedded = weights.embedding.take(inputs, axis=0)
        own = embedded[:, -stride:].reshape(-1, embed_dim)
        queries = (own @ weights.query).reshape(-1, stride, embed_dim)

        attention = _clipped_exp(queries @ embedded.mT)
        attention *= np.exp(weights.distance_bias[self._distances]) * (
            self._distances >= 0
        )
        attention /= _row_sums(attention)
        attended = (attention @ embedded).reshape(-1, embed_dim)

        hidden = own @ weights.from_own
        hidden += attended @ weights.from_attended
        hidden *= hidden > 0
        return _ForwardPass(
            embedded,
            own,
            queries,
            attention,
            attended,
            hidden,
            _clipped_exp(hidden @ weights.output),
        )

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(targets.size) * self.architecture.classes + targets.ravel()


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates `parameters` in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimisation step."""
        self._steps += 1
        # Keep the moment estimates of unused tokens from decaying into subnormal floats, which are very slow.
        gradient = gradient + 1e-12
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient**2 - self._square)
        step_size = (
            self._rate
            * math.sqrt(1 - self.SQUARE_DECAY**self._steps)
            / (1 - self.MEAN_DECAY**self._steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-4)


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Return row sums broadcast to the input shape.

    For short rows, multiplying by a matrix of ones is several times faster than `sum`.
    """
    length = values.shape[-1]
    return (
        values.reshape(-1, length) @ np.ones((length, length), values.dtype)
    ).reshape(values.shape)
