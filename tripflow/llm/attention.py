"""A causal self-attention layer with backpropagation, small enough to run over every token of a corpus.

With a single head, the result depends only on the product of the query and key projections, and likewise
for the value and output projections. Each pair is therefore learned as one matrix. Softmax is computed
in base 2, because ``exp2`` takes half the time of ``exp``.
"""

import math
from typing import NamedTuple

import numpy as np

# Scores within this range neither overflow nor underflow in exp2, so softmax can skip subtracting the max.
_SCORE_LIMIT = 43
_BITS_PER_NAT = 1 / math.log(2)
# A matmul over this many rows fits in the CPU cache, and BLAS then skips copying its operands.
_ROWS_PER_PRODUCT = 256
# Adam's default decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


class AttentionWeights(NamedTuple):
    """Views into a flat parameter vector. ``output`` has rows for the attention output, embedding and bias."""

    embeddings: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    output: np.ndarray


class _ForwardPass(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    features: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


class AttentionLayer:
    """Predicts one of ``outputs`` classes per position, for batched windows of ``context`` ids below ``inputs``."""

    def __init__(
        self, inputs: int = 1024, outputs: int = 64, context: int = 16, width: int = 16
    ):
        self.inputs = inputs
        self.outputs = outputs
        self.context = context
        self.width = width
        self._shapes = [
            (inputs, width),
            (width, width),
            (context,),
            (2 * width + 1, outputs),
        ]
        # Small enough that attention doesn't collapse onto one position before the output layer learns to use it.
        self._score_scale = width**-1.5
        self._distances = np.abs(
            np.subtract.outer(np.arange(context), np.arange(context))
        )
        # Causal mask. Each position has a skip connection to the output, so only the first attends to itself.
        self._visible = np.tri(context, k=-1, dtype=np.float32)
        self._visible[0, 0] = 1
        self._embedding_cells = np.arange(inputs * width).reshape(inputs, width)
        # A matmul with ones sums short rows several times faster than ``sum`` does.
        self._row_totals = np.ones_like(self._visible)
        self._all_outputs = np.ones(outputs, np.float32)

    def split(self, parameters: np.ndarray) -> AttentionWeights:
        """Split a flat parameter vector into weight views. Writing to a view modifies the vector."""
        ends = np.cumsum([math.prod(shape) for shape in self._shapes])
        return AttentionWeights(
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(parameters, ends), self._shapes)
            )
        )

    def initial(self, class_priors: np.ndarray) -> np.ndarray:
        """Return initial parameters that roughly predict the class priors and attend mostly to nearby positions."""
        size = sum(map(math.prod, self._shapes))
        parameters = np.random.default_rng(0).normal(0, 0.1, size).astype(np.float32)
        weights = self.split(parameters)
        weights.embeddings[:] *= 5
        weights.output[:-1] = 0
        weights.distance_bias[:] = -np.log1p(np.arange(self.context))
        weights.output[-1] = np.log(np.maximum(class_priors, 2.0**-_SCORE_LIMIT))
        return parameters

    def log_probabilities(
        self, weights: AttentionWeights, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, given its window up to the same position."""
        forward = self._forward(weights, windows)
        return np.log(
            forward.odds.ravel()[self._cells(targets)] / forward.totals
        ).reshape(targets.shape)

    def gradient(
        self,
        weights: AttentionWeights,
        windows: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the flattened gradient of the mean cross-entropy over the positions selected by ``loss_mask``."""
        embedded, keys, queries, attention, features, d_logits, normalizers = (
            self._forward(weights, windows)
        )
        d_logits.ravel()[self._cells(targets)] -= normalizers
        d_logits *= (
            loss_mask.ravel() / (normalizers * int(np.count_nonzero(loss_mask)))
        )[:, None]
        d_attended = _chunked_matmul(d_logits, weights.output[: self.width].T).reshape(
            embedded.shape
        )
        d_embedded = _chunked_matmul(
            d_logits, weights.output[self.width : -1].T
        ).reshape(embedded.shape)

        d_scores = d_attended @ keys
        d_scores -= _chunked_matmul(d_scores * attention, self._row_totals)
        d_scores *= attention
        d_queries = d_scores @ embedded
        d_embedded += attention.swapaxes(1, 2) @ d_attended
        d_embedded += d_scores.swapaxes(1, 2) @ (queries / _BITS_PER_NAT)
        d_embedded += _chunked_matmul(
            d_queries, weights.query_key.T * self._score_scale
        )

        d_embeddings = np.zeros(weights.embeddings.size, normalizers.dtype)
        np.add.at(
            d_embeddings,
            self._embedding_cells.take(windows, axis=0).ravel(),
            d_embedded.ravel(),
        )
        gradients = AttentionWeights(
            embeddings=d_embeddings,
            query_key=_sum_outer_products(embedded, d_queries) * self._score_scale,
            distance_bias=np.bincount(
                self._distances.ravel(), d_scores.sum(axis=0).ravel()
            ),
            output=_sum_outer_products(features, d_logits),
        )
        return np.concatenate(gradients, axis=None, dtype=normalizers.dtype)

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(0, targets.size * self.outputs, self.outputs) + targets.ravel()

    def _forward(self, weights: AttentionWeights, windows: np.ndarray) -> _ForwardPass:
        embedded = weights.embeddings.take(windows, axis=0)
        keys = np.ascontiguousarray(embedded.swapaxes(1, 2))
        queries = _chunked_matmul(
            embedded, weights.query_key * (self._score_scale * _BITS_PER_NAT)
        )
        attention = _exp2_in_place(queries @ keys)
        attention *= (
            _exp2_in_place(weights.distance_bias * _BITS_PER_NAT)[self._distances]
            * self._visible
        )
        attention /= _chunked_matmul(attention, self._row_totals)
        features = np.empty((*windows.shape, len(weights.output)), embedded.dtype)
        np.matmul(attention, embedded, out=features[..., : self.width])
        features[..., self.width : -1], features[..., -1] = embedded, 1
        exp_logits = _exp2_in_place(
            _chunked_matmul(features, weights.output * _BITS_PER_NAT)
        ).reshape(-1, self.outputs)
        return _ForwardPass(
            embedded,
            keys,
            queries,
            attention,
            features,
            exp_logits,
            exp_logits @ self._all_outputs,
        )


class Adam:
    """Adam optimizer that updates its own copy of ``parameters``."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self.parameters = parameters.copy()
        self._rate, self._steps = learning_rate, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # A tiny offset keeps the moments of unused rows from decaying into slow subnormal numbers.
        gradient = gradient + _EPSILON**2
        # Both moments are stored as decayed sums. Normalization and bias correction are folded into the step size.
        self._mean *= _MEAN_DECAY
        self._mean += gradient
        self._square *= _SQUARE_DECAY
        self._square += np.square(gradient, out=gradient)
        mean_scale, square_scale = (
            (1 - decay) / (1 - decay**self._steps)
            for decay in (_MEAN_DECAY, _SQUARE_DECAY)
        )
        update = np.sqrt(self._square, out=gradient)
        update += _EPSILON / math.sqrt(square_scale)
        np.divide(self._mean, update, out=update)
        update *= self._rate * mean_scale / math.sqrt(square_scale)
        self.parameters -= update


def _chunk_rows(values: np.ndarray) -> np.ndarray:
    num_columns = values.shape[-1]
    return values.reshape(
        -1, math.gcd(values.size // num_columns, _ROWS_PER_PRODUCT), num_columns
    )


def _chunked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_chunk_rows(rows) @ np.ascontiguousarray(matrix)).reshape(
        *rows.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_chunk_rows(left).swapaxes(1, 2) @ _chunk_rows(right)).sum(axis=0)


def _exp2_in_place(scores: np.ndarray) -> np.ndarray:
    if max(scores.max(), -scores.min()) > _SCORE_LIMIT:
        scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores)
    return np.exp2(scores, out=scores)
