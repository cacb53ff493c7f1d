"""A causal self-attention network in NumPy, with sliding context windows.

The network has one block: token and position embeddings, masked single-head attention with a
residual connection, a ReLU hidden layer, and a softmax over next-token classes.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wagelens.llm.adam import Weights, embedding_gradient
from wagelens.llm.ragged import Ragged, enumerate_repeats

# exp(x) is computed as 2 ** (x * _LOG2_E), which is about twice as fast.
_LOG2_E = math.log2(math.e)

# Sums between this value and its reciprocal keep subsequent products within float32 range.
_SAFE_SOFTMAX_SUM = 2.0**64

_WINDOWS_PER_MATMUL = 8


@dataclass(frozen=True)
class AttentionShape:
    """Network dimensions.

    A window has ``context`` tokens, of which the first ``overlap`` are shared with the previous
    window. The ``embedded_tokens`` most frequent tokens get dedicated embeddings of size ``width``.
    """

    context: int = 24
    overlap: int = 6
    width: int = 16
    hidden: int = 32
    classes: int = 48
    embedded_tokens: int = 1000

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("The overlap must be shorter than the context.")


class Windows(NamedTuple):
    """The text index, target positions and scoring mask of each window."""

    texts: np.ndarray
    positions: np.ndarray
    scored: np.ndarray

    @classmethod
    def over(cls, tokens: Ragged, context: int, overlap: int) -> "Windows":
        """Build windows that score every token once, with at least ``overlap`` context tokens.

        Only tokens at the start of a text have less context. Windows never cross text boundaries.
        """
        stride = context - overlap
        texts, ordinals = enumerate_repeats(
            np.maximum(-((overlap - tokens.lengths) // stride), 1)
        )
        columns = np.arange(context)
        ends = tokens.offsets[texts + 1, None]
        positions = (tokens.offsets[texts] + ordinals * stride)[:, None] + columns
        score_mask = (positions < ends) & (
            (columns >= overlap) | (ordinals[:, None] == 0)
        )
        return cls(texts, np.minimum(positions, ends - 1), score_mask)

    def select(self, indices: np.ndarray) -> "Windows":
        """Return the windows at ``indices``."""
        return Windows(*(array.take(indices, axis=0) for array in self))


def init_weights(shape: AttentionShape, seed: int) -> Weights:
    """Initialise random weights, with one embedding row per embedded token and per class."""
    normal = np.random.default_rng(seed).standard_normal
    width = shape.width
    weights = {
        "embedding": normal((shape.embedded_tokens + shape.classes, width)) * 0.3,
        "position": normal((shape.context, width)) * 0.3,
        **{
            name: normal((width, width)) * 0.5 / width**0.5
            for name in ("query", "key", "value")
        },
        "hidden": normal((shape.hidden, width)) / width**0.5,
        "hidden_bias": np.zeros((shape.hidden, 1)),
        "output": normal((shape.classes, shape.hidden)) * 0.5 / shape.hidden**0.5,
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows of embedding indices.

    Positions before the batch's first scored position are used only as keys and values. Arrays
    have shape (window, position, feature), so each product is a batch of small matrix
    multiplications that BLAS computes without copying the operands.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, score_mask: np.ndarray
    ) -> None:
        self._weights, self._inputs = weights, inputs
        self._asking = slice(score_mask.argmax(axis=1).min(), None)
        self._scored = np.flatnonzero(score_mask[:, self._asking])
        self._embedded = weights["embedding"].take(inputs, axis=0)
        self._embedded += weights["position"]
        self._keys = self._embedded.swapaxes(1, 2).copy()

        # With one head, the key projection can be fused into the queries, (xQ)(xK)' = (xQK')x',
        # and the value projection can be applied after the attention-weighted sum.
        self._query_key = weights["query"] @ weights["key"].T
        self._queries = self._embedded[:, self._asking] @ self._query_key
        positions = np.arange(inputs.shape[1])
        causal = positions <= positions[self._asking, None]
        # Normalise the attention output rather than the larger attention weight matrix.
        self._attention, self._sums = _softmax_terms(
            self._queries * _LOG2_E, self._keys, causal
        )
        self._mixed = self._attention @ self._embedded
        self._mixed /= self._sums
        self._state = self._mixed @ weights["value"]
        self._state += self._embedded[:, self._asking]

        self._hidden = self._state @ weights["hidden"].T.copy()
        self._hidden += weights["hidden_bias"].T.repeat(self._hidden.shape[1], axis=0)
        np.maximum(self._hidden, np.zeros_like(self._hidden[0]), out=self._hidden)
        self._odds, totals = _softmax_terms(
            self._hidden, weights["output"].T.copy() * _LOG2_E
        )
        self._totals = totals.take(self._scored)

    def log10_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return each target class's log10 probability, adding a tiny float to avoid log(0)."""
        probs = self._odds.take(self._cells_of(targets)) / self._totals
        return np.log10(probs + np.finfo(probs.dtype).tiny)

    def gradients(self, targets: np.ndarray) -> Weights:
        """Backpropagate the mean cross-entropy of scored positions. The pass cannot be reused."""
        d_state, head_gradients = self._back_through_prediction(targets)
        return head_gradients | self._back_through_attention(d_state)

    def _back_through_prediction(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, Weights]:
        """Backpropagate the logit gradient ``errors * scale``, scaling only the smaller layer."""
        errors, hidden = self._odds, self._hidden
        errors.reshape(-1)[self._cells_of(targets)] -= self._totals
        del self._odds, self._hidden
        scale = np.zeros((*hidden.shape[:2], 1), hidden.dtype)
        scale.reshape(-1)[self._scored] = 1 / (self._totals * len(targets))
        relu_mask = (hidden > 0).view(np.uint8).astype(hidden.dtype)
        relu_mask *= scale
        hidden *= relu_mask
        d_output = _sum_outer_products(errors, hidden)
        d_hidden = np.matmul(errors, self._weights["output"], out=hidden)
        d_hidden *= relu_mask
        return d_hidden @ self._weights["hidden"], {
            "hidden": _sum_outer_products(self._state, d_hidden).T,
            "hidden_bias": d_hidden.sum(axis=0).sum(axis=0)[:, None],
            "output": d_output,
        }

    def _back_through_attention(self, d_state: np.ndarray) -> Weights:
        weights, embedded = self._weights, self._embedded
        d_value = _sum_outer_products(self._mixed, d_state)
        d_mixed = d_state @ weights["value"].T.copy()
        d_mixed /= self._sums
        d_scores = d_mixed @ self._keys
        d_scores -= _row_sums(d_mixed * self._mixed)
        d_scores *= self._attention
        d_embedded = self._attention.swapaxes(1, 2) @ d_mixed
        d_embedded += d_scores.swapaxes(1, 2) @ self._queries
        d_queries = d_scores @ embedded
        d_query_key = _sum_outer_products(embedded[:, self._asking], d_queries)
        d_embedded[:, self._asking] += d_queries @ self._query_key.T.copy()
        d_embedded[:, self._asking] += d_state
        return {
            "embedding": embedding_gradient(
                self._inputs, d_embedded, len(weights["embedding"])
            ),
            "position": d_embedded.sum(axis=0),
            "query": d_query_key @ weights["key"],
            "key": d_query_key.T @ weights["query"],
            "value": d_value,
        }

    def _cells_of(self, targets: np.ndarray) -> np.ndarray:
        """Return the flat index into the softmax numerators of each scored position's target."""
        return self._scored * self._odds.shape[2] + targets


def _softmax_terms(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerators and denominators of the base-2 softmax of ``left @ right``.

    Entries where ``mask`` is false are excluded. Subtracting the row maximum costs more than the
    exponentiation, so it is only done for the rare batch whose sums fall outside the safe range.
    """
    terms = left @ right
    with np.errstate(over="ignore", invalid="ignore"):
        np.exp2(terms, out=terms)
        if mask is not None:
            terms *= mask.astype(terms.dtype)
        sums = _row_sums(terms)
    if 1 / _SAFE_SOFTMAX_SUM < sums.min() and sums.max() < _SAFE_SOFTMAX_SUM:
        return terms, sums
    logits = left @ right if mask is None else np.where(mask, left @ right, -np.inf)
    terms = np.exp2(logits - logits.max(axis=2, keepdims=True))
    return terms, _row_sums(terms)


def _row_sums(tensor: np.ndarray) -> np.ndarray:
    """Sum the last axis as a dot product with ones, which is faster than ``sum`` on short rows."""
    sums = tensor.reshape(-1, tensor.shape[2]) @ np.ones(tensor.shape[2], tensor.dtype)
    return sums.reshape(*tensor.shape[:2], 1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the two arrays' feature vectors over all windows and positions."""
    num_groups = len(left) // math.gcd(len(left), _WINDOWS_PER_MATMUL)
    left, right = (
        tensor.reshape(num_groups, -1, tensor.shape[2]) for tensor in (left, right)
    )
    return (left.swapaxes(1, 2) @ right).sum(axis=0)
