"""A subword language model: causal attention predicts the class, and corpus counts the token.

    P(token | context) = P(class of token | context) * P(token | its class)

This class-factored softmax (Goodman, 2001) gives a normalised distribution over the whole
vocabulary with only a few dozen outputs, which makes it cheap enough to train on every token.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from wagelens.llm.adam import Adam, Weights
from wagelens.llm.attention import AttentionShape, ForwardPass, Windows, init_weights
from wagelens.llm.ragged import Ragged

_TOKENS_PER_BATCH = 3072
_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class AttentionLm:
    """Model weights, plus the class, embedding row and count of each token id.

    The last id is the end-of-sequence (EOS) token, which also serves as the start token.
    """

    shape: AttentionShape
    weights: Weights
    classes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def untrained(
        cls, vocab: list[bytes], sample: Ragged, shape: AttentionShape, seed: int
    ) -> "AttentionLm":
        """Initialise a model, assigning classes and embedding rows by frequency in ``sample``.

        Classes are contiguous ranges of the sorted vocabulary, so members have similar prefixes,
        and all classes are about equally frequent. Rare tokens share their class's embedding.
        """
        eos_id = len(vocab)
        counts = np.bincount(sample.ended_with(eos_id).values, minlength=eos_id + 1)
        sorted_ids = [*sorted(range(eos_id), key=vocab.__getitem__), eos_id]
        mass = (
            np.minimum(counts, counts.sum() / shape.classes)[sorted_ids] + _PSEUDO_COUNT
        )
        classes = np.empty(eos_id + 1, np.intp)
        classes[sorted_ids] = (np.cumsum(mass) - mass / 2) / mass.sum() * shape.classes
        # Drop empty classes, which would take probability mass away from every text.
        used_classes, classes = np.unique(classes, return_inverse=True)
        shape = replace(shape, classes=len(used_classes))
        embedding_rows = shape.embedded_tokens + classes
        frequent_ids = np.argsort(-counts, kind="stable")[: shape.embedded_tokens]
        embedding_rows[frequent_ids] = np.arange(len(frequent_ids))
        return cls(shape, init_weights(shape, seed), classes, embedding_rows, counts)

    @property
    def end_id(self) -> int:
        """The EOS token id appended to every text."""
        return len(self.counts) - 1

    def flat_weights(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([weight.ravel() for weight in self.weights.values()])

    def with_weights(self, flat: np.ndarray) -> "AttentionLm":
        """Return a new model with weights copied from a ``flat_weights`` vector."""
        ends = np.cumsum([weight.size for weight in self.weights.values()])
        parts = zip(
            self.weights.items(),
            np.split(flat.astype(np.float32), ends[:-1]),
            strict=True,
        )
        return replace(
            self, weights={name: part.reshape(old.shape) for (name, old), part in parts}
        )

    def learn(
        self, ids: Ragged, optimiser: Adam, lr: float, rng: np.random.Generator
    ) -> None:
        """Train for one epoch on all tokens in ``ids``, using shuffled windows."""
        tokens = ids.ended_with(self.end_id)
        windows = Windows.over(tokens, self.shape.context, 0)
        order = rng.permutation(len(windows.texts))
        for inputs, mask, _, targets in self._batches(tokens, windows, order):
            optimiser.step(
                ForwardPass(self.weights, inputs, mask).gradients(targets), lr
            )

    def log10_probabilities(self, ids: Ragged) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token."""
        tokens = ids.ended_with(self.end_id)
        smoothed = self.counts + _PSEUDO_COUNT
        logp = np.log10(smoothed / np.bincount(self.classes, smoothed)[self.classes])[
            tokens.values
        ]
        windows = Windows.over(tokens, self.shape.context, self.shape.overlap)
        # Only a text's first window scores its leading positions, so batch those windows together.
        order = np.argsort(windows.scored[:, 0], kind="stable")
        for inputs, mask, indices, targets in self._batches(tokens, windows, order):
            logp[indices] += ForwardPass(
                self.weights, inputs, mask
            ).log10_probabilities(targets)
        return np.add.reduceat(logp, tokens.offsets[:-1])

    def _batches(
        self, tokens: Ragged, windows: Windows, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each batch's embedding rows, scoring mask, target indices and target classes."""
        # Shift right by one so that each text's EOS token becomes the next text's start token.
        prev_tokens = np.roll(tokens.values, 1)
        batch_size = max(1, _TOKENS_PER_BATCH // self.shape.context)
        for start in range(0, len(order), batch_size):
            _, positions, mask = windows.select(order[start : start + batch_size])
            inputs = self.rows.take(prev_tokens.take(positions))
            indices = positions[mask]
            yield inputs, mask, indices, self.classes.take(tokens.values.take(indices))
