"""Score documents with a causal self-attention language model trained on the full corpus.

Warm-up on a bounded sample gives all tasks the same initial weights. Each task then trains a
replica on every token in its partition, and Spark averages the replicas and sums their token counts
(parallel SGD, Zinkevich et al., 2010). Task output scales with model size, not input size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wagelens.functions.sampling import SEED
from wagelens.llm.adam import Adam
from wagelens.llm.attention import AttentionShape
from wagelens.llm.attention_lm import AttentionLm
from wagelens.llm.expressions import to_utf8_bytes
from wagelens.llm.ragged import Ragged
from wagelens.llm.sampling import excerpt, sample_texts
from wagelens.llm.subwords import SubwordEncoder, broadcast_encoder
from wagelens.llm.tasks import (
    Annotation,
    WorkerSingleton,
    annotate,
    map_batches,
    repartition_if_small,
)

_EXCERPT_CHARS = 2000
_WARM_UP_RATES = (0.02, 0.01, 0.004)
_CORPUS_RATE = 0.003


@dataclass(frozen=True)
class LmScorer:
    """A document scorer that pairs a trained language model with its tokenizer."""

    model: AttentionLm
    encoder: WorkerSingleton[SubwordEncoder]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        tokenizer_path: str,
        text_col: str = "text",
        shape: AttentionShape = AttentionShape(),
        epochs: int = 1,
        warm_up_texts: int = 1500,
    ) -> "LmScorer":
        """Train on every token in ``docs_df`` for ``epochs`` epochs, using a byte-level tokenizer.

        The model is first warmed up on 2,000-character excerpts from at most ``warm_up_texts``
        texts. Training is deterministic for a given partitioning; repartitioning produces a
        slightly different model. If the input is empty, the model keeps its random initial weights.
        """
        texts_df = docs_df.select(to_utf8_bytes(text_col).alias("text"))
        encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_path)
        model = _warm_up_model(texts_df, tokenizer_path, shape, warm_up_texts)
        for _ in range(epochs):
            model = _train_epoch(model, encoder, repartition_if_small(texts_df))
        return cls(model, encoder)

    def score(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (log10 probability of the full text), ``n_subwords`` and ``perplexity``.

        The end-of-text token counts as a subword, so ``n_subwords`` is 1 for null or empty text.
        Each row is scored independently. An empty input returns an empty DataFrame.
        """
        return annotate(
            repartition_if_small(docs_df), [to_utf8_bytes(text_col)], *self.annotation()
        )

    def annotation(self) -> Annotation:
        """Return the scoring schema and batch function for use in another operator's pass."""
        model, encoder = self.model, self.encoder

        def score_batch(texts: pa.Array) -> list:
            token_ids = encoder.get().encode(Ragged.from_binary(texts))
            scores = model.log10_probabilities(token_ids)
            n_subwords = token_ids.lengths + 1
            return [scores, n_subwords, 10 ** (-scores / n_subwords)]

        return Annotation(
            "score double, n_subwords long, perplexity double", score_batch
        )


def _warm_up_model(
    texts_df: DataFrame, tokenizer_path: str, shape: AttentionShape, sample_size: int
) -> AttentionLm:
    sample_df = sample_texts(texts_df, sample_size)
    excerpts_df = sample_df.select(
        "draw", excerpt(col("text").cast("string"), _EXCERPT_CHARS)
    )
    encoder = SubwordEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    sampled_texts = [text.encode() for _, text in sorted(excerpts_df.collect())]
    token_ids = encoder.encode(Ragged.from_bytes(sampled_texts))
    model = AttentionLm.untrained(
        encoder.spellings().to_bytes(), token_ids, shape, SEED
    )
    optimizer = Adam(model.weights)
    rng = np.random.default_rng(SEED)
    for learning_rate in _WARM_UP_RATES:
        model.learn(token_ids, optimizer, learning_rate, rng)
    return model


def _train_epoch(
    model: AttentionLm, encoder: WorkerSingleton[SubwordEncoder], texts_df: DataFrame
) -> AttentionLm:
    """Train one replica per partition and return their average, weighted by token count."""
    updates_df = map_batches(
        texts_df, "slot int, amount double", partial(_train_replica, model, encoder)
    )
    summed_updates = (
        updates_df.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    weights = model.flat_weights()
    totals = np.zeros(len(weights) + len(model.counts))
    totals[summed_updates["slot"].to_numpy()] = summed_updates["amount"].to_numpy()
    deltas, counts = np.split(totals, [len(weights)])
    return replace(
        model.with_weights(weights + deltas / max(counts.sum(), 1)), counts=counts
    )


def _train_replica(
    start: AttentionLm,
    encoder: WorkerSingleton[SubwordEncoder],
    batches: Iterator[list[pa.Array]],
) -> Iterator[list]:
    """Train a copy of ``start`` on one partition and yield its update as a sparse vector.

    The vector holds the weight deltas scaled by the total token count, then the count per token ID.
    """
    model = start.with_weights(start.flat_weights())
    optimizer = Adam(model.weights)
    rng = np.random.default_rng(SEED)
    counts = np.zeros(len(model.counts))
    for (texts,) in batches:
        token_ids = encoder.get().encode(Ragged.from_binary(texts))
        model.learn(token_ids, optimizer, _CORPUS_RATE, rng)
        counts += np.bincount(token_ids.values, minlength=len(counts))
        counts[model.end_id] += len(token_ids)
    update = np.concatenate(
        [(model.flat_weights() - start.flat_weights()) * counts.sum(), counts]
    )
    nonzero_indices = np.flatnonzero(update)
    yield [nonzero_indices, update[nonzero_indices]]
