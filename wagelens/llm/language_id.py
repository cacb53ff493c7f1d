"""Language identification using a byte-level convolutional network over full texts."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wagelens.functions.sampling import SEED
from wagelens.llm.byte_cnn import ByteCnn, CnnShape
from wagelens.llm.expressions import to_utf8_bytes, unpack_struct
from wagelens.llm.ragged import Ragged
from wagelens.llm.sampling import excerpt, sample_per_label
from wagelens.llm.tasks import annotate, repartition_if_small

UNDETERMINED = "und"

_EXCERPT_BYTES = 768
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. ``languages`` is ordered by the network's class index."""

    languages: tuple[str, ...]
    network: ByteCnn

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        per_language: int = 4000,
        max_examples: int = 50_000,
        steps: int = 800,
        shape: CnnShape = CnnShape(),
    ) -> "LanguageIdentifier":
        """Train on a bounded sample of the rows that have both a label and text.

        The sample takes a 768-byte excerpt from up to ``per_language`` distinct texts per
        language, capped at ``max_examples`` in total.
        """
        examples = docs.select(
            to_utf8_bytes(text_col).alias("text"),
            col(label_col).cast("string").alias("label"),
        )
        sample = sample_per_label(examples, per_language)
        excerpts = sample.withColumn("text", excerpt(col("text"), _EXCERPT_BYTES))
        table = excerpts.orderBy("position", "label").limit(max_examples).toArrow()
        languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
        network = ByteCnn(max(len(languages), 1), shape, SEED)
        if len(languages) > 1:
            network.fit(
                Ragged.from_binary(table["text"].combine_chunks()), labels, steps
            )
        return cls(tuple(languages), network)

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language as ``lang_pred`` and its probability as ``score``.

        Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if
        the model has no languages. Ties go to the language that sorts first. Empty input returns
        an empty DataFrame.
        """
        network = self.network
        labels = np.array([*self.languages, UNDETERMINED], object)

        def predict_batch(texts: pa.Array, has_letter: pa.Array) -> list:
            probabilities = network.classify(Ragged.from_binary(texts))
            is_valid = has_letter.fill_null(False).to_numpy(zero_copy_only=False) & (
                len(labels) > 1
            )
            label_idx = np.where(is_valid, probabilities.argmax(axis=1), -1)
            return [
                labels[label_idx],
                np.minimum(probabilities.max(axis=1), 1) * is_valid,
            ]

        inputs = [to_utf8_bytes(text_col), col(text_col).rlike(_LETTER_PATTERN)]
        return annotate(
            repartition_if_small(docs),
            inputs,
            "lang_pred string, score double",
            predict_batch,
        )

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.4,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

        Rows are returned unchanged. If the model has no languages it cannot predict, so every row
        whose text contains a letter is kept.
        """
        if not self.languages:
            return docs.filter(col(text_col).rlike(_LETTER_PATTERN))
        scored = self.identify(
            docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        )
        is_allowed = col("lang_pred").isin(
            list(self.languages if languages is None else languages)
        )
        return unpack_struct(
            scored.filter(is_allowed & (col("score") >= min_score)), "row", {}
        )
