"""Toxicity scoring that is robust to obfuscated spelling.

Each full text is first restored by ``deobfuscation`` using a character language model of the
corpus. It is then scored on toxic word fragments (cues) learned from labelled examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, log, struct, zeroifnull

from wagelens.llm.char_lm import fit_char_lm, to_lowercase_code_points
from wagelens.llm.cues import CueFinder, NoisyOr, count_document_frequencies
from wagelens.llm.deobfuscation import Deobfuscator
from wagelens.llm.expressions import to_utf8_bytes, unpack_struct
from wagelens.llm.ragged import Ragged, lengths_to_offsets, span_indices
from wagelens.llm.sampling import deduplicate_sample, sample_per_label
from wagelens.llm.tasks import (
    WorkerSingleton,
    annotate,
    to_ragged,
    map_batches,
    repartition_if_small,
)
from wagelens.operators.checkpoints import checkpoint

THRESHOLD = 0.5

# Training uses at most this many of the most discriminative fragments per toxic example.
_CANDIDATES_PER_TEXT = 128


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores toxicity by deobfuscating each text and classifying the result."""

    deobfuscator: WorkerSingleton[Deobfuscator]
    classifier: NoisyOr

    @classmethod
    def fit(
        cls,
        corpus_df: DataFrame,
        examples_df: DataFrame,
        text_col: str = "text",
        label_col: str = "toxic",
        per_label: int = 10_000,
        max_candidates: int = 20_000,
    ) -> "ToxicityScorer":
        """Fit the character model on all of ``corpus_df`` and the classifier on ``examples_df``.

        The classifier trains on at most ``per_label`` full texts per class: label 1 versus any
        other label. Null labels are ignored and near-duplicates are removed. Cues are selected
        from the ``max_candidates`` most discriminative fragments. If there are no toxic examples,
        no text is classified as toxic.
        """
        char_lm = fit_char_lm(corpus_df, text_col)
        deobfuscator = WorkerSingleton(
            corpus_df.sparkSession, partial(Deobfuscator, char_lm)
        )
        is_toxic = (col(label_col).cast("int") == 1).alias("label")
        labelled_df = examples_df.select(
            to_utf8_bytes(text_col).alias("text"), is_toxic
        )
        sample_df = checkpoint(
            deduplicate_sample(sample_per_label(labelled_df, per_label))
        )
        return cls(
            deobfuscator, _fit_classifier(sample_df, deobfuscator, max_candidates)
        )

    def restore(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``restored``, the lowercased and deobfuscated text. Nulls become empty strings."""
        deobfuscator = self.deobfuscator

        def compute(texts: pa.Array) -> list:
            restored = deobfuscator.get().restore(to_lowercase_code_points(texts))
            return [
                [code_points.decode("utf-32-le") for code_points in restored.to_bytes()]
            ]

        return annotate(
            repartition_if_small(docs_df),
            [to_utf8_bytes(text_col)],
            "restored string",
            compute,
        )

    def score(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the deobfuscated text is toxic.

        Texts with no cues, including null and empty ones, get the minimum score (at most 0.25).
        Identical texts get identical scores, and empty input returns an empty DataFrame.
        """
        deobfuscator = self.deobfuscator
        classifier = self.classifier
        finder = CueFinder(classifier.cues)

        def compute(texts: pa.Array) -> list:
            return [
                classifier.probabilities(
                    finder.find(_deobfuscate_words(deobfuscator, texts))
                )
            ]

        return annotate(
            repartition_if_small(docs_df),
            [to_utf8_bytes(text_col)],
            "score double",
            compute,
        )

    def keep_harmless(
        self, docs_df: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score below ``threshold``, leaving their columns unchanged."""
        scored_df = self.score(
            docs_df.select(struct("*").alias("row"), col(text_col).alias("text"))
        )
        return unpack_struct(scored_df.filter(col("score") < threshold), "row", {})


def _deobfuscate_words(
    deobfuscator: WorkerSingleton[Deobfuscator], texts: pa.Array
) -> Ragged:
    """Deobfuscate each text, replace non-letters with 0, and pad both ends with 0."""
    local_deobfuscator = deobfuscator.get()
    restored = local_deobfuscator.restore(to_lowercase_code_points(texts))
    letters = restored.values * local_deobfuscator.is_letter.take(restored.values)
    pad_indices = np.repeat(restored.offsets, 2)[1:-1]
    return Ragged(
        np.insert(letters, pad_indices, 0), lengths_to_offsets(restored.lengths + 2)
    )


def _fit_classifier(
    sample_df: DataFrame,
    deobfuscator: WorkerSingleton[Deobfuscator],
    max_candidates: int,
) -> NoisyOr:
    num_toxic, num_texts = sample_df.agg(count_if("label"), count("*")).first()
    ranked_df = _candidates(
        sample_df, deobfuscator, chance=(num_toxic + 1) / (num_texts + 2)
    )
    cues, clean_doc_freqs = (
        column.to_numpy() for column in ranked_df.limit(max_candidates).toArrow()
    )
    find_cues = partial(_select_top_candidates, deobfuscator, CueFinder(cues))
    matches_df = annotate(
        sample_df.filter("label"), [col("text")], "cues array<int>", find_cues
    )
    cue_lists = (
        matches_df.select("position", "cues").toArrow().sort_by("position")["cues"]
    )
    return NoisyOr.fit(
        cues,
        to_ragged(cue_lists.combine_chunks()),
        clean_doc_freqs,
        num_texts - num_toxic,
    )


def _candidates(
    sample_df: DataFrame, deobfuscator: WorkerSingleton[Deobfuscator], chance: float
) -> DataFrame:
    """Return the fragments that are overrepresented in toxic texts.

    Results are sorted by descending log-likelihood ratio against the base rate ``chance``.
    """
    count_fn = partial(_count_fragments, deobfuscator)
    partial_counts_df = map_batches(
        sample_df.select("text", "label"), "cue long, toxic long, clean long", count_fn
    )
    totals_df = partial_counts_df.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean")]
    )
    toxic_count = col("toxic")
    clean_count = col("clean")
    toxic_rate = toxic_count / (toxic_count + clean_count)
    clean_term = zeroifnull(clean_count * log((1 - toxic_rate) / (1 - chance)))
    log_likelihood_ratio = toxic_count * log(toxic_rate / chance) + clean_term
    candidates_df = totals_df.filter((toxic_count > 1) & (toxic_rate > chance))
    return candidates_df.orderBy(desc(log_likelihood_ratio), "cue").select(
        "cue", "clean"
    )


def _count_fragments(
    deobfuscator: WorkerSingleton[Deobfuscator], batches: Iterator[list[pa.Array]]
) -> Iterator[list]:
    for texts, labels in batches:
        is_toxic = labels.to_numpy(zero_copy_only=False)
        for label in np.unique(is_toxic):
            words = _deobfuscate_words(deobfuscator, texts.filter(is_toxic == label))
            cues, doc_freqs = count_document_frequencies(words)
            yield [cues, doc_freqs * label, doc_freqs * ~label]


def _select_top_candidates(
    deobfuscator: WorkerSingleton[Deobfuscator], finder: CueFinder, texts: pa.Array
) -> list:
    matches = finder.find(_deobfuscate_words(deobfuscator, texts))
    capped_lengths = np.minimum(matches.lengths, _CANDIDATES_PER_TEXT)
    top_cues = matches.values[span_indices(matches.offsets[:-1], capped_lengths)]
    return [Ragged(top_cues, lengths_to_offsets(capped_lengths)).to_lists()]
