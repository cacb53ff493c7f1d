"""Unigram text scoring, used as a baseline for language models.

Every word in the training texts is counted. The most frequent words (the head) are broadcast and
cover most tokens; the long tail is looked up with a join, so results are exact for any vocabulary.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wagelens.functions.columns import quoted
from wagelens.llm.expressions import to_utf8_bytes, unpack_struct
from wagelens.llm.ragged import Ragged, lengths_to_offsets
from wagelens.llm.tasks import (
    Annotation,
    WorkerSingleton,
    annotate,
    map_batches,
    repartition_if_small,
    combine_annotations,
)
from wagelens.llm.word_cache import MAX_WORD_BYTES, WordCache
from wagelens.operators.checkpoints import checkpoint

# End-of-text marker. A newline cannot collide with any word.
_END_TOKEN = "\n"

_PSEUDO_COUNT = 0.5
_WORD_BUFFER_SIZE = 4_000_000


def count_words(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Return ``word`` and ``count`` for each ASCII-lowercased word and the end-of-text token."""
    partial_counts_df = map_batches(
        repartition_if_small(docs_df.select(to_utf8_bytes(text_col))),
        "word string, count long",
        _count_tokens,
    )
    return checkpoint(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )


def with_baseline_score(
    docs_df: DataFrame,
    counts: DataFrame,
    text_col: str = "text",
    head_words: int = 300_000,
    alongside: Sequence[Annotation] = (),
) -> DataFrame:
    """Replace ``text_col`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score is the text's log10 probability with add-0.5 smoothing over the words in ``counts``
    plus one unknown word. A null or empty text contains only the end-of-text token. At most
    ``head_words`` short words are broadcast; this limit does not affect the results. The
    annotations in ``alongside`` are computed in the same pass and added to the output.
    """
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    head = WorkerSingleton(
        docs_df.sparkSession,
        partial(_HeadVocabulary, _collect_frequent_words(counts, head_words)),
    )
    passthrough = struct(*map(quoted, docs_df.drop(text_col).columns)).alias("row")
    texts_df = repartition_if_small(
        docs_df.select(passthrough, to_utf8_bytes(text_col).alias("text"))
    )
    schema = "n_tokens long, head_tokens long, head_sum double, tail array<string>"
    combined_annotation = combine_annotations(
        [Annotation(schema, partial(_score_head_tokens, head)), *alongside]
    )
    annotated_df = annotate(texts_df, [col("text")], *combined_annotation)
    head_scores_df = checkpoint(
        annotated_df.drop("text").withColumn("number", monotonically_increasing_id())
    )

    # Every token gets the unknown-word log probability; known words add a gain on top of it.
    gain = log10(col("count") / _PSEUDO_COUNT + 1)
    tail_scores_df = (
        head_scores_df.select("number", explode("tail").alias("word"))
        .join(counts.hint("shuffle_hash"), "word")
        .groupBy("number")
        .agg(count("*").alias("tail_known"), F.sum(gain).alias("tail_sum"))
    )
    unknown_log_prob = math.log10(
        _PSEUDO_COUNT / (total_tokens + _PSEUDO_COUNT * (vocab_size + 1))
    )
    output_cols = {
        "n_tokens": col("n_tokens"),
        "n_known": col("head_tokens") + zeroifnull("tail_known"),
        "train_tokens": lit(total_tokens).cast("long"),
        "base_score": col("n_tokens") * unknown_log_prob
        + col("head_sum")
        + zeroifnull("tail_sum"),
    }
    for annotation in alongside:
        output_cols |= {
            name: col(name) for name in StructType.fromDDL(annotation.schema).names
        }
    return unpack_struct(
        head_scores_df.drop("tail").join(tail_scores_df, "number", "left"),
        "row",
        output_cols,
    )


class _HeadVocabulary:
    """Maps frequent words to their log-probability gain over an unknown word."""

    def __init__(self, counts: pa.Table) -> None:
        words = Ragged.from_binary(counts["word"].combine_chunks())
        self._entries = WordCache(len(words).bit_length() + 2)
        self._entries.add(
            words, Ragged(np.empty(0, np.int32), np.zeros_like(words.offsets))
        )
        self._gains = np.log10(
            np.append(0, counts["count"].to_numpy()) / _PSEUDO_COUNT + 1
        )

    def gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's gain, or 0 for words outside the head vocabulary."""
        return self._gains[self._entries.find(Ragged.from_binary(words))]


def _collect_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words, in whole log-count buckets."""
    short_words_df = counts.filter(octet_length("word") <= MAX_WORD_BYTES)
    bucket_expr = floor(4 * log2("count"))
    cumulative_words, min_bucket = 0, math.inf
    for bucket, num_words in sorted(
        short_words_df.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words <= max_words:
            min_bucket = bucket
    return short_words_df.filter(bucket_expr >= min_bucket).toArrow().combine_chunks()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by all end-of-text tokens, and the text index of each token."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_word = pc.not_equal(word_lists.flatten(), "")
    tokens = pa.concat_arrays(
        [word_lists.flatten().filter(is_word), pa.repeat(_END_TOKEN, len(texts))]
    )
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return tokens, np.concatenate([text_indices, np.arange(len(texts))])


def _count_tokens(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
    buffer: list[pa.Array] = []
    for (texts,) in batches:
        buffer.append(_tokenize(texts)[0])
        if sum(map(len, buffer)) >= _WORD_BUFFER_SIZE:
            yield pa.chunked_array(buffer).value_counts().flatten()
            buffer = []
    yield pa.chunked_array(buffer, pa.string()).value_counts().flatten()


def _score_head_tokens(head: WorkerSingleton[_HeadVocabulary], texts: pa.Array) -> list:
    """Return each text's token count, head token count, total head gain and tail tokens."""
    tokens, text_indices = _tokenize(texts)
    gains = head.get().gains(tokens)
    tail_indices = np.flatnonzero(gains == 0)
    tail_indices = tail_indices[np.argsort(text_indices[tail_indices], kind="stable")]
    token_counts = np.bincount(text_indices)
    tail_counts = np.bincount(text_indices[tail_indices], minlength=len(texts))
    tail_tokens = pa.LargeListArray.from_arrays(
        lengths_to_offsets(tail_counts), tokens.take(tail_indices)
    )
    return [
        token_counts,
        token_counts - tail_counts,
        np.bincount(text_indices, gains),
        tail_tokens,
    ]
