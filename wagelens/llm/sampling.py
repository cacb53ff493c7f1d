"""Bounded training samples, selected by content hash so that they are deterministic across runs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from wagelens.llm.rolling_hash import HASH_WINDOW, rolling_hashes
from wagelens.llm.tasks import annotate
from wagelens.operators.checkpoints import checkpoint
from wagelens.operators.joins import lookup
from wagelens.operators.ranking import with_row_number

_DRAW_RANGE = 1 << 53

# Oversample in the first pass to make up for rows later removed as duplicates.
_OVERSAMPLING_FACTOR = 1.5

# Each odd multiplier defines a different permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = np.array([1, 0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def sample_texts(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct non-empty ``text`` values, with their hash as ``draw``."""
    candidates = _presample(texts, lit(texts.count()), sample_size)
    return candidates.dropDuplicates(["draw"]).orderBy("draw").limit(sample_size)


def sample_per_label(examples: DataFrame, max_per_label: int) -> DataFrame:
    """Draw a stratified sample of up to ``max_per_label`` distinct ``text`` values per ``label``.

    Rows with a null label or empty text are excluded. Labels are counted first so that only about
    the requested number of texts is shuffled. ``position`` is the row number within each label.
    """
    labelled = examples.select("text", "label").filter(isnotnull("label"))
    with_counts = lookup(labelled, labelled.groupBy("label").count(), ["label"])
    candidates = _presample(with_counts, col("count"), max_per_label)
    texts = checkpoint(candidates.dropDuplicates(["label", "draw"]))
    positions = with_row_number(
        texts.select("label", "draw"), ["label"], ["draw"], "position"
    )
    ranked = lookup(texts, positions, ["label", "draw"])
    return ranked.filter(col("position") < max_per_label).select(
        "text", "label", "position"
    )


def _presample(df: DataFrame, population_size: Column, sample_size: int) -> DataFrame:
    hashed = df.withColumn("draw", pmod(xxhash64("text"), lit(_DRAW_RANGE)))
    is_candidate = (
        col("draw") / _DRAW_RANGE * population_size < sample_size * _OVERSAMPLING_FACTOR
    )
    return hashed.filter(is_candidate & (F.length("text") > 0))


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicates from ``sample_per_label`` output so that they do not bias a model.

    A text is kept only if it is the first within its label to have each component of its MinHash
    signature. The result is repartitioned across all cores.
    """

    def compute_signatures(texts: pa.Array) -> list:
        return [[_minhash_signature(text) for text in texts.to_pylist()]]

    num_partitions = sample.sparkSession.sparkContext.defaultParallelism
    keys = ["label", "position"]
    with_signatures = annotate(
        sample, [col("text")], "picks array<long>", compute_signatures
    )
    minhashes = with_signatures.select(
        *keys, posexplode("picks").alias("order", "passage")
    )
    first_seen = minhashes.groupBy("label", "order", "passage").agg(
        F.min("position").alias("position")
    )
    retained_keys = (
        first_seen.groupBy(*keys)
        .count()
        .filter(col("count") == len(_MINHASH_MULTIPLIERS))
    )
    return sample.repartition(num_partitions, *keys).join(
        retained_keys, keys, "left_semi"
    )


def _minhash_signature(text: bytes) -> list[int]:
    hashes = rolling_hashes(np.frombuffer(text, np.uint8))[
        min(HASH_WINDOW, len(text) - 1) :
    ]
    return [int((hashes * multiplier).min()) for multiplier in _MINHASH_MULTIPLIERS]


def excerpt(text: Column, length: int) -> Column:
    """Return up to ``length`` characters (bytes if binary), at an offset set by the text's hash."""
    num_offsets = greatest(F.length(text) - length + 1, lit(1))
    return substring(text, pmod(F.hash(text), num_offsets) + 1, lit(length))
