"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split by the binary decomposition of its length: 5,000 tokens become chunks of
2048, 2048, 512, 256, 128 and 8. Each chunk is a separate sequence, and chunks are bucketed by
length. A batch drawn from one bucket needs no padding, and attention never crosses document
boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, desc, lit, spark_partition_id

from wagelens.llm.expressions import to_utf8_bytes
from wagelens.llm.ragged import Ragged, lengths_to_offsets
from wagelens.llm.subwords import broadcast_encoder
from wagelens.llm.tasks import map_batches, repartition_if_small
from wagelens.operators.checkpoints import checkpoint
from wagelens.operators.joins import lookup
from wagelens.operators.ranking import BEFORE, with_running_totals


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return one row per power-of-two chunk.

    Each row has the document's ``key`` and token count (``doc_tokens``), the chunk's ``start`` and
    ``length``, its ``sequence_id`` and ``offset`` in that sequence (always 0), and its ``ids``
    (little-endian uint32) with their ``ids_crc32``. Sequence ids are consecutive from 0: longest
    bucket first, then in input order within a bucket, so tokens are written once and never
    shuffled. All other input columns are dropped.

    A null or empty text produces one chunk containing ``end_id``. Rows with null or duplicate keys
    are packed normally, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        bucket_counts = dict.fromkeys(_bucket_lengths(max_length).tolist(), 0)
        for texts, keys in batches:
            tokens = encoder.get().encode(Ragged.from_binary(texts)).ended_with(end_id)
            doc_indices, lengths = decompose(tokens.lengths, max_length)
            chunks = Ragged(tokens.values.astype("<u4"), lengths_to_offsets(lengths))
            starts = chunks.offsets[:-1] - tokens.offsets[doc_indices]
            doc_lengths = tokens.lengths[doc_indices]
            slots = _allocate_slots(lengths, bucket_counts)
            yield [
                keys.take(doc_indices),
                starts,
                lengths,
                doc_lengths,
                slots,
                chunks.to_binary(),
            ]

    schema = (
        f"key {docs.schema[key].dataType.simpleString()}, start long, length long, "
        "doc_tokens long, place long, ids binary"
    )
    chunked_docs = map_batches(
        repartition_if_small(docs.select(to_utf8_bytes(text), key)),
        schema,
        tokenize_and_split,
    )
    chunks = checkpoint(chunked_docs.withColumn("task", spark_partition_id()))
    partition_counts = chunks.groupBy("length", "task").count()
    id_offsets = with_running_totals(
        partition_counts, [], [desc("length"), "task"], col("count")
    )
    return lookup(
        chunks, id_offsets.select("length", "task", BEFORE), ["length", "task"]
    ).select(
        col("key").alias(key),
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        (col(BEFORE) + col("place")).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        "ids",
    )


def write_buckets(chunks: DataFrame, path: str) -> None:
    """Write ``pack`` output as Parquet, partitioned by length. ``path`` must not exist."""
    chunks.write.partitionBy("length").parquet(path)


def decompose(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, longest first within a document."""
    lengths = _bucket_lengths(max_length)
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(doc_lengths)), counts.ravel())


def _bucket_lengths(max_length: int) -> np.ndarray:
    return max_length >> np.arange(max_length.bit_length())


def _allocate_slots(lengths: np.ndarray, bucket_counts: dict[int, int]) -> np.ndarray:
    """Assign each chunk the next slot in its bucket, updating ``bucket_counts`` in place."""
    slots = np.empty_like(lengths)
    for length, next_slot in bucket_counts.items():
        chunk_indices = np.flatnonzero(lengths == length)
        slots[chunk_indices] = next_slot + np.arange(len(chunk_indices))
        bucket_counts[length] += len(chunk_indices)
    return slots
