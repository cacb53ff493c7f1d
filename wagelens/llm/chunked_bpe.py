"""Byte-level BPE with chunk deduplication, so repeated passages are encoded only once.

1. Split texts into content-defined chunks. Only the chunk digests are shuffled and counted.
2. Encode each duplicate chunk once, from one document that contains it (its owner).
3. Join those token ids to every document that contains the chunk. Encode each document's remaining
   chunks and repair the chunk boundaries, giving exactly the same ids as encoding the whole text.

Bloom filters let documents with no shared chunks skip the shuffles.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, xxhash64

from wagelens.llm.chunking import ChunkCodec, Chunks
from wagelens.llm.expressions import to_utf8_bytes, unpack_struct
from wagelens.llm.key_filter import KeyFilter
from wagelens.llm.ragged import Ragged
from wagelens.llm.tasks import (
    WorkerSingleton,
    annotate,
    to_ragged,
    map_batches,
    repartition_if_small,
)
from wagelens.operators.checkpoints import checkpoint


class ChunkedBpe:
    """Encodes and decodes with the byte-level tokenizer in the JSON file ``tokenizer_path``."""

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, chunk_bytes: int = 1024
    ) -> None:
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._codec = WorkerSingleton(spark, partial(ChunkCodec, tokenizer_json))
        self._chunk_bytes = chunk_bytes

    def encode(
        self,
        docs: DataFrame,
        key_col: str = "doc_id",
        text_col: str = "text",
        decode: bool = False,
    ) -> DataFrame:
        """Add each text's token ``ids`` and ``shared_bytes``, the total size of its shared chunks.

        Null or empty text produces no ids, special tokens in the text map to their own ids, and
        an empty DataFrame stays empty. ``key_col`` only acts as a salt to spread duplicate texts
        across partitions; it may contain nulls or duplicates.

        If ``decode`` is true, also add ``decoded`` in the same pass to verify the round trip.
        """
        keyed = docs.select(
            struct("*").alias("row"), xxhash64(key_col, text_col).alias("route")
        )
        texts = keyed.select(to_utf8_bytes(col("row")[text_col]).alias("text"), "route")
        chunk_refs = self._shared_uses(texts)
        encoded_chunks = self._encode_once(texts, chunk_refs.filter("is_owner"))
        chunks_by_doc = (
            chunk_refs.join(encoded_chunks, "digest")
            .groupBy("route")
            .agg(collect_list(struct("digest", "ids")).alias("known"))
        )
        candidates, unmatched = KeyFilter(chunk_refs, "route").split(keyed)
        enriched = candidates.join(chunks_by_doc, "route", "left").unionByName(
            repartition_if_small(unmatched, like=docs), allowMissingColumns=True
        )
        inputs = [to_utf8_bytes(col("row")[text_col]), col("known")]
        assemble = partial(_assemble_token_ids, self._codec, self._chunk_bytes, decode)
        schema = "ids array<int>, shared_bytes long" + (
            ", decoded string" if decode else ""
        )
        encoded = annotate(enriched, inputs, schema, assemble).drop("route", "known")
        return unpack_struct(
            encoded, "row", {name: col(name) for name in encoded.drop("row").columns}
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode the token ids in ``ids_col`` into a ``decoded`` column, keeping special tokens.

        Null or empty arrays decode to an empty string. Null and unknown ids are skipped, and
        invalid UTF-8 bytes become U+FFFD.
        """
        codec = self._codec

        def decode_batch(token_ids: pa.Array) -> list:
            return [codec.get().decode(to_ragged(token_ids, null_as=-1))]

        return annotate(df, [col(ids_col)], "decoded string", decode_batch)

    def _shared_uses(self, texts: DataFrame) -> DataFrame:
        """Return ``digest``, ``route`` and ``is_owner`` for each shared chunk in each document."""
        list_chunks = partial(_list_chunks, self._chunk_bytes)
        refs = checkpoint(
            map_batches(
                repartition_if_small(texts), "digest binary, route long", list_chunks
            )
        )
        chunks = refs.groupBy("digest").agg(
            F.min("route").alias("owner"), count("*").alias("n")
        )
        shared_refs = refs.join(chunks.filter(col("n") > 1), "digest")
        is_owner = (col("route") == col("owner")).alias("is_owner")
        return checkpoint(shared_refs.select("digest", "route", is_owner).distinct())

    def _encode_once(self, texts: DataFrame, owner_refs: DataFrame) -> DataFrame:
        """Encode each shared chunk once and return its ``digest`` and token ``ids``."""
        assignments = owner_refs.groupBy("route").agg(
            collect_list("digest").alias("digests")
        )
        candidates, _ = KeyFilter(owner_refs, "route").split(texts)
        owners = (
            candidates.dropDuplicates(["route"])
            .join(assignments, "route")
            .drop("route")
        )
        encode_assigned = partial(
            _encode_assigned_chunks, self._codec, self._chunk_bytes
        )
        return map_batches(owners, "digest binary, ids binary", encode_assigned)


def _list_chunks(chunk_bytes: int, batches: Iterator[list[pa.Array]]) -> Iterator[list]:
    for texts, join_keys in batches:
        chunks = Chunks.cut(Ragged.from_binary(texts), chunk_bytes)
        yield [chunks.digests, join_keys.take(chunks.owners)]


def _encode_assigned_chunks(
    codec: WorkerSingleton[ChunkCodec],
    chunk_bytes: int,
    batches: Iterator[list[pa.Array]],
) -> Iterator[list]:
    for texts, assignments in batches:
        chunks = Chunks.cut(Ragged.from_binary(texts), chunk_bytes)
        index_by_digest = {digest: i for i, digest in enumerate(chunks.digests)}
        digests = assignments.flatten().to_pylist()
        assigned = chunks.pieces.take(
            np.fromiter(map(index_by_digest.get, digests), np.int64)
        )
        yield [digests, codec.get().encode_chunks(assigned)]


def _assemble_token_ids(
    codec: WorkerSingleton[ChunkCodec],
    chunk_bytes: int,
    decode: bool,
    texts: pa.Array,
    parcels: pa.Array,
) -> list:
    chunks = Chunks.cut(Ragged.from_binary(texts), chunk_bytes)
    digests, encodings = parcels.flatten().flatten()
    cache = dict(zip(digests.to_pylist(), encodings.to_pylist(), strict=True))
    hit_bytes = chunks.pieces.lengths * np.fromiter(
        map(cache.__contains__, chunks.digests), bool
    )
    shared_bytes = np.bincount(chunks.owners, hit_bytes, len(texts)).astype(np.int64)
    ids = codec.get().assemble(chunks, cache)
    return [
        ids.to_lists(),
        shared_bytes,
        *([codec.get().decode(ids)] if decode else []),
    ]
