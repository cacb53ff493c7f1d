"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are hashed to 64-bit fingerprints in a single pass. Fingerprints are deduplicated before the
search, so exact duplicates add no search cost. ``byte_index`` links similar fingerprints.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

from wagelens.functions.columns import record
from wagelens.llm.byte_index import link_fingerprints
from wagelens.llm.components import find_connected_components
from wagelens.llm.expressions import to_utf8_bytes, unpack_struct
from wagelens.llm.tasks import annotate, repartition_if_small
from wagelens.operators.checkpoints import checkpoint, measure
from wagelens.operators.joins import lookup
from wagelens.operators.ranking import top_n_per_group

_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its group's smallest key).

    Groups are connected components of fingerprints linked within Hamming distance
    ``max_distance``. Null, empty and blank texts all have fingerprint 0. Duplicate rows are
    preserved. Rows with null keys are grouped too, but ``component_id`` is null only if every key
    in the group is null. Empty input returns no rows, and all other input columns are dropped.
    """
    keyed_docs = docs.select(col(key).alias("member"), col(text).alias("text"))
    groups = _assign_groups(keyed_docs, shingle_words, max_distance)
    return groups.select("member", "fingerprint", "leader").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, choosing the smallest key.

    Null keys sort last. Ties between rows with the same key are broken by content hash.
    """
    member_key = record(is_unnamed=isnull(key), key=key, content=xxhash64(text))
    keyed_docs = docs.select(member_key.alias("member"), col(text).alias("text"))
    groups = _assign_groups(keyed_docs, shingle_words, max_distance)
    is_canonical = (col("member") == col("leader")).alias("leads")
    member_counts = groups.groupBy("member", is_canonical).count()
    # The lookup only needs non-canonical members and canonical members with multiple rows.
    duplicates = measure(
        member_counts.filter(~col("leads") | (col("count") > 1)).drop("count")
    )

    rows = docs.select(member_key.alias("member"), struct("*").alias("row"))
    flagged = lookup(rows, duplicates, ["member"])
    deduplicated = flagged.filter(isnull("leads"))
    if not duplicates.rows.filter("leads").isEmpty():
        row_hash = xxhash64(col("row").cast("string"))
        canonical_rows = top_n_per_group(
            flagged.filter("leads"), ["member"], [row_hash], 1
        )
        deduplicated = deduplicated.unionByName(canonical_rows.drop("position"))
    return unpack_struct(deduplicated, "row", {})


def _assign_groups(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``member`` with its ``fingerprint`` and ``leader`` (its group's smallest member)."""

    def hash_texts(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    hashed = annotate(
        repartition_if_small(keyed_docs),
        [to_utf8_bytes("text")],
        "fingerprint long",
        hash_texts,
    )
    fingerprints = checkpoint(hashed.drop("text"))
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("member").alias("first"), count("*").alias("n")
        )
    )
    roots = find_connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n").alias("size")
    )
    duplicate_groups = with_roots.join(groups.filter(col("size") > 1), "root").select(
        "fingerprint", "leader"
    )
    assignments = lookup(fingerprints, duplicate_groups, ["fingerprint"])
    return assignments.withColumn("leader", coalesce("leader", "member"))
