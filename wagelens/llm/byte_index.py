"""Link 64-bit fingerprints within a Hamming distance, using an inverted index of their bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair.
Candidate pairs that meet this threshold are verified by their exact Hamming distance.

Each posting list holds 1/256 of the corpus, far too much to self-join. Spark therefore first
intersects the lists of several positions, chosen so that every candidate pair falls in at least
one intersection. Tasks then index the remaining positions within each of these buckets. They
return a spanning forest, so a clique needs only one edge per member.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnull,
    map_from_arrays,
    size,
    when,
)

from wagelens.llm.expressions import constant_array
from wagelens.llm.ragged import Ragged, iter_batch_slices, span_indices
from wagelens.llm.tasks import to_ragged, map_batches
from wagelens.operators.joins import lookup

_POSITIONS = range(8)


def link_fingerprints(
    df: DataFrame, max_distance: int, skew_threshold: int = 2048
) -> DataFrame:
    """Return ``(left, right)`` edges between distinct ``fingerprint`` values, with the same
    connected components as the graph of all pairs within Hamming distance ``max_distance``.

    Buckets larger than ``skew_threshold`` are split on one more byte, without losing any pairs.
    """
    if not 0 <= max_distance < len(_POSITIONS) - 1:
        raise ValueError("max_distance must be between 0 and 6.")
    bands = covering_positions(max_distance)
    masks = constant_array([_build_byte_mask(band) for band in bands])
    entries = _assign_buckets(df, masks)

    sizes = entries.groupBy("mask", "bytes").count()
    flagged = lookup(
        entries, sizes.filter(col("count") > skew_threshold), ["mask", "bytes"]
    )
    refined_masks = array(
        *[constant_array(_refine_masks(band, max_distance)) for band in bands]
    )
    split = map_from_arrays(masks, refined_masks)[col("mask")]
    keyed = _assign_buckets(
        flagged, when(isnull("count"), array("mask")).otherwise(split)
    )
    buckets = keyed.groupBy("mask", "bytes").agg(
        collect_list("fingerprint").alias("members")
    )

    def find_edges(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        for members, bucket_masks in batches:
            yield _find_spanning_edges(
                to_ragged(members), bucket_masks.to_numpy(), max_distance
            )

    candidate_buckets = buckets.filter(size("members") > 1).select("members", "mask")
    return map_batches(candidate_buckets, "left long, right long", find_edges)


def covering_positions(max_distance: int) -> list[frozenset[int]]:
    """Choose bands of byte positions so that any ``max_distance`` changed bytes leave one intact.

    Each band has two fewer positions than the guaranteed number of matching bytes; the remaining
    matches are counted within each bucket.
    """
    candidates = [
        frozenset(band) for band in combinations(_POSITIONS, 6 - max_distance)
    ]
    uncovered, bands = list(combinations(_POSITIONS, max_distance)), []
    while uncovered:
        bands.append(
            max(candidates, key=lambda band: sum(map(band.isdisjoint, uncovered)))
        )
        uncovered = [
            changed for changed in uncovered if not bands[-1].isdisjoint(changed)
        ]
    return bands


def _build_byte_mask(positions: frozenset[int]) -> int:
    return int.from_bytes(
        [255 * (pos in positions) for pos in _POSITIONS], "little", signed=True
    )


def _refine_masks(band: frozenset[int], max_distance: int) -> list[int]:
    """Extend ``band`` by one byte in ``max_distance + 1`` ways; a close pair must match in one."""
    extra_positions = [pos for pos in _POSITIONS if pos not in band][: max_distance + 1]
    return [_build_byte_mask(band | {pos}) for pos in extra_positions]


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    entries = df.select("fingerprint", explode(masks).alias("mask"))
    return entries.withColumn("bytes", col("fingerprint").bitwiseAND(col("mask")))


class _PostingLists:
    """Posting lists for one byte position, stored as entries sorted by key."""

    def __init__(self, keys: np.ndarray, is_indexed: np.ndarray) -> None:
        self._entries = np.argsort(keys, kind="stable")
        self._next = np.argsort(self._entries) + 1
        ends = np.searchsorted(keys[self._entries], keys, "right")
        self.later_counts = (ends - self._next) * is_indexed

    def pairs(self, batch: slice) -> np.ndarray:
        """Pair each entry in ``batch`` with later entries in its list, as ``left * n + right``."""
        counts = self.later_counts[batch]
        left = np.repeat(np.arange(batch.start, batch.stop), counts)
        return (
            left * len(self._entries)
            + self._entries[span_indices(self._next[batch], counts)]
        )


def _find_spanning_edges(
    buckets: Ragged, masks: np.ndarray, max_distance: int, batch_pairs: int = 1 << 21
) -> tuple[np.ndarray, np.ndarray]:
    hashes = buckets.values
    bucket = np.repeat(np.arange(len(buckets)), buckets.lengths)
    values = _to_byte_matrix(hashes)
    in_band = _to_byte_matrix(masks[bucket]) > 0
    index = [
        _PostingLists(bucket * 256 + values[:, pos], ~in_band[:, pos])
        for pos in _POSITIONS
    ]
    min_matches = len(_POSITIONS) - max_distance - in_band.sum(axis=1)

    roots = np.arange(len(hashes))
    for batch in iter_batch_slices(
        sum(postings.later_counts for postings in index), batch_pairs
    ):
        byte_matches = np.concatenate([postings.pairs(batch) for postings in index])
        pairs, counts = np.unique(byte_matches, return_counts=True)
        left, right = np.divmod(
            pairs[counts >= min_matches[pairs // len(hashes)]], len(hashes)
        )
        is_close = (
            np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_sets(roots, left[is_close], right[is_close])
    non_roots = np.flatnonzero(roots != np.arange(len(hashes)))
    return hashes[non_roots], hashes[roots[non_roots]]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, len(_POSITIONS))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair with union-find and return every entry's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
