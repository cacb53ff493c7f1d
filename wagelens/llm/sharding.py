"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring. Rows are inserted in key-hash order, and
each is assigned to the first node clockwise whose shard has spare capacity.

With that ordering, a row's shard depends only on its rank and the row count of each arc of the
ring. The assignment is therefore planned from one count per virtual node, and the rows themselves
are ranked and assigned using only built-in expressions.
"""

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wagelens.llm.expressions import constant_array, count_below, unpack_struct
from wagelens.operators.ranking import with_row_number


class _SlotRange(NamedTuple):
    """A range of consecutive row ranks mapped to consecutive slots in one shard."""

    first_rank: int
    first_slot: int
    shard: int
    home_shard: int


@dataclass(frozen=True)
class HashRing:
    """A ring with ``virtual_nodes`` nodes per shard and capacity for ``1 + slack`` times the rows.

    With zero slack, shard row counts differ by at most one. More slack means fewer rows overflow,
    so fewer are reassigned when rows or shards are added.
    """

    shards: int
    virtual_nodes: int = 512
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a virtual node and a slack of at least 0."
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` per virtual node, clockwise. Adding a shard moves no nodes."""
        return sorted(
            (_node_position(shard, node), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, row_count: int) -> list[int]:
        """Return the maximum row count of each shard."""
        base_capacity, remainder = divmod(
            row_count + math.ceil(self.slack * row_count), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 within each shard) and ``home_shard`` columns.

    ``home_shard`` is the shard the row would get without capacity limits. Null keys are treated
    like any other key. Rows with duplicate keys are ordered by content, get separate slots and
    overflow normally, so a hot key cannot overload a shard. The result is independent of input
    partitioning, and empty input returns no rows.
    """
    hashed = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("position"),
        xxhash64(struct("*").cast("string")).alias("content"),
        monotonically_increasing_id().alias("copy"),
    )
    ranked = with_row_number(hashed, [], ["position", "content", "copy"], "rank")

    node_positions, node_shards = zip(*ring.nodes(), strict=True)
    arc_counts = ranked.groupBy(count_below(node_positions, col("position"))).count()
    rows_per_arc = dict(arc_counts.collect())
    slot_ranges = _fill_shards(
        rows_per_arc, node_shards, ring.capacities(sum(rows_per_arc.values()))
    )

    range_index = (
        count_below(
            [slot_range.first_rank for slot_range in slot_ranges], col("rank") + 1
        )
        - 1
    )
    first_rank, first_slot, shard, home_shard = (
        get(
            constant_array([getattr(slot_range, field) for slot_range in slot_ranges]),
            "run",
        )
        for field in _SlotRange._fields
    )
    shard_columns = {
        "shard": shard.cast("int"),
        "slot": first_slot + col("rank") - first_rank,
        "home_shard": home_shard.cast("int"),
    }
    return unpack_struct(ranked.withColumn("run", range_index), "row", shard_columns)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet, partitioned by shard. ``path`` must not exist."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _node_position(shard: int, node: int) -> int:
    digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)


def _fill_shards(
    rows_per_arc: Mapping[int, int], node_shards: tuple[int, ...], capacities: list[int]
) -> list[_SlotRange]:
    """Allocate slot ranges arc by arc. Arc ``i`` ends at node ``i``; the final arc wraps to node 0."""
    slot_ranges = []
    loads = [0] * len(capacities)
    rank = 0
    for arc, remaining in sorted(rows_per_arc.items()):
        node = arc
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                slot_ranges.append(
                    _SlotRange(
                        rank, loads[shard], shard, node_shards[arc % len(node_shards)]
                    )
                )
                loads[shard] += allocated
                rank += allocated
                remaining -= allocated
            node += 1
    return slot_ranges
