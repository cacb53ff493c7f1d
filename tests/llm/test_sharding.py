"""Tests for consistent-hash sharding, compared with sequential key insertion."""

import bisect
from collections import Counter

import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.llm.corpus import assert_only_adds_columns
from tests.support import get_physical_plan, to_sorted_tuples
from wagelens.llm.sharding import HashRing, assign_shards, write_shards


def make_keys_df(spark, num_keys):
    return spark.range(num_keys).toDF("doc_id")


def reference_assign_shards(hashed_keys, ring):
    positions, node_shards = zip(*ring.nodes(), strict=True)
    capacities = ring.capacities(len(hashed_keys))
    loads = Counter()
    assignments = []
    for position, key in sorted(hashed_keys):
        home_node = node = bisect.bisect_left(positions, position) % len(node_shards)
        while loads[node_shards[node]] == capacities[node_shards[node]]:
            node = (node + 1) % len(node_shards)
        assignments.append(
            (key, node_shards[node], loads[node_shards[node]], node_shards[home_node])
        )
        loads[node_shards[node]] += 1
    return sorted(assignments)


def assert_balanced_and_gapless(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@pytest.mark.parametrize("ring", [HashRing(8), HashRing(5, virtual_nodes=2, slack=0.1)])
def test_full_shards_overflow_to_next_ring_node(spark, ring, any_size):
    keys_df = make_keys_df(spark, 1003).repartition(3)
    hashed_keys = [
        tuple(row) for row in keys_df.select(xxhash64("doc_id"), "doc_id").collect()
    ]
    sharded_df = assign_shards(keys_df, ring)
    assert sorted(sharded_df.collect()) == reference_assign_shards(hashed_keys, ring)
    assert "Python" not in get_physical_plan(sharded_df)


def test_adding_shard_reassigns_few_rows(spark):
    before_df, after_df = (
        assign_shards(make_keys_df(spark, 9000), HashRing(num_shards))
        for num_shards in (8, 9)
    )
    unchanged_count = before_df.join(after_df, ["doc_id", "shard"]).count()
    assert 1000 <= 9000 - unchanged_count < 1500


def test_shards_remain_balanced_with_hot_key(spark, as_if_huge):
    skewed_df = make_keys_df(spark, 602).select(
        when(col("doc_id") % 3 > 0, "doc_id").alias("doc_id")
    )
    assert_balanced_and_gapless(assign_shards(skewed_df, HashRing(8)).collect(), 8)


def test_assigns_all_edge_case_rows_regardless_of_partitioning(
    spark, odd_docs, tmp_path
):
    sharded_df = assign_shards(odd_docs, HashRing(8))
    assert_only_adds_columns(sharded_df, odd_docs, "shard", "slot", "home_shard")
    assert_balanced_and_gapless(sharded_df.collect(), 8)
    assert to_sorted_tuples(
        assign_shards(odd_docs.repartition(5), HashRing(8))
    ) == to_sorted_tuples(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 8


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, HashRing(8)).collect() == []
    with pytest.raises(ValueError, match="needs a shard"):
        HashRing(0)
