"""Tests for SimHash fingerprints, links and duplicate groups against brute-force references."""

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from wagelens.llm.byte_index import covering_positions, link_fingerprints
from wagelens.llm.components import find_connected_components
from wagelens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from wagelens.sources.tables import create_small_dataframe


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprint_matches_reference_simhash():
    for text in [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 300), "ha " * 70_000]:
        assert fingerprint((text or "").encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("distance", range(7))
def test_covering_positions_guarantee_shared_bucket_within_distance(distance):
    for changed_bytes in combinations(range(8), distance):
        assert any(
            positions.isdisjoint(changed_bytes)
            for positions in covering_positions(distance)
        )


@pytest.mark.parametrize(
    ("distance", "hot_bucket"), [(2, 2048), (2, 3), (3, 10), (1, 3), (0, 3)]
)
def test_links_produce_same_components_as_brute_force(spark, distance, hot_bucket):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 900:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed_fingerprints = {value - 2**63 for value in fingerprints}
    df = create_small_dataframe(
        spark, [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(df, distance, hot_bucket).collect()
    expected = reference_component_roots(
        signed_fingerprints, find_close_pairs(signed_fingerprints, distance)
    )
    assert reference_component_roots(signed_fingerprints, edges) == expected


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    star = [(500, leaf) for leaf in range(100, 200)]
    edges = [*pairwise(chain), *star, (-1, -2), (-2, -1), (7, 7)]
    roots_df = find_connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    expected = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots_df.collect()) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


def test_groups_near_duplicates_and_keeps_distinct_texts_separate(spark, any_size):
    base = generate_text(0, 4000)
    near_duplicates = [
        base,
        base.upper().replace("É", "é"),
        base + " more",
        "first " + base,
    ]
    texts = [
        *(generate_text(seed, 80) for seed in range(1, 9)),
        *near_duplicates,
        *[generate_text(9, 50)] * 40,
    ]
    groups = sorted(
        find_near_duplicate_groups(make_documents_df(spark, texts)).collect()
    )
    assert [row.component_id for row in groups] == [*range(8), *[8] * 4, *[12] * 40]


def test_deduplication_keeps_one_original_row_per_edge_case_group(odd_docs):
    ids_by_fingerprint = {}
    for doc_id, text in make_edge_case_rows():
        ids_by_fingerprint.setdefault(fingerprint((text or "").encode()), []).append(
            doc_id
        )
    canonical_ids = {
        fp: min(set(ids) - {None}, default=None)
        for fp, ids in ids_by_fingerprint.items()
    }
    groups = find_near_duplicate_groups(odd_docs).collect()
    assert len(groups) == len(make_edge_case_rows())
    assert all(row.component_id == canonical_ids[row.fingerprint] for row in groups)

    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert len(deduplicated) == len(canonical_ids)
    assert {
        fingerprint((row.text or "").encode()): row.doc_id for row in deduplicated
    } == canonical_ids
    assert set(deduplicated) < set(odd_docs.collect())


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
