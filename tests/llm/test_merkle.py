"""Tests for Merkle trees: root hashes fingerprint texts and tree diffs locate edits."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import assert_only_adds_columns, generate_text
from wagelens.llm import merkle
from wagelens.llm.merkle import (
    build_tree,
    compare_trees,
    merkle_diff,
    with_fingerprints,
)

PARTS = st.sampled_from([b"a", b"b. ", b" ", b"\n", b"\r", b"\n\n"])
TEXTS = st.lists(PARTS, max_size=12).map(b"".join)


def cut(text, spans):
    return [text[start : start + length] for start, length in spans]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(old=TEXTS, new=TEXTS)
def test_root_hash_reflects_equality_and_diff_spans_cover_all_changes(old, new):
    assert (build_tree(old)[:16] == build_tree(new)[:16]) == (old == new)
    similarity, removed, added = compare_trees(build_tree(old), build_tree(new))
    unchanged_counts = Counter(old) - Counter(b"".join(cut(old, removed)))
    assert unchanged_counts == Counter(new) - Counter(b"".join(cut(new, added)))
    assert 0 <= similarity <= 1
    assert compare_trees(build_tree(old), build_tree(old)) == (1, [], [])


def test_diff_locates_edits_at_sentence_level():
    old = b"Title\n\nOne. Two. Three.\nNext line.\n\nLast part.\n"
    new = b"New start.\nTitle\n\nOne. Deux. Three.\nNext line.\n\nLast part.\n"
    similarity, removed, added = compare_trees(build_tree(old), build_tree(new))
    assert (cut(old, removed), cut(new, added)) == (
        [b"Two. "],
        [b"New start.\n", b"Deux. "],
    )
    assert similarity == 1 - 22 / (len(old) + len(new))


def test_diff_expands_only_changed_subtrees(monkeypatch):
    text = generate_text(1, 20_000).encode()
    trees = build_tree(text), build_tree(text[:9000] + b"An insertion.\n" + text[9000:])
    expanded, get_children = [], merkle._opened
    monkeypatch.setattr(
        merkle, "_opened", lambda nodes: expanded.extend(nodes) or get_children(nodes)
    )
    assert compare_trees(*trees).likeness > 0.99
    assert len(expanded) < 10


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result = with_fingerprints(odd_docs)
    assert_only_adds_columns(result, odd_docs, "tree", "fingerprint")
    null_tree = lit(None).cast("binary")
    rows = result.withColumn("gone", merkle_diff("tree", null_tree)).collect()
    for row in rows:
        text = (row.text or "").encode()
        assert row.fingerprint == build_tree(text)[:16].hex()
        assert row.gone == ((0, [(0, len(text))], []) if text else (1, [], []))
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert with_fingerprints(no_docs).collect() == []
