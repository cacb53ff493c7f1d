"""Fingerprint documents with four-level Merkle trees: root, section, paragraph and sentence.

Matching root hashes mean identical texts. When roots differ, the diff expands only the subtrees
with no matching digest in the other tree, so edits can be located without the original texts.

Each line is a paragraph. A section ends at a blank line or at a boundary determined by the
paragraph hash (content-defined chunking). This splits texts that have no blank lines and keeps an
insertion from shifting later section boundaries.
"""

import hashlib
import re
import struct
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lower, substring
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wagelens.functions.columns import ColumnOrName
from wagelens.llm.expressions import to_utf8_bytes

# A serialized node is a header (digest, byte length of the text it covers, serialized size of its
# children) followed by its children.
_DIGEST_BYTES = 16
_HEADER_FORMAT = f"<{_DIGEST_BYTES}sII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

_SENTENCE_END = re.compile(rb"[.!?] ")
_MEAN_SECTION_PARAGRAPHS = 8

_SPANS_SCHEMA = "array<struct<start: long, length: long>>"
_DIFF_SCHEMA = f"likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}"


class TreeDiff(NamedTuple):
    """The similarity of two texts, with the removed and added ``(start, length)`` byte spans."""

    likeness: float
    removed: list[tuple[int, int]]
    added: list[tuple[int, int]]


class _Node(NamedTuple):
    digest: bytes
    start: int
    length: int
    children: memoryview


def with_fingerprints(docs_df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tree`` (the serialized Merkle tree) and ``fingerprint`` (its root hash).

    Null and empty texts produce the same root-only tree. Identical texts produce identical trees
    regardless of other columns. An empty input returns an empty DataFrame.
    """
    return docs_df.withColumn("tree", merkle_tree(text)).withColumn(
        "fingerprint", merkle_root("tree")
    )


def merkle_tree(text: ColumnOrName) -> Column:
    """Return each text's Merkle tree, serialized as binary for storage and later comparison."""

    def build_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (build_tree(text.as_py()) for text in texts), pa.binary(), size=len(texts)
        )

    return arrow_udf(build_batch, "binary")(to_utf8_bytes(text))


def merkle_root(tree: ColumnOrName) -> Column:
    """Return the tree's root digest as a lowercase hex string."""
    return lower(F.hex(substring(tree, 1, _DIGEST_BYTES)))


def merkle_diff(old_tree: ColumnOrName, new_tree: ColumnOrName) -> Column:
    """Return the ``compare_trees`` result as a struct column, treating null trees as empty text."""
    result_type = StructType.fromDDL(_DIFF_SCHEMA)
    arrow_type = to_arrow_type(result_type)
    empty_tree = build_tree(b"")

    def compare_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(
            old_trees.fill_null(empty_tree),
            new_trees.fill_null(empty_tree),
            strict=True,
        )
        return pa.array(
            [compare_trees(old.as_py(), new.as_py()) for old, new in pairs], arrow_type
        )

    return arrow_udf(compare_batch, result_type)(old_tree, new_tree)


def build_tree(text: bytes) -> bytes:
    """Build a serialized Merkle tree. Every byte, including line breaks, is in exactly one leaf."""
    sections, paragraphs, length = [], [], 0
    for line in text.splitlines(keepends=True):
        paragraph = _build_branch(
            b"paragraph", list(_iter_sentence_leaves(line)), len(line)
        )
        paragraphs.append(paragraph)
        length += len(line)
        if line.isspace() or paragraph[0] % _MEAN_SECTION_PARAGRAPHS == 0:
            sections.append(_build_branch(b"section", paragraphs, length))
            paragraphs, length = [], 0
    if paragraphs:
        sections.append(_build_branch(b"section", paragraphs, length))
    return _build_branch(b"root", sections, len(text))


def compare_trees(old_tree: bytes, new_tree: bytes) -> TreeDiff:
    """Diff two trees level by level, expanding only the unmatched nodes.

    ``likeness`` is the fraction of bytes across both texts covered by matching nodes: 1 for
    identical texts, 0 for texts with no sentence in common. Moved text counts as matching.
    """
    old, new = (list(_iter_nodes(memoryview(tree), 0)) for tree in (old_tree, new_tree))
    total_bytes = old[0].length + new[0].length
    while True:
        old, new = _find_unmatched_nodes(old, new), _find_unmatched_nodes(new, old)
        if not any(node.children for node in old + new):
            break
        old, new = _opened(old), _opened(new)
    changed_bytes = sum(node.length for node in old + new)
    return TreeDiff(
        1 - changed_bytes / max(total_bytes, 1),
        _merge_leaf_spans(old),
        _merge_leaf_spans(new),
    )


def _iter_sentence_leaves(line: bytes) -> Iterator[bytes]:
    start = 0
    for end in [
        *map(re.Match.end, _SENTENCE_END.finditer(line, 0, len(line) - 1)),
        len(line),
    ]:
        digest = hashlib.blake2b(
            b"leaf" + line[start:end], digest_size=_DIGEST_BYTES
        ).digest()
        yield struct.pack(_HEADER_FORMAT, digest, end - start, 0)
        start = end


def _build_branch(level: bytes, children: Sequence[bytes], length: int) -> bytes:
    child_digests = b"".join([child[:_DIGEST_BYTES] for child in children])
    digest = hashlib.blake2b(level + child_digests, digest_size=_DIGEST_BYTES).digest()
    payload = b"".join(children)
    return struct.pack(_HEADER_FORMAT, digest, length, len(payload)) + payload


def _iter_nodes(siblings: memoryview, start: int) -> Iterator[_Node]:
    offset = 0
    while offset < len(siblings):
        digest, length, payload_size = struct.unpack_from(
            _HEADER_FORMAT, siblings, offset
        )
        offset += _HEADER_BYTES + payload_size
        yield _Node(digest, start, length, siblings[offset - payload_size : offset])
        start += length


def _opened(nodes: list[_Node]) -> list[_Node]:
    return [child for node in nodes for child in _iter_nodes(node.children, node.start)]


def _find_unmatched_nodes(nodes: list[_Node], other_nodes: list[_Node]) -> list[_Node]:
    digest_counts = Counter([other.digest for other in other_nodes])
    unmatched = []
    for node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _merge_leaf_spans(leaves: list[_Node]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for leaf in leaves:
        start = spans.pop()[0] if spans and sum(spans[-1]) == leaf.start else leaf.start
        spans.append((start, leaf.start + leaf.length - start))
    return spans
