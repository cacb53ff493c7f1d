"""Tests that sequence packing preserves every document's token IDs."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_edge_case_rows
from wagelens.llm.packing import decompose, pack, write_buckets
from wagelens.llm.subwords import WORD_BPE, get_tokenizer_path


def test_decompose_splits_into_powers_of_two_up_to_max_length():
    doc_indices, lengths = decompose(np.array([5000, 1, 2048, 7]), 2048)
    assert lengths.tolist() == [2048, 2048, 512, 256, 128, 8, 1, 2048, 4, 2, 1]
    assert doc_indices.tolist() == [0] * 6 + [1, 2, 3, 3, 3]


def test_pack_assigns_each_token_to_exactly_one_sequence(
    odd_docs, word_tokenizer, any_size
):
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        token_ids = [
            *word_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        start = 0
        while start < len(token_ids):
            length = min(256, 1 << (len(token_ids) - start).bit_length() - 1)
            token_bytes = np.array(token_ids[start : start + length], "<u4").tobytes()
            expected[
                doc_id,
                start,
                length,
                zlib.crc32(token_bytes),
                len(token_ids),
                0,
                token_bytes,
            ] += 1
            start += length

    packed_df = pack(odd_docs, get_tokenizer_path(WORD_BPE), 1, max_length=256).orderBy(
        "sequence_id"
    )
    assert Counter(map(tuple, packed_df.drop("sequence_id").collect())) == expected
    sequence_ids, lengths = zip(
        *packed_df.select("sequence_id", "length").collect(), strict=True
    )
    assert list(sequence_ids) == list(range(expected.total()))
    assert list(lengths) == sorted(lengths, reverse=True)


def test_write_buckets_partitions_by_length(odd_docs, tmp_path):
    write_buckets(
        pack(odd_docs, get_tokenizer_path(WORD_BPE), 1, 4), str(tmp_path / "packed")
    )
    assert {path.name for path in tmp_path.glob("packed/l*")} == {
        f"length={n}" for n in (1, 2, 4)
    }


def test_pack_handles_empty_input_and_rejects_invalid_max_length(no_docs):
    assert pack(no_docs, get_tokenizer_path(WORD_BPE), 1).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack(no_docs, get_tokenizer_path(WORD_BPE), 1, max_length=1000)
