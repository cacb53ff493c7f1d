"""Tests comparing per-word and chunked BPE with whole-text encoding by ``tokenizers``."""

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import assert_only_adds_columns, make_documents_df, generate_text
from wagelens.llm.chunked_bpe import ChunkedBpe
from wagelens.llm.chunking import ChunkCodec, Chunks
from wagelens.llm.key_filter import KeyFilter
from wagelens.llm.ragged import Ragged
from wagelens.llm.rank_bpe import build_tiktoken_encoding, is_rank_encodable
from wagelens.llm.subwords import BYTE_BPE, WORD_BPE, SubwordEncoder, get_tokenizer_path
from wagelens.llm.word_cache import WordCache
from wagelens.sources.tables import create_small_dataframe

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u0301\u0338'.,=<|>1éßΣİ漢\U0001f642",
    *[
        "  ",
        "'s",
        "'re",
        "'ll",
        "the",
        " The",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]
BATCHES = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=4
)


def read_tokenizer_json(name):
    return Path(get_tokenizer_path(name)).read_text(encoding="utf-8")


def to_ragged(texts):
    return Ragged.from_bytes([text.encode() for text in texts])


def reference_encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders(byte_tokenizer, word_tokenizer):
    return [
        (SubwordEncoder(read_tokenizer_json(BYTE_BPE)), byte_tokenizer),
        (SubwordEncoder(read_tokenizer_json(WORD_BPE)), word_tokenizer),
    ]


@pytest.fixture(scope="module")
def codec():
    return ChunkCodec(read_tokenizer_json(BYTE_BPE))


@pytest.fixture(scope="module")
def bpe(spark):
    return ChunkedBpe(spark, get_tokenizer_path(BYTE_BPE), chunk_bytes=128)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=BATCHES)
def test_per_word_encoding_matches_reference(encoders, texts):
    for encoder, tokenizer in encoders:
        ids = encoder.encode(to_ragged(texts)).to_lists().to_pylist()
        assert ids == [reference_encode(tokenizer, text) for text in texts]


def test_rank_bpe_matches_reference_on_tokens_and_supported_characters(encoders):
    encoder, tokenizer = encoders[0]
    token_bytes = encoder.spellings().to_bytes()
    rank_encoder = build_tiktoken_encoding(read_tokenizer_json(BYTE_BPE), token_bytes)
    tokens = [token.decode() for token in token_bytes if token.isascii()]
    concatenated = [
        "".join(triple) for triple in np.random.default_rng(1).choice(tokens, (5000, 3))
    ]
    char_samples = [
        chr(code).join(["a", "'s 1", ".", " ", "", "\n"]) for code in range(0x800)
    ]
    for text in tokens + concatenated + char_samples:
        assert rank_encoder.encode(text, allowed_special="all") == reference_encode(
            tokenizer, text
        )
    assert is_rank_encodable(to_ragged(["é", "x" * 300, "a漢", "a"])).tolist() == [
        True,
        False,
        False,
        True,
    ]


def test_respects_merge_order_that_differs_from_token_id_order():
    config = json.loads(read_tokenizer_json(BYTE_BPE))
    config["model"]["merges"].reverse()
    reordered_json = json.dumps(config)
    text = generate_text(1, 300)
    ids = SubwordEncoder(reordered_json).encode(to_ragged([text]))
    assert ids.values.tolist() == reference_encode(
        Tokenizer.from_str(reordered_json), text
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=BATCHES, size=st.integers(1, 9))
def test_assemble_matches_reference_for_arbitrary_chunk_boundaries(
    codec, byte_tokenizer, texts, size
):
    split_texts = [
        [text[start : start + size] for start in range(0, len(text), size)]
        for text in texts
    ]
    pieces = to_ragged([piece for text in split_texts for piece in text])
    chunks = Chunks(pieces, np.cumsum([0, *map(len, split_texts)]), pieces.to_bytes())
    ids = codec.assemble(chunks, {})
    assert ids.to_lists().to_pylist() == [
        reference_encode(byte_tokenizer, text) for text in texts
    ]
    assert codec.decode(ids) == texts


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(1, 2000)
    first, second = (
        set(
            Chunks.cut(
                to_ragged(
                    [generate_text(seed, seed), generate_text(seed, 9) + passage]
                ),
                256,
            ).digests
        )
        for seed in (2, 30)
    )
    assert len(first & second) >= len(first) - 3 > 30


def test_cached_chunks_are_not_reencoded(codec, monkeypatch):
    chunks = Chunks.cut(to_ragged([generate_text(1, 500)]), 128)
    cache = dict(
        zip(chunks.digests[1:], codec.encode_chunks(chunks.pieces)[1:], strict=True)
    )
    batch_sizes, encode = [], codec.encode_chunks
    monkeypatch.setattr(
        codec,
        "encode_chunks",
        lambda batch: batch_sizes.append(len(batch)) or encode(batch),
    )
    codec.assemble(chunks, cache)
    assert batch_sizes == [1]


def test_detects_shared_passages_across_documents(
    spark, bpe, byte_tokenizer, as_if_huge
):
    passage = generate_text(99, 600)
    texts = [
        generate_text(seed, 50) + passage * (seed % 2) + generate_text(seed + 50, 50)
        for seed in range(12)
    ]
    for row in bpe.encode(make_documents_df(spark, texts).repartition(12)).collect():
        assert row.ids == reference_encode(byte_tokenizer, row.text)
        assert (
            row.shared_bytes > 0.8 * len(passage)
            if row.doc_id % 2
            else row.shared_bytes == 0
        )


def test_edge_case_rows_round_trip(bpe, byte_tokenizer, odd_docs):
    encoded_df = bpe.encode(odd_docs, decode=True).cache()
    assert_only_adds_columns(encoded_df, odd_docs, "ids", "shared_bytes", "decoded")
    for row in encoded_df.collect():
        assert row.ids == reference_encode(byte_tokenizer, row.text)
        assert row.decoded == (row.text or "")
    encoded_df.unpersist()


def test_decode_matches_reference_for_arbitrary_ids(spark, bpe, byte_tokenizer):
    id_lists = [
        *np.random.default_rng(1).integers(0, 300, (40, 12)).tolist(),
        [50256, 99_999, 64],
        [],
    ]
    ids_df = create_small_dataframe(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    for row in bpe.decode(ids_df).collect():
        valid_ids = [
            token_id
            for token_id in row.ids or []
            if token_id is not None and token_id >= 0
        ]
        assert row.decoded == byte_tokenizer.decode(
            valid_ids, skip_special_tokens=False
        )


def test_handles_empty_input(bpe, no_docs):
    assert bpe.decode(bpe.encode(no_docs)).collect() == []


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="spell out"):
        ChunkCodec(read_tokenizer_json(WORD_BPE))


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS route")
    matched_df, unmatched_df = KeyFilter(df.filter("id < 2000"), "route").split(df)
    assert matched_df.filter("id < 2000").count() == 2000
    assert 17_500 < unmatched_df.count() == 20_000 - matched_df.count()


def test_word_cache_distinguishes_similar_words_and_handles_overflow():
    cache = WordCache(slot_bits=4)
    similar_words = ["a", "a\0", "x" * 31, "x" * 32, "x" * 40]
    for batch in (similar_words, [*"bcd"], [*"efghijk"], [*"123456789"]):
        words = to_ragged(batch)
        assert not cache.find(words).any()
        cache.add(words, Ragged(words.lengths, np.arange(len(words) + 1)))
        expected = [
            [len(word)] if len(word) < 32 and len(batch) < 8 else [] for word in batch
        ]
        assert cache.ids.take(cache.find(words)).to_lists().to_pylist() == expected
