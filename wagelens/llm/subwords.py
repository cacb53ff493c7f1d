"""Batch subword tokenization that produces the same ids as the ``tokenizers`` library.

That library spends most of its time re-encoding repeated words. To avoid this, texts are split at
boundaries that no token can span, and only words missing from the worker's cache are encoded.
"""

import os
import string
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wagelens.llm.ragged import Ragged, lengths_to_offsets
from wagelens.llm.rank_bpe import build_tiktoken_encoding, is_rank_encodable
from wagelens.llm.tasks import WorkerSingleton
from wagelens.llm.word_cache import WordCache

# Tokenizer files used by the named queries and the pipeline, and the end-of-document token id.
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END_ID = 1

_WORDS_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\xc2\x9a\x80\x81"

# Bytes that a byte-level vocabulary maps to the code point with the same value.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_PROBE_TEXT = "It's  a test,\n\nwith\ttabs (and 1234 more).\n Ünïcode  ends... "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> "PerWorker[SubwordEncoder]":
    """Broadcast an encoder that is built once per worker. Only the driver needs the file."""
    return WorkerSingleton(
        spark, partial(SubwordEncoder, Path(path).read_text(encoding="utf-8"))
    )


class SubwordEncoder:
    """Subword encoder with a word-level cache.

    ``tokenizer_json`` is the content of a tokenizer's JSON file. The tokenizer must split before
    whitespace and between a letter and a punctuation mark; other tokenizers are rejected.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._specials = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        punctuation = set(string.punctuation.encode()).difference(
            *self._specials.values()
        )
        self._is_mark = _build_byte_lookup(punctuation)
        self._is_letter = _build_byte_lookup(string.ascii_letters.encode())
        self._is_space = _build_byte_lookup(string.whitespace.encode())
        self._in_wide_space = _build_byte_lookup(_UNICODE_SPACE_BYTES)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._spellings = self._lossless_spellings(np.array(expected_ids))
        self._ranks = None
        if self._spellings is not None:
            self._ranks = build_tiktoken_encoding(
                tokenizer_json, self._spellings.to_bytes()
            )
        if (
            self.encode(Ragged.from_bytes([_PROBE_TEXT.encode()])).values.tolist()
            != expected_ids
        ):
            raise ValueError("This tokenizer does not encode a text word by word.")

    def word_bounds(self, texts: Ragged) -> np.ndarray:
        """Return the sorted byte offsets that no token can span, including all text boundaries."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = _places_of(self._is_space, data)
        prev_byte = data[space_indices - 1]
        second_prev_byte = data[np.maximum(space_indices - 2, 0)]
        is_boundary[space_indices] = (prev_byte > 0x20) & ~(
            (prev_byte >= 0x80) & self._in_wide_space[second_prev_byte]
        )
        punct_indices = _places_of(self._is_mark, data)
        is_boundary[punct_indices] = self._is_letter[data[punct_indices - 1]]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        boundaries = self.word_bounds(texts)
        words = Ragged(texts.values, boundaries)
        entries = self._cache.find(words)
        cached_ids = self._cache.ids.take(entries)
        misses = np.flatnonzero(entries == 0)
        new_words, inverse_indices = words.take(misses).distinct()
        encode_fn = (
            self._encode_each if self._spellings is None else self._encode_in_runs
        )
        new_ids = encode_fn(new_words)
        self._cache.add(new_words, new_ids)

        uncached_ids = new_ids.take(inverse_indices)
        lengths = cached_ids.lengths
        lengths[misses] = uncached_ids.lengths
        values = np.insert(
            cached_ids.values,
            cached_ids.offsets[misses].repeat(uncached_ids.lengths),
            uncached_ids.values,
        )
        return Ragged(
            values,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, texts.offsets)],
        )

    def spellings(self) -> Ragged:
        """Return the bytes of each token id. Requires a lossless byte-level tokenizer."""
        if self._spellings is None:
            raise ValueError(
                "This tokenizer's ids do not spell out the bytes of a text."
            )
        return self._spellings

    def _lossless_spellings(self, probe_ids: np.ndarray) -> Ragged | None:
        if self._tokenizer.normalizer is not None:
            return None
        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
        token_bytes = [b""] * self._tokenizer.get_vocab_size()
        for token, token_id in self._tokenizer.get_vocab().items():
            raw_bytes = token.translate(byte_decoder).encode("latin-1", "replace")
            token_bytes[token_id] = self._specials.get(token_id, raw_bytes)
        table = Ragged.from_bytes(token_bytes)
        return (
            table
            if table.take(probe_ids).values.tobytes() == _PROBE_TEXT.encode()
            else None
        )

    def _encode_in_runs(self, words: Ragged) -> Ragged:
        """Encode like ``_encode_each``, but faster, by concatenating words at safe boundaries.

        Per-word offsets are then recovered from the byte lengths of the tokens.
        """
        is_split = np.ones(len(words.values) + 1, bool)
        is_split[self.word_bounds(words.merged(np.array([0, len(words)])))] = False
        is_split[words.offsets[::_WORDS_PER_CALL]] = is_split[-1] = True
        tiktoken_mask = is_rank_encodable(words) & (self._ranks is not None)
        is_split[words.offsets[np.flatnonzero(np.diff(tiktoken_mask)) + 1]] = True
        run_offsets = np.flatnonzero(is_split[words.offsets])
        ids = []
        for run, use_tiktoken in zip(
            words.merged(run_offsets).to_bytes(),
            tiktoken_mask[run_offsets[:-1]],
            strict=True,
        ):
            text = run.decode()
            if use_tiktoken:
                ids += self._ranks.encode(text, allowed_special="all")
            else:
                ids += self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids
        values = np.array(ids, np.int32)
        token_offsets = lengths_to_offsets(self._spellings.lengths[values])
        return Ragged(values, np.searchsorted(token_offsets, words.offsets))

    def _encode_each(self, utf8_words: Ragged) -> Ragged:
        words = [word.decode() for word in utf8_words.to_bytes()]
        ids = []
        word_indices = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_indices += [start + word_id for word_id in encoding.word_ids]
        return Ragged(
            np.array(ids, np.int32),
            np.searchsorted(word_indices, np.arange(len(words) + 1)),
        )


def _build_byte_lookup(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _places_of(byte_lookup: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the indices of the bytes in ``data`` that are flagged in ``byte_lookup``.

    Uses ``bytes.translate`` because NumPy indexing would first upcast every byte.
    """
    return np.flatnonzero(
        np.frombuffer(data.tobytes().translate(byte_lookup.tobytes()), bool)
    )
