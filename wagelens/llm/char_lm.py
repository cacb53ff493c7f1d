"""A character 5-gram model of words, with corpus-wide counts stored in a hashed table.

Each n-gram is packed into one integer with 12 bits per character, the last in the lowest bits.
Non-letters are word boundaries and map to symbol 0, so the context at the start of a word is 0 too.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.llm.expressions import to_utf8_bytes
from wagelens.llm.ragged import Ragged, lengths_to_offsets
from wagelens.llm.tasks import map_batches, repartition_if_small

BOUNDARY_SYMBOL = 0

_ORDER, _SYMBOL_BITS = 5, 12
CONTEXT_BITS = (_ORDER - 1) * _SYMBOL_BITS

_TABLE_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Smoothing weight of the next lower-order estimate, in pseudo-counts.
_BACKOFF_WEIGHT = 4


def to_lowercase_code_points(texts: pa.Array) -> Ragged:
    """Lowercase UTF-8 texts and return their code points."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    concatenated = Ragged.from_binary(lowered).values.tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    return Ragged(code_points, lengths_to_offsets(pc.utf8_length(lowered).to_numpy()))


def symbol_table() -> np.ndarray:
    """Map each code point to a symbol. Letters beyond the first 2,048 code points share symbols."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    half = 1 << _SYMBOL_BITS - 1
    symbols = np.where(code_points < half, code_points, half + code_points % half)
    return (symbols * np.strings.isalpha(code_points.view("<U1"))).astype(np.uint16)


@dataclass(frozen=True)
class CharLm:
    """A character language model backed by hashed n-gram and context counts."""

    counts: np.ndarray

    def costs(self, contexts: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
        """Return the negative log probability of each symbol given its context."""
        ngrams, inverse = np.unique(
            contexts << _SYMBOL_BITS | symbols, return_inverse=True
        )
        probs = 1 / (1 << _SYMBOL_BITS)
        for ngram_slots, context_slots in _slots(ngrams):
            context_counts = self.counts[context_slots]
            ngram_counts = np.minimum(self.counts[ngram_slots], context_counts)
            probs = (ngram_counts + _BACKOFF_WEIGHT * probs) / (
                context_counts + _BACKOFF_WEIGHT
            )
        return -np.log(probs)[inverse]


def next_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Append each symbol to its context, resetting the context at word boundaries."""
    shifted = (contexts << _SYMBOL_BITS | symbols) & (1 << CONTEXT_BITS) - 1
    return shifted * (symbols != BOUNDARY_SYMBOL)


def fit_char_lm(docs: DataFrame, text_col: str = "text") -> CharLm:
    """Count the n-grams of all words in all texts. The table has a fixed size of 32 MiB."""
    partial_counts = map_batches(
        repartition_if_small(docs.select(to_utf8_bytes(text_col))),
        "slot int, n double",
        tally_grams,
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _TABLE_BITS)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return CharLm(counts)


def tally_grams(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
    """Count n-grams and contexts across all batches and yield the non-zero slots and counts."""
    table = symbol_table()
    counts = np.zeros(1 << _TABLE_BITS)
    for (texts,) in batches:
        symbols = table.take(
            to_lowercase_code_points(texts).ended_with(BOUNDARY_SYMBOL).values
        )
        ends = np.flatnonzero(symbols == BOUNDARY_SYMBOL) + 1
        words, word_ids = Ragged(symbols, np.append(0, ends)).distinct()
        contexts = np.zeros(len(words.values), np.int64)
        for _ in range(_ORDER - 1):
            contexts = np.roll(next_contexts(contexts, words.values), 1)
        freqs = np.repeat(
            np.bincount(word_ids) * (words.lengths > 1), words.lengths
        ).astype(float)
        for ngram_slots, context_slots in _slots(
            contexts << _SYMBOL_BITS | words.values
        ):
            np.add.at(counts, ngram_slots, freqs)
            np.add.at(counts, context_slots, freqs)
    slots = np.flatnonzero(counts)
    yield [slots, counts[slots]]


def _slots(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash slots of the n-gram suffixes and their contexts, for each order from 1 up."""
    for order in range(1, _ORDER + 1):
        suffix = (ngrams & (1 << order * _SYMBOL_BITS) - 1).view(np.uint64)
        yield _slot(suffix * 16 + order), _slot(
            (suffix >> _SYMBOL_BITS) * 16 + 8 + order
        )


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * _HASH_MULTIPLIER >> 64 - _TABLE_BITS).view(np.int64)
