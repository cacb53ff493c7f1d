"""Restore words obfuscated by leetspeak, spacing or repeated characters.

Obfuscation is modelled as a noisy channel. Each observed character has a few candidate outputs,
each with a cost: itself, a substituted letter, or a deletion. The candidates form a lattice, and
the Viterbi algorithm finds the path with the lowest sum of channel and language-model costs.

Words with only one path skip the search. The remaining words in a batch are deduplicated and
decoded together, one character position at a time.
"""

from typing import NamedTuple

import numpy as np

from wagelens.llm.char_lm import (
    BOUNDARY_SYMBOL,
    CONTEXT_BITS,
    CharLm,
    next_contexts,
    symbol_table,
)
from wagelens.llm.ragged import (
    Ragged,
    enumerate_repeats,
    lengths_to_offsets,
    span_indices,
)

# The letters that each symbol commonly replaces. An asterisk masks a vowel.
_LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}

# Separators inserted between letters, including the soft hyphen and zero-width characters.
_SEPARATORS = ".-_*/~" + "".join(map(chr, (0xAD, 0x200B, 0x200C, 0x200D)))

# Channel costs in nats. Deleting a character saves two or three nats of language-model cost, so
# the deletion penalty has to exceed that.
_LEET_COST = 2.5
_SEPARATOR_COST = 1.0
_SECOND_COPY_COST, _FURTHER_COPY_COST = 7.0, 1.0
_STRAY_SIGN_COST, _SPLIT_COST = 7.0, 2.0

# Longer spans without a space are decoded in segments to bound the number of steps per batch.
_MAX_SPAN = 64

# A state key packs the span index into the bits that the context does not use.
_SPANS_PER_BATCH = 1 << 63 - CONTEXT_BITS

_DROPPED = -1
_SPACE = ord(" ")


class _Arcs(NamedTuple):
    """Lattice arcs for all characters; character ``i`` has arcs ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    outputs: np.ndarray
    costs: np.ndarray


class Deobfuscator:
    """Decodes lower-case texts, given as code points, using a character language model."""

    def __init__(self, model: CharLm) -> None:
        self._model, self._symbols = model, symbol_table()
        self._leet = np.zeros(len(self._symbols), np.uint8)
        self._leet[list(map(ord, _LEETSPEAK))] = np.arange(1, len(_LEETSPEAK) + 1)
        self._readings = Ragged.from_bytes([b"", *map(str.encode, _LEETSPEAK.values())])
        self._is_separator = np.zeros(len(self._symbols), bool)
        self._is_separator[list(map(ord, _SEPARATORS))] = True
        self.is_letter = self._symbols != BOUNDARY_SYMBOL
        self._in_word = self.is_letter | (self._leet > 0) | self._is_separator

    def restore(self, texts: Ragged) -> Ragged:
        """Return the most likely deobfuscated form of each text."""
        terminated = texts.ended_with(ord("\n"))
        starts, lengths = self._doubtful_spans(terminated.values)
        positions = span_indices(starts, lengths)
        spans, inverse = Ragged(
            terminated.values[positions], lengths_to_offsets(lengths)
        ).distinct()
        restored = terminated.values.astype(np.int32)
        batches = np.array_split(
            np.arange(len(spans)), len(spans) // _SPANS_PER_BATCH + 1
        )
        decoded = np.concatenate(
            [self._viterbi(spans.take(batch)) for batch in batches]
        )
        restored[positions] = Ragged(decoded, spans.offsets).take(inverse).values
        restored[terminated.offsets[1:] - 1] = _DROPPED
        dropped = np.flatnonzero(restored == _DROPPED)
        offsets = terminated.offsets - np.searchsorted(dropped, terminated.offsets)
        return Ragged(np.delete(restored, dropped).view(np.uint32), offsets)

    def _viterbi(self, spans: Ragged) -> np.ndarray:
        """Return the best-path output for each character: a code point, or -1 for a deletion.

        A search state is a (span, language-model context) pair.
        """
        arcs = self._lattice(spans)
        lengths = spans.lengths
        span = np.arange(len(spans))
        context = np.zeros(len(spans), np.int64)
        cost = np.zeros(len(spans))
        backpointers = []
        best_state = np.zeros(len(spans), np.int64)
        for step in range(lengths.max(initial=0)):
            active_states = np.flatnonzero(lengths[span] > step)
            char_idx = spans.offsets[span[active_states]] + step
            num_arcs = arcs.offsets[char_idx + 1] - arcs.offsets[char_idx]
            parent = np.repeat(active_states, num_arcs)
            arc = span_indices(arcs.offsets[char_idx], num_arcs)
            context, lm_cost = self._advance(context[parent], arcs.outputs[arc])
            span = span[parent]
            cost = cost[parent] + arcs.costs[arc] + lm_cost
            best = _argmin_by_key(span << CONTEXT_BITS | context, cost)
            span = span[best]
            context = context[best]
            cost = cost[best]
            backpointers.append((parent[best], arcs.outputs[arc[best]]))

            final = np.flatnonzero(lengths[span] == step + 1)
            _, boundary_cost = self._advance(
                context[final], np.full(len(final), _SPACE)
            )
            best_final = final[_argmin_by_key(span[final], cost[final] + boundary_cost)]
            best_state[span[best_final]] = best_final

        decoded = np.empty(len(spans.values), np.int32)
        for step, (parents, outputs) in reversed(list(enumerate(backpointers))):
            active_spans = np.flatnonzero(lengths > step)
            decoded[spans.offsets[active_spans] + step] = outputs[
                best_state[active_spans]
            ]
            best_state[active_spans] = parents[best_state[active_spans]]
        return decoded

    def _advance(
        self, context: np.ndarray, outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next context and the language-model cost of emitting each output."""
        symbol = self._symbols[outputs]
        emits = outputs != _DROPPED
        lm_cost = self._model.costs(context, symbol) * (
            emits & ((context | symbol) != BOUNDARY_SYMBOL)
        )
        return np.where(emits, next_contexts(context, symbol), context), lm_cost

    def _doubtful_spans(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of words with a letter and multiple possible decodings.

        Single characters separated by one space count as one word.
        """
        in_word = self._in_word.take(codes)
        is_letter = self.is_letter.take(codes)
        is_leet = self._leet.take(codes) > 0
        is_letterlike = is_letter | is_leet
        isolated = (
            is_letterlike & ~np.roll(is_letterlike, 1) & ~np.roll(is_letterlike, -1)
        )
        gaps = (codes == _SPACE) & np.roll(isolated, 1) & np.roll(isolated, -1)
        repeated = is_letter & (codes == np.roll(codes, 1))
        ambiguous = (
            gaps
            | repeated
            | is_leet
            | (in_word & ~is_letterlike & np.roll(is_letterlike, -1))
        )

        in_word |= gaps
        starts, ends = np.flatnonzero(in_word != np.roll(in_word, 1)).reshape(-1, 2).T
        selected = np.unique(
            np.searchsorted(starts, np.flatnonzero(ambiguous), "right") - 1
        )
        starts, lengths = starts[selected], ends[selected] - starts[selected]
        letter_offsets = lengths_to_offsets(is_letter[span_indices(starts, lengths)])[
            lengths_to_offsets(lengths)
        ]
        word_idx, segment_idx = enumerate_repeats(
            -(-lengths // _MAX_SPAN) * (np.diff(letter_offsets) > 0)
        )
        offsets = segment_idx * _MAX_SPAN
        return starts[word_idx] + offsets, np.minimum(
            lengths[word_idx] - offsets, _MAX_SPAN
        )

    def _lattice(self, spans: Ragged) -> _Arcs:
        codes = spans.values.astype(np.int64)
        is_letter = self.is_letter[codes]
        leet = self._leet[codes]
        is_first = np.zeros(len(codes), bool)
        is_first[spans.offsets[:-1]] = True
        is_repeat = (codes == np.roll(codes, 1)) & ~is_first
        is_sep = self._is_separator[codes] | (codes == _SPACE)
        is_inner_sep = (
            is_sep
            & ~is_first
            & _has_marked_successor(spans, is_letter | (leet > 0) & ~is_sep)
        )

        # Trailing punctuation is normal; penalize keeping a digit or a mid-word symbol.
        is_digit = (codes >= ord("0")) & (codes <= ord("9"))
        is_unexpected = (
            (leet > 0)
            & (is_digit | _has_marked_successor(spans, is_letter) & ~is_first)
            & ~is_repeat
        )
        keep_costs = np.select(
            [is_unexpected, is_inner_sep], [_STRAY_SIGN_COST, _SPLIT_COST], 0
        )
        in_long_run = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
        drop_costs = np.select(
            [is_inner_sep, in_long_run, is_repeat],
            [_SEPARATOR_COST, _FURTHER_COPY_COST, _SECOND_COPY_COST],
            np.inf,
        )
        droppable = np.flatnonzero(drop_costs < np.inf)
        substitutions = self._readings.take(leet)
        positions = np.arange(len(codes))
        arc_positions = np.concatenate(
            [positions, np.repeat(positions, substitutions.lengths), droppable]
        )
        outputs = np.concatenate(
            [codes, substitutions.values, np.full(len(droppable), _DROPPED)]
        )
        costs = np.concatenate(
            [
                keep_costs,
                np.full(len(substitutions.values), _LEET_COST),
                drop_costs[droppable],
            ]
        )
        order = np.argsort(arc_positions, kind="stable")
        return _Arcs(
            lengths_to_offsets(np.bincount(arc_positions)), outputs[order], costs[order]
        )


def _has_marked_successor(spans: Ragged, mask: np.ndarray) -> np.ndarray:
    """Return, for each character, whether ``mask`` is set at any later position in its span."""
    prefix_sums = lengths_to_offsets(mask)
    return prefix_sums[1:] < np.repeat(prefix_sums[spans.offsets[1:]], spans.lengths)


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each key's minimum cost, in key order. Ties go to the first index."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    min_costs = np.minimum.reduceat(costs[order], starts)
    min_idx = np.flatnonzero(
        costs[order] == np.repeat(min_costs, np.diff(starts, append=len(keys)))
    )
    return order[min_idx[np.searchsorted(min_idx, starts)]]
