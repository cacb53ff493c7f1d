"""A noisy-OR classifier in which any one word-fragment feature (cue) can make a text positive.

A single slur makes a long text toxic, so evidence is not normalized by text length.
"""

from dataclasses import dataclass

import numpy as np

from wagelens.llm.ragged import Ragged

# A fragment is a word prefix or suffix. The opposite word boundary counts as a character, so a
# whole word is also a fragment.
_SHORTEST, _LONGEST = 4, 12

# A word that is harmless once may not be when repeated, so a repeated fragment yields a second cue
# if it averages at least one occurrence per this many characters.
_FREQUENT_WITHIN = 2000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 20

# Log-likelihood ratio thresholds for selecting a fragment as a cue: it must either cover texts that
# no other cue covers, or be significant on its own among some hundred thousand fragments.
_EXPLAINING_EVIDENCE = 8
_OUTSTANDING_EVIDENCE = 12

_ITERATIONS = 200
_MAX_LEAK = 0.25


def hash_fragments(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every fragment.

    ``words`` holds letter code points, with 0 for other characters and at both ends of each text.
    """
    is_letter = words.values != 0
    all_rows = []
    all_hashes = []
    for direction in (1, -1):
        positions = np.flatnonzero(is_letter & ~np.roll(is_letter, direction))
        rows = words.row_at(positions)
        hashes = np.full(len(positions), _HASH_MULTIPLIER >> 2 + direction)
        for width in range(1, _LONGEST + 1):
            codes = words.values[positions]
            hashes = (hashes + codes) * _HASH_MULTIPLIER
            if width >= _SHORTEST:
                all_rows.append(rows)
                all_hashes.append(hashes)
            active = np.flatnonzero(codes)
            positions = positions[active] + direction
            rows = rows[active]
            hashes = hashes[active]
    return np.concatenate(all_rows), np.concatenate(all_hashes).view(np.int64)


def count_document_frequencies(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct candidate cues and the number of texts containing each."""
    return np.unique(
        _extract_candidate_cues(*hash_fragments(words), words.lengths)[1],
        return_counts=True,
    )


def _extract_candidate_cues(
    rows: np.ndarray, hashes: np.ndarray, text_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate fragments per text, and emit frequent ones again with the lowest bit flipped."""
    _, first_idx, counts = np.unique(
        hashes + rows, return_index=True, return_counts=True
    )
    frequent_idx = first_idx[
        (counts > 1) & (counts * _FREQUENT_WITHIN >= text_lengths[rows[first_idx]])
    ]
    return rows[np.append(first_idx, frequent_idx)], np.append(
        hashes[first_idx], hashes[frequent_idx] ^ 1
    )


class CueFinder:
    """Matches texts against an array of distinct ``cues``."""

    def __init__(self, cues: np.ndarray) -> None:
        self._numbers = np.argsort(cues)
        self._sorted = np.sort(cues)

    def find(self, words: Ragged) -> Ragged:
        """Return the indices of the distinct cues in each text, in ascending order."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        num_cues = len(self._sorted)
        prefilter[self._sorted >> 64 - _PREFILTER_BITS] = True
        rows, hashes = hash_fragments(words)
        candidates = np.flatnonzero(prefilter.take(hashes >> 64 - _PREFILTER_BITS))
        rows, hashes = _extract_candidate_cues(
            rows[candidates], hashes[candidates], words.lengths
        )
        positions = np.searchsorted(self._sorted[:-1], hashes)
        is_cue = self._sorted[positions] == hashes
        pair_keys = rows[is_cue] * num_cues + self._numbers[positions[is_cue]]
        matched_rows, cue_idx = np.divmod(np.unique(pair_keys), max(num_cues, 1))
        return Ragged(cue_idx, np.searchsorted(matched_rows, np.arange(len(words) + 1)))


@dataclass(frozen=True)
class NoisyOr:
    """Cues, their activation probabilities, and ``leak``, the positive probability with no cues."""

    cues: np.ndarray
    strengths: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        candidates: np.ndarray,
        positives: Ragged,
        negative_counts: np.ndarray,
        num_negatives: int,
    ) -> "NoisyOr":
        """Select cues from ``candidates`` and fit their strengths by expectation maximisation.

        ``positives`` lists the candidates in each positive text. Negative texts are only needed in
        aggregate: ``negative_counts`` gives the number that contain each candidate.
        """
        positive_counts = np.bincount(positives.values, minlength=len(candidates))
        doc_counts = np.maximum(positive_counts + negative_counts, 1)
        caps = (
            positive_counts
            / (doc_counts + 1)
            * _select_cues_greedily(positives, negative_counts, num_negatives)
        )
        model = cls(candidates, caps, 0.01)
        for _ in range(_ITERATIONS):
            weights = 1 / model.probabilities(positives)
            weight_sums = np.bincount(
                positives.values,
                weights.repeat(positives.lengths),
                len(positive_counts),
            )
            strengths = np.minimum(model.strengths * weight_sums / doc_counts, caps)
            leak = (model.leak * weights.sum() + 0.01) / (
                len(positives) + num_negatives + 1
            )
            model = cls(candidates, strengths, min(leak, _MAX_LEAK))
        return cls(candidates[caps > 0], model.strengths[caps > 0], model.leak)

    def probabilities(self, matches: Ragged) -> np.ndarray:
        """Return the probability that each text is positive, given its matched cue indices."""
        rows = np.repeat(np.arange(len(matches)), matches.lengths)
        log_prob_inactive = np.bincount(
            rows, np.log1p(-self.strengths)[matches.values], len(matches)
        )
        return 1 - (1 - self.leak) * np.exp(log_prob_inactive)


def _select_cues_greedily(
    positives: Ragged, negative_counts: np.ndarray, num_negatives: int
) -> np.ndarray:
    """Select a greedy set cover of the positives, plus strong candidates found in no negative."""
    rows = np.repeat(np.arange(len(positives)), positives.lengths)
    uncovered = np.ones(len(positives), bool)

    def score_candidates() -> np.ndarray:
        hits = np.bincount(
            positives.values[uncovered[rows]], minlength=len(negative_counts)
        )
        prior = (uncovered.sum() + 1) / (uncovered.sum() + num_negatives + 2)
        precision = (hits + prior / 10) / (hits + negative_counts + 0.1)
        penalty = negative_counts * np.log((1 - prior) / (1 - precision))
        return (hits * np.log(precision / prior) - penalty) * (
            (hits > 1) & (precision > prior)
        )

    selected = (score_candidates() >= _OUTSTANDING_EVIDENCE) & (negative_counts == 0)
    while (gains := score_candidates()).max(initial=0) >= _EXPLAINING_EVIDENCE:
        selected[gains.argmax()] = True
        uncovered[rows[positives.values == gains.argmax()]] = False
    return selected
