"""Detect license statements in text using prioritized regex rules.

Text is normalized so that matching ignores case, punctuation and line breaks. A keyword prefilter
selects which rules to run. When matches overlap, the lower-priority match is suppressed; at equal
priority, a match is suppressed if another match fully contains it.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, zeroifnull

from wagelens.llm.expressions import to_utf8_bytes
from wagelens.llm.license_rules import MAX_PRIORITY, RULES, Rule
from wagelens.llm.tasks import WorkerSingleton, annotate, repartition_if_small

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_DETECTION_SCHEMA = (
    "struct<label: string, rule: int, priority: int, first_word: long, words: long, "
    "suppressed: boolean>"
)


class Detection(NamedTuple):
    """A match of rule index ``rule``, spanning ``words`` words from zero-based ``first_word``."""

    label: str
    rule: int
    priority: int
    first_word: int
    words: int
    suppressed: bool = False


def scan_licenses(
    docs_df: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``detections`` (all matches, in text order), ``licenses`` and ``score``.

    ``licenses`` holds the sorted, distinct labels of unsuppressed detections, and ``score`` is
    their highest priority divided by ``MAX_PRIORITY``. For matches with the same span and priority,
    the earlier rule takes precedence. Null or empty text yields no words, no labels and a score
    of 0. An empty input returns an empty DataFrame.
    """
    scanner = WorkerSingleton(
        docs_df.sparkSession, partial(LicenseScanner, tuple(rules))
    )

    def scan_batch(texts: pa.Array) -> list:
        return list(zip(*map(scanner.get().scan, texts.to_pylist()), strict=True))

    schema = f"n_words long, detections array<{_DETECTION_SCHEMA}>"
    scanned_df = annotate(
        repartition_if_small(docs_df), [to_utf8_bytes(text_col)], schema, scan_batch
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned_df.withColumns(
        {
            "licenses": array_sort(array_distinct(unsuppressed["label"])),
            "score": zeroifnull(array_max(unsuppressed["priority"])) / MAX_PRIORITY,
        }
    )


class LicenseScanner:
    """Scan text with compiled license rules, indexed by keyword for prefiltering."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gates = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._gates[keyword].append(rule_idx)
        self._keywords = frozenset(self._gates)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and the detections, ordered by position in the text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidate_rules = {
            idx
            for word in self._keywords.intersection(words)
            for idx in self._gates[word]
        }
        if not candidate_rules:
            return len(words), []
        normalized_text = b" " + b" ".join(words) + b" "
        matches = [
            match
            for idx in candidate_rules
            for match in self._matches(idx, normalized_text)
        ]
        resolved = _resolve_overlaps(matches, len(words))
        return len(words), sorted(
            resolved, key=lambda match: (match.first_word, match.rule)
        )

    def _matches(self, rule_idx: int, normalized_text: bytes) -> Iterator[Detection]:
        rule = self._rules[rule_idx]
        word_offset = 0
        byte_offset = 0
        for match in self._patterns[rule_idx].finditer(normalized_text):
            word_offset += normalized_text.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield Detection(
                rule.label, rule_idx, rule.priority, word_offset, match[0].count(b" ")
            )


def _resolve_overlaps(matches: list[Detection], word_count: int) -> Iterator[Detection]:
    """Yield matches in descending priority order, flagging the suppressed ones.

    A match is suppressed if an accepted match contains it or overlaps it with a higher priority.
    """
    # For each word, track the maximum priority and end offset of the accepted matches covering it.
    max_priority, max_end = np.zeros((2, word_count), np.int64)
    for match in sorted(
        matches, key=lambda match: (-match.priority, -match.words, match.rule)
    ):
        span = slice(match.first_word, match.first_word + match.words)
        if (
            max_priority[span].max() > match.priority
            or max_end[span.start] >= span.stop
        ):
            yield match._replace(suppressed=True)
        else:
            np.maximum(max_priority[span], match.priority, out=max_priority[span])
            np.maximum(max_end[span], span.stop, out=max_end[span])
            yield match
