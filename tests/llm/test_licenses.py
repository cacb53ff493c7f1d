"""Tests for licence detection, using common notices embedded in synthetic text."""

import re

import pytest

from tests.llm.corpus import assert_only_adds_columns, make_documents_df, generate_text
from wagelens.llm.license_rules import RULES, Rule
from wagelens.llm.licenses import LicenseScanner, scan_licenses

NOTICES = {
    "Released under the MIT License.": {"mit"},
    "SPDX-License-Identifier: MIT-0": {"mit-0"},
    'Licensed under the Apache License,\n * Version 2.0 (the "License")': {"apache-2"},
    "// SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2-or-later"},
    "under the terms of the GNU General Public License as published by the Free Software"
    " Foundation; either version 3 of the License, or (at your option) any later version": {
        "gpl-3-or-later"
    },
    "the GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
    "GNU Affero General Public License v3.0": {"agpl-3"},
    "Dual: GPLv2 and the new BSD licence": {"gpl-2", "bsd-3-clause"},
    "Licensed under CC BY-NC-SA 4.0": {"cc-by-nc-sa"},
    "Creative Commons Attribution-NonCommercial-NoDerivatives": {"cc-by-nc-nd"},
    "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
    "subject to the terms of the Mozilla Public\nLicense, v. 2.0.": {"mpl-2.0"},
    "(c) 2020 Nobody. Tous droits réservés.": {"all-rights-reserved"},
    "Komm mit, Lizenz hin oder her. I submit licenses to the Apache helicopter by cc.": set(),
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(RULES)


def get_unsuppressed_labels(detections):
    return [detection.label for detection in detections if not detection.suppressed]


def generate_matching_texts(pattern):
    """Generate matches for a parsed regex: every alternative, with and without optional parts."""
    texts = [""]
    for opcode, argument in pattern:
        match opcode.name:
            case "LITERAL":
                parts = [chr(argument)]
            case "IN":
                parts = [
                    text
                    for member in argument
                    for text in generate_matching_texts([member])
                ]
            case "RANGE":
                parts = [chr(argument[0])]
            case "CATEGORY":
                parts = ["1"]
            case "BRANCH":
                parts = [
                    text
                    for branch in argument[1]
                    for text in generate_matching_texts(branch)
                ]
            case "MAX_REPEAT" | "MIN_REPEAT":
                parts = generate_matching_texts(argument[2]) + [""] * (argument[0] == 0)
            case "ASSERT_NOT":
                parts = [""]
        texts = [text + part for text in texts for part in parts]
    return texts


@pytest.mark.parametrize("notice", NOTICES)
def test_assigns_most_specific_label(scanner, notice):
    _, detections = scanner.scan(
        f"{generate_text(1, 20)} {notice} {generate_text(2, 20)}".encode()
    )
    assert set(get_unsuppressed_labels(detections)) == NOTICES[notice]


def test_keyword_prefilter_has_no_false_negatives():
    false_negatives = [
        text
        for rule in RULES
        for text in generate_matching_texts(re._parser.parse(rule.pattern))
        if set(rule.keywords.split()).isdisjoint(text.split())
    ]
    assert len(RULES) > 200
    assert false_negatives == []


def test_resolves_overlaps_by_priority_then_containment_then_order():
    rules = [
        Rule("weak", 10, "a", "a b c"),
        Rule("inner", 50, "d", "d e"),
        Rule("outer", 50, "c", "c d e"),
        Rule("twin", 50, "c", "c d e"),
        Rule("crossing", 50, "e", "e f"),
    ]
    word_count, detections = LicenseScanner(rules).scan(b"A b, c-d e f. d e")
    assert (word_count, get_unsuppressed_labels(detections)) == (
        8,
        ["outer", "crossing", "inner"],
    )
    assert [detection.first_word for detection in detections] == [0, 2, 2, 3, 4, 6]


def test_detects_all_notices_at_end_of_long_text(spark):
    text = f"{generate_text(1, 50_000)} All rights reserved. " + "MIT License. " * 2000
    [row] = scan_licenses(make_documents_df(spark, [text])).collect()
    assert (row.n_words, row.licenses, row.score) == (
        54_003,
        ["all-rights-reserved", "mit"],
        0.7,
    )
    assert [detection.first_word for detection in row.detections] == [
        50_000,
        *range(50_003, 54_003, 2),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result = scan_licenses(odd_docs)
    assert_only_adds_columns(
        result, odd_docs, "n_words", "detections", "licenses", "score"
    )
    for row in result.collect():
        words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", row.text or "")
        assert (row.n_words, row.detections, row.licenses, row.score) == (
            len(words),
            [],
            [],
            0,
        )
    assert scan_licenses(no_docs).collect() == []
