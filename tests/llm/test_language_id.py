"""Tests for the byte-level CNN language identifier: gradients and held-out accuracy."""

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_only_adds_columns,
    make_documents_df,
    generate_text,
)
from tests.llm.gradients import assert_gradients
from wagelens.llm.byte_cnn import ByteCnn, CnnShape
from wagelens.llm.language_id import LanguageIdentifier
from wagelens.sources.tables import create_small_dataframe

# Synthetic languages. "aa" and "bb" use the same letters, so only letter order distinguishes them.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": tuple(syllable[::-1] for syllable in SYLLABLES),
    "cc": ("да", "не", "ко", "ви", "ст"),
}


@pytest.fixture(scope="module")
def identifier(spark):
    doc_counts = {"aa": 300, "bb": 30, "cc": 10}
    rows = [
        (generate_text(n, 80, LANGUAGES[lang]), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    invalid_rows = [(None, "dd"), ("", "dd"), ("no label", None)]
    train_df = create_small_dataframe(
        spark, rows + invalid_rows, "text string, lang string"
    )
    return LanguageIdentifier.fit(train_df, per_language=100, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteCnn(3, CnnShape(window=10, embedding=4, widths=(1, 3), filters=5), 1)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    windows = rng.integers(257, size=(6, 12))
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    assert_gradients(network.weights, network.gradients(windows, labels), compute_loss)


def test_identifies_held_out_texts_of_varying_length(spark, identifier):
    cases = [
        (lang, word_count) for lang in LANGUAGES for word_count in (6, 15, 40, 3000)
    ]
    texts = [
        generate_text(1000 + word_count, word_count, LANGUAGES[lang])
        for lang, word_count in cases
    ]
    rows = sorted(identifier.identify(make_documents_df(spark, texts)).collect())
    assert identifier.languages == tuple(LANGUAGES)
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert all(0.8 < row.score <= 1 for row in rows)


def test_predicts_dominant_language_and_drops_evenly_mixed_texts(spark, identifier):
    parts = [
        generate_text(7, 2000, syllables).encode()[:9000]
        for syllables in LANGUAGES.values()
    ]
    texts = [parts[0] + 2 * parts[1], b"".join(parts), parts[2]]
    docs = make_documents_df(
        spark, [*(text.decode(errors="ignore") for text in texts), "1234"]
    )
    assert min(identifier.identify(docs).collect()).lang_pred == "bb"
    assert [
        row.doc_id for row in sorted(identifier.keep_identified(docs).collect())
    ] == [0, 2]
    assert [
        row.doc_id for row in identifier.keep_identified(docs, ["cc"]).collect()
    ] == [2]


def test_handles_edge_case_rows(identifier, odd_docs):
    result = identifier.identify(odd_docs)
    assert_only_adds_columns(result, odd_docs, "lang_pred", "score")
    for row in result.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert set(identifier.keep_identified(odd_docs).collect()) < set(odd_docs.collect())


def test_handles_empty_training_set(spark, no_docs):
    identifier = LanguageIdentifier.fit(no_docs)
    docs = make_documents_df(spark, ["word", "12", None])
    assert {row.lang_pred for row in identifier.identify(docs).collect()} == {"und"}
    assert identifier.keep_identified(docs).collect() == [(0, "word")]
    assert identifier.identify(no_docs).collect() == []
