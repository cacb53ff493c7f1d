"""Tests for deobfuscation against exhaustive search, and for toxicity scores on held-out texts.

The insults and their obfuscated forms are synthetic test data.
"""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import assert_only_adds_columns, make_documents_df, generate_text
from wagelens.llm.char_lm import fit_char_lm
from wagelens.llm.ragged import Ragged
from wagelens.llm.sampling import deduplicate_sample, sample_per_label
from wagelens.llm.toxicity import ToxicityScorer
from wagelens.sources.tables import create_small_dataframe

INSULTS = ("idiot", "stupid", "loser", "fool")
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "S T U P I D": "stupid",
    "l.o.s.e.r": "loser",
    "stuuuuupid": "stupid",
    "l0$3r": "loser",
    "f-0-0-l": "fool",
    "foooooool": "fool",
    "st*p!d": "stupid",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
}


def insert_words(text, words, rng):
    tokens = text.split(" ")
    for word in words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def scorer(spark):
    rng = random.Random(1)
    benign_words = ("study", "lose", "food", "idiom")
    rows = [
        (
            insert_words(
                generate_text(n, 60),
                rng.sample(benign_words if n % 5 else INSULTS, 2),
                rng,
            ),
            n % 5 == 0,
        )
        for n in range(400)
    ]
    # Near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    near_duplicates = [
        (f"{generate_text(0, 300)} bystander idiot {n}", True) for n in range(40)
    ]
    edge_cases = [(None, True), ("", False), ("idiot", None)]
    train_df = create_small_dataframe(
        spark, rows + near_duplicates + edge_cases, "text string, toxic boolean"
    )
    return ToxicityScorer.fit(train_df, train_df)


def test_restore_deobfuscates_words_and_preserves_plain_text(spark, scorer):
    plain_text = f"{generate_text(900, 200)} food, 2024 (loser!!) 3.14 kalo...\n"
    texts = [
        *(f"Kalo {obfuscated}, mi" for obfuscated in OBFUSCATED_WORDS),
        plain_text,
        None,
    ]
    rows = sorted(scorer.restore(make_documents_df(spark, texts)).collect())
    expected = [
        *(f"kalo {word}, mi" for word in OBFUSCATED_WORDS.values()),
        plain_text,
        "",
    ]
    assert [row.restored for row in rows] == expected


@pytest.mark.parametrize("word", ["1d!0t", "f-o-o-l", "k@l0m11", "5*ha", "tuuu.ni"])
def test_viterbi_finds_minimum_cost_path(scorer, word):
    decoder = scorer.deobfuscator.get()
    span = Ragged.from_bytes([word.encode("utf-32-le")], np.uint32)
    arcs = decoder._lattice(span)
    paths = np.array(
        list(product(*(range(*bounds) for bounds in pairwise(arcs.offsets))))
    )
    costs = arcs.costs[paths].sum(axis=1)
    contexts = np.zeros(len(paths), np.int64)
    for outputs in [*arcs.outputs[paths].T, np.full(len(paths), ord(" "))]:
        contexts, transition_costs = decoder._advance(contexts, outputs)
        costs += transition_costs
    matches_viterbi = (arcs.outputs[paths] == decoder._viterbi(span)).all(axis=1)
    assert costs[matches_viterbi].min() == pytest.approx(costs.min())


def test_char_lm_is_normalized_and_matches_training_frequencies(spark):
    model = fit_char_lm(make_documents_df(spark, ["ab ab AB, ac"] * 50))
    probabilities = np.exp(-model.costs(np.full(4096, ord("a")), np.arange(4096)))
    assert probabilities.sum() == pytest.approx(1, abs=1e-3)
    assert probabilities[[ord("b"), ord("c")]] == pytest.approx([0.75, 0.25], abs=0.01)


def test_filter_detects_obfuscated_insults_in_long_texts_and_keeps_clean_texts(
    spark, scorer
):
    toxic = [
        f"{generate_text(n, 3000)} {word}"
        for n, word in enumerate([*INSULTS, *OBFUSCATED_WORDS], 500)
    ]
    clean = [f"{generate_text(n, 3000)} food bystander study" for n in range(600, 620)]
    retained_rows = scorer.keep_harmless(
        make_documents_df(spark, toxic + clean)
    ).collect()
    assert sorted(row.text for row in retained_rows) == sorted(clean)


def test_scorer_handles_edge_cases_and_empty_input(scorer, odd_docs, no_docs):
    scored_df = scorer.score(odd_docs)
    assert_only_adds_columns(scored_df, odd_docs, "score")
    assert all(0 <= row.score <= 0.25 for row in scored_df.collect())
    assert_only_adds_columns(scorer.keep_harmless(odd_docs), odd_docs)
    assert scorer.score(no_docs).collect() == []


def test_scorer_fit_on_empty_data_keeps_all_documents(spark, no_docs):
    docs_df = make_documents_df(spark, ["you 1d10t", None])
    assert ToxicityScorer.fit(no_docs, no_docs).keep_harmless(docs_df).count() == 2


def test_samples_are_bounded_deterministic_and_deduplicated(spark):
    rows = [(generate_text(n, 30).encode(), "many") for n in range(500)]
    rows += [(f"{generate_text(1, 2000)} {n}".encode(), "copies") for n in range(10)]
    examples_df = create_small_dataframe(spark, rows, "text binary, label string")
    sample_df = sample_per_label(examples_df, 40)
    assert set(sample_df.collect()) == set(
        sample_per_label(examples_df.repartition(7), 40).collect()
    )
    label_counts_df = deduplicate_sample(sample_df).groupBy("label").count()
    assert dict(label_counts_df.collect()) == {"many": 40, "copies": 1}
