"""Tests for column expressions against plain Python references. Malformed inputs are synthetic."""

import itertools
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, size, transform, when

from tests.support import configured
from wagelens.functions import csv_fields, numbers, postings, sampling, text, times
from wagelens.sources.tables import create_small_dataframe

BLANK_CHARS = "".join(map(chr, range(0x21)))


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_strip_removes_only_spaces_and_c0_control_characters(spark):
    texts = generate_all_strings(["\0", "\t", " ", "!", "\xa0", "\U0001f9ed"], 4)
    assert evaluate(spark, text.strip("x"), texts) == [
        t.strip(BLANK_CHARS) for t in texts
    ]
    assert evaluate(spark, text.is_blank("x"), texts) == [
        not t.strip(BLANK_CHARS) for t in texts
    ]


def test_missing_labels_default_to_unknown(spark):
    values = [None, "", "\t ", " a b ", "0.0", " 1.0", "2.0"]
    unknown = ["Unknown"] * 3
    assert evaluate(spark, text.clean_label("x"), values) == [
        *unknown,
        "a b",
        "0.0",
        "1.0",
        "2.0",
    ]
    expected_levels = [*unknown, "a b", "Unknown", "Unknown", "2.0"]
    assert evaluate(spark, postings.clean_level("x"), values) == expected_levels


def test_extracts_state_from_second_location_field(spark):
    cases = {
        "Town, NC": "NC",
        "Town,NC": "NC",
        "Town, ON, Canada": "ON",
        " Big Area ": "Big Area",
        "Big Area,": "Unknown",
        None: "Unknown",
    }
    assert evaluate(spark, postings.state_of("x"), cases) == list(cases.values())


def test_salary_tier_lower_bounds_are_inclusive(spark):
    salaries = [None, 59_999.99, 60_000.0, 99_999.99, 100_000.0]
    tiers = evaluate(spark, postings.salary_tier("x"), salaries, "double")
    assert tiers == ["Low", "Low", "Mid", "Mid", "High"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_finite_decimal_numbers_are_parsed(spark, ansi):
    valid = [
        "-5",
        "5.",
        ".5",
        "+8.4E4",
        " 7\t",
        "1e-999",
        "1.7976931348623157e308",
        "0.1",
    ]
    invalid = [
        None,
        "",
        ".",
        "1e",
        "71,500",
        "n/a",
        "NaN",
        "inf",
        "-1e999",
        "1d",
        "0x1p3",
        "1\xa0",
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, numbers.parse_double("x"), valid) == [
            float(t) for t in valid
        ]
        assert set(evaluate(spark, numbers.parse_double("x"), invalid)) == {None}
        assert (
            evaluate(spark, numbers.parse_double("x", padded=False), [" 7", "7\n"])
            == [None] * 2
        )
        integer_inputs = ["+7", "-2147483648", "2147483648", "7.0", " 7"]
        parsed = evaluate(spark, numbers.parse_integer("x", "int"), integer_inputs)
        assert parsed == [7, -(2**31), None, None, None]


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_mean_is_correctly_rounded_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**5), 10**8) for _ in range(999)]
    df = create_small_dataframe(
        spark, [(None,), *[(amount / 100,) for amount in cents]], "x double"
    )
    mean = df.repartition(partitions).agg(numbers.money_mean("x")).first()[0]
    assert mean == float(Fraction(sum(cents), 100 * len(cents)))


def test_money_mean_of_constant_amount_is_exact_with_large_weights(spark):
    group_weights = [
        (1, 1),
        (2, 1_300_000_007),
        (2, 5),
        (3, 9_999_999_937),
        (4, 10**12 + 39),
    ]
    df = create_small_dataframe(spark, group_weights, "k int, n long").withColumn(
        "x", lit(85200.41)
    )
    means = df.groupBy("k").agg(numbers.money_mean("x", weight="n")).collect()
    assert [mean for _, mean in means] == [85200.41] * 4


def test_money_mean_preserves_fractional_cents_and_large_amounts(spark):
    df = create_small_dataframe(
        spark, [(1, 0.001), (1, 0.002), (2, 1e307), (3, None)], "k int, x double"
    )
    means = dict(df.groupBy("k").agg(numbers.money_mean("x")).collect())
    assert means == {1: pytest.approx(0.0015), 2: 1e307, 3: None}


def test_dates_and_months_use_utc_regardless_of_session_timezone(spark):
    epoch_millis = [
        1738367999999.9,
        1738368000000.0,
        0.0,
        -0.5,
        253402300800000.0,
        float("nan"),
    ]
    date_col = times.utc_date(times.from_epoch_millis("x"))
    expected_dates = [
        date(2025, 1, 31),
        date(2025, 2, 1),
        date(1970, 1, 1),
        None,
        None,
        None,
    ]
    assert evaluate(spark, date_col, epoch_millis, "double") == expected_dates
    assert evaluate(spark, times.month_label(date_col), epoch_millis[:2], "double") == [
        "2025-01",
        "2025-02",
    ]


def split_outside_quotes(line):
    fields, in_quotes = [""], False
    for char in line:
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
    return fields


def reference_parse_strict(line):
    """Parse a CSV line into values, or return None if any field has invalid quoting."""
    values = []
    for field in split_outside_quotes(line):
        value = field[1:-1].replace('""', '"') if '"' in field else field
        if '"' in field and field != '"' + value.replace('"', '""') + '"':
            return None
        values.append(value or None)
    return values


def test_csv_splitting_matches_reference_on_all_short_lines(spark):
    lines = generate_all_strings(['"', ",", "é", "\n"], 6)
    lenient_result = evaluate(spark, csv_fields.split_lenient("x"), lines)
    assert lenient_result == [split_outside_quotes(line) for line in lines]

    fields = csv_fields.split_strict("x")
    strict_expr = when(
        csv_fields.has_valid_quoting("x", fields), transform(fields, csv_fields.unquote)
    )
    assert evaluate(spark, strict_expr, lines) == [
        reference_parse_strict(line) for line in lines
    ]


def test_csv_splitting_handles_very_long_fields(spark):
    value = 'say "a, b"\n' * 100_000
    line = '1,"' + value.replace('"', '""') + '",2'
    values = transform(csv_fields.split_strict("x"), csv_fields.unquote)
    assert evaluate(spark, values, [line]) == [["1", value, "2"]]
    assert evaluate(spark, size(csv_fields.split_lenient("x")), [line, line[:-3]]) == [
        3,
        2,
    ]


def test_splits_and_folds_match_weights_regardless_of_partitioning(spark):
    def get_assignments(num_partitions, seed=sampling.SEED):
        keys_df = spark.range(0, 10_000, numPartitions=num_partitions)
        return keys_df.select(
            sampling.assign_split("id", seed=seed), sampling.assign_fold("id", 5)
        ).collect()

    splits, folds = zip(*get_assignments(1), strict=True)
    assert splits.count("train") / 10_000 == pytest.approx(0.8, abs=0.02)
    assert [folds.count(fold) / 10_000 for fold in range(5)] == pytest.approx(
        [0.2] * 5, abs=0.02
    )
    assert get_assignments(1) == get_assignments(7) != get_assignments(1, seed=1)
