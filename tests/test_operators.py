"""Test DataFrame operators against brute-force results on data with skew, null keys and ties."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from tests.support import configured, get_physical_plan, to_sorted_tuples
from wagelens import settings
from wagelens.operators import (
    cleaning,
    coding,
    frequencies,
    joins,
    outliers,
    quantiles,
    ranking,
)
from wagelens.operators.checkpoints import measure
from wagelens.operators.concurrency import run_concurrently
from wagelens.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def records():
    """Return skewed ``(id, key, value)`` rows: about half have key ``hot``, a third value 5."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", "c", "", "é", None]
    values = [5.0] * 30 + [None] * 5 + [float(n) for n in range(-20, 35)]
    rows = [(row_id, rng.choice(keys), rng.choice(values)) for row_id in range(600)]
    return [*rows, (600, "single", 1.0), (601, "only null", None)]


@pytest.fixture(scope="module")
def rows(spark, records):
    return create_small_dataframe(
        spark, records, "id bigint, key string, value double"
    ).repartition(3)


def group_values_by_key(records):
    groups = defaultdict(list)
    for _, key, value in records:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [
        ("1000000", "Coalesce 1"),
        ("40000", "hashpartitioning(key"),
        ("0", "shufflepartitionid"),
    ],
)
def test_running_totals(spark, rows, records, as_if_huge, limit, strategy):
    with configured(spark, {settings.SORT_BYTES.key: limit}):
        totals = ranking.with_running_totals(rows, ["key"], [desc("id")], col("id") % 3)
    assert strategy in get_physical_plan(totals)
    result = totals.collect()
    assert len(result) == len(records)
    for row in result:
        ids = [row_id for row_id, key, _ in records if key == row.key]
        assert row.weight_before == sum(row_id % 3 for row_id in ids if row_id > row.id)
        assert row.group_weight == sum(row_id % 3 for row_id in ids)


def test_ties_share_rank_across_partitions(rows, records, any_size):
    values = [value for _, _, value in records if value is not None]
    expected = {
        row_id: None if value is None else 1 + sum(other > value for other in values)
        for row_id, _, value in records
    }
    ranked = ranking.rank_descending(rows, "value", "id", "rank")
    assert dict(ranked.select("id", "rank").collect()) == expected


def test_row_number_distributes_skewed_group_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(20_000).withColumn("key", lit("hot"))
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered = ranking.with_row_number(skewed_df, ["key"], ["id"], "number")
        result = numbered.select(
            "id", "number", spark_partition_id().alias("task")
        ).collect()
    assert all(row.id == row.number for row in result)
    assert max(Counter(row.task for row in result).values()) < len(result) / 10


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_n_per_group(spark, rows, records, threshold):
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = ranking.top_n_per_group(rows, ["key"], ["id"], 2)
        actual = {(row.key, row.position): row.id for row in top_df.collect()}
    assert actual == {
        (key, position): row_id
        for key in group_values_by_key(records)
        for position, row_id in enumerate(
            [row_id for row_id, k, _ in records if k == key][:2], start=1
        )
    }


def test_top_n_per_group_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(ranking.top_n_per_group(rows, ["key"], ["id"], 2))
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 2, Partial"
    )


def test_top_n_returns_all_rows_when_n_exceeds_row_count(spark):
    top_df = ranking.top_n(spark.range(0, 5, numPartitions=3), [desc("id")], 10)
    assert to_sorted_tuples(top_df) == [(1, 4), (2, 3), (3, 2), (4, 1), (5, 0)]


def test_summarize_uses_lower_median(rows, records, any_size):
    summaries = quantiles.summarize(rows, ["key"], "value").collect()
    result = {row.key: tuple(row)[1:] for row in summaries}
    assert result.pop("only null") == (1, 0, None, None, None)
    for key, summary in result.items():
        all_values = group_values_by_key(records)[key]
        non_null = [value for value in all_values if value is not None]
        expected_stats = (
            statistics.fmean(non_null),
            statistics.median_low(non_null),
            max(non_null),
        )
        assert summary == pytest.approx(
            (len(all_values), len(non_null), *expected_stats)
        )
    assert len(result) == len(group_values_by_key(records)) - 1


def test_lookup_does_not_drop_or_duplicate_rows(spark, rows, records, any_size):
    entries = {"hot": 1, None: 2, "a": 3, **{f"unused {n}": n for n in range(50)}}
    lookup_df = create_small_dataframe(
        spark, list(entries.items()), "key string, extra int"
    )
    joined = joins.lookup(rows, lookup_df, ["key"]).select("id", "extra")
    assert sorted(joined.collect()) == [
        (row_id, entries.get(key)) for row_id, key, _ in records
    ]


def test_large_table_lookup_does_not_shuffle_hot_key(spark, as_if_huge):
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 8_000, numPartitions=8).select(join_key)
    lookup_table = measure(
        spark.range(8_000).select(col("id").alias("key"), col("id").alias("copy"))
    )
    assert not lookup_table.fits_broadcast

    joined = joins.lookup(skewed_df, lookup_table, ["key"])
    result = joined.withColumn("task", spark_partition_id()).collect()
    assert len(result) == 8_000
    assert all(row.key == row.copy for row in result)
    assert max(Counter(row.task for row in result).values()) < 1_500


def test_size_estimate_uses_string_byte_length(spark):
    table = measure(spark.range(10).select(repeat(lit("é"), 1_000).alias("text")))
    assert table.total_bytes >= 20_000
    with configured(spark, {settings.BROADCAST_BYTES.key: "20000"}):
        assert not table.fits_broadcast
        assert table.part(table.rows.limit(1)).fits_broadcast


def test_category_codes_match_string_indexer(rows, any_size):
    labelled = rows.filter("key <> ''")
    code_book = coding.CodeBook.of(coding.build_code_book(labelled, ["key"]))
    indexer = StringIndexer(inputCol="key", outputCol="key_idx_num").fit(labelled)
    assert to_sorted_tuples(code_book.encode(labelled, ["key"])) == to_sorted_tuples(
        indexer.transform(labelled)
    )


def test_unseen_labels_get_rare_category_code_only_in_pooled_columns(spark):
    train_df = create_small_dataframe(
        spark, [(label, label) for label in "aaabc"], "pooled string, plain string"
    )
    code_book = coding.CodeBook.of(
        coding.build_code_book(train_df, train_df.columns, {"pooled": 2})
    )
    new_df = create_small_dataframe(
        spark, [("z", "z"), ("b", "b")], "pooled string, plain string"
    )
    encoded = code_book.encode(new_df, train_df.columns, pooled=["pooled"])
    assert to_sorted_tuples(encoded) == [("b", "b", 1.0, 1.0), ("z", "z", 1.0, None)]


def test_group_mode_ignores_nulls_and_breaks_ties_by_value(spark):
    records = [
        (1, None),
        (1, None),
        (1, "b"),
        (1, "a"),
        (2, "z"),
        (2, "z"),
        (2, "a"),
        (3, None),
    ]
    df = create_small_dataframe(spark, records, "key int, name string")
    assert to_sorted_tuples(frequencies.compute_group_mode(df, ["key"], "name")) == [
        (1, "a"),
        (2, "z"),
    ]


def clip(values):
    iterations = 0
    while len(set(values)) > 1:
        log_values = [math.log(value) for value in values]
        mean, max_deviation = statistics.fmean(log_values), 3 * statistics.stdev(
            log_values
        )
        inliers = [
            value for value in values if abs(math.log(value) - mean) <= max_deviation
        ]
        if len(inliers) == len(values):
            break
        values, iterations = inliers, iterations + 1
    return len(values), iterations, min(values), max(values), statistics.fmean(values)


def test_sigma_clip_iterates_until_all_groups_converge(spark):
    groups = {
        "peeled one by one": [5e4] * 30
        + [5e4 * math.exp(0.001 * 5**n) for n in range(7)],
        "cents apart": [85200.4] * 50 + [85200.41] * 50 + [85200.9, 1e9],
        "constant": [85200.4] * 20,
        None: [1.0],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, 0.0, None]
    ]
    df = create_small_dataframe(spark, records, "key string, value double")
    result = outliers.sigma_clip(df, ["key"], "value").collect()
    assert {row.key: tuple(row)[1:] for row in result} == {
        key: pytest.approx((len(values), *clip(values)))
        for key, values in groups.items()
    }
    assert max(row.rounds for row in result) == 7


def test_cleaning_transforms_can_be_chained(spark):
    records = [(" Ann ", "1e3"), ("name", "n/a"), (None, None)]
    cleaned = (
        create_small_dataframe(spark, records, "name string, pay string")
        .transform(cleaning.fill_blanks, ["name"])
        .transform(cleaning.parse_numbers, ["pay"], default=0.0)
    )
    assert to_sorted_tuples(cleaned) == [("Ann", 1e3), ("Unknown", 0.0), ("name", 0.0)]


def test_run_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "testing")
    results = run_concurrently(spark, lambda: 1, lambda: sc.getLocalProperty("purpose"))
    assert results == [1, "testing"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
