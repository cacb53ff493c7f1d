"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from wagelens.functions.postings import state_of
from wagelens.operators import frequencies
from wagelens.plans.prepare.queries import impute_salary
from wagelens.plans.profile import queries
from wagelens.sources.tables import load_table


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def postings(spark, data_dir):
    postings_df = load_table(spark, data_dir, "postings").withColumn(
        "state", state_of()
    )
    return postings_df.toArrow().to_pandas()


def assert_is_quantile(estimate, values: pd.Series, probability, rank_error):
    values = values.dropna()
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values)
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values)


def test_engagement_percentiles(spark, data_dir, postings):
    result = queries.engagement_percentiles(spark, data_dir).collect()
    expected = [
        (name, percentile)
        for name in ("views", "applies")
        for percentile in (50, 90, 99)
    ]
    assert [(row.column_name, row.percentile) for row in result] == expected
    for row in result:
        assert row.value_count == postings[row.column_name].count()
        if row.value_count:
            assert_is_quantile(
                row.value, postings[row.column_name], row.percentile / 100, 0.001
            )
        else:
            assert row.value is None


def test_salary_bands(spark, data_dir, postings):
    salaries_by_state = (
        postings.dropna(subset="normalized_salary").groupby("state").normalized_salary
    )
    result = queries.approx_salary_bands_by_state(spark, data_dir).collect()
    assert {
        row.state: row.row_count for row in result
    } == salaries_by_state.size().to_dict()
    for row in result:
        for percentile in (10, 25, 50, 75, 90):
            assert_is_quantile(
                row[f"p{percentile}"],
                salaries_by_state.get_group(row.state),
                percentile / 100,
                0.01,
            )


def test_distinct_counts(spark, data_dir, postings):
    result = queries.approx_distinct_counts(spark, data_dir).collect()
    assert len(result) == 31
    for row in result:
        exact_count = postings[row.column_name].nunique()
        assert row.value_count == postings[row.column_name].count()
        assert row.distinct_estimate == pytest.approx(exact_count, rel=0.03)


def test_frequent_values(spark, data_dir, postings):
    result = queries.approx_frequent_values(spark, data_dir).collect()
    for column in ("title", "company_name", "location"):
        counts = Counter(postings[column].dropna())
        total = counts.total()
        rows_by_value = {row.value: row for row in result if row.column_name == column}
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(rows_by_value)
        for value, row in rows_by_value.items():
            assert row.value_total == total
            assert counts[value] >= 0.004 * total
            assert abs(row.count_estimate - counts[value]) <= 0.001 * total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1_000
    value = (
        when(bucket < 5, "just in")
        .when(bucket < 8, "out")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(0, 400_000, numPartitions=6).select(value.alias("value"))
    [row] = frequencies.approx_frequent_values(df, ["value"]).collect()
    assert row.value == "just in"
    assert row.count_estimate == pytest.approx(2_000, abs=200)


def test_imputes_missing_salaries_with_global_median(spark, data_dir, postings):
    salaries = postings.drop_duplicates("job_id").set_index("job_id").normalized_salary
    stated_salaries = salaries[
        salaries.isna() | salaries.between(10_000, 1_000_000)
    ].sort_index()
    result = impute_salary(spark, data_dir).toPandas().set_index("job_id").sort_index()

    assert result.stated_salary.equals(stated_salaries)
    assert result.salary[stated_salaries.notna()].equals(stated_salaries.dropna())
    assert result.salary_source.equals(
        stated_salaries.isna().map({True: "Imputed", False: "Original"})
    )
    [imputed_salary] = result.salary[stated_salaries.isna()].unique()
    assert_is_quantile(imputed_salary, stated_salaries, 0.5, 0.001)
