"""Compare queries with their DuckDB SQL equivalents, if any, and run all on degenerate tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    configured,
    connect_duckdb,
    get_physical_plan,
)
from wagelens.plans.catalog import get_equivalent_sql, named_queries

QUERIES = named_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Maps each scenario to its data directory fixture and Spark session config.
SCENARIOS = {
    "realistic": ("sample_dir", {}),
    "awkward": ("awkward_dir", LARGE_DATA_CONF),
    "not_ansi": ("awkward_dir", {"spark.sql.ansi.enabled": "false"}),
    "empty": ("empty_dir", {}),
    "constant": ("constant_dir", {}),
}


@pytest.fixture(scope="module")
def folders(request):
    return {
        scenario: request.getfixturevalue(name)
        for scenario, (name, _) in SCENARIOS.items()
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected cases, run concurrently as one small query leaves cores idle."""

    def run_query(name, scenario):
        session = spark.newSession()
        with configured(session, SCENARIOS[scenario][1]):
            result = QUERIES[name](session, folders[scenario])
            assert not re.search(
                "CartesianProduct|NestedLoopJoin", get_physical_plan(result)
            )
            return result.toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["scenario"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "scenario"),
    [
        *[
            (name, scenario)
            for scenario in ("realistic", "awkward", "empty")
            for name in QUERIES_WITH_SQL
        ],
        ("ingest_postings_csv", "not_ansi"),
        ("infer_csv_schema", "not_ansi"),
        ("epoch_timestamps", "not_ansi"),
        ("one_hot_encode", "constant"),
        ("scale_features", "constant"),
        ("evaluate_mean_baselines", "constant"),
        ("trim_outliers_until_stable", "constant"),
    ],
)
def test_query_matches_equivalent_sql(results, folders, name, scenario):
    actual = results[name, scenario].result()
    expected = (
        connect_duckdb(folders[scenario])
        .sql(get_equivalent_sql(QUERIES[name]))
        .to_arrow_table()
    )
    if (name, scenario) == ("scan_csv_inferred", "empty"):
        # Column types cannot be inferred from empty input.
        actual = actual.cast(expected.schema)
    assert_same_table(actual, expected)
    assert expected.num_rows or scenario == "empty"


@pytest.mark.parametrize("scenario", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_empty_tables(results, name, scenario):
    expected_row_counts = {
        "engagement_percentiles": 6,
        "approx_distinct_counts": 31,
        "feature_group_importance": 6,
    }
    assert results[name, scenario].result().num_rows == expected_row_counts.get(name, 0)


@pytest.mark.parametrize("scenario", ["constant"])
@pytest.mark.parametrize(
    "name",
    [
        "train_salary_model",
        "compare_salary_models",
        "tune_salary_model",
        "score_new_postings",
    ],
)
def test_models_trained_on_constant_salary_predict_that_salary(results, name, scenario):
    predictions = results[name, scenario].result()["prediction"].to_pylist()
    assert {round(prediction, 2) for prediction in predictions} == {85200.4}


@pytest.mark.parametrize("other", [[1.0, 2.000001], [1.0, None], [1.0], [1, 2]])
def test_assert_same_table_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"x": [2.0, 1.0]}), pa.table({"x": other}))
