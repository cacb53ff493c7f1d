"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from tests.support import configured, get_physical_plan
from wagelens.plans.catalog import named_queries

QUERIES = named_queries()


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_states", {"state", "normalized_salary"}),
        ("remote_share", {"remote_allowed"}),
        ("extract_state", {"job_id", "location"}),
        ("top_skill_tokens", {"skills_desc"}),
        ("preparation_row_counts", {"job_id", "location", "normalized_salary"}),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, name, columns):
    assert (
        get_scanned_columns(get_physical_plan(QUERIES[name](spark, small_dir)))
        == columns
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("remote_jobs", "EqualNullSafe(remote_allowed,1.0)"),
        ("train_test_split", "EqualTo(salary_source,Original)"),
        ("approx_salary_bands_by_state", "IsNotNull(normalized_salary)"),
    ],
)
def test_predicates_are_pushed_down(spark, small_dir, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "scan_csv_strings",
        "clean_job_records",
        "salary_tiers",
        "assemble_features",
        "train_salary_model",
    ],
)
def test_well_partitioned_input_avoids_shuffles_and_python_udfs(spark, small_dir, name):
    small_partition_conf = {"spark.sql.files.maxPartitionBytes": "2000"}
    with configured(spark, small_partition_conf):
        plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    ["missing_values", "category_counts", "numeric_summary", "approx_distinct_counts"],
)
def test_multi_column_profiles_use_single_scan(spark, small_dir, name):
    assert get_physical_plan(QUERIES[name](spark, small_dir)).count("FileScan") == 1


@pytest.mark.parametrize("name", ["scan_csv_strings", "observed_feature_rows"])
def test_csv_lines_are_parsed_once_for_all_columns_and_filters(spark, small_dir, name):
    plan = get_physical_plan(
        QUERIES[name](spark, small_dir).filter("normalized_salary IS NOT NULL")
    )
    assert plan.count("regexp_extract_all") == 1
