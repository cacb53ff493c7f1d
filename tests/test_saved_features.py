"""Test the vectors that a saved feature model produces for unseen jobs."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import make_df, get_physical_plan
from wagelens import schemas
from wagelens.plans.features import building
from wagelens.plans.features.inputs import SALARY_DESIGN

# Each row is (state, work type, title, level, remote flag). The data is skewed towards one state,
# the constant work type gets no vector slot, and title code 1 never occurs.
TRAINING_ROWS = [(0, 0, 0, 1, 0)] * 500 + [
    (1, 0, 2, 2, 0),
    (2, 0, 3, 0, 0),
    (3, 0, 0, 3, 0),
]
EDGE_CASE_CODES = [0, 1, 1.5, 2, 3, 4, -1, -0.5, 1e300, float("nan"), float("inf")]


def jobs(spark, feature_rows):
    salary_fields = {"normalized_salary": 5e4, "salary_source": "Original"}
    records = [
        {
            "row_id": i,
            **salary_fields,
            **dict(zip(SALARY_DESIGN.features, values, strict=True)),
        }
        for i, values in enumerate(feature_rows)
    ]
    return make_df(spark, records, schemas.PREPARED_JOBS)


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    building.fit_features(jobs(spark, TRAINING_ROWS), output_dir)
    return output_dir


def test_norm_matches_written_vector_for_edge_case_codes(spark, output):
    non_null_rows = [
        (state, 7, title, 2, 1)
        for state in EDGE_CASE_CODES
        for title in EDGE_CASE_CODES
    ]
    unseen_df = jobs(spark, [*non_null_rows, (None, 0, 0, 1, 0), (0, 0, 0, 1, None)])
    rows = building.apply_features(unseen_df.union(unseen_df), output).collect()

    assert sorted(row.row_id for row in rows) == sorted(
        [*range(len(non_null_rows))] * 2
    )
    expected = [np.linalg.norm(row.features.toArray()) for row in rows]
    np.testing.assert_allclose([row.feature_norm for row in rows], expected, rtol=1e-14)
    assert building.apply_features(jobs(spark, []), output).isEmpty()


def test_norm_does_not_iterate_over_full_vector(spark, output, monkeypatch):
    monkeypatch.setattr(building, "save_table", lambda df, *_: get_physical_plan(df))
    plan = building.apply_features(jobs(spark, TRAINING_ROWS), output)
    assert "aggregate(array(" in plan and "aggregate(values" not in plan


def get_feature_column_paths(parquet_dir):
    schema = pq.ParquetFile(next(parquet_dir.glob("*.parquet"))).schema
    return [
        column.path for column in schema if column.path.startswith("features.values")
    ]


def test_two_level_lists_are_limited_to_vectors_and_readable_by_other_tools(
    spark, tmp_path
):
    prepared_df = jobs(spark, TRAINING_ROWS)
    vectors_dir = tmp_path / "feature_vectors"
    building.fit_features(prepared_df, str(tmp_path))
    written_df = building.apply_features(prepared_df, str(tmp_path))
    written_df.write.parquet(str(tmp_path / "copy"))
    assert get_feature_column_paths(vectors_dir) == ["features.values.array"]
    assert get_feature_column_paths(tmp_path / "copy") == [
        "features.values.list.element"
    ]

    def collect_vectors(df):
        return [
            row.features.toArray().tolist() for row in df.orderBy("row_id").collect()
        ]

    expected = collect_vectors(
        building.load_feature_model(str(tmp_path)).transform(prepared_df)
    )
    assert collect_vectors(spark.read.parquet(str(vectors_dir))) == expected
    duckdb_table = duckdb.read_parquet(f"{vectors_dir}/*.parquet").to_arrow_table()
    for table in (pq.read_table(vectors_dir), duckdb_table):
        features = table.sort_by("row_id")["features"].to_pylist()
        assert [vector["values"] for vector in features] == expected
