"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagelens import schemas, settings

# Spark config that forces even tiny inputs through the large-data code paths.
LARGE_DATA_CONF = {
    settings.BROADCAST_BYTES.key: "1500",
    settings.SORT_BYTES.key: "0",
    settings.SOLVER_BYTES.key: "0",
    settings.ROWS_PER_BUCKET.key: "100",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(records: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from ``records`` using ``schema``; missing fields are null."""
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, records: list[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from ``records`` via ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all five tables as Parquet and return the directory; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of plain tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us"))
        if pa.types.is_list(column.type):
            return column.cast(pa.list_(column.type.value_type))
        return column

    return pa.table(
        [normalize_column(column) for column in table.columns], names=table.column_names
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), [
        f"{value:+.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
