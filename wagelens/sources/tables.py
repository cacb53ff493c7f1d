"""Parquet I/O for declared input tables, job outputs and staging tables."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagelens import schemas
from wagelens.sources.storage import CreatedFolderTracker, join_path, new_run_folder

ROUTE_COLUMN = "table"


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet file or folder path of the input table ``name`` in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema."""
    return spark.read.schema(schema).parquet(str(path))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables declared in ``schemas.TABLES``."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``rows`` and read it back."""
    path = join_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def with_two_level_lists(rows: DataFrame) -> DataFrame:
    """Return ``rows`` configured to write arrays in Parquet's legacy two-level list format.

    The default format wraps every element in a group, which accounts for half the cost of writing
    a long array. Spark exposes this option only as a session setting, so the DataFrame is bound to
    a cloned session and other writes keep the default.
    """
    spark = rows.sparkSession
    view_name = f"wagelens_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        cloned_session = spark._jsparkSession.cloneSession()
        cloned_session.conf().set("spark.sql.parquet.writeLegacyFormat", "true")
        return DataFrame(cloned_session.table(view_name), spark)
    finally:
        spark.catalog.dropTempView(view_name)


def write_routed_tables(
    rows: DataFrame, route: Column, folder: str, name: str
) -> DataFrame:
    """Write each row to the table selected by ``route``, at ``folder/name/table=<route>``.

    The tables are written in one pass and committed together, so the input is computed once and
    a rerun overwrites all of them, including any that receive no rows. Returns the written rows.
    """
    path = join_path(folder, name)
    routed_df = rows.withColumn(ROUTE_COLUMN, route)
    writer = routed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(ROUTE_COLUMN).parquet(path)
    return read_parquet(rows.sparkSession, path, routed_df.schema).drop(ROUTE_COLUMN)


def read_routed_table(
    spark: SparkSession, path: str, route: str, schema: StructType
) -> DataFrame:
    """Read the ``schema`` columns of one table written to ``path`` by ``write_routed_tables``."""
    routed_schema = StructType(list(schema)).add(ROUTE_COLUMN, "string")
    return (
        read_parquet(spark, path, routed_schema)
        .where(col(ROUTE_COLUMN) == route)
        .drop(ROUTE_COLUMN)
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary staging table in the shared folder.

    Use for large intermediate results read by several steps: each benefits from column pruning,
    and losing an executor causes no recomputation. The table is deleted when the context exits.
    """
    spark = rows.sparkSession
    tracker = CreatedFolderTracker(spark)
    folder = new_run_folder(spark, "stage")
    tracker.create(folder)
    try:
        yield save_table(rows, folder, "rows")
    finally:
        tracker.discard()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_sql(spark: SparkSession, statement: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view named after its keyword, then run ``statement``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
