"""CSV readers and writers that use a round-trip-safe dialect.

By default, Spark escapes quotes with a backslash and trims values on write. The first shifts
columns when other tools read the file and the second loses data, so both are disabled here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from wagelens.functions.columns import ColumnOrName
from wagelens.sources.storage import join_path

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the file size to bound the work per read task.
_ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header. Without a schema, an extra pass infers the types.

    A mismatched header raises an error instead of silently shifting columns, as does a record
    that does not match the given ``schema``. ``multi_line`` allows line breaks inside quoted
    fields, but limits parallelism to one task per file.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, header=True, enforceSchema=False, multiLine=multi_line
    )
    mode = "PERMISSIVE" if schema is None else "FAILFAST"
    return reader.csv(str(path), schema=schema, inferSchema=schema is None, mode=mode)


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as ``(line_id, file_name, line)``, the input of ``sources.csv_lines``.

    Spark assigns a file's splits in order, so IDs increase monotonically within each file.
    ``line_end`` sets the line separator; by default, any kind of line break ends a line.
    """
    return spark.read.text(str(path), lineSep=line_end).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line"),
    )


def _write(df: DataFrame, path: str, **options: object) -> str:
    # Override the comment character, or the writer quotes values that begin with "#".
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, lineSep="\n", comment="\0"
    )
    writer.options(**options).csv(path)
    return path


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite ``folder/name`` with fully quoted CSV files, including headers; return the path."""
    path = join_path(folder, name)
    return _write(
        df, path, header=True, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE
    )


def write_single_csv(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
    headed: bool = False,
) -> str:
    """Overwrite ``folder/name`` with a single sorted CSV file of ``columns``; return the path.

    Use only for summaries and samples: upstream stages run in parallel, but one task writes the
    file. ``headed`` adds a header and quotes every field; otherwise fields are quoted as needed.
    """
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by).select(*columns)
    return _write(
        sorted_df,
        join_path(folder, name),
        header=headed,
        quoteAll=headed,
        maxRecordsPerFile=0,
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, headed: bool = True
) -> DataFrame:
    """Read CSV files written by this module, failing on malformed records instead of using nulls."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, header=headed)


def read_single_csv(
    spark: SparkSession, path: str, schema: StructType | str, headed: bool = False
) -> DataFrame:
    """Read a file written by ``write_single_csv``, adding each record's 1-based ``position``."""
    position = (monotonically_increasing_id() + 1).alias("position")
    return read_export(spark, path, schema, headed).select(position, "*")
