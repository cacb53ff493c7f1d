"""Full-scan schema inference for CSV files loaded as a DataFrame of lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

from wagelens.functions.csv_fields import drop_quotes, split_lenient
from wagelens.functions.numbers import parse_as, parse_double, parse_integer
from wagelens.operators.checkpoints import checkpoint
from wagelens.sources.csv_lines import (
    get_data_lines,
    get_file_headers,
    get_header_positions,
    parse_raw_columns,
)

# Ordered from narrowest to widest, so a column takes the highest-ranked type among its values.
_TYPES = (IntegerType(), LongType(), DoubleType(), StringType())
_INT, _BIGINT, _DOUBLE, _STRING = range(len(_TYPES))


def _infer_type_rank(column_name: str) -> Column:
    integer_value = parse_integer(column_name)
    return (
        when(isnull(parse_double(column_name)), _STRING)
        .when(isnull(integer_value), _DOUBLE)
        .when(integer_value.between(-(2**31), 2**31 - 1), _INT)
        .otherwise(_BIGINT)
    )


def _infer_column_type_ranks(
    lines_df: DataFrame,
    headers_df: DataFrame,
    group_key: str,
    skipped: Sequence[str] = (),
) -> DataFrame:
    """Compute ``non_null_count`` and the highest type rank (``width``) per group and header column.

    ``group_key`` is ``file_name`` or ``layout``. Values in the ``skipped`` columns are ignored.
    """
    data_df = get_data_lines(
        lines_df, headers_df, get_header_positions(skipped, drop_quotes)
    )
    ranks_df = (
        data_df.select(
            group_key,
            "_positions",
            posexplode(split_lenient("line")).alias("at", "field"),
        )
        .withColumn("value", drop_quotes("field"))
        .filter(~array_contains("_positions", col("at")) & (col("value") != ""))
        .groupBy(group_key, "at")
        .agg(
            F.max(_infer_type_rank("value")).alias("width"),
            count("*").alias("non_null_count"),
        )
    )
    column_names = posexplode(transform(split_lenient("header"), drop_quotes))
    distinct_headers_df = headers_df.groupBy(group_key, "header").agg(
        F.min("file_name").alias("first_file")
    )
    columns_df = distinct_headers_df.select(
        group_key, "first_file", column_names.alias("at", "column_name")
    )
    return columns_df.join(ranks_df, [group_key, "at"], "left")


def infer_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the ``position``, name, ``inferred_type`` and ``non_null_count`` per file and column.

    The inferred type is the narrowest of int, bigint, double and string that fits all of the
    column's values in that file. Empty columns default to string.
    """
    type_names = lit([data_type.simpleString() for data_type in _TYPES])
    return _infer_column_type_ranks(
        lines_df, checkpoint(get_file_headers(lines_df)), "file_name"
    ).select(
        "file_name",
        (col("at") + 1).alias("position"),
        "column_name",
        get(type_names, coalesce("width", lit(_STRING))).alias("inferred_type"),
        zeroifnull("non_null_count").alias("non_null_count"),
    )


def read_with_inferred_schema(
    lines_df: DataFrame, type_overrides: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Parse all files into one DataFrame, inferring each column's type from all of its values.

    The schema is the union of all header columns, in order of first appearance. Columns in
    ``type_overrides`` are always included and use the given type; values that cannot be cast
    become null.
    """
    headers_df = checkpoint(get_file_headers(lines_df))
    column_stats = (
        _infer_column_type_ranks(
            lines_df, headers_df, "layout", skipped=list(type_overrides or {})
        )
        .groupBy("column_name")
        .agg(
            F.max("width").alias("width"),
            F.min(struct("first_file", "at")).alias("place"),
        )
        .collect()
    )
    types = {
        column.column_name: _TYPES[_STRING if column.width is None else column.width]
        for column in sorted(
            column_stats, key=lambda column: (column.place, column.column_name)
        )
    }
    types.update(type_overrides or {})
    aliases = {name: f"_column_{index}" for index, name in enumerate(types)}
    columns = [
        parse_as(aliases[name], data_type).alias(name)
        for name, data_type in types.items()
    ]
    return parse_raw_columns(lines_df, aliases, headers_df).select(*columns)
