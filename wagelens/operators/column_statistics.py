"""Column-level statistics.

Each statistic is an aggregate expression that returns an array of structs, one per result row.
Multiple statistics can therefore be computed in a single pass over the data. Use
``compute_statistic`` to evaluate one as a DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nanvl,
    percentile_approx,
    stddev_samp,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from wagelens.functions.columns import ColumnOrName, quoted, record
from wagelens.functions.numbers import safe_percent
from wagelens.functions.text import is_blank

_FLOAT_TYPES = (DoubleType, FloatType)

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


def compute_statistic(df: DataFrame, statistic: Column) -> DataFrame:
    """Compute one of this module's statistics over ``df``."""
    return df.agg(statistic.alias("entries")).select(inline("entries"))


def describe_schema(schema: StructType) -> dict[str, str]:
    """Map each column name to its data type and nullability."""
    return {
        field.name: field.dataType.simpleString()
        + (", nullable" if field.nullable else "")
        for field in schema
    }


def is_missing(field: StructField) -> Column:
    """Check whether a column's value is null, NaN or a blank string. The result is never null."""
    if isinstance(field.dataType, StringType):
        return coalesce(is_blank(quoted(field.name)), lit(True))
    return isnull(_nan_to_null(field))


def _nan_to_null(field: StructField) -> ColumnOrName:
    name = quoted(field.name)
    return nanvl(name, lit(None)) if isinstance(field.dataType, _FLOAT_TYPES) else name


def overview(schema: StructType) -> Column:
    """Return one row with ``row_count``, ``column_count`` and the sorted ``column_names``."""
    column_count = lit(len(schema))
    names = lit(", ".join(sorted(schema.names)))
    return array(
        record(row_count=count("*"), column_count=column_count, column_names=names)
    )


def missing_values(schema: StructType) -> Column:
    """Return ``position``, ``data_type``, ``missing_count`` and ``missing_percent`` per column."""
    data_types = [field.dataType.simpleString() for field in schema]
    return transform(
        array(*[count_if(is_missing(field)) for field in schema]),
        lambda missing_count, index: record(
            column_name=get(lit(schema.names), index),
            position=index + 1,
            data_type=get(lit(data_types), index),
            missing_count=missing_count,
            missing_percent=safe_percent(missing_count, count("*")),
        ),
    )


def numeric_summary(columns: Sequence[str]) -> Column:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each column."""

    def summarize_column(name: str) -> Column:
        column = quoted(name)
        return record(
            column_name=lit(name),
            value_count=count(column),
            mean=avg(column),
            stddev=stddev_samp(column),
            min_value=F.min(column),
            max_value=F.max(column),
        )

    return array(*map(summarize_column, columns))


def violation_counts(**rules: Column) -> Column:
    """Return one row with ``row_count`` and, per named rule, the count of rows where it is true."""
    counts = {name: count_if(rule) for name, rule in rules.items()}
    return array(record(row_count=count("*"), **counts))


def percentiles(
    columns: Sequence[str], levels: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> Column:
    """Compute approximate percentiles, with one row per column and percentile.

    Each result is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = [level / 100 for level in levels]
    entries = [
        record(
            column_name=lit(name),
            percentile=lit(level),
            value_count=count(quoted(name)),
            value=percentile_approx(quoted(name), probabilities, accuracy)[index],
        )
        for name in columns
        for index, level in enumerate(levels)
    ]
    return array(*entries)


def text_lengths(column: str) -> Column:
    """Return one row with a string column's ``non_null`` count and its mean and maximum length."""
    text = quoted(column)
    mean_length = avg(length(text))
    max_length = F.max(length(text))
    return array(
        record(non_null=count(text), mean_length=mean_length, max_length=max_length)
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` for each column.

    Null and NaN values are excluded.
    """
    # Hash the values because the HLL sketch ignores empty strings and does not support doubles.
    # Hashing inside the aggregate would bypass code generation, so do it beforehand.
    values = {field.name: _nan_to_null(field) for field in df.schema}
    hashed_df = df.withColumns(
        {
            name: when(isnotnull(value), xxhash64(value))
            for name, value in values.items()
        }
    )

    def aggregate_counts(name: str) -> Column:
        sketch = hll_sketch_agg(quoted(name), _DISTINCT_SKETCH_BITS)
        return record(
            column_name=lit(name),
            value_count=count(quoted(name)),
            distinct_estimate=hll_sketch_estimate(sketch),
        )

    return compute_statistic(hashed_df, array(*map(aggregate_counts, df.columns)))
