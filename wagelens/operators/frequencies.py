"""Value frequency counts. Map-side partial aggregation makes them robust to data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    zeroifnull,
)

from wagelens.functions.columns import ColumnOrName, quoted
from wagelens.functions.text import each_phrase, strip
from wagelens.operators.ranking import top_n, top_n_per_group


def value_counts(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the ``row_count`` of each distinct value, including null."""
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def compute_group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per group, or the lowest if tied.

    Unlike ``mode``, this never holds all values of a group in one aggregation buffer.
    """
    counts_df = value_counts(df.filter(isnotnull(column)), *keys, column)
    mode = min_by(column, struct(-col("row_count"), column))
    return counts_df.groupBy(*keys).agg(mode.alias(column))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once, with ``row_count`` and ``duplicate_rows``."""
    duplicates_df = value_counts(df, key).filter(col("row_count") > 1)
    return duplicates_df.withColumn("duplicate_rows", col("row_count") - 1)


def summarize_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row: ``row_count``, ``distinct_keys`` and their difference, ``duplicate_rows``."""
    row_count = zeroifnull(F.sum("row_count"))
    distinct_count = count("*")
    return value_counts(df, key).agg(
        row_count.alias("row_count"),
        distinct_count.alias("distinct_keys"),
        (row_count - distinct_count).alias("duplicate_rows"),
    )


def get_top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return a column's ``n`` most frequent values, breaking ties by value with nulls first."""
    return top_n(value_counts(df, column), [desc("row_count"), column], n)


def count_column_values(
    df: DataFrame, columns: Sequence[str], **conditions: Column
) -> DataFrame:
    """Compute the ``row_count`` of each ``value``, cast to string, for ``columns`` in one pass.

    Each entry in ``conditions`` adds a column of the same name that counts the matching rows.
    """
    string_cols = [col(quoted(name)).cast("string") for name in columns]
    flags = [condition.alias(name) for name, condition in conditions.items()]
    long_df = df.select(*flags, *string_cols).unpivot(
        list(conditions), None, "column_name", "value"
    )
    return long_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count"),
        *[count_if(name).alias(name) for name in conditions]
    )


def get_top_values_from_counts(
    counts_df: DataFrame, limits: Mapping[str, int]
) -> DataFrame:
    """Return the most frequent values per column from the output of ``count_column_values``.

    ``limits`` maps each column name to the number of values to return.
    """
    order_by = [desc("row_count"), "value"]
    top_df = top_n_per_group(counts_df, ["column_name"], order_by, max(limits.values()))
    limit_by_column = map_from_arrays(lit(list(limits)), lit(list(limits.values())))
    return top_df.filter(col("position") <= limit_by_column[col("column_name")]).select(
        "column_name", "position", "value", "row_count"
    )


def explode_phrases(
    df: DataFrame, column: str, output_col: str, separator: str = ","
) -> DataFrame:
    """Explode a delimited string column into one row per non-blank item, trimmed and lowercased."""
    exploded_df = df.filter(isnotnull(column)).withColumn(
        column, each_phrase(column, separator)
    )
    phrases_df = exploded_df.withColumn(column, strip(column)).withColumnRenamed(
        column, output_col
    )
    return phrases_df.filter(col(output_col) != "")


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find all values that occur in at least ``min_support`` of a string column's non-null rows.

    The count error is at most ``max_error`` as a fraction of those rows, so values up to
    ``2 * max_error`` below ``min_support`` may also be returned. Fixed-size sketches avoid
    shuffling the long tail of rare values.
    """
    threshold = min_support - max_error
    # Upper bound on the number of values whose estimated frequency can reach the threshold.
    k = int(1 / (threshold - max_error)) + 1
    # A frequent-items sketch that tracks m items has an error below 3.5 / m of its input size.
    max_items_tracked = max(k, int(3.5 / max_error))
    long_df = df.unpivot([], [quoted(name) for name in columns], "column_name", "value")
    sketch = call_function("approx_top_k", col("value"), lit(k), lit(max_items_tracked))
    return (
        long_df.filter(isnotnull("value"))
        .groupBy("column_name")
        .agg(count("*").alias("value_total"), sketch.alias("top"))
        .select(
            "column_name", "value_total", inline("top").alias("value", "count_estimate")
        )
        .filter(col("count_estimate") >= col("value_total") * threshold)
        .select("column_name", "value", "value_total", "count_estimate")
    )
