"""Exact medians and approximate percentiles for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one buffer. This module
instead builds a histogram of value counts and finds the median from its cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, percentile_approx, when

from wagelens.functions.numbers import money_mean
from wagelens.operators.checkpoints import measure
from wagelens.operators.joins import lookup
from wagelens.operators.ranking import BEFORE, TOTAL, with_running_totals


def _build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and value, with cumulative non-null counts by ascending value."""
    histogram_df = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    weight = when(isnull(value_col), 0).otherwise(col("_rows"))
    preceding, total = col(BEFORE), col(TOTAL)
    is_median = (preceding * 2 < total) & ((preceding + weight) * 2 >= total)
    return with_running_totals(histogram_df, keys, [value_col], weight).withColumn(
        "_is_median", is_median
    )


def summarize(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean``, ``median`` and ``maximum`` per group.

    All statistics except ``row_count`` ignore nulls. The median is exact. For an even count it is
    the lower of the two middle values, so it is always an observed value.
    """
    return (
        _build_cumulative_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.max(TOTAL).alias("value_count"),
            money_mean(value_col, weight="_rows").alias("mean"),
            F.max(when(col("_is_median"), col(value_col))).alias("median"),
            F.max(value_col).alias("maximum"),
        )
    )


def compute_median(df: DataFrame, value_col: str, exact: bool = True) -> float | None:
    """Return a column's lower median, with a rank error of up to 0.01% if ``exact`` is false."""
    non_null_df = df.filter(isnotnull(value_col))
    if exact:
        return summarize(non_null_df, [], value_col).select("median").first()[0]
    return non_null_df.agg(percentile_approx(value_col, 0.5, 10_000)).first()[0]


def with_rank_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add within-group rank statistics for each row's non-null ``value_col``.

    Adds ``rank`` (1 plus the number of higher values), ``share_at_or_below`` and the group's
    ``median``. These are computed once per distinct value and joined back to avoid sorting ``df``.
    """
    cumulative_count = col(BEFORE) + col("_rows")
    total = col(TOTAL)
    rank_stats = measure(
        _build_cumulative_histogram(df, keys, value_col).select(
            *keys,
            value_col,
            (total - cumulative_count + 1).alias("rank"),
            (cumulative_count / total).alias("share_at_or_below"),
            "_is_median",
        )
    )
    medians_df = rank_stats.rows.filter("_is_median").select(
        *keys, col(value_col).alias("median")
    )
    ranked_df = lookup(df, rank_stats, [*keys, value_col]).drop("_is_median")
    return lookup(ranked_df, rank_stats.part(medians_df), keys)


def compute_percentile_bands(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute ``row_count`` and approximate percentiles (``p10``, ``p25``, ...) per group.

    Each percentile has a relative rank error of at most ``1 / accuracy``.
    """
    sketch = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], accuracy
    )
    bands = [
        sketch[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    non_null_df = df.filter(isnotnull(value_col))
    return non_null_df.groupBy(*keys).agg(count("*").alias("row_count"), *bands)
