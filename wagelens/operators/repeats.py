"""Deduplication of wide tables with few duplicate keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull

from wagelens.operators.joins import lookup

_KEY_COUNT = "_copies"


def reduce_duplicates(
    df: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
) -> DataFrame:
    """Apply ``deduplicate`` to rows with a duplicate ``key``, leaving other rows unchanged.

    Duplicates are detected from the key column alone, so only their rows are shuffled in full.
    """
    counts_df = df.groupBy(key).agg(count("*").alias(_KEY_COUNT))
    flagged_df = lookup(df, counts_df.filter(col(_KEY_COUNT) > 1), [key])
    duplicates_df = flagged_df.filter(isnotnull(_KEY_COUNT)).drop(_KEY_COUNT)
    return (
        flagged_df.filter(isnull(_KEY_COUNT))
        .drop(_KEY_COUNT)
        .unionByName(deduplicate(duplicates_df))
    )
