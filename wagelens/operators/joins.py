"""Null-safe joins and lookups that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, equal_null

from wagelens import settings
from wagelens.operators.checkpoints import Measured, checkpoint, measure

# Keys in less than 1 / _MAX_HOT_KEYS of the rows can be shuffled without significant skew.
_MAX_HOT_KEYS = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    df: DataFrame, table: DataFrame | Measured, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to a lookup ``table``, which must have at most one row per join key.

    Unmatched rows get nulls. The table is measured first and broadcast if it fits the size limit,
    which avoids shuffling ``df``. Otherwise, only the entries for hot keys are broadcast, and the
    remaining, non-skewed rows use a shuffle join.
    """
    measured = table if isinstance(table, Measured) else measure(table)
    if measured.fits_broadcast:
        return join_null_safe(df, broadcast(measured.rows), keys, "left")

    max_broadcast_rows = (
        settings.BROADCAST_BYTES.of(df.sparkSession) // measured.widest_row_bytes
    )
    hot_keys_df = _find_hot_keys(
        df, keys, at_most=min(max_broadcast_rows, _MAX_HOT_KEYS)
    )
    hot_lookup_df = broadcast(
        checkpoint(join_null_safe(hot_keys_df, measured.rows, keys, "left"))
    )
    non_skewed_df = join_null_safe(df, hot_lookup_df.select(*keys), keys, "left_anti")
    return join_null_safe(df, hot_lookup_df, keys).unionByName(
        join_null_safe(non_skewed_df, measured.rows, keys, "left")
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str], at_most: int) -> DataFrame:
    """Find keys in at least ``1 / at_most`` of the rows, which yields at most ``at_most`` keys."""
    counts_df = df.groupBy(*keys).agg(count("*").alias("_uses"))
    total_rows = counts_df.agg(F.sum("_uses")).scalar()
    return counts_df.filter(col("_uses") * float(at_most) >= total_rows).select(*keys)
