"""Top-N, row numbers, ranks and running totals that scale to large or skewed groups.

A window function sorts each group in a single task. The cumulative operators in this module
measure their input first. If a group is too large for one task, they range-partition the table
into slices so that the group spans multiple tasks. Running totals are then computed per slice and
offset by the group's total in the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from wagelens import settings
from wagelens.functions.columns import ColumnOrName
from wagelens.operators.checkpoints import Measured, checkpoint, measure
from wagelens.operators.joins import join_null_safe

BEFORE, TOTAL = "weight_before", "group_weight"

_SLICE = "_slice"
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(rows: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based ``position`` column first."""
    top_df = _to_single_slice(rows.orderBy(*order_by).limit(n))
    position = row_number().over(Window.partitionBy(_SLICE).orderBy(*order_by))
    return top_df.select(position.alias("position"), "*").drop(_SLICE)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    For small ``n``, Spark's window group limit optimization filters before the shuffle, so each
    task emits at most ``n`` rows per group. Above that threshold, rows are numbered in slices.
    """
    if n <= int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return rows.withColumn("position", position).filter(col("position") <= n)
    top_df = with_row_number(rows, keys, order_by, "position").filter(
        col("position") < n
    )
    return top_df.withColumn("position", col("position").cast("int") + 1)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: Column,
) -> DataFrame:
    """Add ``weight_before`` (sum over the group's preceding rows) and ``group_weight`` (total).

    ``order_by`` must be unique within each group, and weights must be non-negative.
    """
    slices = _SlicedTable(rows, keys, order_by)
    return slices.accumulate(slices.rows, keys, order_by, weight).drop(_SLICE)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row number per group. ``order_by`` must be unique within each group."""
    return (
        with_running_totals(rows, keys, order_by, lit(1))
        .withColumnRenamed(BEFORE, output_col)
        .drop(TOTAL)
    )


def rank_descending(
    rows: DataFrame, value_col: str, key: str, output_col: str
) -> DataFrame:
    """Add a descending rank: 1 plus the number of higher values, or null if the value is null.

    The unique ``key`` is a tiebreaker that lets tied rows span multiple slices. A row's rank is
    derived from its global row number minus its row number among rows with the same value.
    """
    order_by = [desc(value_col), asc(key)]
    slices = _SlicedTable(rows, [], order_by)
    numbered_df = slices.accumulate(
        slices.rows, [], order_by, lit(1)
    ).withColumnRenamed(BEFORE, "_place")
    tie_numbered_df = slices.accumulate(numbered_df, [value_col], [key], lit(1))
    rank = when(isnotnull(value_col), col("_place") - col(BEFORE) + 1)
    return tie_numbered_df.select(*rows.columns, rank.alias(output_col))


def _to_single_slice(small_df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so windows and aggregations need no shuffle."""
    return small_df.coalesce(1).withColumn(_SLICE, spark_partition_id())


class _SlicedTable:
    """A table whose groups are split, if needed, into slices small enough to sort in one task."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> None:
        table = measure(rows)
        max_sort_bytes = settings.SORT_BYTES.of(rows.sparkSession)
        self._ranges = None
        if table.total_bytes <= max_sort_bytes:
            self.rows = _to_single_slice(table.rows)
        elif keys and _estimate_max_group_bytes(table, keys) <= max_sort_bytes:
            self.rows = table.rows.withColumn(_SLICE, lit(0))
        else:
            # Range boundaries are sampled, so checkpoint to keep them consistent across reads.
            partitioned_df = table.rows.repartitionByRange(*keys, *order_by)
            self._ranges = checkpoint(
                partitioned_df.withColumn(_SLICE, spark_partition_id())
            )
            # Hash partitioning by slice ID would give some tasks several slices and others none.
            max_slice_id = self._ranges.agg(F.max(_SLICE)).first()[0]
            self.rows = self._ranges.repartitionById(max_slice_id + 1, _SLICE)

    def accumulate(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        weight: Column,
    ) -> DataFrame:
        """Add running totals to ``rows``, which must be ``self.rows`` plus any extra columns."""
        window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        preceding = (
            F.sum(weight).over(window.rowsBetween(start, Window.currentRow)) - weight
        )
        total = F.sum(weight).over(window.rowsBetween(start, end))
        if self._ranges is None:
            return rows.withColumns({BEFORE: preceding, TOTAL: total})

        # Only a slice's first and last groups can span other slices, so the broadcast has at most
        # two rows per slice.
        offsets_df = broadcast(_compute_slice_offsets(self._ranges, keys, weight))
        preceding = preceding + zeroifnull("_earlier")
        total = total + zeroifnull("_elsewhere")
        joined_df = join_null_safe(rows, offsets_df, [_SLICE, *keys], "left")
        return joined_df.withColumns({BEFORE: preceding, TOTAL: total}).drop(
            "_earlier", "_elsewhere"
        )


def _estimate_max_group_bytes(table: Measured, keys: Sequence[str]) -> int:
    # Hashes are cheaper to shuffle than keys, and a collision can only overestimate the size.
    group_counts_df = table.rows.groupBy(xxhash64(*keys)).count()
    return group_counts_df.agg(F.max("count")).first()[0] * table.widest_row_bytes


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    slice_weight = col("_own")
    group_window = Window.partitionBy(*keys)
    slice_totals_df = sliced_df.groupBy(_SLICE, *keys).agg(F.sum(weight).alias("_own"))
    return slice_totals_df.select(
        _SLICE,
        *keys,
        (F.sum(slice_weight).over(group_window.orderBy(_SLICE)) - slice_weight).alias(
            "_earlier"
        ),
        (F.sum(slice_weight).over(group_window) - slice_weight).alias("_elsewhere"),
    ).filter(col("_elsewhere") > 0)
