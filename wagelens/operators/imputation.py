"""Median imputation for missing numeric values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from wagelens.operators.checkpoints import measure
from wagelens.operators.joins import lookup
from wagelens.operators.quantiles import compute_median, summarize

NOT_FILLED, ALL_ROWS = "original", "all"


def fill_with_median(df: DataFrame, column: str, exact: bool = True) -> DataFrame:
    """Fill a column's nulls with the median of its non-null values, if there are any."""
    median = lit(compute_median(df, column, exact))
    return df.withColumn(column, coalesce(column, median))


def fill_with_group_medians(
    df: DataFrame, column: str, groupings: Mapping[str, Sequence[str]], min_values: int
) -> DataFrame:
    """Fill a column's nulls with the exact median of the most specific eligible group.

    ``groupings`` maps names to grouping keys, ordered from finest to coarsest. Each null is filled
    from the first of its groups with at least ``min_values`` non-null values, falling back to the
    global median. ``filled_from`` records the source: the grouping's name, ``all`` for the global
    median, or ``original`` if the value was not imputed.
    """
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    is_global = col("_grouping") == ALL_ROWS
    expanded_df = _expand_grouping_sets(df, column, {**groupings, ALL_ROWS: ()}, keys)
    medians = measure(
        summarize(expanded_df, ["_grouping", *keys], column)
        .filter(is_global | (col("value_count") >= min_values))
        .select("_grouping", *keys, "median")
    )

    candidates = [col(column)]
    fill_source = when(isnotnull(column), NOT_FILLED)
    joined_df = df
    for name, grouping in groupings.items():
        median_col = f"_median_{name}"
        medians_df = medians.rows.filter(col("_grouping") == name)
        lookup_table = medians.part(
            medians_df.select(*grouping, col("median").alias(median_col))
        )
        joined_df = lookup(joined_df, lookup_table, grouping)
        candidates.append(col(median_col))
        fill_source = fill_source.when(isnotnull(median_col), name)
    candidates.append(medians.rows.filter(is_global).select("median").scalar())

    output_cols = {
        column: coalesce(*candidates),
        "filled_from": fill_source.otherwise(ALL_ROWS),
    }
    return joined_df.withColumns(output_cols).select(*df.columns, "filled_from")


def _expand_grouping_sets(
    df: DataFrame,
    column: str,
    groupings: Mapping[str, Sequence[str]],
    keys: Sequence[str],
) -> DataFrame:
    """Emit each non-null value once per grouping set, with null for keys outside that set."""
    grouping_structs = [
        struct(
            lit(name).alias("_grouping"),
            *[(col(key) if key in grouping else lit(None)).alias(key) for key in keys],
        )
        for name, grouping in groupings.items()
    ]
    return df.filter(isnotnull(column)).select(inline(array(*grouping_structs)), column)
