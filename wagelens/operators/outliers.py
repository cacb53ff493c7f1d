"""Outlier bounds for positive, right-skewed values, using iterative sigma clipping."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from wagelens.operators.checkpoints import checkpoint, measure
from wagelens.operators.joins import lookup

_STATE_COLUMNS = ("value_count", "rounds", "_centre")
_RESULT_COLUMNS = (
    "value_count",
    "kept_count",
    "rounds",
    "min_kept",
    "max_kept",
    "avg_kept",
)


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Iteratively remove outliers from each group's positive values until convergence.

    A value is an outlier if its logarithm is more than ``sigmas`` sample standard deviations from
    the mean logarithm of the group's remaining values. Returns one row per group with
    ``value_count``, ``kept_count``, ``rounds`` (the number of iterations that removed values),
    ``min_kept``, ``max_kept`` and ``avg_kept``.

    The input is scanned once to build a histogram. A group's inliers always form a single
    interval, so each iteration is one aggregation of the histogram over the unconverged groups.
    """
    if sigmas < 1:
        raise ValueError("With sigmas below 1, clipping can empty a group.")
    histogram_df = _build_log_histogram(df, keys, value_col)
    state = measure(histogram_df.groupBy(*keys).agg(*_initial_state_aggregates()))
    is_inlier = col("_log").between(col("_low"), col("_high"))
    inlier_aggs = _inlier_aggregates()
    next_interval = _next_interval(sigmas)
    while True:
        bounds_df = state.rows.filter("_unsettled").select(
            *keys, *_STATE_COLUMNS, "_low", "_high"
        )
        inliers_df = lookup(histogram_df, state.part(bounds_df), keys).filter(is_inlier)
        updated_df = (
            inliers_df.groupBy(*keys).agg(*inlier_aggs).withColumns(next_interval)
        )
        converged_df = state.rows.filter("NOT _unsettled")
        state = measure(updated_df.unionByName(converged_df, allowMissingColumns=True))
        if state.rows.filter("_unsettled").isEmpty():
            return state.rows.select(*keys, *_RESULT_COLUMNS)


def _build_log_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    value = col(value_col)
    positive_df = df.filter((value > 0) & (value < math.inf))
    counts_df = positive_df.groupBy(*keys, value.alias("_value")).agg(
        count("*").alias("_n")
    )
    return checkpoint(counts_df.withColumn("_log", log("_value")))


def _initial_state_aggregates() -> list[Column]:
    """Return the aggregate expressions for a group's initial state, before any clipping."""
    n, log_value = col("_n"), col("_log")
    return [
        F.sum(n).alias("value_count"),
        lit(0).alias("rounds"),
        (F.sum(n * log_value) / F.sum(n)).alias("_centre"),
        F.min(log_value).alias("_low"),
        F.max(log_value).alias("_high"),
        lit(True).alias("_unsettled"),
    ]


def _inlier_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a group's current inliers."""
    n, log_value = col("_n"), col("_log")
    # Compute moments about the previous mean to avoid catastrophic cancellation in the variance.
    deviation = log_value - col("_centre")
    return [
        *[first(name).alias(name) for name in _STATE_COLUMNS],
        F.sum(n).alias("kept_count"),
        F.min("_value").alias("min_kept"),
        F.max("_value").alias("max_kept"),
        (F.sum(n * col("_value")) / F.sum(n)).alias("avg_kept"),
        F.sum(n * deviation).alias("_sum"),
        F.sum(n * deviation * deviation).alias("_squares"),
        F.min(log_value).alias("_low"),
        F.max(log_value).alias("_high"),
    ]


def _next_interval(sigmas: float) -> dict[str, Column]:
    """Derive the next iteration's state from the output of ``_inlier_aggregates``.

    A group with a single distinct value is treated as converged.
    """
    low = col("_low")
    high = col("_high")
    inlier_count = col("kept_count")
    mean_shift = col("_sum") / inlier_count
    mean = col("_centre") + mean_shift
    variance = try_divide(col("_squares") - mean_shift * col("_sum"), inlier_count - 1)
    margin = when((low < high) & (variance > 0), sqrt(variance) * sigmas)
    has_outliers = coalesce((low < mean - margin) | (high > mean + margin), lit(False))
    return {
        "rounds": col("rounds") + has_outliers.cast("int"),
        "_centre": mean,
        "_low": greatest(low, mean - margin),
        "_high": least(high, mean + margin),
        "_unsettled": has_outliers,
    }
