"""Shuffle-free, row-level cleaning steps that can be chained with ``DataFrame.transform``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wagelens.functions.columns import quoted
from wagelens.functions.numbers import parse_double
from wagelens.functions.text import UNKNOWN, clean_label
from wagelens.functions.times import from_epoch_millis


def fill_blanks(
    rows: DataFrame, columns: Sequence[str], default: str = UNKNOWN
) -> DataFrame:
    """Trim string columns and replace null or blank values with ``default``."""
    return rows.withColumns(
        {name: clean_label(quoted(name), default) for name in columns}
    )


def parse_numbers(
    rows: DataFrame, columns: Sequence[str], default: float | None = None
) -> DataFrame:
    """Parse string columns as doubles; values that are not finite decimals become ``default``."""
    fallback = lit(default)
    return rows.withColumns(
        {name: coalesce(parse_double(quoted(name)), fallback) for name in columns}
    )


def with_timestamps(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a timestamp ``<name>_ts`` for each column of epoch milliseconds."""
    return rows.withColumns(
        {f"{name}_ts": from_epoch_millis(quoted(name)) for name in columns}
    )


def filter_in_range(rows: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows where ``column`` is null or within the inclusive bounds."""
    value = col(quoted(column))
    return rows.filter(value.isNull() | value.between(low, high))
