"""Frequency-ordered label encoding, with pooling of rare labels.

``StringIndexer`` collects every label to the driver, which does not scale to free-text titles. A
code book keeps the mapping in a DataFrame instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    when,
    zeroifnull,
)

from wagelens.functions.columns import record
from wagelens.operators.checkpoints import Measured, checkpoint, measure
from wagelens.operators.joins import lookup
from wagelens.operators.ranking import with_row_number

OTHER_LABEL = "Other"
CODE_BOOK_SCHEMA = "column_name string, label string, job_count bigint, code bigint"

_CODE_BOOK_KEYS = ["column_name", "label"]


def code_column(column: str) -> str:
    """Return the name of the encoded column for ``column``."""
    return f"{column}_idx_num"


def extract_label_code_pairs(
    encoded_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Unpivot to ``(column_name, label, code)``, keeping duplicates and dropping nulls."""
    pairs = [
        record(column_name=lit(name), label=name, code=code_column(name))
        for name in columns
    ]
    return encoded_df.select(inline(array(*pairs))).dropna()


def build_code_book(
    df: DataFrame, columns: Sequence[str], min_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Build a code book of ``(column_name, label, job_count, code)`` for string ``columns``.

    Each column's labels are indexed from 0 by descending count, with ties in code point order.
    Labels below their column's threshold in ``min_counts`` are first pooled into ``Other``.
    """
    return _assign_codes(_pool_rare_counts(_count_labels(df, columns), min_counts))


def extend_code_book(
    code_book: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    min_counts: Mapping[str, int],
) -> DataFrame:
    """Append unseen labels to ``code_book``, continuing from each column's existing codes."""
    unseen_df = _count_labels(df, columns).join(code_book, _CODE_BOOK_KEYS, "left_anti")
    new_codes_df = _assign_codes(
        _pool_rare_counts(unseen_df, min_counts).join(
            code_book, _CODE_BOOK_KEYS, "left_anti"
        )
    )
    offsets_df = code_book.groupBy("column_name").agg(count("*").alias("_taken"))
    joined_df = lookup(new_codes_df, offsets_df, ["column_name"])
    code = col("code") + zeroifnull("_taken")
    return code_book.unionByName(joined_df.withColumn("code", code).drop("_taken"))


def _count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot([], list(columns), *_CODE_BOOK_KEYS)
    return unpivoted_df.groupBy(*_CODE_BOOK_KEYS).agg(count("*").alias("job_count"))


def _pool_rare_counts(
    counts_df: DataFrame, min_counts: Mapping[str, int] | None
) -> DataFrame:
    if not min_counts:
        return counts_df
    label = col("label")
    for column, min_count in min_counts.items():
        is_rare = (col("column_name") == column) & (col("job_count") < min_count)
        label = when(is_rare, OTHER_LABEL).otherwise(label)
    grouped = counts_df.groupBy("column_name", label.alias("label"))
    return grouped.agg(F.sum("job_count").alias("job_count"))


def _assign_codes(counts_df: DataFrame) -> DataFrame:
    return with_row_number(
        counts_df, ["column_name"], [desc("job_count"), "label"], "code"
    )


@dataclass(frozen=True)
class CodeBook:
    """A reusable ``(column_name, label, code)`` lookup table for label encoding."""

    entries: Measured

    @classmethod
    def of(cls, entries: DataFrame) -> "CodeBook":
        """Wrap the result of ``build_code_book``, or a saved copy of it."""
        return cls(measure(entries))

    def code_of(self, column: str, label: str) -> Column:
        """Return a label's code as a scalar subquery; null if it is not in the code book."""
        is_match = (col("column_name") == column) & (col("label") == label)
        return (
            self.entries.rows.filter(is_match)
            .select(col("code").cast("double"))
            .scalar()
        )

    def encode(
        self, df: DataFrame, columns: Sequence[str], pooled: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``<column>_idx_num`` for each of ``columns``.

        Unseen labels map to null, or to the code of ``Other`` in ``pooled`` columns.
        """
        for column in columns:
            code_col = code_column(column)
            codes_df = self.entries.rows.filter(col("column_name") == column).select(
                col("label").alias(column), col("code").cast("double").alias(code_col)
            )
            df = lookup(df.drop(code_col), self.entries.part(codes_df), [column])
            if column in pooled:
                df = df.withColumn(
                    code_col, coalesce(code_col, self.code_of(column, OTHER_LABEL))
                )
        return df


def pool_rare_labels(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Add the pooled label ``label_group`` and the row counts ``label_rows`` and ``group_rows``.

    Labels with fewer than ``min_count`` rows are pooled with any rows already labelled ``Other``.
    """
    is_pooled = (col("label_rows") < min_count) | col(column).eqNullSafe(OTHER_LABEL)
    counts_df = checkpoint(df.groupBy(column).agg(count("*").alias("label_rows")))
    pooled_count = counts_df.filter(is_pooled).agg(F.sum("label_rows")).scalar()
    # Most long-tail labels occur only once. Excluding them keeps the lookup table small.
    joined_df = lookup(df, counts_df.filter(col("label_rows") > 1), [column])
    return joined_df.fillna({"label_rows": 1}).withColumns(
        {
            "label_group": when(is_pooled, OTHER_LABEL).otherwise(col(column)),
            "group_rows": when(is_pooled, pooled_count).otherwise(col("label_rows")),
        }
    )
