"""Sufficient statistics for least squares: rows grouped by feature values into weighted cells."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, var_pop

from wagelens.modeling.design import Design

FOLD = "_fold"
WEIGHT = "_weight"
SCATTER = "_scatter"


def aggregate_into_cells(
    df: DataFrame, design: Design, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per combination of features and ``group_cols``.

    The label column holds the cell mean, ``_weight`` the row count, and ``_scatter`` the sum of
    squared deviations from that mean, which is the irreducible error for these features.
    """
    count = F.count("*")
    return df.groupBy(*group_cols, *design.features).agg(
        count.alias(WEIGHT),
        avg(design.label).alias(design.label),
        (var_pop(design.label) * count).alias(SCATTER),
        F.min(design.label).alias("_lowest"),
        F.max(design.label).alias("_highest"),
    )


@dataclass(frozen=True)
class CellSummary:
    """Cell summary statistics needed to set up a solver."""

    cell_count: int
    row_count: int
    mean_label: float
    label_varies: bool
    code_counts: dict[str, int]

    @classmethod
    def of(cls, cells_df: DataFrame, design: Design) -> "CellSummary":
        """Summarize the output of ``aggregate_into_cells``."""
        cell_count, row_count, mean_label, label_varies, *cardinalities = cells_df.agg(
            F.count("*"),
            F.sum(WEIGHT),
            F.sum(col(WEIGHT) * col(design.label)) / F.sum(WEIGHT),
            F.min("_lowest") < F.max("_highest"),
            *[count_distinct(name) for name in design.categories],
        ).first()
        code_counts = dict(zip(design.categories, cardinalities, strict=True))
        return cls(
            cell_count,
            row_count or 0,
            mean_label or 0.0,
            bool(label_varies),
            code_counts,
        )

    def largest(self, design: Design) -> str | None:
        """Return the highest-cardinality categorical feature in ``design``, if there is one."""
        return max(design.categories, key=self.code_counts.get, default=None)
