"""Single-pass linear regression on categorical and numeric features.

``pyspark.ml``'s ``LinearRegression`` rescans the data for every model variant, keeps all weights in
one process and cannot centre effects. These limits make it unsuitable for cross-validation, feature
importance and free-text titles.
"""

import math
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wagelens import settings
from wagelens.modeling.backfitting import Backfitting
from wagelens.modeling.cells import FOLD, CellSummary, aggregate_into_cells
from wagelens.modeling.design import Design
from wagelens.modeling.fits import Fit
from wagelens.modeling.linear import LinearModel
from wagelens.modeling.normal_equations import (
    NormalEquations,
    estimate_dense_memory_bytes,
    estimate_memory_bytes,
)
from wagelens.operators.checkpoints import checkpoint

# L2 penalty: shrinks a code's effect as if it had this many extra rows at the average salary.
DEFAULT_PENALTY = 1.0


class Regression:
    """Fits any number of variants of a linear model from a single pass over ``rows``.

    The label and features must not be null. ``fold`` optionally names a column of fold indices
    from 0 to ``num_folds - 1``, any of which a fit can hold out. ``wide`` lists the categories
    whose cardinality is too high to fit in memory. They stay distributed, which changes where the
    computation runs but not its result.
    """

    def __init__(
        self,
        rows: DataFrame,
        design: Design,
        fold: str | None = None,
        num_folds: int = 1,
    ) -> None:
        with_fold_df = rows.withColumn(FOLD, col(fold) if fold else lit(0))
        self.design = design
        self.cells = checkpoint(aggregate_into_cells(with_fold_df, design, [FOLD]))
        self.summary = CellSummary.of(self.cells, design)
        self.wide = self._too_wide_categories(num_folds)

        centre = self.summary.mean_label
        largest_category = self.summary.largest(design)
        self._solver = (
            Backfitting(self.cells, design, self.wide, self.summary)
            if len(self.wide) > 1
            else NormalEquations(
                self.cells, design, num_folds, centre, largest_category, bool(self.wide)
            )
        )

    def model(self, fit: Fit) -> LinearModel:
        """Return the fitted model for the configuration ``fit``."""
        return self.models([fit])[0]

    def models(self, fits: Sequence[Fit]) -> list[LinearModel]:
        """Return a fitted model for each configuration in ``fits``, solved as one batch."""
        return self._solver.models(fits)

    def squared_errors(self, fits: Sequence[Fit]) -> list[float]:
        """Return each model's sum of squared errors on its held-out fold, or all rows if none."""
        return (
            self._solver.squared_errors(fits)
            if self.summary.label_varies
            else [0.0] * len(fits)
        )

    def rmse(
        self, candidates: Mapping[Hashable, Sequence[Fit]]
    ) -> dict[Hashable, float | None]:
        """Return each candidate's RMSE. Together, its fits must score every row exactly once."""
        if not self.summary.row_count:
            return dict.fromkeys(candidates)
        all_fits = [fit for fits in candidates.values() for fit in fits]
        errors = dict(zip(all_fits, self.squared_errors(all_fits), strict=True))
        return {
            name: math.sqrt(sum(map(errors.get, fits)) / self.summary.row_count)
            for name, fits in candidates.items()
        }

    def _too_wide_categories(self, num_folds: int) -> list[str]:
        spark = self.cells.sparkSession
        num_numeric = len(self.design.numbers)
        names = sorted(self.design.categories, key=self.summary.code_counts.get)
        cardinalities = [self.summary.code_counts[name] for name in names]
        can_solve_dense = estimate_dense_memory_bytes(
            cardinalities, num_numeric, num_folds
        ) <= settings.DENSE_SOLVER_BYTES.of(spark)
        min_in_memory = max(len(cardinalities) - 1, 0) * can_solve_dense
        memory_limit = settings.SOLVER_BYTES.of(spark)
        while (
            len(cardinalities) > min_in_memory
            and estimate_memory_bytes(
                cardinalities, num_numeric, num_folds, self.summary.cell_count
            )
            > memory_limit
        ):
            cardinalities.pop()
        return names[len(cardinalities) :]


def fit_ridge(
    rows: DataFrame, design: Design, penalty: float = DEFAULT_PENALTY
) -> LinearModel:
    """Fit a ridge regression for prediction, regularized to avoid overfitting rare codes."""
    return Regression(rows, design).model(Fit(penalty))
