"""In-memory and distributed normal equation blocks for the highest-cardinality feature.

Each row has only one code per categorical feature, so the feature's block is diagonal and can be
eliminated in closed form (a Schur complement). This only requires sums over its codes, which Spark
can compute at any cardinality. Both classes implement the same computation for any number of fits.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)

from wagelens import settings
from wagelens.modeling.cells import FOLD
from wagelens.modeling.fits import INTERCEPT, JITTER, Fit, Solution
from wagelens.modeling.linear import EFFECTS_SCHEMA
from wagelens.operators.checkpoints import (
    Measured,
    checkpoint,
    measure,
    create_measured_table,
)

# With more aggregates than this, Spark would disable code generation for the pass.
_MAX_FITS_PER_PASS = 32


class InMemoryBlock:
    """Diagonal block backed by a NumPy array.

    ``products[fold, i, n]`` is the cross-product of matrix column ``i`` with ``codes[n]``.
    """

    def __init__(
        self,
        spark: SparkSession,
        category_col: str | None,
        codes: np.ndarray,
        products: np.ndarray,
    ) -> None:
        self._spark = spark
        self._category = category_col
        self._codes = codes
        self._products = products

    def complements(self, fits: Sequence[Fit]) -> Iterator[np.ndarray]:
        """Yield each fit's Schur complement term, to subtract from the remaining cross-products."""
        for products, pivots in map(self._trained, fits):
            yield (products / pivots) @ products.T

    def error_changes(self, solutions: Sequence[Solution]) -> list[float]:
        """Return the change in each solution's sum of squared errors due to this feature."""
        sse_deltas = []
        for solution in solutions:
            eval_products = self._products[
                solution.fit.scored_folds(len(self._products))
            ].sum(axis=0)
            weights = self._weights(solution)
            sse_deltas.append(
                weights
                @ (
                    eval_products[INTERCEPT] * weights
                    - 2 * solution.residual @ eval_products
                )
            )
        return sse_deltas

    def effects(self, solutions: Sequence[Solution]) -> Iterator[Measured]:
        """Yield this feature's weights as an effects table for each solution."""
        for weights in map(self._weights, solutions):
            pairs = zip(self._codes.tolist(), weights.tolist(), strict=True)
            rows = [(self._category, *pair) for pair in pairs]
            yield create_measured_table(self._spark, rows, EFFECTS_SCHEMA)

    def _trained(self, fit: Fit) -> tuple[np.ndarray, np.ndarray]:
        products = self._products[fit.trained_folds(len(self._products))].sum(axis=0)
        counts = products[INTERCEPT]
        return products, counts + JITTER * counts.clip(1.0) + fit.penalty

    def _weights(self, solution: Solution) -> np.ndarray:
        products, pivots = self._trained(solution.fit)
        return solution.pull @ products / pivots


class DistributedBlock:
    """Diagonal block backed by a DataFrame.

    ``products_df`` holds the fold, ``code``, ``place`` (matrix column index) and ``total``. It is
    stored as one row per code with at most ``width`` entries, regardless of how many input rows
    have that code.
    """

    def __init__(
        self, category_col: str, products_df: DataFrame, num_folds: int, width: int
    ) -> None:
        self._category = category_col
        self._folds = num_folds
        self._width = width
        fold_totals = [
            expr(f"sum(if({FOLD} = {n}, total, 0))") for n in range(num_folds)
        ]
        entries_df = products_df.groupBy("code", "place").agg(
            array(*fold_totals).alias("totals")
        )
        sorted_entries = sort_array(collect_list(struct("place", "totals"))).alias(
            "entries"
        )
        self._codes = checkpoint(entries_df.groupBy("code").agg(sorted_entries))

    def complements(self, fits: Sequence[Fit]) -> Iterator[np.ndarray]:
        """Like ``InMemoryBlock.complements``, batching as many fits per pass as memory allows."""
        max_matrices = settings.DENSE_SOLVER_BYTES.of(self._codes.sparkSession) // (
            8 * self._width**2
        )
        batch_size = min(max(max_matrices, 1), _MAX_FITS_PER_PASS)
        for start in range(0, len(fits), batch_size):
            rows, columns, *sums = self._complement_entries(
                fits[start : start + batch_size]
            ).toArrow()
            for entries in sums:
                complement = np.zeros((self._width, self._width))
                complement[rows, columns] = complement[columns, rows] = entries
                yield complement

    def error_changes(self, solutions: Sequence[Solution]) -> list[float]:
        """Like ``InMemoryBlock.error_changes``, computed in a single pass."""
        sse_deltas = []
        for solution in solutions:
            folds = solution.fit.scored_folds(self._folds)
            weight = self._weight(solution)
            residual_sum = _weighted_sum(solution.residual, folds)
            sse_deltas.append(
                F.sum(weight * (_row_count_in_folds(folds) * weight - 2 * residual_sum))
            )
        return [delta or 0.0 for delta in self._codes.agg(*sse_deltas).first()]

    def effects(self, solutions: Sequence[Solution]) -> Iterator[Measured]:
        """Like ``InMemoryBlock.effects``, computed in a single pass."""
        weight_cols = {
            f"weight_{n}": self._weight(solution)
            for n, solution in enumerate(solutions)
        }
        weights_df = self._codes.withColumns(
            {"feature": lit(self._category), **weight_cols}
        )
        table = measure(weights_df.drop("entries"))
        for name in weight_cols:
            yield table.part(
                table.rows.select("feature", "code", col(name).alias("weight"))
            )

    def _complement_entries(self, fits: Sequence[Fit]) -> DataFrame:
        pivots = {f"pivot_{n}": self._pivot(fit) for n, fit in enumerate(fits)}
        upper_triangle_df = (
            self._codes.withColumns(pivots)
            .select("*", posexplode("entries").alias("at", "a"))
            .select(
                *pivots, "a", explode(F.slice("entries", 1, col("at") + 1)).alias("b")
            )
        )
        agg_exprs = []
        for fit, pivot in zip(fits, pivots, strict=True):
            a, b = (
                _sum_over_folds(col(side), fit.trained_folds(self._folds))
                for side in "ab"
            )
            agg_exprs.append(F.sum(a * b / col(pivot)).alias(pivot))
        index_cols = [col(f"{side}.place").alias(side) for side in "ab"]
        return upper_triangle_df.groupBy(*index_cols).agg(*agg_exprs)

    def _pivot(self, fit: Fit) -> Column:
        count = _row_count_in_folds(fit.trained_folds(self._folds))
        return count + JITTER * greatest(count, lit(1.0)) + fit.penalty

    def _weight(self, solution: Solution) -> Column:
        numerator = _weighted_sum(
            solution.pull, solution.fit.trained_folds(self._folds)
        )
        return numerator / self._pivot(solution.fit)


def _sum_over_folds(entry: Column, folds: Sequence[int]) -> Column:
    return sum((entry["totals"][fold] for fold in folds), lit(0.0))


def _row_count_in_folds(folds: Sequence[int]) -> Column:
    """Return a code's row count across ``folds``.

    Positional indexing is safe because every code has label and intercept entries that sort first.
    """
    return _sum_over_folds(col("entries")[INTERCEPT], folds)


def _weighted_sum(coefficients: np.ndarray, folds: Sequence[int]) -> Column:
    """Return the dot product of ``coefficients`` and a code's cross-products across ``folds``."""
    coef_array = expr(
        f"array({', '.join(f'{coef!r}D' for coef in coefficients.tolist())})"
    )
    return aggregate(
        "entries",
        lit(0.0),
        lambda acc, entry: acc
        + coef_array[entry["place"]] * _sum_over_folds(entry, folds),
    )
