"""Exact least squares from cross-products (the Gram matrix).

Spark aggregates the cross-products once. Each model variant (a different penalty, an excluded
feature, a held-out fold) is then a small dense solve, and its error is computed from the same sums
without rescanning the data. The largest category is eliminated with a Schur complement before that
solve, so it can have any cardinality; see ``diagonal_blocks``.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, lit, posexplode, when

from wagelens.modeling.cells import FOLD, SCATTER, WEIGHT
from wagelens.modeling.design import Design
from wagelens.modeling.diagonal_blocks import InMemoryBlock, DistributedBlock
from wagelens.modeling.fits import (
    FIRST_FEATURE,
    INTERCEPT,
    LABEL,
    JITTER,
    Fit,
    Solution,
)
from wagelens.modeling.linear import EFFECTS_SCHEMA, LinearModel, union_effects
from wagelens.operators.checkpoints import checkpoint, create_measured_table
from wagelens.operators.joins import lookup

# Memory footprint of one collected cross-product and of one fitted model weight.
_PRODUCT_BYTES, _WEIGHT_BYTES = 32, 1024


def estimate_memory_bytes(
    cardinalities: Sequence[int], num_numeric: int, num_folds: int, num_cells: int
) -> int:
    """Return an upper bound on the equations' memory use, given each category's cardinality."""
    sizes = [*cardinalities, *[1] * (FIRST_FEATURE + num_numeric)]
    width = sum(sizes)
    num_products = num_folds * width + sum(
        min(num_folds * a * b, num_cells) for a, b in combinations(sizes, 2)
    )
    num_entries = num_folds * width * (width - max(cardinalities, default=0))
    return _PRODUCT_BYTES * num_products + 8 * num_entries + _WEIGHT_BYTES * width


def estimate_dense_memory_bytes(
    cardinalities: Sequence[int], num_numeric: int, num_folds: int
) -> int:
    """Return an upper bound on memory use when the largest category stays distributed."""
    width = (
        sum(cardinalities) - max(cardinalities, default=0) + FIRST_FEATURE + num_numeric
    )
    return num_folds * width * width * (_PRODUCT_BYTES // 2 + 8) + _WEIGHT_BYTES * width


class NormalEquations:
    """A least squares solver over per-fold cross-products of the label, intercept and features.

    ``largest_category`` is eliminated first, in Spark if ``distributed``. The caller must check
    the memory requirement. Labels are shifted by ``centre``, a value near their mean, to keep the
    sums of squares numerically stable.
    """

    def __init__(
        self,
        cells: DataFrame,
        design: Design,
        num_folds: int,
        centre: float,
        largest_category: str | None,
        distributed: bool = False,
    ) -> None:
        self._spark = cells.sparkSession
        self._design = design
        self._centre = centre
        self._largest = largest_category
        self._solutions: dict[Fit, Solution] = {}
        # Sort the largest category last, so it is term_b in all of its cross-products.
        self._features = sorted(
            design.features, key=lambda name: name == largest_category
        )
        block_term = FIRST_FEATURE + len(design.without(largest_category).features)

        products_df = _compute_cross_products(cells, design, self._features, centre)
        products_df = checkpoint(products_df) if distributed else products_df
        arrow_table = products_df.filter(
            col("term_b" if distributed else "term_a") < block_term
        ).toArrow()
        fold, term_a, code_a, term_b, code_b, total = (
            array.to_numpy() for array in arrow_table
        )
        if not np.isfinite(total).all():
            raise ValueError("The label and the features must be finite.")

        # Map each (term, code) to a matrix index. Numeric terms get one even for empty input.
        is_dense = term_b < block_term
        numeric_terms = [LABEL, INTERCEPT, *map(self._term_of, design.numbers)]
        terms = np.concatenate([term_a, term_b[is_dense], numeric_terms])
        codes = np.concatenate([code_a, code_b[is_dense], np.zeros(len(numeric_terms))])
        codes, code_idx = np.unique(codes, return_inverse=True)
        keys, key_idx = np.unique(terms * len(codes) + code_idx, return_inverse=True)
        self._terms = keys // len(codes)
        self._codes = codes[keys % len(codes)]
        idx_a = key_idx[: len(total)]
        idx_b = key_idx[len(total) : -len(numeric_terms)]
        self._products = np.zeros((num_folds, len(keys), len(keys)))
        for row, column in ((idx_a[is_dense], idx_b), (idx_b, idx_a[is_dense])):
            self._products[fold[is_dense], row, column] = total[is_dense]

        if distributed:
            border = products_df.filter(
                (col("term_a") < block_term) & (col("term_b") == block_term)
            )
            self._block = DistributedBlock(
                largest_category, self._with_places(border), num_folds, len(keys)
            )
        else:
            block_codes, block_idx = np.unique(code_b[~is_dense], return_inverse=True)
            border = np.zeros((num_folds, len(keys), len(block_codes)))
            border[fold[~is_dense], idx_a[~is_dense], block_idx] = total[~is_dense]
            self._block = InMemoryBlock(
                self._spark, largest_category, block_codes, border
            )

    def models(self, fits: Sequence[Fit]) -> list[LinearModel]:
        """Return a fitted model for each configuration in ``fits``."""
        solutions, models = self._solve_all(fits), []
        for (fit, weights, _), block_effects in zip(
            solutions, self._block.effects(solutions), strict=True
        ):
            design = self._design.without(*fit.without)
            dense_effects = [
                (name, float(self._codes[idx]), float(weights[idx]))
                for name in design.categories
                for idx in self._places_of(name)
            ]
            effects = [
                create_measured_table(self._spark, dense_effects, EFFECTS_SCHEMA)
            ]
            effects += [block_effects] if self._largest in design.categories else []
            intercept = float(weights[INTERCEPT] + self._centre)
            slopes = {
                name: weights[self._places_of(name)].item() for name in design.numbers
            }
            models.append(
                LinearModel(
                    intercept, slopes, design.categories, union_effects(effects)
                )
            )
        return models

    def squared_errors(self, fits: Sequence[Fit]) -> list[float]:
        """Return each model's sum of squared errors on its held-out fold, or all rows if none."""
        solutions, errors = self._solve_all(fits), []
        for solution, delta in zip(
            solutions, self._block.error_changes(solutions), strict=True
        ):
            gram = self._products[solution.fit.scored_folds(len(self._products))].sum(
                axis=0
            )
            errors.append(
                max(float(solution.residual @ gram @ solution.residual + delta), 0.0)
            )
        return errors

    def _term_of(self, feature: str) -> int:
        return FIRST_FEATURE + self._features.index(feature)

    def _places_of(self, feature: str) -> np.ndarray:
        return np.flatnonzero(self._terms == self._term_of(feature))

    def _with_places(self, border: DataFrame) -> DataFrame:
        keys = zip(self._terms.tolist(), self._codes.tolist(), strict=True)
        rows = [(*key, idx) for idx, key in enumerate(keys)]
        index_table = create_measured_table(
            self._spark, rows, "term_a int, code_a double, place int"
        )
        return lookup(border, index_table, ["term_a", "code_a"]).withColumnRenamed(
            "code_b", "code"
        )

    def _solve_all(self, fits: Sequence[Fit]) -> list[Solution]:
        unsolved = [fit for fit in dict.fromkeys(fits) if fit not in self._solutions]
        for fit, complement in zip(
            unsolved, self._block.complements(unsolved), strict=True
        ):
            self._solutions[fit] = self._solve(fit, complement)
        return [self._solutions[fit] for fit in fits]

    def _solve(self, fit: Fit, complement: np.ndarray) -> Solution:
        gram = self._products[fit.trained_folds(len(self._products))].sum(axis=0)
        counts = gram[INTERCEPT]
        identity = np.eye(len(self._terms))
        active = np.flatnonzero(
            ~np.isin(self._terms, [LABEL, *map(self._term_of, fit.without)])
        )
        categories = self._design.without(*fit.without).categories

        # Centring adds one zero-mean constraint per category, each with a Lagrange multiplier.
        centred = categories if fit.centred and counts[INTERCEPT] else ()
        constraints = np.zeros((len(centred), len(active)))
        # Each row is the linear combination giving an equation's entries for the largest category.
        border = np.vstack([identity[active], np.zeros((len(centred), len(identity)))])
        for row, name in enumerate(centred):
            constraints[row] = (
                (self._terms == self._term_of(name)) * counts / counts[INTERCEPT]
            )[active]
            border[len(active) + row, INTERCEPT] = (name == self._largest) / counts[
                INTERCEPT
            ]
        border *= self._largest in categories

        active_gram = gram[np.ix_(active, active)]
        active_gram += np.diag(
            JITTER * active_gram.diagonal().clip(1.0)
            + fit.penalty * (active != INTERCEPT)
        )
        lhs = np.block(
            [[active_gram, constraints.T], [constraints, np.zeros((len(centred),) * 2)]]
        )
        rhs = np.r_[gram[LABEL, active], np.zeros(len(centred))]
        correction = border @ complement
        coeffs = np.linalg.solve(
            lhs - correction @ border.T, rhs - correction[:, LABEL]
        )
        back_sub_coeffs = (
            identity[LABEL] * (self._largest in categories) - coeffs @ border
        )
        return Solution(fit, coeffs[: len(active)] @ identity[active], back_sub_coeffs)


def _compute_cross_products(
    cells: DataFrame, design: Design, features: Sequence[str], centre: float
) -> DataFrame:
    """Return the Gram matrix's upper triangle as ``(fold, term_a, code_a, term_b, code_b, total)``.

    Each cell has one non-zero entry per term, so the number of products per cell is independent of
    cardinality.
    """
    zero, one = lit(0.0), lit(1.0)
    terms = [
        (name, one) if name in design.categories else (zero, name) for name in features
    ]
    codes, values = zip(
        (zero, col(design.label) - centre), (zero, one), *terms, strict=True
    )
    entries = arrays_zip(F.array(*codes).alias("code"), F.array(*values).alias("value"))
    pairs_df = (
        cells.select(FOLD, WEIGHT, SCATTER, entries.alias("entries"))
        .select("*", posexplode("entries").alias("term_a", "a"))
        .select("*", posexplode("entries").alias("term_b", "b"))
        .filter("term_a <= term_b")
    )
    scatter = when(col("term_b") == LABEL, col(SCATTER)).otherwise(0.0)
    product = col(WEIGHT) * col("a.value") * col("b.value") + scatter
    return pairs_df.groupBy(
        FOLD,
        "term_a",
        col("a.code").alias("code_a"),
        "term_b",
        col("b.code").alias("code_b"),
    ).agg(F.sum(product).alias("total"))
