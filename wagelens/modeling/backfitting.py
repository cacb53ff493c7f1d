"""Least squares for models with multiple categorical features too large to solve in memory.

Numeric and low-cardinality (narrow) features are solved jointly in memory. The effects of each
high-cardinality (wide) feature are then estimated as shrunken means of the partial residuals and
stored as a DataFrame. Alternating these steps (block coordinate descent) converges to the same
solution as solving the full system.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wagelens.modeling.cells import FOLD, SCATTER, WEIGHT, CellSummary
from wagelens.modeling.design import Design
from wagelens.modeling.fits import Fit
from wagelens.modeling.linear import LinearModel, effect_column, union_effects
from wagelens.modeling.metrics import PREDICTION
from wagelens.modeling.normal_equations import NormalEquations
from wagelens.operators.checkpoints import Measured, checkpoint, measure
from wagelens.operators.joins import lookup
from wagelens.sources.tables import staged

_NARROW_PART = "_narrow_part"
_FITTED = "_fitted"
_MOVE = "_move"

# Stop when a sweep changes the fitted values by less than this fraction of the label's stddev.
_TOLERANCE = 1e-9


class Backfitting:
    """Fits ``design`` to ``cells_df`` without collecting ``wide_cols`` to the driver."""

    def __init__(
        self,
        cells_df: DataFrame,
        design: Design,
        wide_cols: Sequence[str],
        summary: CellSummary,
    ) -> None:
        self._cells = cells_df
        self._design = design
        self._wide = wide_cols
        self._summary = summary
        self._centre = summary.mean_label
        self._models: dict[Fit, LinearModel] = {}

    def models(self, fits: Sequence[Fit]) -> list[LinearModel]:
        """Return the model for each fit, training and caching it on first use."""
        for fit in fits:
            if fit not in self._models:
                self._models[fit] = self._converge(fit)
        return [self._models[fit] for fit in fits]

    def squared_errors(self, fits: Sequence[Fit]) -> list[float]:
        """Return each model's sum of squared errors on its held-out fold, or all rows if none."""
        return [self._squared_error(fit) for fit in fits]

    def _squared_error(self, fit: Fit) -> float:
        cells_df = self._cells
        if fit.hold_out is not None:
            cells_df = cells_df.filter(col(FOLD) == fit.hold_out)
        residual = col(self._design.label) - col(PREDICTION)
        sse = F.sum(col(WEIGHT) * residual * residual + col(SCATTER))
        return self.models([fit])[0].predict(cells_df).agg(sse).first()[0] or 0.0

    def _converge(self, fit: Fit) -> LinearModel:
        wide_cols = [name for name in self._wide if name not in fit.without]
        zero_cols = {
            name: lit(0.0) for name in [*map(effect_column, wide_cols), _FITTED]
        }
        state_df = self._cells.filter(~col(FOLD).eqNullSafe(fit.hold_out)).withColumns(
            zero_cols
        )
        if not wide_cols:
            return self._fit_narrow(state_df, wide_cols, fit)

        with ExitStack() as stack:
            while True:
                model, next_state_df = self._sweep(state_df, wide_cols, fit)
                # The next state reads from the previous one, so write it before cleaning that up.
                with stack.pop_all():
                    state_df = stack.enter_context(staged(next_state_df))
                if self._has_settled(state_df):
                    return model

    def _sweep(
        self, state_df: DataFrame, wide_cols: Sequence[str], fit: Fit
    ) -> tuple[LinearModel, DataFrame]:
        """Refit the narrow features and then each wide feature, holding the others fixed."""
        narrow_model = self._fit_narrow(state_df, wide_cols, fit)
        state_df = narrow_model.predict(state_df, _NARROW_PART)
        fitted = sum(
            (col(effect_column(name)) for name in wide_cols), col(_NARROW_PART)
        )
        intercept = narrow_model.intercept
        effects = [narrow_model.effects]
        for name in wide_cols:
            effect_col = effect_column(name)
            partial_residual = col(self._design.label) - fitted + col(effect_col)
            effects_table, shift = _estimate_shrunken_effects(
                state_df.withColumn("_leftover", partial_residual), name, fit
            )
            weights_df = effects_table.rows.select(
                col("code").alias(name), col("weight").alias(effect_col)
            )
            state_df = lookup(
                state_df.drop(effect_col), effects_table.part(weights_df), [name]
            )
            state_df = state_df.withColumn(_NARROW_PART, col(_NARROW_PART) + shift)
            intercept += shift
            effects.append(effects_table)

        model = replace(
            narrow_model,
            intercept=intercept,
            categories=self._design.without(*fit.without).categories,
            effects=union_effects(effects),
        )
        return model, state_df.withColumns(
            {_MOVE: fitted - col(_FITTED), _FITTED: fitted}
        )

    def _fit_narrow(
        self, state_df: DataFrame, wide_cols: Sequence[str], fit: Fit
    ) -> LinearModel:
        design = self._design.without(*self._wide, *fit.without)
        partial_residual = col(design.label) - sum(
            col(effect_column(name)) for name in wide_cols
        )
        cells_df = state_df.groupBy(lit(0).alias(FOLD), *design.features).agg(
            F.sum(WEIGHT).alias(WEIGHT),
            (F.sum(col(WEIGHT) * partial_residual) / F.sum(WEIGHT)).alias(design.label),
            lit(0.0).alias(SCATTER),
        )
        equations = NormalEquations(
            cells_df, design, 1, self._centre, self._summary.largest(design)
        )
        return equations.models([Fit(fit.penalty, centred=fit.centred)])[0]

    def _has_settled(self, state_df: DataFrame) -> bool:
        weight = col(WEIGHT)
        delta = col(_MOVE)
        label = col(self._design.label)
        squared_deviation = weight * (label - self._centre) ** 2 + col(SCATTER)
        # The last term allows for floating-point error when the label is nearly constant.
        threshold_expr = F.sum(
            squared_deviation * _TOLERANCE**2 + weight * (label * 1e-12) ** 2
        )
        squared_change, threshold = state_df.agg(
            F.sum(weight * delta * delta), threshold_expr
        ).first()
        return squared_change is None or squared_change <= threshold


def _estimate_shrunken_effects(
    state_df: DataFrame, category_col: str, fit: Fit
) -> tuple[Measured, float]:
    """Fit one categorical feature to ``_leftover`` and return its effects and the intercept shift.

    The offset shared by all codes is subtracted first. In a centred model, this enforces a zero
    mean. Otherwise it is added directly to the unpenalized intercept, which alternating updates
    would do only very slowly.
    """
    count = col("count")
    residual_sum = col("total")
    sums_df = checkpoint(
        state_df.groupBy(category_col).agg(
            F.sum(WEIGHT).cast("double").alias("count"),
            F.sum(col(WEIGHT) * col("_leftover")).alias("total"),
        )
    )
    shrinkage = (count if fit.centred else lit(1.0)) / (count + fit.penalty)
    offset = (
        sums_df.agg(F.sum(shrinkage * residual_sum) / F.sum(shrinkage * count)).first()[
            0
        ]
        or 0.0
    )
    effects_df = sums_df.select(
        lit(category_col).alias("feature"),
        col(category_col).cast("double").alias("code"),
        ((residual_sum - count * offset) / (count + fit.penalty)).alias("weight"),
    )
    return measure(effects_df), 0.0 if fit.centred else offset
