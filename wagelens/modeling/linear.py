"""A fitted linear model that stores category weights in a DataFrame to support any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, zeroifnull

from wagelens.modeling.metrics import PREDICTION
from wagelens.operators.checkpoints import Measured, measure
from wagelens.operators.joins import lookup
from wagelens.sources.storage import join_path
from wagelens.sources.tables import read_parquet, save_table, create_small_dataframe

EFFECTS_SCHEMA = "feature string, code double, weight double"

_WEIGHTS_TABLE = "weights"
_WEIGHTS_SCHEMA = f"kind string, {EFFECTS_SCHEMA}"


def effect_column(category: str) -> str:
    """Return the column name for the contribution of ``category`` to the prediction."""
    return f"{category}_effect"


def union_effects(tables: Sequence[Measured]) -> Measured:
    """Union tables that have the same columns and combine their size bounds."""
    return Measured(
        reduce(DataFrame.unionByName, [table.rows for table in tables]),
        sum(table.total_bytes for table in tables),
        max(table.widest_row_bytes for table in tables),
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, a slope per numeric feature and an effect per code.

    ``effects`` has the columns ``feature``, ``code`` and ``weight``. A null or unseen category code
    contributes 0, which in a penalized model is the effect of an average code.
    """

    intercept: float
    slopes: Mapping[str, float]
    categories: tuple[str, ...]
    effects: Measured

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Add one ``<category>_effect`` column per category."""
        return _join_effects(df, self.effects, self.categories)

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add the prediction as ``output_col``; it is null only if a numeric feature is null."""
        return _sum_effects(
            self.with_effects(df), self.baseline(), self.categories, output_col
        )

    def baseline(self) -> Column:
        """Return the prediction excluding category effects."""
        terms = [col(feature) * slope for feature, slope in self.slopes.items()]
        return sum(terms, lit(self.intercept))

    def save(self, folder: str) -> None:
        """Save the model to ``folder`` as a single table, overwriting any existing model."""
        effects_df = self.effects.rows
        metadata = [
            ("intercept", None, None, self.intercept),
            *[("number", name, None, slope) for name, slope in self.slopes.items()],
            *[
                ("category", name, float(idx), None)
                for idx, name in enumerate(self.categories)
            ],
        ]
        weights_df = create_small_dataframe(
            effects_df.sparkSession, metadata, _WEIGHTS_SCHEMA
        ).unionByName(effects_df.withColumn("kind", lit("effect")))
        save_table(weights_df.hint("rebalance"), folder, _WEIGHTS_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load a model written by ``save``."""
        weights_df = read_parquet(
            spark, join_path(folder, _WEIGHTS_TABLE), _WEIGHTS_SCHEMA
        )
        is_effect = col("kind") == "effect"
        metadata = weights_df.filter(~is_effect).collect()
        categories = sorted(
            (row.code, row.feature) for row in metadata if row.kind == "category"
        )
        return cls(
            intercept=next(row.weight for row in metadata if row.kind == "intercept"),
            slopes={
                row.feature: row.weight for row in metadata if row.kind == "number"
            },
            categories=tuple(name for _, name in categories),
            effects=measure(weights_df.filter(is_effect).drop("kind")),
        )


def predict_by_fold(
    models: Sequence[LinearModel], df: DataFrame, fold_col: str
) -> DataFrame:
    """Add ``prediction`` in one pass, scoring each row with the model indexed by ``fold_col``."""
    fold_effects = [
        Measured(
            model.effects.rows.withColumn(fold_col, lit(fold_idx)),
            # Safe upper bound: one extra numeric column never doubles the row size.
            2 * model.effects.total_bytes,
            2 * model.effects.widest_row_bytes,
        )
        for fold_idx, model in enumerate(models)
    ]
    categories = models[0].categories
    joined_df = _join_effects(df, union_effects(fold_effects), categories, [fold_col])
    baseline = get(array(*[model.baseline() for model in models]), fold_col)
    return _sum_effects(joined_df, baseline, categories, PREDICTION)


def _join_effects(
    df: DataFrame,
    effects: Measured,
    categories: Sequence[str],
    join_keys: Sequence[str] = (),
) -> DataFrame:
    for category in categories:
        weights_df = effects.rows.filter(col("feature") == category).select(
            *join_keys,
            col("code").alias(category),
            col("weight").alias(effect_column(category)),
        )
        df = lookup(df, effects.part(weights_df), [*join_keys, category])
    return df.withColumns(
        {name: zeroifnull(name) for name in map(effect_column, categories)}
    )


def _sum_effects(
    df: DataFrame, baseline: Column, categories: Sequence[str], output_col: str
) -> DataFrame:
    effect_cols = [effect_column(category) for category in categories]
    return df.withColumn(output_col, sum(map(col, effect_cols), baseline)).drop(
        *effect_cols
    )
