"""Random forest regression for high-cardinality categorical features."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from wagelens.functions.sampling import SEED
from wagelens.modeling.cells import WEIGHT
from wagelens.modeling.linear import LinearModel, effect_column
from wagelens.modeling.metrics import PREDICTION
from wagelens.operators.checkpoints import checkpoint
from wagelens.operators.concurrency import run_concurrently
from wagelens.sources.storage import join_path

_INPUTS = "_tree_inputs"
_ADDITIVE = "_additive_estimate"
_MIN_PARTITIONS, _CELLS_PER_PARTITION = 4, 100_000


@dataclass(frozen=True)
class ForestModel:
    """A random forest that target-encodes each category code as its effect in a linear ``encoder``.

    Splitting on raw codes would need one bin per code and could not handle unseen codes. Effects
    order the codes by salary at any cardinality. The linear prediction is also a feature, which
    lets the trees focus on interactions.
    """

    encoder: LinearModel
    trees: RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        label_col: str,
        encoder: LinearModel,
        tree_count: int = 20,
        max_depth: int = 6,
        seed: int = SEED,
    ) -> "ForestModel":
        """Fit the forest on weighted ``cells`` aggregated from the training data of ``encoder``."""
        forest = RandomForestRegressor(
            featuresCol=_INPUTS,
            labelCol=label_col,
            weightCol=WEIGHT,
            numTrees=tree_count,
            maxDepth=max_depth,
            minInstancesPerNode=10,
            # Bootstrapping would drop all jobs in a cell at once, regardless of its weight. Tree
            # diversity comes from feature subsampling instead.
            bootstrap=False,
            seed=seed,
        )
        # Split candidates are sampled by row position, so partition and sort deterministically.
        features = [*encoder.categories, *encoder.slopes]
        num_partitions = _MIN_PARTITIONS + cells.count() // _CELLS_PER_PARTITION
        train_df = _assemble_features(cells, encoder).repartition(
            num_partitions, *features
        )
        return cls(
            encoder, forest.fit(checkpoint(train_df.sortWithinPartitions(*features)))
        )

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add the prediction as ``output_col``. Numeric features must not be null."""
        input_df = _assemble_features(df, self.encoder)
        return self.trees.transform(
            input_df, {self.trees.predictionCol: output_col}
        ).drop(_INPUTS)

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        run_concurrently(
            self.encoder.effects.rows.sparkSession,
            lambda: self.encoder.save(folder),
            lambda: self.trees.write().overwrite().save(join_path(folder, "trees")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ForestModel":
        """Load a model written by ``save``."""
        trees = RandomForestRegressionModel.load(join_path(folder, "trees"))
        return cls(LinearModel.load(spark, folder), trees)


def _assemble_features(df: DataFrame, encoder: LinearModel) -> DataFrame:
    effect_cols = [effect_column(name) for name in encoder.categories]
    encoded_df = encoder.with_effects(df)
    encoded_df = encoded_df.withColumn(
        _ADDITIVE, sum((encoded_df[c] for c in effect_cols), encoder.baseline())
    )
    input_cols = [*effect_cols, *sorted(encoder.slopes), _ADDITIVE]
    assembled_df = VectorAssembler(inputCols=input_cols, outputCol=_INPUTS).transform(
        encoded_df
    )
    return assembled_df.drop(*effect_cols, _ADDITIVE)
