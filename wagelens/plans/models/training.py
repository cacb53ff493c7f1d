"""Training, comparing and tuning salary models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, stddev_pop

from wagelens.functions.postings import SALARY
from wagelens.functions.sampling import TEST, TRAIN, assign_fold
from wagelens.modeling.design import Design
from wagelens.modeling.fits import Fit
from wagelens.modeling.forest import ForestModel
from wagelens.modeling.linear import LinearModel, predict_by_fold
from wagelens.modeling.metrics import PREDICTION, evaluate
from wagelens.modeling.regression import DEFAULT_PENALTY, Regression, fit_ridge
from wagelens.modeling.vectors import fit_regressor
from wagelens.operators.checkpoints import releasing_checkpoints
from wagelens.operators.coding import CodeBook, code_column, build_code_book
from wagelens.operators.concurrency import run_concurrently
from wagelens.plans.features.inputs import (
    SALARY_DESIGN,
    count_rows,
    split_rows,
    filter_usable_rows,
)
from wagelens.plans.ingest.lenient import parse_prepared_table
from wagelens.sources.reports import write_report
from wagelens.sources.storage import join_path, read_text, write_text
from wagelens.sources.tables import save_table, staged

PENALTIES = (0.1, 1.0, 10.0, 100.0)

_MODEL_CLASSES = {"linear": LinearModel, "trees": ForestModel}
_MODEL_FOLDER = "model"
_KIND_FILE = "model/kind.txt"


def save_model(
    spark: SparkSession, model: LinearModel | ForestModel, output: str
) -> None:
    """Save a model to ``output/model``, with a metadata file recording its type."""
    model.save(join_path(output, _MODEL_FOLDER))
    kind = next(
        name
        for name, model_class in _MODEL_CLASSES.items()
        if isinstance(model, model_class)
    )
    write_text(spark, join_path(output, _KIND_FILE), kind)


def load_model(spark: SparkSession, output: str) -> LinearModel | ForestModel:
    """Load the model that ``save_model`` wrote to ``output``, for scoring prepared jobs."""
    model_class = _MODEL_CLASSES[read_text(spark, join_path(output, _KIND_FILE))]
    return model_class.load(spark, join_path(output, _MODEL_FOLDER))


def _with_metrics(rows: DataFrame, **metrics: float | None) -> DataFrame:
    return rows.withColumns(
        {name: lit(value).cast("double") for name, value in metrics.items()}
    )


def _evaluate_test_split(scored: DataFrame) -> Row:
    return evaluate(scored.filter(col("split") == TEST), SALARY).first()


def train(
    prepared: DataFrame,
    output: str,
    key: str = "row_id",
    design: Design = SALARY_DESIGN,
) -> DataFrame:
    """Fit a ridge regression on 80% of the observed salaries and evaluate it on the rest.

    Writes ``model`` and ``model.md`` to ``output``. Returns the usable jobs with their salary as
    ``label``, plus ``split``, ``prediction``, ``test_rmse`` and ``test_r2``.
    """
    spark = prepared.sparkSession
    rows = split_rows(prepared, key)
    model = fit_ridge(rows.filter(col("split") == TRAIN), design)
    scored, _ = run_concurrently(
        spark,
        lambda: _report_scores(model.predict(rows), count_rows(prepared, key), output),
        lambda: save_model(spark, model, output),
    )
    return scored


def train_on_vectors(
    lines: DataFrame, output: str, shrinkage: float = 0.05
) -> DataFrame:
    """Train and evaluate a model end to end from exported CSV lines, using ``pyspark.ml`` stages.

    Like ``train``, but fits on standardized feature vectors, with ``shrinkage`` as the penalty on
    that scale. Exported category codes can be arbitrary numbers, so they are first re-indexed from
    the training set. Writes ``model.md`` and ``predictions`` to ``output``.
    """
    spark = lines.sparkSession
    categories = SALARY_DESIGN.categories
    string_cols = {
        f"{name}_text": (col(name) + 0.0).cast("string") for name in categories
    }
    design = replace(SALARY_DESIGN, categories=tuple(map(code_column, string_cols)))
    input_cols = ["row_id", "salary_source", SALARY, *SALARY_DESIGN.features]
    with releasing_checkpoints(spark), staged(
        parse_prepared_table(lines).select(*input_cols)
    ) as prepared:
        rows = split_rows(prepared, "row_id").withColumns(string_cols)
        is_training = col("split") == TRAIN
        code_book = CodeBook.of(
            build_code_book(rows.filter(is_training), list(string_cols))
        )
        encoded = code_book.encode(rows, list(string_cols))
        salary_stddev = (
            rows.filter(is_training).agg(stddev_pop(SALARY)).first()[0] or 0.0
        )
        regressor = LinearRegression(regParam=shrinkage * salary_stddev)
        model = fit_regressor(encoded.filter(is_training), design, regressor)
        output_cols = ["row_id", SALARY, *SALARY_DESIGN.features, "split", PREDICTION]
        scored = save_table(
            model.transform(encoded).select(*output_cols), output, "predictions"
        )
        return _report_scores(scored, count_rows(prepared, "row_id"), output)


def _report_scores(scored: DataFrame, row_counts: DataFrame, output: str) -> DataFrame:
    spark = scored.sparkSession
    metrics, counts = run_concurrently(
        spark, lambda: _evaluate_test_split(scored), row_counts.first
    )
    sections = {
        "Rows": counts.asDict(),
        "Test": {"RMSE": metrics.rmse, "R-squared": metrics.r2},
    }
    write_report(spark, output, "model", "Salary model", sections)
    labelled = scored.withColumnRenamed(SALARY, "label")
    return _with_metrics(labelled, test_rmse=metrics.rmse, test_r2=metrics.r2)


def evaluate_regressor(
    prepared: DataFrame, regressor: Estimator | None = None, key: str = "row_id"
) -> DataFrame:
    """Train a ``pyspark.ml`` regressor on the feature vectors and evaluate it on both splits.

    Defaults to linear regression, with a small penalty because unused vector slots make the
    problem singular.
    """
    rows = split_rows(prepared, key)
    training = rows.filter(col("split") == TRAIN)
    model = fit_regressor(
        training, SALARY_DESIGN, regressor or LinearRegression(regParam=1.0)
    )
    return evaluate(model.transform(rows), SALARY, "split")


def compare(prepared: DataFrame, output: str, key: str = "row_id") -> DataFrame:
    """Train linear and random forest models on the same split; save the one with lower test RMSE.

    Writes ``model`` and ``comparison.md`` to ``output``. Returns one row per usable job and model.
    """
    spark = prepared.sparkSession
    rows = split_rows(prepared, key).select(
        key, "split", SALARY, *SALARY_DESIGN.features
    )
    regression = Regression(rows.filter(col("split") == TRAIN), SALARY_DESIGN)
    linear = regression.model(Fit(DEFAULT_PENALTY))
    # A forest cannot be fitted on an empty training set, so fall back to the constant linear model.
    has_training_rows = regression.summary.row_count > 0
    forest = (
        ForestModel.fit(regression.cells, SALARY, linear)
        if has_training_rows
        else linear
    )

    models = {"linear": linear, "trees": forest}
    scored = {name: model.predict(rows) for name, model in models.items()}
    linear_metrics, forest_metrics = run_concurrently(
        spark,
        lambda: _evaluate_test_split(scored["linear"]),
        lambda: _evaluate_test_split(scored["trees"]),
    )
    metrics_by_model = {"linear": linear_metrics, "trees": forest_metrics}
    best_name = min(
        metrics_by_model, key=lambda name: metrics_by_model[name].rmse or 0.0
    )

    save_model(spark, models[best_name], output)
    sections = {
        f"Model: {name}": {
            "RMSE": metrics.rmse,
            "R-squared": metrics.r2,
            "saved": name == best_name,
        }
        for name, metrics in metrics_by_model.items()
    }
    write_report(
        spark, output, "comparison", "Salary models on the test rows", sections
    )

    def build_model_results(name: str) -> DataFrame:
        model = lit(name).alias("model")
        label = col(SALARY).alias("label")
        predictions = scored[name].select(key, model, "split", label, PREDICTION)
        with_rmse = _with_metrics(predictions, test_rmse=metrics_by_model[name].rmse)
        return with_rmse.withColumn("is_best", lit(name == best_name))

    return build_model_results("linear").unionByName(build_model_results("trees"))


def tune(
    prepared: DataFrame,
    output: str,
    key: str = "row_id",
    penalties: Sequence[float] = PENALTIES,
    folds: int = 5,
) -> DataFrame:
    """Choose the ridge penalty by cross-validation, and save the model refitted with it.

    All candidates and folds are fitted from one pass over the jobs. Writes ``model`` and
    ``tuning.md`` to ``output``. Returns the out-of-fold prediction for each usable job.
    """
    spark = prepared.sparkSession
    rows = filter_usable_rows(prepared).withColumn("fold", assign_fold(key, folds))
    regression = Regression(rows, SALARY_DESIGN, "fold", folds)
    fits = {
        penalty: [Fit(penalty, hold_out=fold_id) for fold_id in range(folds)]
        for penalty in penalties
    }
    rmse_by_penalty = regression.rmse(fits)
    best_penalty = min(penalties, key=lambda penalty: rmse_by_penalty[penalty] or 0.0)

    save_model(spark, regression.model(Fit(best_penalty)), output)
    sections = {
        "Cross-validated RMSE": {
            f"penalty {penalty:g}": rmse_by_penalty[penalty] for penalty in penalties
        },
        "Saved model": {"penalty": best_penalty, "rows": regression.summary.row_count},
    }
    write_report(spark, output, "tuning", "Penalty of the salary model", sections)

    scored = predict_by_fold(regression.models(fits[best_penalty]), rows, "fold")
    return _with_metrics(
        scored, penalty=best_penalty, cv_rmse=rmse_by_penalty[best_penalty]
    ).select(key, "fold", col(SALARY).alias("label"), "penalty", PREDICTION, "cv_rmse")
