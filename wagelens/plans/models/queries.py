"""Named queries that train, explain and apply salary models."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.plans import workflow
from wagelens.plans.models import diagnostics, ranges, scoring, training
from wagelens.sources.storage import new_run_folder
from wagelens.sources.tables import load_table, table_path


def _load_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prepared_jobs")


def postings_to_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable workflow from raw postings through reporting to an evaluated model."""
    output = new_run_folder(spark, "workflow")
    return workflow.run_workflow(spark, table_path(data_dir, "postings"), output)


def train_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regressor on 80% of the observed salaries; report RMSE and R-squared on the rest."""
    scored = training.train(
        _load_prepared(spark, data_dir), new_run_folder(spark, "train")
    )
    return scored.select(
        "row_id", "split", "label", "prediction", "test_rmse", "test_r2"
    )


def csv_to_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train/test feature vectors from exported CSV lines, then train and evaluate a model."""
    lines = load_table(spark, data_dir, "job_lines")
    output = new_run_folder(spark, "csv-model")
    return training.train_on_vectors(lines, output).withColumnRenamed(
        "row_id", "line_id"
    )


def evaluate_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder, scaler and linear regression pipeline, and evaluate it on both splits."""
    return training.evaluate_regressor(_load_prepared(spark, data_dir))


def compare_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train linear and tree-based models on the same split; save the one with lower test RMSE."""
    return training.compare(
        _load_prepared(spark, data_dir), new_run_folder(spark, "compare")
    )


def tune_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the linear model's penalty by five-fold cross-validation."""
    return training.tune(_load_prepared(spark, data_dir), new_run_folder(spark, "tune"))


def evaluate_mean_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate group-mean baselines, which show each factor's standalone predictive power."""
    return diagnostics.mean_baselines(_load_prepared(spark, data_dir))


def feature_group_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each factor's importance by refitting the linear model without it."""
    return diagnostics.compute_group_importance(_load_prepared(spark, data_dir))


def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the linear model over- and underestimates, by salary tier and level."""
    return diagnostics.compute_error_by_segment(_load_prepared(spark, data_dir))


def salary_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each state, work type, title, level and remote status on salary."""
    return diagnostics.compute_pay_indices(_load_prepared(spark, data_dir))


def predict_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace constant-imputed salaries with model predictions."""
    return scoring.estimate_imputed(
        _load_prepared(spark, data_dir), new_run_folder(spark, "estimates")
    )


def predict_salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an 80% prediction interval for each job's salary."""
    return ranges.estimate_ranges(
        _load_prepared(spark, data_dir), new_run_folder(spark, "ranges")
    )


def score_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the prepared table, then load it to score every raw posting."""
    postings = load_table(spark, data_dir, "postings")
    output = new_run_folder(spark, "score")
    return scoring.train_and_score(_load_prepared(spark, data_dir), postings, output)
