"""Batch scoring to estimate salaries that are missing from postings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wagelens.functions.postings import IMPUTED
from wagelens.modeling.estimator import SalaryEstimator, extract_model_inputs
from wagelens.modeling.metrics import PREDICTION
from wagelens.modeling.regression import fit_ridge
from wagelens.plans.features.inputs import (
    FACTORS,
    SALARY_DESIGN,
    has_features,
    filter_usable_rows,
)
from wagelens.sources.storage import join_path
from wagelens.sources.tables import save_table


def estimate_imputed(
    prepared: DataFrame, output: str, key: str = "row_id"
) -> DataFrame:
    """Overwrite ``output/salary_estimates`` with a predicted salary for every imputed job.

    The model is trained on observed salaries only. Jobs with a missing factor get a null estimate.
    """
    model = fit_ridge(filter_usable_rows(prepared), SALARY_DESIGN)
    imputed = model.predict(prepared.filter(col("salary_source") == IMPUTED))
    estimates = imputed.select(
        key,
        FACTORS["state"],
        has_features().alias("has_features"),
        when(has_features(), col(PREDICTION)).alias("estimated_salary"),
    )
    return save_table(estimates, output, "salary_estimates")


def score_postings(postings: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score the raw postings with a saved estimator, overwriting ``output/predictions``."""
    estimator = SalaryEstimator.load(postings.sparkSession, model_path)
    scored = estimator.predict(extract_model_inputs(postings, "job_id").distinct())
    predictions = scored.select("job_id", "state", "stated_salary", PREDICTION)
    return save_table(predictions, output, "predictions")


def train_and_score(prepared: DataFrame, postings: DataFrame, output: str) -> DataFrame:
    """Fit an estimator on ``prepared``, save it to ``output/estimator``, and score ``postings``."""
    model_path = join_path(output, "estimator")
    SalaryEstimator.fit(prepared).save(model_path)
    return score_postings(postings, model_path, output)
