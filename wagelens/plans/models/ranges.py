"""Salary prediction intervals with a target coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, avg, col, count, percentile_approx, sinh, when

from wagelens.functions.postings import SALARY, is_original_salary
from wagelens.functions.sampling import SEED, TEST, TRAIN, assign_fold, assign_split
from wagelens.modeling.design import Design
from wagelens.modeling.fits import Fit
from wagelens.modeling.linear import LinearModel, predict_by_fold
from wagelens.modeling.metrics import PREDICTION
from wagelens.modeling.regression import DEFAULT_PENALTY, Regression
from wagelens.operators.checkpoints import releasing_checkpoints
from wagelens.plans.features.inputs import FACTORS, has_features
from wagelens.sources.reports import write_report
from wagelens.sources.tables import save_table

_FOLDS = 5

# Factors have multiplicative effects on salary, so the label is asinh(salary / _UNIT). This
# behaves like a log transform for realistic salaries but is also defined at zero and below.
_UNIT = 1_000.0
_DESIGN = Design("log_pay", categories=tuple(FACTORS.values()))


def estimate_ranges(
    prepared: DataFrame, output: str, key: str = "row_id", coverage: float = 0.8
) -> DataFrame:
    """Return a prediction interval per job with all factors, overwriting ``output/salary_ranges``.

    The bounds are a ridge model's prediction plus quantiles of the out-of-fold training residuals
    (cross-conformal prediction). ``salary_ranges.md`` reports empirical coverage on the test set,
    which is held out from both fitting and calibration.
    """
    spark = prepared.sparkSession
    label = when(is_original_salary(), col(SALARY))
    split = when(label.isNotNull(), assign_split(key))
    jobs = prepared.filter(has_features()).withColumns({"label": label, "split": split})
    with releasing_checkpoints(spark):
        model, offsets = _fit(jobs.filter(col("split") == TRAIN), key, coverage)
        low, high = (sinh(col(PREDICTION) + offset) * _UNIT for offset in offsets)
        columns = [
            key,
            "label",
            "split",
            low.alias("salary_low"),
            high.alias("salary_high"),
        ]
        ranges = save_table(
            model.predict(jobs).select(*columns), output, "salary_ranges"
        )

    low = col("salary_low")
    high = col("salary_high")
    metrics = ranges.filter(col("split") == TEST).agg(
        count("*").alias("test_rows"),
        avg(col("label").between(low, high).cast("int")).alias("share_inside"),
        avg(high - low).alias("mean_width"),
    )
    write_report(spark, output, "salary_ranges", "Salary ranges", {"Test": metrics})
    return ranges


def _fit(
    training: DataFrame, key: str, coverage: float
) -> tuple[LinearModel, list[float]]:
    """Return the model fitted on all ``training`` jobs and the lower and upper bound offsets."""
    fold = assign_fold(key, _FOLDS, SEED + 1)
    log_pay = asinh(col("label") / _UNIT)
    rows = training.withColumns({"fold": fold, _DESIGN.label: log_pay})
    fits = [
        Fit(DEFAULT_PENALTY, hold_out=fold_id) for fold_id in (None, *range(_FOLDS))
    ]
    model, *fold_models = Regression(rows, _DESIGN, "fold", _FOLDS).models(fits)
    tail_prob = (1 - coverage) / 2
    residual = col(_DESIGN.label) - col(PREDICTION)
    offsets = percentile_approx(residual, [tail_prob, 1 - tail_prob])
    return model, predict_by_fold(fold_models, rows, "fold").agg(offsets).first()[
        0
    ] or [0.0, 0.0]
