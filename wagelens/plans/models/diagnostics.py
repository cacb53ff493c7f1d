"""Feature importance and linear model error analysis on all usable jobs (no train/test split)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wagelens.functions.postings import SALARY, is_remote, salary_tier
from wagelens.modeling.cells import WEIGHT
from wagelens.modeling.design import Design
from wagelens.modeling.fits import Fit
from wagelens.modeling.metrics import PREDICTION, rmse
from wagelens.modeling.regression import Regression
from wagelens.plans.features.inputs import FACTORS, SALARY_DESIGN, filter_usable_rows
from wagelens.sources.tables import create_small_dataframe


def _select_factors(prepared: DataFrame) -> DataFrame:
    factor_cols = [col(column).alias(name) for name, column in FACTORS.items()]
    return filter_usable_rows(prepared).select(SALARY, *factor_cols)


def mean_baselines(prepared: DataFrame) -> DataFrame:
    """Evaluate a leave-one-out group-mean salary baseline for each factor.

    Leaving a job out of a group of ``n`` scales its residual by ``n / (n - 1)``, so the errors can
    be derived from each group's variance without joining back to the jobs. A job in a singleton
    group is predicted by the mean of all other jobs.
    """
    jobs = _select_factors(prepared)
    moments = [
        count("*").alias("n"),
        avg(SALARY).alias("mean"),
        var_pop(SALARY).alias("variance"),
    ]
    global_stats = jobs.agg(struct(*moments)).scalar()
    factor_values = jobs.unpivot(SALARY, list(FACTORS), "factor", "value")
    group_stats = (
        factor_values.groupBy("factor", "value")
        .agg(*moments)
        .withColumn("all", global_stats)
    )

    n, total_n = col("n"), col("all.n")
    group_sse = n * col("variance") * (n / (n - 1)) ** 2
    singleton_sse = (
        (col("mean") - col("all.mean")) * try_divide(total_n, total_n - 1)
    ) ** 2
    mean_squared_error = F.sum(when(n > 1, group_sse).otherwise(singleton_sse)) / F.sum(
        n
    )
    metrics = group_stats.groupBy("factor").agg(
        F.sum(n).alias("row_count"),
        sqrt(mean_squared_error).alias("rmse"),
        (1 - try_divide(mean_squared_error, first("all.variance"))).alias("r2"),
    )
    factors = create_small_dataframe(
        prepared.sparkSession, [(name,) for name in FACTORS], "factor string"
    )
    return factors.join(metrics, "factor", "left").fillna({"row_count": 0})


def compute_group_importance(prepared: DataFrame) -> DataFrame:
    """Evaluate the least-squares model with all factors, then with each factor dropped in turn."""
    regression = Regression(filter_usable_rows(prepared), SALARY_DESIGN)
    row_count = regression.summary.row_count
    ablation_fits = {name: [Fit(without=(column,))] for name, column in FACTORS.items()}
    intercept_only = Fit(without=SALARY_DESIGN.features)
    rmse_by_ablation = regression.rmse(
        {"none": [Fit()], **ablation_fits, "all": [intercept_only]}
    )
    baseline_rmse = rmse_by_ablation.pop("all")
    metrics = [
        (
            name,
            row_count,
            model_rmse,
            1 - (model_rmse / baseline_rmse) ** 2 if baseline_rmse else None,
        )
        for name, model_rmse in rmse_by_ablation.items()
    ]
    schema = "left_out string, row_count bigint, rmse double, r2 double"
    return create_small_dataframe(prepared.sparkSession, metrics, schema)


def compute_error_by_segment(prepared: DataFrame, min_rows: int = 30) -> DataFrame:
    """Return mean actual and predicted salary and the least-squares RMSE per tier and level."""
    jobs = filter_usable_rows(prepared)
    predictions = Regression(jobs, SALARY_DESIGN).model(Fit()).predict(jobs)
    tier = salary_tier(SALARY).alias("salary_tier")
    level = col(FACTORS["level"]).cast("int").alias("level_code")
    segments = predictions.groupBy(tier, level).agg(
        count("*").alias("row_count"),
        avg(SALARY).alias("avg_salary"),
        avg(PREDICTION).alias("avg_prediction"),
        rmse(SALARY).alias("rmse"),
    )
    return segments.filter(col("row_count") >= min_rows)


def compute_pay_indices(prepared: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute pay relative to the mean per factor and code, controlling for the other factors.

    Effects are regularized by ``penalty`` so that rare codes stay near 1. Each factor's indices
    average 1 across jobs.
    """
    jobs = _select_factors(prepared).withColumn(
        "remote", is_remote("remote").cast("double")
    )
    regression = Regression(jobs, Design(SALARY, categories=tuple(FACTORS)))
    effects = regression.model(Fit(penalty, centred=True)).effects.rows
    codes = regression.cells.unpivot(WEIGHT, list(FACTORS), "feature", "code")
    counts = codes.groupBy("feature", "code").agg(F.sum(WEIGHT).alias("row_count"))
    return counts.join(effects, ["feature", "code"]).select(
        col("feature").alias("factor"),
        col("code").cast("int").alias("code"),
        "row_count",
        (1 + try_divide("weight", lit(regression.summary.mean_label))).alias(
            "pay_index"
        ),
    )
