"""Regression metrics as aggregate expressions, so they can be computed per group in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop

PREDICTION = "prediction"


def _mean_squared_error(label_col: str, prediction_col: str) -> Column:
    error = col(label_col) - col(prediction_col)
    return avg(error * error)


def rmse(label_col: str, prediction_col: str = PREDICTION) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(_mean_squared_error(label_col, prediction_col))


def r_squared(label_col: str, prediction_col: str = PREDICTION) -> Column:
    """Return an aggregate expression for R-squared; null if the label has zero variance."""
    return 1 - try_divide(
        _mean_squared_error(label_col, prediction_col), var_pop(label_col)
    )


def evaluate(predictions: DataFrame, label_col: str, *group_cols: str) -> DataFrame:
    """Compute ``row_count``, ``rmse`` and ``r2`` of the ``prediction`` column for each group."""
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        rmse(label_col).alias("rmse"),
        r_squared(label_col).alias("r2"),
    )
