"""Row and column selection from the prepared table for feature engineering and model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from wagelens.functions.postings import LEVEL, SALARY, WORK_TYPE, has_observed_salary
from wagelens.functions.sampling import TEST, TRAIN, assign_split
from wagelens.modeling.design import Design
from wagelens.operators.coding import code_column

# Maps each salary predictor to its input column.
FACTORS = {
    "state": code_column("state"),
    "work_type": code_column(WORK_TYPE),
    "title": code_column("title"),
    "level": code_column(LEVEL),
    "remote": "remote_allowed",
}

SALARY_DESIGN = Design(
    label=SALARY,
    categories=(FACTORS["state"], FACTORS["work_type"], FACTORS["title"]),
    numbers=(FACTORS["level"], FACTORS["remote"]),
)


def has_features() -> Column:
    """Check whether all of a row's input features are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in FACTORS.values()))


def filter_usable_rows(prepared: DataFrame) -> DataFrame:
    """Return the rows usable for training: those with an observed salary and no null features."""
    return prepared.filter(has_observed_salary() & has_features())


def split_rows(prepared: DataFrame, key: str) -> DataFrame:
    """Return the usable rows with a train/test ``split`` column, assigned before any fitting."""
    return filter_usable_rows(prepared).withColumn("split", assign_split(key))


def count_rows(prepared: DataFrame, key: str) -> DataFrame:
    """Return one row with the loaded, usable, training and test row counts."""
    is_usable = has_observed_salary() & has_features()
    split = assign_split(key)
    return prepared.agg(
        count("*").alias("rows_loaded"),
        count_if(is_usable).alias("rows_after_filter"),
        count_if(is_usable & (split == TRAIN)).alias("training_rows"),
        count_if(is_usable & (split == TEST)).alias("test_rows"),
    )
