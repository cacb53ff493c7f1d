"""Profile sections, computed on the raw table including duplicates and outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from wagelens.functions.postings import LEVEL, SALARY, WORK_TYPE, has_reversed_range
from wagelens.functions.times import from_epoch_millis, utc_month
from wagelens.operators import frequencies
from wagelens.operators.column_statistics import (
    percentiles,
    compute_statistic,
    violation_counts,
)
from wagelens.operators.quantiles import summarize
from wagelens.operators.ranking import top_n, with_row_number

TIME_COLUMNS = ("listed_time", "original_listed_time", "expiry")
ENGAGEMENT_COLUMNS = ("views", "applies")
NUMERIC_COLUMNS = ("min_salary", "max_salary", SALARY, *ENGAGEMENT_COLUMNS)
TOP_VALUES_LIMIT = 20

# Maps each categorical column to the number of top values to report.
CATEGORY_COLUMNS = {
    WORK_TYPE: 15,
    "work_type": 15,
    "pay_period": 15,
    "currency": 15,
    "application_type": 15,
    LEVEL: 15,
    "posting_domain": 15,
    "sponsored": 5,
}

# The columns shown for sample rows.
PREVIEW_COLUMNS = (
    "job_id",
    "company_name",
    "title",
    "location",
    WORK_TYPE,
    "pay_period",
    "min_salary",
    "max_salary",
    "currency",
    "work_type",
    "sponsored",
)


def preview(postings: DataFrame, count: int = 10) -> DataFrame:
    """Return the preview columns of the ``count`` rows with the lowest job IDs."""
    return top_n(postings.select(*PREVIEW_COLUMNS), ["job_id"], count)


def range_check() -> Column:
    """Build an aggregate that counts all rows and those with minimum salary above maximum."""
    return violation_counts(min_above_max=has_reversed_range())


def listed_month() -> Column:
    """Return the first day of the UTC listing month, or null for a missing or invalid time."""
    return utc_month(from_epoch_millis("listed_time")).alias("listed_month")


def engagement_percentiles(postings: DataFrame) -> DataFrame:
    """Return the 50th, 90th and 99th percentiles of views and applies as six rows."""
    return compute_statistic(postings, percentiles(ENGAGEMENT_COLUMNS))


def compute_salary_statistics(postings: DataFrame, *columns: str) -> DataFrame:
    """Compute annual salary count, mean, exact median and maximum by each of ``columns``."""
    postings_with_salary = postings.filter(isnotnull(SALARY))
    unpivoted = postings_with_salary.unpivot(
        SALARY, list(columns), "column_name", "value"
    )
    return summarize(unpivoted, ["column_name", "value"], SALARY)


def _select_column_statistics(statistics: DataFrame, column: str) -> DataFrame:
    return statistics.filter(col("column_name") == column).select(
        col("value").alias(column),
        "row_count",
        col("mean").alias("avg_salary"),
        col("median").alias("median_salary"),
        col("maximum").alias("max_salary"),
    )


def salary_by_work_type(statistics: DataFrame) -> DataFrame:
    """Rank the work types from ``compute_salary_statistics`` by non-null salary count."""
    order_by = [desc("row_count"), WORK_TYPE]
    ranked = with_row_number(
        _select_column_statistics(statistics, WORK_TYPE), [], order_by, "number"
    )
    position = (col("number") + 1).cast("int").alias("position")
    metric_columns = ["row_count", "avg_salary", "median_salary", "max_salary"]
    return ranked.select(WORK_TYPE, position, *metric_columns)


def top_paying_locations(
    statistics: DataFrame, min_rows: int = 200, count: int = TOP_VALUES_LIMIT
) -> DataFrame:
    """Return the top locations by mean salary from ``compute_salary_statistics``.

    Locations with fewer than ``min_rows`` non-null salaries are excluded.
    """
    eligible_locations = _select_column_statistics(statistics, "location").filter(
        col("row_count") >= min_rows
    )
    return top_n(
        eligible_locations.drop("max_salary"), [desc("avg_salary"), "location"], count
    )


def top_skill_tokens(postings: DataFrame, count: int = 30) -> DataFrame:
    """Return the most frequent tokens in the comma-separated skills descriptions."""
    tokens = frequencies.explode_phrases(postings, "skills_desc", "skill_token")
    top_tokens = frequencies.get_top_values(tokens, "skill_token", count)
    return top_tokens.withColumnRenamed("row_count", "token_count")
