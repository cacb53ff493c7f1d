"""Column expressions for job postings: state, experience level, remote work and salary."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    substring_index,
    try_element_at,
    when,
)

from wagelens.functions.columns import ColumnOrName, as_column
from wagelens.functions.text import UNKNOWN, clean_label, strip

SALARY = "normalized_salary"
WORK_TYPE = "formatted_work_type"
LEVEL = "formatted_experience_level"

# Categorical job columns that are encoded in the prepared table.
JOB_LABELS = ("title", "state", WORK_TYPE, LEVEL)

# Values of salary_source: stated in the posting, or imputed during preparation.
ORIGINAL, IMPUTED = "Original", "Imputed"

# Annual salaries outside these inclusive bounds almost always have the wrong pay period.
VALID_SALARY_RANGE = (10_000.0, 1_000_000.0)

# Salary tiers, and the lower bounds of the second and third tiers.
TIERS = ("Low", "Mid", "High")
TIER_BOUNDS = (60_000.0, 100_000.0)

# Pay periods per year, assuming 52 weeks of 40 hours.
PERIODS_PER_YEAR = {
    "YEARLY": 1,
    "MONTHLY": 12,
    "BIWEEKLY": 26,
    "WEEKLY": 52,
    "HOURLY": 2080,
}

# In rows shifted one column to the right, the experience level contains the remote flag.
MISALIGNED_LEVEL_VALUES = ("0.0", "1.0")


def state_of(location: ColumnOrName = "location") -> Column:
    """Extract the location's second comma-separated field, or the whole value if no comma."""
    return clean_label(substring_index(substring_index(location, ",", 2), ",", -1))


def clean_level(level: ColumnOrName = LEVEL) -> Column:
    """Trim the experience level, mapping missing values and remote flags to ``Unknown``."""
    stripped = strip(level)
    return when(~stripped.isin("", *MISALIGNED_LEVEL_VALUES), stripped).otherwise(
        UNKNOWN
    )


def is_remote(flag: ColumnOrName = "remote_allowed") -> Column:
    """Return whether the remote flag is 1. The result is never null."""
    return as_column(flag).eqNullSafe(1.0)


def is_original_salary() -> Column:
    """Return whether a prepared job's salary came from the posting rather than imputation."""
    return col("salary_source") == ORIGINAL


def has_observed_salary() -> Column:
    """Return whether a prepared job has a non-null salary that was not imputed."""
    return is_original_salary() & isnotnull(SALARY)


def salary_source(salary: ColumnOrName = SALARY) -> Column:
    """Return ``Imputed`` for a null salary awaiting imputation, otherwise ``Original``."""
    return when(isnull(salary), IMPUTED).otherwise(ORIGINAL)


def nullify_salary_outliers(
    salary: ColumnOrName = SALARY, bounds: tuple[float, float] = VALID_SALARY_RANGE
) -> Column:
    """Replace salaries outside the inclusive ``bounds`` with null."""
    salary = as_column(salary)
    return when(salary.between(*bounds), salary)


def salary_range_status(
    salary: ColumnOrName = SALARY, bounds: tuple[float, float] = VALID_SALARY_RANGE
) -> Column:
    """Classify a salary as ``no_salary``, ``too_low``, ``too_high`` or ``in_range``."""
    salary = as_column(salary)
    low, high = bounds
    return (
        when(salary.isNull(), "no_salary")
        .when(salary < low, "too_low")
        .when(salary > high, "too_high")
        .otherwise("in_range")
    )


def salary_tier(
    salary: ColumnOrName,
    bounds: Sequence[float] = TIER_BOUNDS,
    labels: Sequence[str] = TIERS,
) -> Column:
    """Bucket salaries into tiers with inclusive lower bounds. Nulls get the lowest tier."""
    salary = as_column(salary)
    tier = lit(labels[0])
    for bound, label in zip(bounds, labels[1:], strict=True):
        tier = when(salary >= bound, label).otherwise(tier)
    return tier


def has_reversed_range() -> Column:
    """Return whether a raw posting's minimum salary exceeds its maximum."""
    return col("min_salary") > col("max_salary")


def pay_per_period() -> Column:
    """Return a raw posting's ``med_salary``, falling back to the midpoint of its range."""
    return coalesce("med_salary", (col("min_salary") + col("max_salary")) / 2)


def annual_pay() -> Column:
    """Annualise a raw posting's pay; null if the amount is missing or the period is unknown."""
    periods_per_year = map_from_arrays(
        lit(list(PERIODS_PER_YEAR)), lit(list(PERIODS_PER_YEAR.values()))
    )
    return pay_per_period() * try_element_at(periods_per_year, col("pay_period"))
