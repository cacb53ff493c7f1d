"""Named queries that profile the raw postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from wagelens.functions.postings import SALARY, WORK_TYPE, state_of
from wagelens.functions.times import month_label
from wagelens.operators import column_statistics, frequencies
from wagelens.operators.cleaning import with_timestamps
from wagelens.operators.column_statistics import compute_statistic
from wagelens.operators.quantiles import compute_percentile_bands
from wagelens.plans.profile import sections
from wagelens.plans.profile.report import write_profile
from wagelens.sources.storage import new_run_folder
from wagelens.sources.tables import load_table


def _load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "postings")


def profile_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report and return its summary metrics."""
    return write_profile(
        _load_postings(spark, data_dir), new_run_folder(spark, "profile")
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names."""
    postings = _load_postings(spark, data_dir)
    return compute_statistic(postings, column_statistics.overview(postings.schema))


def preview_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the first ten postings."""
    return sections.preview(_load_postings(spark, data_dir))


def epoch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the listing, original listing and expiry epoch times to timestamps."""
    epoch_times = _load_postings(spark, data_dir).select(
        "job_id", *sections.TIME_COLUMNS
    )
    return with_timestamps(epoch_times, sections.TIME_COLUMNS).drop(
        *sections.TIME_COLUMNS
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its missing value count and rate."""
    postings = with_timestamps(_load_postings(spark, data_dir), sections.TIME_COLUMNS)
    return compute_statistic(
        postings, column_statistics.missing_values(postings.schema)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the job IDs that occur more than once."""
    return frequencies.find_duplicate_keys(_load_postings(spark, data_dir), "job_id")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent values of the eight categorical columns."""
    value_counts = frequencies.count_column_values(
        _load_postings(spark, data_dir), list(sections.CATEGORY_COLUMNS)
    )
    return frequencies.get_top_values_from_counts(
        value_counts, sections.CATEGORY_COLUMNS
    )


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 locations with the most postings."""
    return frequencies.get_top_values(
        _load_postings(spark, data_dir), "location", sections.TOP_VALUES_LIMIT
    )


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 company names with the most postings."""
    return frequencies.get_top_values(
        _load_postings(spark, data_dir), "company_name", sections.TOP_VALUES_LIMIT
    )


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 job titles with the most postings."""
    return frequencies.get_top_values(
        _load_postings(spark, data_dir), "title", sections.TOP_VALUES_LIMIT
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the salary and engagement columns: count, mean, standard deviation and range."""
    summary = column_statistics.numeric_summary(sections.NUMERIC_COLUMNS)
    return compute_statistic(_load_postings(spark, data_dir), summary)


def salary_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings whose minimum salary exceeds their maximum salary."""
    return compute_statistic(_load_postings(spark, data_dir), sections.range_check())


def pay_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings with a non-null salary by pay period."""
    postings_with_salary = _load_postings(spark, data_dir).filter(isnotnull(SALARY))
    return frequencies.value_counts(postings_with_salary, "pay_period")


def salary_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median and maximum of raw annual salaries by work type."""
    statistics = sections.compute_salary_statistics(
        _load_postings(spark, data_dir), WORK_TYPE
    )
    return sections.salary_by_work_type(statistics)


def top_paying_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 highest-paying locations among those with at least 200 non-null salaries."""
    statistics = sections.compute_salary_statistics(
        _load_postings(spark, data_dir), "location"
    )
    return sections.top_paying_locations(statistics)


def engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of views and applies."""
    return sections.engagement_percentiles(_load_postings(spark, data_dir))


def posts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings listed in each UTC month."""
    monthly_counts = frequencies.value_counts(
        _load_postings(spark, data_dir), sections.listed_month()
    )
    return monthly_counts.withColumn("listed_month", month_label("listed_month"))


def remote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings by remote flag value, including null."""
    return frequencies.value_counts(_load_postings(spark, data_dir), "remote_allowed")


def skills_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean length and maximum length of the skills descriptions."""
    return compute_statistic(
        _load_postings(spark, data_dir), column_statistics.text_lengths("skills_desc")
    )


def top_skill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 30 most frequent skill phrases."""
    return sections.top_skill_tokens(_load_postings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts to identify key, constant and high-cardinality columns."""
    return column_statistics.approx_distinct_counts(_load_postings(spark, data_dir))


def approx_salary_bands_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per state to get pay bands that are robust to outliers."""
    postings_with_state = _load_postings(spark, data_dir).withColumn(
        "state", state_of()
    )
    return compute_percentile_bands(postings_with_state, ["state"], SALARY)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles, companies and locations that appear in at least 0.5% of the postings."""
    columns = ["title", "company_name", "location"]
    return frequencies.approx_frequent_values(_load_postings(spark, data_dir), columns)
