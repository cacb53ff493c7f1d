"""Named queries that prepare and check the raw postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wagelens.functions.postings import JOB_LABELS, SALARY, state_of
from wagelens.plans.prepare import (
    checks,
    merging,
    preparation,
    refreshing,
    regions,
    repairs,
    titles,
)
from wagelens.sources.storage import new_run_folder
from wagelens.sources.tables import load_table


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "postings")


def prepare_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prepared table: drop outliers, derive the state, fill nulls and encode labels."""
    return preparation.prepare(
        _postings(spark, data_dir), new_run_folder(spark, "prepare")
    )


def extract_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location to the state used for grouping in the salary reports."""
    jobs = preparation.deduplicate_jobs(_postings(spark, data_dir), "location")
    return jobs.groupBy("location").agg(
        state_of().alias("state"), count("*").alias("job_count")
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's labels and remote flag, with nulls replaced by defaults."""
    labelled = preparation.with_job_labels(_postings(spark, data_dir))
    return preparation.deduplicate_jobs(labelled, *JOB_LABELS, "remote_allowed")


def drop_salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate salary outliers from valid jobs, keeping jobs without a salary."""
    output = new_run_folder(spark, "outliers")
    screened = preparation.separate_outliers(_postings(spark, data_dir), output)
    return screened.select("job_id", SALARY, "pay_period", "verdict", "is_kept")


def bucket_rare_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool rare titles into one category for encoding, preserving each job's original title."""
    return preparation.pool_rare_titles(_postings(spark, data_dir))


def category_code_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the label-to-code mappings so that later data can be encoded consistently."""
    output = new_run_folder(spark, "code-book")
    return preparation.write_code_book(_postings(spark, data_dir), output)


def encode_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new postings with the existing prepared table's codes, and flag unseen labels."""
    prepared = load_table(spark, data_dir, "prepared_jobs")
    return preparation.encode_with_existing_codes(_postings(spark, data_dir), prepared)


def impute_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute salaries with the approximate global median, and tag each job Original or Imputed."""
    return preparation.impute_overall(_postings(spark, data_dir))


def impute_salary_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing salaries with group medians to preserve regional differences."""
    return preparation.impute_by_group(_postings(spark, data_dir))


def preparation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts per state: duplicate, outlier, observed or imputed."""
    return checks.reconcile_row_counts(_postings(spark, data_dir))


def salary_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List jobs with inconsistent pay fields."""
    return checks.find_pay_inconsistencies(_postings(spark, data_dir))


def posting_time_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List jobs with timestamps in the wrong unit or order, which distorts monthly counts."""
    return checks.find_time_inconsistencies(_postings(spark, data_dir))


def suggest_pay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a corrected pay period for each salary outlier, as an alternative to dropping it."""
    return repairs.suggest_pay_periods(_postings(spark, data_dir))


def repair_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign prepared rows whose values are shifted one column to the right."""
    return repairs.realign_shifted_rows(load_table(spark, data_dir, "prepared_jobs"))


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary bounds per work type by sigma clipping until convergence."""
    return checks.compute_salary_bounds_by_work_type(_postings(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label drift from the prepared table to check that its codes suit new postings."""
    prepared = load_table(spark, data_dir, "prepared_jobs")
    return checks.compute_label_drift(_postings(spark, data_dir), prepared)


def merge_state_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location to a canonical state, merging state codes, names and metro areas."""
    return regions.normalize_state_names(_postings(spark, data_dir))


def merged_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by mean reported salary after normalizing their names."""
    return regions.rank_merged_states(regions.map_locations(_postings(spark, data_dir)))


def merge_posting_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer captures into the raw postings, so that downstream steps use current data."""
    feed = load_table(spark, data_dir, "posting_feed")
    merged = merging.merge_feed(
        feed, new_run_folder(spark, "merge"), _postings(spark, data_dir)
    )
    output_columns = ["title", "location", SALARY, "views", "closed_time"]
    return merged.select("job_id", "action", "capture_id", *output_columns)


def refresh_prepared_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the prepared table from the feed, preserving its fill value and existing codes."""
    output = new_run_folder(spark, "refresh")
    refreshing.store_base(_postings(spark, data_dir), output)
    return refreshing.refresh(load_table(spark, data_dir, "posting_feed"), output)


def match_rare_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rare titles and variants to a common title they contain, instead of pooling them all."""
    return titles.standardize_titles(_postings(spark, data_dir))
