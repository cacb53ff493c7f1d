"""Named queries about the salaries of prepared jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wagelens.functions.postings import is_original_salary, is_remote
from wagelens.plans.ingest import lenient
from wagelens.plans.salaries import analysis, comparisons, reports
from wagelens.sources.storage import new_run_folder
from wagelens.sources.tables import load_table, run_sql

_PAY_BY_LEVEL_AND_SOURCE_SQL = """
    SELECT formatted_experience_level AS experience_level, salary_source,
           count(*) AS job_count, avg(normalized_salary) AS avg_salary
    FROM jobs
    GROUP BY ALL
"""


def _load_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prepared_jobs")


def _load_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.to_job_records(_load_prepared(spark, data_dir))


def salary_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the CSV lines and write the salary report and two exports of mean salary by state."""
    lines = load_table(spark, data_dir, "job_lines")
    return reports.analyse_lines(lines, new_run_folder(spark, "salary-analysis"))


def experience_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the parsed CSV lines as the jobs view and report mean salary per reportable level."""
    lines = load_table(spark, data_dir, "job_lines")
    return reports.report_levels_of_lines(
        lines, new_run_folder(spark, "experience-report")
    )


def first_remote_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first exported remote job as one row per field, to check the remote filter."""
    records = lenient.parse_job_records(load_table(spark, data_dir, "job_lines"))
    return reports.first_remote_record(records)


def avg_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary of each experience level with more than 100 jobs, highest first."""
    reportable_levels = reports.filter_reportable_levels(
        reports.aggregate_by_level(_load_prepared(spark, data_dir))
    )
    return reportable_levels.orderBy(desc("avg_salary"), "experience_level")


def sql_pay_by_level_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare original and imputed salaries per level using Spark SQL on the jobs view."""
    return run_sql(
        spark, _PAY_BY_LEVEL_AND_SOURCE_SQL, jobs=_load_prepared(spark, data_dir)
    )


def remote_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remote jobs."""
    return _load_prepared(spark, data_dir).filter(is_remote())


def original_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs whose salary is original rather than imputed."""
    return _load_prepared(spark, data_dir).filter(is_original_salary())


def remote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total job count, remote job count and remote percentage."""
    return analysis.remote_share(_load_job_records(spark, data_dir))


def salary_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's salary tier (Low, Mid or High) with its state and work type."""
    return analysis.with_tiers(_load_job_records(spark, data_dir), "row_id")


def titles_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct titles per experience level and list the first three."""
    return analysis.summarize_titles_by_level(_load_job_records(spark, data_dir))


def max_salary_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the single highest-paid job."""
    return analysis.get_highest_paid_job(_load_job_records(spark, data_dir), "row_id")


def avg_salary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job counts and mean and maximum salary per state, treating missing salaries as 0."""
    return analysis.aggregate_by_state(_load_job_records(spark, data_dir))


def states_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by mean salary."""
    state_means = analysis.aggregate_by_state(
        _load_job_records(spark, data_dir)
    ).select("state", "avg_salary")
    return analysis.rank_states(state_means).orderBy("salary_rank", "state")


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten states with the highest mean salary."""
    return analysis.get_top_paying_states(
        analysis.aggregate_by_state(_load_job_records(spark, data_dir))
    )


def tier_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of Low, Mid and High salary tiers across states and work types."""
    return comparisons.compute_tier_distribution(_load_prepared(spark, data_dir))


def remote_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed salaries of remote and on-site jobs within each level and work type."""
    return comparisons.compute_remote_pay_gap(_load_prepared(spark, data_dir))


def imputation_effect_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how imputation affects each state's mean salary and rank."""
    return comparisons.compute_imputation_effect(_load_prepared(spark, data_dir))


def top_paid_roles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three titles per state by median observed salary."""
    return comparisons.get_top_paid_roles(_load_prepared(spark, data_dir))


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job counts and mean salaries by state, level and work type, with all subtotals."""
    return comparisons.build_salary_cube(_load_prepared(spark, data_dir))


def salary_standing_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each observed salary within its state."""
    return comparisons.rank_salaries_within_state(_load_prepared(spark, data_dir))
