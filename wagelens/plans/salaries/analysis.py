"""Core salary analyses.

These operate on job records built from the prepared table (``to_job_records``) or its CSV
exports (``ingest.lenient.parse_job_records``). Job records have non-null ``title``, ``state``,
``work_type``, ``experience_level``, ``salary`` and ``is_remote`` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    sort_array,
    substring,
    transform,
    when,
    zeroifnull,
)

from wagelens.functions.numbers import money_mean, safe_percent
from wagelens.functions.postings import (
    SALARY,
    WORK_TYPE,
    clean_level,
    is_original_salary,
    is_remote,
    salary_tier,
)
from wagelens.functions.text import clean_label
from wagelens.operators.ranking import top_n, top_n_per_group, rank_descending


def to_job_records(prepared: DataFrame, key: str = "row_id") -> DataFrame:
    """Convert prepared jobs to job records.

    Missing labels default to ``Unknown`` and a missing ``salary`` to 0. Two stricter salary
    columns are included: ``recorded_salary`` is null when the salary is missing, and
    ``observed_salary`` is null when it is missing or imputed.
    """
    salary = col(SALARY)
    return prepared.select(
        key,
        clean_label("title").alias("title"),
        clean_label("state").alias("state"),
        clean_label(WORK_TYPE).alias("work_type"),
        clean_level().alias("experience_level"),
        coalesce(salary, lit(0.0)).alias("salary"),
        is_remote().alias("is_remote"),
        salary.alias("recorded_salary"),
        when(is_original_salary(), salary).alias("observed_salary"),
    )


def remote_share(records: DataFrame) -> DataFrame:
    """Return a single row with ``total_jobs``, ``remote_jobs`` and ``remote_percent``."""
    return _aggregate_remote_share(records, F.count("*"), count_if("is_remote"))


def compute_remote_share_from_states(state_stats: DataFrame) -> DataFrame:
    """Derive the ``remote_share`` metrics from the output of ``aggregate_by_state``."""
    total_jobs, remote_jobs = (
        zeroifnull(F.sum(name)) for name in ("job_count", "remote_count")
    )
    return _aggregate_remote_share(state_stats, total_jobs, remote_jobs)


def _aggregate_remote_share(
    df: DataFrame, total_jobs: Column, remote_jobs: Column
) -> DataFrame:
    return df.agg(
        total_jobs.alias("total_jobs"),
        remote_jobs.alias("remote_jobs"),
        safe_percent(remote_jobs, total_jobs).alias("remote_percent"),
    )


def with_tiers(records: DataFrame, key: str) -> DataFrame:
    """Return each job's key, state, salary tier, work type and salary."""
    tier = salary_tier("salary").alias("salary_tier")
    return records.select(key, "state", tier, "work_type", "salary")


def summarize_titles_by_level(
    records: DataFrame, sample_size: int = 3, max_length: int = 25
) -> DataFrame:
    """Count the distinct titles per experience level and list the first ``sample_size``.

    Each sample title is truncated to ``max_length`` characters.
    """
    titles = records.select("experience_level", "title").distinct()
    counts = titles.groupBy("experience_level").agg(F.count("*").alias("title_count"))
    truncated_titles = transform(
        sort_array(collect_list("title")), lambda title: substring(title, 1, max_length)
    )
    sample_titles = (
        top_n_per_group(titles, ["experience_level"], ["title"], sample_size)
        .groupBy("experience_level")
        .agg(array_join(truncated_titles, " | ").alias("sample_titles"))
    )
    return counts.join(sample_titles, "experience_level")


def get_highest_paid_job(records: DataFrame, key: str) -> DataFrame:
    """Return the job with the highest salary, breaking ties by the lowest ``key``."""
    job_details = records.select(
        key, "salary", "title", "state", "experience_level", "work_type"
    )
    return job_details.orderBy(desc("salary"), key).limit(1)


def aggregate_by_state(records: DataFrame) -> DataFrame:
    """Compute the job count, remote job count, and mean and maximum salary per state."""
    return records.groupBy("state").agg(
        F.count("*").alias("job_count"),
        count_if("is_remote").alias("remote_count"),
        money_mean("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
    )


def rank_states(state_stats: DataFrame) -> DataFrame:
    """Add ``salary_rank`` to the output of ``aggregate_by_state``. Equal means share a rank."""
    return rank_descending(state_stats, "avg_salary", "state", "salary_rank")


def get_top_paying_states(state_stats: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` states by mean salary from the output of ``aggregate_by_state``."""
    top_states = top_n(state_stats, [desc("avg_salary"), "state"], count)
    return top_states.select("state", "position", "avg_salary", "job_count")
