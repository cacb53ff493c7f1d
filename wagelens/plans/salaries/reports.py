"""Salary reports by state and by experience level."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    lit,
    posexplode,
    transform,
    zeroifnull,
)

from wagelens.functions.csv_fields import split_lenient
from wagelens.functions.numbers import money_mean
from wagelens.functions.postings import LEVEL, SALARY
from wagelens.operators.checkpoints import checkpoint
from wagelens.operators.column_statistics import describe_schema
from wagelens.operators.concurrency import run_concurrently
from wagelens.plans.export.files import write_state_means
from wagelens.plans.ingest import lenient
from wagelens.plans.salaries import analysis
from wagelens.sources.csv_lines import stripped_value
from wagelens.sources.reports import Listing, Section, write_report
from wagelens.sources.tables import run_sql, staged

JOBS_VIEW = "jobs"

# An experience level is only reported if its job count exceeds this threshold.
MIN_LEVEL_JOBS = 100

_REPORTABLE_LEVELS_SQL = f"""
    SELECT {LEVEL} AS experience_level,
           double(round(avg(try_cast({SALARY} AS DECIMAL(34, 10))), 2)) AS avg_salary,
           count(*) AS job_count
    FROM {JOBS_VIEW}
    GROUP BY {LEVEL}
    HAVING job_count > {MIN_LEVEL_JOBS}
    ORDER BY avg_salary DESC, experience_level
"""


def first_remote_record(records: DataFrame) -> DataFrame:
    """Return the first remote job in the parsed CSV records as one row per field."""
    first_remote = records.filter("is_remote").orderBy("line_id").limit(1)
    name_value_pairs = arrays_zip(
        transform(split_lenient("header"), stripped_value).alias("column_name"),
        transform(split_lenient("line"), stripped_value).alias("value"),
    )
    fields = first_remote.select(
        "line_id", posexplode(name_value_pairs).alias("at", "pair")
    )
    return fields.select(
        (col("at") + 1).alias("position"), "line_id", "pair.*"
    ).dropna()


def write_state_report(
    records: DataFrame,
    key: str,
    output: str,
    extra_sections: Mapping[str, Section] | None = None,
) -> DataFrame:
    """Write ``salary_analysis.md`` and both files of state means; return the ranked states."""
    spark = records.sparkSession
    state_stats = checkpoint(analysis.aggregate_by_state(records))
    title_summary = analysis.summarize_titles_by_level(records)
    sections = {
        "Remote jobs": analysis.compute_remote_share_from_states(state_stats),
        **(extra_sections or {}),
        "First ten jobs and their tiers": analysis.with_tiers(records, key)
        .orderBy(key)
        .limit(10),
        "Titles by experience level": Listing(
            title_summary.orderBy("experience_level")
        ),
        "Highest-paid job": analysis.get_highest_paid_job(records, key),
        "Best-paying states": analysis.get_top_paying_states(state_stats),
    }
    ranked_states, *_ = run_concurrently(
        spark,
        lambda: analysis.rank_states(state_stats),
        lambda: write_report(
            spark, output, "salary_analysis", "Salary analysis", sections
        ),
        lambda: write_state_means(state_stats, output, ranked=False),
        lambda: write_state_means(state_stats, output, ranked=True),
    )
    return ranked_states


def analyse_lines(lines: DataFrame, output: str) -> DataFrame:
    """Run the salary analysis on exported CSV lines, reusing the parsed records across sections.

    Writes the report, ``salary_by_state`` and ``states_ranked_by_salary`` to ``output``; a rerun
    overwrites all three. Returns one row per state with its counts, salary statistics and rank.
    """
    parsed = lenient.parse_job_records(lines)
    with staged(parsed.drop("line", "header")) as records:

        def get_remote_sample() -> DataFrame:
            first_line_id = records.filter("is_remote").agg(F.min("line_id")).first()[0]
            return first_remote_record(
                parsed.filter(col("line_id") == lit(first_line_id))
            )

        return write_state_report(
            records, "line_id", output, {"First remote record": get_remote_sample}
        )


def aggregate_by_level(jobs: DataFrame) -> DataFrame:
    """Compute the mean salary, rounded to cents, and the job count per raw experience level.

    Jobs with a null salary are counted but excluded from the mean. ``jobs`` may be a streaming
    DataFrame.
    """
    return jobs.groupBy(col(LEVEL).alias("experience_level")).agg(
        F.round(money_mean(SALARY), 2).alias("avg_salary"),
        count("*").alias("job_count"),
    )


def filter_reportable_levels(
    level_stats: DataFrame, count_threshold: int = MIN_LEVEL_JOBS
) -> DataFrame:
    """Keep the levels from ``aggregate_by_level`` that have more than ``count_threshold`` jobs."""
    return level_stats.filter(col("job_count") > count_threshold)


def query_reportable_levels(jobs: DataFrame) -> DataFrame:
    """Query ``jobs`` as the SQL view ``jobs`` for reportable levels, highest mean salary first."""
    return run_sql(jobs.sparkSession, _REPORTABLE_LEVELS_SQL, **{JOBS_VIEW: jobs})


def write_level_report(
    jobs: DataFrame, output: str, count_threshold: int = MIN_LEVEL_JOBS
) -> DataFrame:
    """Offer ``jobs`` to SQL as the view ``jobs``, and write ``experience_salaries.md`` from it.

    Returns the reported levels, best-paying first.
    """
    spark = jobs.sparkSession
    jobs.createOrReplaceTempView(JOBS_VIEW)
    level_stats = checkpoint(aggregate_by_level(spark.table(JOBS_VIEW)))
    reportable_levels = filter_reportable_levels(level_stats, count_threshold).orderBy(
        desc("avg_salary"), "experience_level"
    )
    size_metrics = level_stats.agg(
        zeroifnull(F.sum("job_count")).alias("rows"),
        lit(len(jobs.columns)).alias("columns"),
    )
    sections = {
        f"The view {JOBS_VIEW}": size_metrics,
        "Columns": describe_schema(jobs.schema),
        f"Levels with more than {count_threshold} jobs": Listing(reportable_levels),
    }
    write_report(
        spark, output, "experience_salaries", "Salary by experience level", sections
    )
    return reportable_levels


def report_levels_of_lines(lines: DataFrame, output: str) -> DataFrame:
    """Report mean salary per level from exported CSV lines, parsed with an inferred schema."""
    return write_level_report(lenient.parse_with_inferred_schema(lines), output)
