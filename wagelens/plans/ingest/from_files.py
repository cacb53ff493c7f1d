"""Build the prepared table and an initial report from a folder of raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators.checkpoints import releasing_checkpoints
from wagelens.plans.ingest import loading
from wagelens.plans.prepare import preparation
from wagelens.plans.salaries import reports
from wagelens.sources.reports import Listing, write_report


def prepare_posting_files(
    spark: SparkSession, input_dir: str, output: str
) -> DataFrame:
    """Load the files, prepare each job's first valid record, and return the prepared table.

    The table is also registered as the view ``jobs``. Writes ``posting_load``, ``prepared`` and
    ``experience_salaries.md`` to ``output``; a rerun overwrites them all.
    """
    loading.load_posting_files(spark, input_dir, output)
    with releasing_checkpoints(spark):
        postings = loading.read_first_postings(spark, output)
        jobs = preparation.write_prepared_table(
            postings, output, preparation.DEFAULT_RULES
        ).jobs
    heading = f"Levels with more than {reports.MIN_LEVEL_JOBS} jobs"
    sections = {heading: Listing(reports.query_reportable_levels(jobs))}
    write_report(
        spark, output, "experience_salaries", "Salary by experience level", sections
    )
    return jobs
