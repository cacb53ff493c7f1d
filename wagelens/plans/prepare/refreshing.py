"""Refresh a prepared table while keeping it compatible with saved models.

A full rebuild would change the salary fill value and reassign the codes. A refresh preserves both,
and only appends codes for labels that have none.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from wagelens.functions.postings import JOB_LABELS, SALARY, salary_source
from wagelens.operators.checkpoints import releasing_checkpoints
from wagelens.operators.cleaning import filter_in_range
from wagelens.operators.coding import CODE_BOOK_SCHEMA, CodeBook, extend_code_book
from wagelens.operators.concurrency import run_concurrently
from wagelens.plans.prepare import merging, preparation
from wagelens.plans.prepare.preparation import (
    CODED_LABELS,
    DEFAULT_RULES,
    PreparationRules,
)
from wagelens.sources.keyed import KeyedTable
from wagelens.sources.storage import join_path, read_text, write_text
from wagelens.sources.tables import staged
from wagelens.sources.versioned import VersionedTable

_FILL_FILE = "fill_salary.json"
_UNENCODED_COLUMNS = ("job_id", *CODED_LABELS, "remote_allowed", SALARY)


def get_code_book_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the code book table, holding the base codes and those added by refreshes."""
    return VersionedTable(
        spark, join_path(output, "refreshed_code_book"), CODE_BOOK_SCHEMA
    )


def get_refreshed_jobs_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the prepared table written by the latest ``refresh``."""
    return VersionedTable(spark, join_path(output, "refreshed"))


def store_base(
    postings: DataFrame, output: str, rules: PreparationRules = DEFAULT_RULES
) -> None:
    """Prepare the postings, and save the table, code book and salary fill value to ``output``."""
    spark = postings.sparkSession
    with releasing_checkpoints(spark):
        _, code_book, fill_salary = preparation.write_prepared_table(
            postings, output, rules
        )
        get_code_book_table(spark, output).replace(code_book.entries.rows)
    write_text(spark, join_path(output, _FILL_FILE), json.dumps(fill_salary))


def refresh(
    feed: DataFrame, output: str, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Apply captures to the table that ``store_base`` saved in ``output``, and return the result.

    Each job's latest capture is persisted, so the feed can be batched arbitrarily or replayed. Jobs
    whose latest salary is an outlier are removed, and captures without a job id are quarantined.
    The previous table stays readable until the new one is complete.
    """
    spark = feed.sparkSession
    base = spark.read.parquet(join_path(output, preparation.PREPARED_TABLE)).select(
        *_UNENCODED_COLUMNS
    )
    fill_salary = json.loads(read_text(spark, join_path(output, _FILL_FILE)))
    updates = _upsert_captures(feed, output).withColumn(
        "salary_source", salary_source()
    )
    valid_jobs = filter_in_range(updates, SALARY, *rules.salary_bounds).select(
        *_UNENCODED_COLUMNS
    )
    current = base.join(updates, "job_id", "left_anti").unionByName(valid_jobs)

    codes = get_code_book_table(spark, output)
    table = get_refreshed_jobs_table(spark, output)
    with releasing_checkpoints(spark), staged(current) as jobs:
        min_counts = {"title": rules.min_title_jobs}
        codes.replace(extend_code_book(codes.read(), jobs, CODED_LABELS, min_counts))
        table.replace(
            preparation.fill_and_encode(jobs, CodeBook.of(codes.read()), fill_salary)
        )
    return table.read()


def _upsert_captures(feed: DataFrame, output: str) -> DataFrame:
    """Upsert the columns needed for preparation, and return each job's latest capture to date."""
    spark = feed.sparkSession
    has_job_id = isnotnull("job_id")
    columns = [
        "job_id",
        "capture_id",
        "captured_at",
        *JOB_LABELS,
        "remote_allowed",
        SALARY,
    ]
    captures = preparation.with_job_labels(feed.filter(has_job_id)).select(*columns)
    path = join_path(output, "latest_captures")
    latest_captures = KeyedTable(
        spark, path, captures.schema, "job_id", merging.latest_per_job
    )
    run_concurrently(
        spark,
        lambda: latest_captures.upsert(captures),
        lambda: merging.get_quarantine_table(spark, output).upsert(
            feed.filter(~has_job_id)
        ),
    )
    return latest_captures.read()
