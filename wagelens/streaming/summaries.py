"""Streaming aggregate reports, refreshed after every batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
)

from wagelens import schemas
from wagelens.functions.numbers import safe_percent
from wagelens.functions.postings import SALARY, is_remote
from wagelens.functions.times import from_epoch_millis, month_label, utc_date, utc_month
from wagelens.operators.column_statistics import is_missing
from wagelens.plans.salaries.reports import aggregate_by_level, filter_reportable_levels
from wagelens.streaming.deduplication import deduplicate_stream
from wagelens.streaming.runner import run_summary_stream


def track_level_salaries(
    prepared: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the mean salary of each level with more than 100 jobs in ``output/level_salaries``.

    State is kept for all levels, so jobs that arrive before a level passes the threshold count too.
    """
    return run_summary_stream(
        filter_reportable_levels(aggregate_by_level(prepared)),
        output,
        "level_salaries",
        every,
    )


def track_daily_postings(
    postings: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain deduplicated job counts per UTC listing date in ``output/daily_postings``."""
    job_attributes = postings.select(
        "job_id",
        utc_date(from_epoch_millis("listed_time")).alias("listed_date"),
        is_remote().alias("is_remote"),
        isnotnull(SALARY).alias("has_salary"),
    )
    jobs = deduplicate_stream(job_attributes, "job_id")
    daily_counts = jobs.groupBy("listed_date").agg(
        count("*").alias("job_count"),
        count_if("is_remote").alias("remote_count"),
        count_if("has_salary").alias("salaried_count"),
    )
    return run_summary_stream(daily_counts, output, "daily_postings", every)


def track_missing_values(
    feed: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Track missing values by posting column and UTC capture month in ``output/missing_values``."""
    columns = schemas.POSTINGS.names
    # Project captures to boolean flags first to reduce the size of the deduplication shuffle.
    missing_flags = feed.select(
        "capture_id",
        utc_month("captured_at").alias("month"),
        *[is_missing(field).alias(field.name) for field in schemas.POSTINGS],
    )
    captures = deduplicate_stream(missing_flags, "capture_id")
    monthly_counts = captures.groupBy("month").agg(
        count("*").alias("capture_count"),
        array(*map(count_if, columns)).alias("missing"),
    )
    exploded_counts = explode(map_from_arrays(lit(columns), "missing"))
    missing_stats = monthly_counts.select(
        "*", exploded_counts.alias("column_name", "missing_count")
    ).select(
        month_label("month").alias("capture_month"),
        "column_name",
        "capture_count",
        "missing_count",
        safe_percent("missing_count", "capture_count").alias("missing_percent"),
    )
    return run_summary_stream(missing_stats, output, "missing_values", every)
