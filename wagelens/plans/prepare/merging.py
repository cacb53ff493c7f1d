"""Upsert captures from the posting feed into the raw postings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wagelens import schemas
from wagelens.operators.concurrency import run_concurrently
from wagelens.sources.keyed import KeyedTable
from wagelens.sources.storage import join_path

# Posting fields plus the metadata of the source capture.
CAPTURED_POSTING_FIELDS = [
    field for field in schemas.POSTING_FEED if field.name != "received_at"
]


def latest_per_job(versions: DataFrame, **history: Column) -> DataFrame:
    """Return the latest record for each job, ordered by ``captured_at``, then ``capture_id``.

    Versions without capture metadata are treated as oldest. The columns named in ``history`` are
    instead aggregated over all versions. Partial aggregation before the shuffle prevents skew
    from jobs with many captures.
    """
    columns = [
        name for name in versions.columns if name != "job_id" and name not in history
    ]
    latest = max_by(struct(*columns), struct("captured_at", "capture_id")).alias(
        "latest"
    )
    aggregates = [aggregate.alias(name) for name, aggregate in history.items()]
    jobs = versions.groupBy("job_id").agg(latest, *aggregates)
    return jobs.select("job_id", "latest.*", *history)


def get_merged_postings_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the target table of ``merge_feed``; ``in_postings`` flags jobs from the base table."""
    return KeyedTable(
        spark,
        join_path(output, "merged_postings"),
        StructType([*CAPTURED_POSTING_FIELDS]).add("in_postings", "boolean"),
        "job_id",
        lambda df: latest_per_job(df, in_postings=bool_or("in_postings")),
    )


def get_quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of captures that ``merge_feed`` quarantined for a null job id."""
    path = join_path(output, "merge_quarantine")
    schema = schemas.POSTING_FEED
    return KeyedTable(spark, path, schema, "capture_id", lambda df: df.distinct())


def merge_feed(
    feed: DataFrame, output: str, postings: DataFrame | None = None
) -> DataFrame:
    """Upsert captures into ``output/merged_postings``, and return that table.

    Pass ``postings`` with the first merge; later merges need only the feed. Each job's latest
    capture is retained regardless of arrival order, so batches can be out of order or replayed.
    The previous table stays readable until the merge is complete. ``action`` is ``kept`` or
    ``updated`` for jobs from ``postings``, and ``inserted`` for jobs added by the feed.
    """
    spark = feed.sparkSession
    has_job_id = isnotnull("job_id")
    versions = (
        feed.filter(has_job_id)
        .drop("received_at")
        .withColumn("in_postings", lit(False))
    )
    if postings is not None:
        base = postings.withColumn("in_postings", lit(True))
        versions = versions.unionByName(base, allowMissingColumns=True)

    table = get_merged_postings_table(spark, output)
    run_concurrently(
        spark,
        lambda: table.upsert(versions),
        lambda: get_quarantine_table(spark, output).upsert(feed.filter(~has_job_id)),
    )
    action = (
        when(isnull("capture_id"), "kept")
        .when(col("in_postings"), "updated")
        .otherwise("inserted")
    )
    return table.read().withColumn("action", action).drop("in_postings")
