"""Mean salary per state, updated incrementally as captures change a job's salary or location.

Streaming aggregations do not support retractions, but a new capture must retract the job's previous
contribution. A narrow table therefore stores each job's current contribution, and each batch
applies its deltas to the totals. Totals are decimals, so retractions leave no rounding error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when

from wagelens.functions.columns import ColumnOrName
from wagelens.functions.postings import nullify_salary_outliers, state_of
from wagelens.operators.checkpoints import checkpoint, measure, releasing_checkpoints
from wagelens.operators.concurrency import run_concurrently
from wagelens.plans.prepare.merging import latest_per_job
from wagelens.sources.keyed import KeyedTable
from wagelens.sources.storage import join_path
from wagelens.sources.versioned import VersionedTable
from wagelens.streaming.runner import run_stream

_STATE_SALARIES_TABLE = "state_salaries"

# A scale of 12 preserves the full double precision of any plausible salary.
_MONEY_TYPE = "decimal(38,12)"
_JOB_SCHEMA = "job_id bigint, capture_id bigint, captured_at timestamp, state string, salary double"
_STATE_SCHEMA = (
    f"state string, job_count bigint, salaried_count bigint, salary_total {_MONEY_TYPE},"
    " avg_salary double"
)


def track_state_salaries(
    feed: DataFrame, postings: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain ``output/state_salaries``, initialized from ``postings``, and return the table.

    Each job is counted once, using its latest capture or falling back to its row in ``postings``.
    Version 0 of both tables is the initial snapshot. Batch ``n`` derives version ``n + 1`` from
    earlier versions only, so replays are idempotent.
    """
    spark = feed.sparkSession
    jobs = KeyedTable(
        spark, join_path(output, "job_salaries"), _JOB_SCHEMA, "job_id", latest_per_job
    )
    states = VersionedTable(
        spark, join_path(output, _STATE_SALARIES_TABLE), _STATE_SCHEMA
    )

    if not states.exists():
        null_id = lit(None).cast("bigint")
        null_timestamp = lit(None).cast("timestamp")
        initial_jobs = _select_job_versions(
            postings, null_id.alias("capture_id"), null_timestamp.alias("captured_at")
        )
        jobs.upsert(initial_jobs, 0)
        states.replace(_aggregate_deltas(_build_signed_deltas(jobs.read(), 1)), 0)

    @releasing_checkpoints(spark)
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        updates = measure(latest_per_job(batch))
        previous = checkpoint(jobs.rows_for(updates, before=version))
        current = latest_per_job(previous.unionByName(updates.rows))
        totals_and_deltas = (
            states.read(before=version)
            .drop("avg_salary")
            .unionByName(_build_signed_deltas(current, 1))
            .unionByName(_build_signed_deltas(previous, -1))
        )
        run_concurrently(
            spark,
            lambda: jobs.upsert(updates.rows, version),
            lambda: states.replace(_aggregate_deltas(totals_and_deltas), version),
        )

    captures = _select_job_versions(
        feed.filter(isnotnull("job_id")), "capture_id", "captured_at"
    )
    run_stream(
        spark,
        captures.writeStream.foreachBatch(process_batch),
        output,
        _STATE_SALARIES_TABLE,
        every,
    )
    return states.read().drop("salary_total")


def _select_job_versions(postings: DataFrame, *capture_cols: ColumnOrName) -> DataFrame:
    state = state_of().alias("state")
    salary = nullify_salary_outliers().alias("salary")
    return postings.select("job_id", *capture_cols, state, salary)


def _build_signed_deltas(jobs: DataFrame, sign: int) -> DataFrame:
    salary = col("salary")
    return jobs.select(
        "state",
        lit(sign).alias("job_count"),
        when(salary.isNotNull(), sign).otherwise(0).alias("salaried_count"),
        (salary * sign).cast(_MONEY_TYPE).alias("salary_total"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("job_count", "salaried_count", "salary_total")
    ]
    totals = deltas.groupBy("state").agg(*sum_exprs).filter(col("job_count") > 0)
    avg_salary = try_divide(col("salary_total").cast("double"), "salaried_count")
    return totals.withColumn("avg_salary", avg_salary)
