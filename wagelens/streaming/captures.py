"""Streaming tables of captures: full history, latest version per job, and salary predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import StructType

from wagelens import schemas
from wagelens.functions.times import utc_date
from wagelens.modeling.estimator import SalaryEstimator, extract_model_inputs
from wagelens.operators.checkpoints import checkpoint, releasing_checkpoints
from wagelens.plans.prepare.merging import CAPTURED_POSTING_FIELDS, latest_per_job
from wagelens.sources.keyed import KeyedTable
from wagelens.sources.storage import join_path, is_file, glob_paths, write_text
from wagelens.sources.tables import read_parquet, save_table, create_small_dataframe
from wagelens.streaming.deduplication import deduplicate_stream
from wagelens.streaming.runner import run_stream

LANDED, QUARANTINED = "landed", "quarantined"

_CAPTURES = "captures"
_LATEST = "latest_postings"
_ESTIMATES = "capture_estimates"
_STORED_CAPTURE_SCHEMA = (
    StructType([*schemas.POSTING_FEED])
    .add("capture_date", "date")
    .add("status", "string")
)
_PREDICTION_COLUMNS = {
    "capture_id": "bigint",
    "job_id": "bigint",
    "state": "string",
    "stated_salary": "double",
    "prediction": "double",
}


def land_captures(feed: DataFrame, output: str, every: str | None = None) -> DataFrame:
    """Append each capture exactly once to ``output/captures`` and return all stored captures.

    Captures go to ``status=landed``, or to ``status=quarantined`` if ``job_id`` is null. Both
    partitions share one commit log, so each batch is committed to them atomically.
    """
    spark = feed.sparkSession
    status = when(isnull("job_id"), QUARANTINED).otherwise(LANDED)
    captures = deduplicate_stream(feed, "capture_id").withColumns(
        {"capture_date": utc_date("captured_at"), "status": status}
    )
    writer = captures.writeStream.format("parquet").option(
        "path", join_path(output, _CAPTURES)
    )
    run_stream(spark, writer.partitionBy("status"), output, _CAPTURES, every)
    return read_stored_captures(spark, output)


def read_stored_captures(spark: SparkSession, output: str) -> DataFrame:
    """Read captures committed by ``land_captures``. Filtering on ``status`` prunes partitions."""
    return read_parquet(spark, join_path(output, _CAPTURES), _STORED_CAPTURE_SCHEMA)


def get_latest_postings_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table maintained by ``track_latest``."""
    return KeyedTable(
        spark,
        join_path(output, _LATEST),
        StructType([*CAPTURED_POSTING_FIELDS]).add("first_captured_at", "timestamp"),
        "job_id",
        lambda df: latest_per_job(df, first_captured_at=F.min("first_captured_at")),
    )


def track_latest(feed: DataFrame, output: str, every: str | None = None) -> DataFrame:
    """Upsert each job's latest capture into ``output/latest_postings`` and return the table.

    A late-arriving capture never overwrites a newer one, but may lower ``first_captured_at``.
    """
    spark = feed.sparkSession
    table = get_latest_postings_table(spark, output)
    captures = feed.filter(isnotnull("job_id")).drop("received_at")
    versions = captures.withColumn("first_captured_at", col("captured_at"))
    # The upsert is idempotent, so replaying a batch is safe.
    writer = versions.writeStream.foreachBatch(lambda batch, _: table.upsert(batch))
    run_stream(spark, writer, output, _LATEST, every)
    return table.read()


def score_captures(
    feed: DataFrame, prepared: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append a salary prediction per capture to ``output/capture_estimates`` and return the table.

    The first run trains the model on ``prepared`` and saves it; later runs load that same model.
    Each batch writes to its own partition directory, which is overwritten on replay.
    """
    spark = feed.sparkSession
    estimator = _load_pinned_estimator(prepared, join_path(output, "capture_estimator"))
    predictions_path = join_path(output, _ESTIMATES)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        # A model too large to broadcast scans its input more than once. Checkpoint the batch in
        # that case, because the streaming state must only be read once.
        with releasing_checkpoints(spark):
            captures = batch if estimator.fits_broadcast else checkpoint(batch)
            scored = estimator.predict(captures).select(*_PREDICTION_COLUMNS)
            save_table(scored, predictions_path, f"batch={batch_id}")

    model_inputs = extract_model_inputs(
        feed.filter(isnotnull("job_id")), "capture_id", "job_id"
    )
    writer = deduplicate_stream(model_inputs, "capture_id").writeStream.foreachBatch(
        score_batch
    )
    run_stream(spark, writer, output, _ESTIMATES, every)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PREDICTION_COLUMNS.items()
    )
    if not glob_paths(spark, predictions_path):
        return create_small_dataframe(spark, [], schema)
    return read_parquet(spark, predictions_path, schema).select(*_PREDICTION_COLUMNS)


def _load_pinned_estimator(prepared: DataFrame, model_dir: str) -> SalaryEstimator:
    spark = prepared.sparkSession
    marker_path = join_path(model_dir, "_TRAINED")
    if not is_file(spark, marker_path):
        SalaryEstimator.fit(prepared).save(model_dir)
        write_text(spark, marker_path, "")
    return SalaryEstimator.load(spark, model_dir)
