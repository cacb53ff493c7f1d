"""Named queries that stream an input table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from wagelens import schemas
from wagelens.functions.postings import SALARY
from wagelens.sources.storage import new_run_folder
from wagelens.sources.tables import load_table, table_path
from wagelens.streaming import captures, state_salaries, summaries
from wagelens.streaming.runner import read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), schemas.TABLES[name])


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each capture exactly once, quarantining those without a job id."""
    feed = _read_table_stream(spark, data_dir, "posting_feed")
    stored = captures.land_captures(feed, new_run_folder(spark, "land-captures"))
    posting_cols = ["job_id", "captured_at", "title", SALARY]
    return stored.select("capture_id", "status", "capture_date", *posting_cols)


def stream_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest version of every captured posting."""
    feed = _read_table_stream(spark, data_dir, "posting_feed")
    latest = captures.track_latest(feed, new_run_folder(spark, "latest-postings"))
    capture_cols = ["capture_id", "captured_at", "first_captured_at"]
    is_closed = isnotnull("closed_time").alias("is_closed")
    return latest.select(
        "job_id", *capture_cols, "title", "location", SALARY, "views", is_closed
    )


def stream_state_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean salary per state as captures add, update and relocate postings."""
    feed = _read_table_stream(spark, data_dir, "posting_feed")
    postings = load_table(spark, data_dir, "postings")
    output = new_run_folder(spark, "states")
    return state_salaries.track_state_salaries(feed, postings, output)


def stream_experience_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean salary per experience level as prepared jobs arrive."""
    prepared = _read_table_stream(spark, data_dir, "prepared_jobs")
    return summaries.track_level_salaries(
        prepared, new_run_folder(spark, "level-salaries")
    )


def stream_daily_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming jobs per listing date, handling late and duplicate rows."""
    postings = _read_table_stream(spark, data_dir, "postings")
    return summaries.track_daily_postings(
        postings, new_run_folder(spark, "daily-postings")
    )


def stream_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the percentage of missing values per column and month in incoming captures."""
    feed = _read_table_stream(spark, data_dir, "posting_feed")
    return summaries.track_missing_values(feed, new_run_folder(spark, "missing-values"))


def stream_score_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for each incoming capture with a model trained before the stream starts."""
    feed = _read_table_stream(spark, data_dir, "posting_feed")
    prepared = load_table(spark, data_dir, "prepared_jobs")
    return captures.score_captures(
        feed, prepared, new_run_folder(spark, "score-captures")
    )
