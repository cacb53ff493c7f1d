"""Named queries that read CSV text."""

from pyspark.sql import DataFrame, SparkSession

from wagelens import schemas
from wagelens.functions.postings import SALARY, WORK_TYPE
from wagelens.plans.ingest import lenient, loading
from wagelens.sources import csv_inference, csv_lines
from wagelens.sources.storage import new_run_folder
from wagelens.sources.tables import load_table


def ingest_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw posting records into the typed table, quarantining those that fail validation."""
    records = load_table(spark, data_dir, "posting_records")
    load_results = loading.load_postings(
        records, new_run_folder(spark, "ingest-postings")
    )
    string_cols = ["company_name", "title", "description", "location"]
    numeric_cols = ["listed_time", "sponsored", SALARY]
    return load_results.select(
        "record_id", "status", "job_id", *string_cols, *numeric_cols
    )


def load_prepared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports into a typed table, quarantining truncated, misaligned or unparseable lines."""
    lines = load_table(spark, data_dir, "job_lines")
    load_results = loading.load_prepared(lines, new_run_folder(spark, "load-prepared"))
    output_cols = [
        "title",
        WORK_TYPE,
        "state",
        "salary_source",
        SALARY,
        "remote_allowed",
    ]
    return load_results.select("line_id", "status", *output_cols)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's schema, revealing numeric columns that contain non-numeric values."""
    return csv_inference.infer_file_schemas(load_table(spark, data_dir, "job_lines"))


def scan_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exports with varying layouts as stripped strings, tolerating missing or extra fields."""
    lines = load_table(spark, data_dir, "job_lines")
    return csv_lines.parse_stripped_columns(lines, schemas.PREPARED_COLUMNS.names).drop(
        "line", "header"
    )


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every header line from the exports, including those in the middle of a file."""
    return csv_lines.drop_headers(load_table(spark, data_dir, "job_lines"))


def clean_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the analysis columns from the exports, with defaults for missing or invalid values."""
    return lenient.parse_job_records(load_table(spark, data_dir, "job_lines")).drop(
        "line", "header"
    )


def observed_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric model inputs from the exports: observed salary, codes and remote flag."""
    return lenient.parse_observed_features(load_table(spark, data_dir, "job_lines"))
