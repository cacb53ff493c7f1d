"""Named queries that write CSV files and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wagelens import schemas
from wagelens.plans.export import files
from wagelens.plans.salaries import analysis
from wagelens.sources.csv_files import read_csv, read_export, read_single_csv
from wagelens.sources.storage import new_run_folder
from wagelens.sources.tables import load_table


def _export_prepared(spark: SparkSession, data_dir: str) -> str:
    prepared = load_table(spark, data_dir, "prepared_jobs")
    return files.write_prepared(prepared, new_run_folder(spark, "export-prepared"))


def _export_state_means(spark: SparkSession, data_dir: str, ranked: bool) -> DataFrame:
    state_means_df = analysis.aggregate_by_state(
        analysis.to_job_records(load_table(spark, data_dir, "prepared_jobs"))
    )
    path = files.write_state_means(
        state_means_df, new_run_folder(spark, "export-states"), ranked
    )
    exported_df = read_single_csv(spark, path, files.STATE_MEANS_SCHEMA)
    return exported_df.select("state", col("position").alias("line_no"), "avg_salary")


def export_prepared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared table as CSV that round-trips without lost rows or shifted columns."""
    return read_export(spark, _export_prepared(spark, data_dir), schemas.PREPARED_JOBS)


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared table and read it back with schema inference, as a consumer would."""
    return read_csv(spark, _export_prepared(spark, data_dir), multi_line=True)


def export_state_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean salary per state to a single headerless file, sorted by state name."""
    return _export_state_means(spark, data_dir, ranked=False)


def export_ranked_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean salary per state to a single headerless file, sorted by descending salary."""
    return _export_state_means(spark, data_dir, ranked=True)


def write_prepared_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 20 prepared rows to a single file with a header and all fields quoted."""
    prepared = load_table(spark, data_dir, "prepared_jobs")
    path = files.write_snapshot(prepared, new_run_folder(spark, "snapshot"))
    snapshot_df = read_single_csv(spark, path, schemas.PREPARED_COLUMNS, headed=True)
    return snapshot_df.withColumn("position", col("position").cast("int"))
