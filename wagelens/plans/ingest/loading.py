"""Strict CSV loading: each record is either loaded as a typed row or quarantined with a reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from wagelens import schemas
from wagelens.functions.csv_fields import drop_quotes
from wagelens.operators.checkpoints import releasing_checkpoints
from wagelens.operators.ranking import top_n_per_group
from wagelens.operators.repeats import reduce_duplicates
from wagelens.sources.csv_lines import (
    parse_and_validate_by_name,
    parse_and_validate_by_position,
    get_file_headers,
    with_headers,
)
from wagelens.sources.csv_records import read_records
from wagelens.sources.storage import join_path
from wagelens.sources.tables import read_routed_table, write_routed_tables, staged

LOADED, QUARANTINE = "loaded", "quarantine"

_POSTINGS = "posting_load"
_PREPARED = "prepared_load"
_RECORD_TO_LINE_COLUMNS = {"record_id": "line_id", "csv_text": "line"}


def load_postings(records: DataFrame, output: str) -> DataFrame:
    """Load raw posting records into ``output/posting_load``, overwriting any previous load.

    ``table=loaded`` holds the 31 typed columns. ``table=quarantine`` holds the file name, raw text
    and status of rejected records: ``header``, ``malformed`` (invalid quoting, or not 31 fields) or
    ``bad_value`` (missing job id, or an invalid numeric value). Returns the rows of both.
    """
    lines = records.withColumnsRenamed(_RECORD_TO_LINE_COLUMNS)
    status = when(col("line") == col("header"), "header").otherwise(_posting_status())
    with releasing_checkpoints(records.sparkSession):
        parsed = with_headers(
            parse_and_validate_by_position(lines, schemas.POSTINGS),
            get_file_headers(lines),
        )
        return _save_postings(parsed, status, output)


def load_posting_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load CSV files like ``load_postings``, preserving valid records adjacent to malformed ones.

    A line that does not start a valid record is quarantined individually. Header lines are
    optional and are skipped.
    """
    expected_header = lit(",".join(schemas.POSTINGS.names))
    is_header = col("line").contains(schemas.POSTINGS.names[0]) & (
        drop_quotes("line") == expected_header
    )
    with releasing_checkpoints(spark), staged(
        read_records(spark, path, schemas.POSTINGS)
    ) as records:
        lines = records.withColumnsRenamed(_RECORD_TO_LINE_COLUMNS).filter(~is_header)
        parsed = parse_and_validate_by_position(lines, schemas.POSTINGS)
        return _save_postings(parsed, _posting_status(), output)


def _posting_status() -> Column:
    is_well_formed = col("is_well_quoted") & (
        col("field_count") == len(schemas.POSTINGS)
    )
    return (
        when(~is_well_formed, "malformed")
        .when(col("has_bad_value") | isnull("job_id"), "bad_value")
        .otherwise(LOADED)
    )


def _save_postings(parsed: DataFrame, status: Column, output: str) -> DataFrame:
    original_names = {
        line_col: record_col for record_col, line_col in _RECORD_TO_LINE_COLUMNS.items()
    }
    load_results = _build_load_results(
        parsed, status, schemas.POSTINGS
    ).withColumnsRenamed(original_names)
    return _save(load_results, output, _POSTINGS)


def load_prepared(lines: DataFrame, output: str) -> DataFrame:
    """Load prepared table exports into ``output/prepared_load``, overwriting any previous load.

    ``table=loaded`` holds the 12 typed columns. ``table=quarantine`` holds the file name, raw text
    and status of lines that would distort salary statistics: ``empty``, ``broken_quotes``,
    ``short``, ``long`` or ``bad_number``. Returns the rows of both.
    """
    status = (
        when(col("line") == "", "empty")
        .when(~col("is_well_quoted"), "broken_quotes")
        .when(col("field_count") < col("header_width"), "short")
        .when(col("field_count") > col("header_width"), "long")
        .when(col("has_bad_value"), "bad_number")
        .otherwise(LOADED)
    )
    with releasing_checkpoints(lines.sparkSession):
        parsed = parse_and_validate_by_name(lines, schemas.PREPARED_COLUMNS)
        return _save(
            _build_load_results(parsed, status, schemas.PREPARED_COLUMNS),
            output,
            _PREPARED,
        )


def _build_load_results(
    parsed: DataFrame, status: Column, schema: StructType
) -> DataFrame:
    """Return each line's status, with its typed values if loaded or its raw text if rejected."""
    is_loaded = col("status") == LOADED
    return parsed.withColumn("status", status).select(
        "line_id",
        "file_name",
        when(~is_loaded, col("line")).alias("line"),
        "status",
        *[when(is_loaded, col(name)).alias(name) for name in schema.names],
    )


def _save(load_results: DataFrame, output: str, name: str) -> DataFrame:
    target_table = when(col("status") == LOADED, LOADED).otherwise(QUARANTINE)
    return write_routed_tables(load_results, target_table, output, name)


def _read_quarantine(
    spark: SparkSession, path: str, raw_schema: StructType
) -> DataFrame:
    return read_routed_table(
        spark, path, QUARANTINE, StructType([*raw_schema]).add("status", "string")
    )


def read_loaded_postings(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw postings table written by ``load_postings``."""
    return read_routed_table(
        spark, join_path(output, _POSTINGS), LOADED, schemas.POSTINGS
    )


def read_first_postings(spark: SparkSession, output: str) -> DataFrame:
    """Read loaded postings, deduplicated to each job's first record by file name, then position."""
    order_cols = ["file_name", "record_id"]
    schema = StructType(
        [*(schemas.POSTING_RECORDS[name] for name in order_cols), *schemas.POSTINGS]
    )

    def keep_first_record(duplicates: DataFrame) -> DataFrame:
        return top_n_per_group(duplicates, ["job_id"], order_cols, 1).drop("position")

    loaded = read_routed_table(spark, join_path(output, _POSTINGS), LOADED, schema)
    return reduce_duplicates(loaded, "job_id", keep_first_record).drop(*order_cols)


def read_quarantined_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the records quarantined by ``load_postings``."""
    return _read_quarantine(
        spark, join_path(output, _POSTINGS), schemas.POSTING_RECORDS
    )


def read_loaded_prepared(spark: SparkSession, output: str) -> DataFrame:
    """Read the prepared table written by ``load_prepared``, using ``line_id`` as ``row_id``."""
    schema = StructType([schemas.JOB_LINES["line_id"], *schemas.PREPARED_COLUMNS])
    loaded = read_routed_table(spark, join_path(output, _PREPARED), LOADED, schema)
    return loaded.withColumnRenamed("line_id", "row_id")


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined by ``load_prepared``."""
    return _read_quarantine(spark, join_path(output, _PREPARED), schemas.JOB_LINES)
