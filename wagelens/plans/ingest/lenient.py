"""Lenient parsing of prepared job exports: malformed lines are still treated as job records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType

from wagelens import schemas
from wagelens.functions.csv_fields import drop_quotes
from wagelens.functions.numbers import parse_as
from wagelens.functions.postings import (
    LEVEL,
    ORIGINAL,
    SALARY,
    WORK_TYPE,
    clean_level,
    is_original_salary,
)
from wagelens.operators.cleaning import fill_blanks, parse_numbers
from wagelens.operators.coding import code_column
from wagelens.sources.csv_inference import read_with_inferred_schema
from wagelens.sources.csv_lines import parse_stripped_columns, parse_raw_columns

REMOTE_TEXT = "1.0"


def parse_job_records(lines: DataFrame) -> DataFrame:
    """Return the salary analysis columns, all non-null, followed by ``line`` and ``header``.

    Missing categories default to ``Unknown`` and unparseable salaries to 0. A job is remote only
    if its flag is the string ``1.0``.
    """
    categorical_cols = ["title", "state", WORK_TYPE]
    return (
        parse_stripped_columns(
            lines, [*categorical_cols, LEVEL, SALARY, "remote_allowed"]
        )
        .transform(fill_blanks, categorical_cols)
        .transform(parse_numbers, [SALARY], default=0.0)
        .select(
            "line_id",
            "title",
            "state",
            col(WORK_TYPE).alias("work_type"),
            clean_level().alias("experience_level"),
            col(SALARY).alias("salary"),
            col("remote_allowed").eqNullSafe(REMOTE_TEXT).alias("is_remote"),
            "line",
            "header",
        )
    )


def parse_observed_features(lines: DataFrame) -> DataFrame:
    """Parse the salary, codes and remote flag of observed jobs; unparseable values become null."""
    numeric_cols = [
        SALARY,
        *map(code_column, ["state", WORK_TYPE, "title", LEVEL]),
        "remote_allowed",
    ]
    # A cheap substring check filters out most lines before they are split into fields.
    may_be_original = drop_quotes("line").contains(ORIGINAL)
    raw_fields = parse_raw_columns(lines, ["salary_source", *numeric_cols])
    observed = raw_fields.filter(may_be_original & is_original_salary())
    return parse_numbers(observed, numeric_cols).select("line_id", *numeric_cols)


def parse_prepared_table(lines: DataFrame) -> DataFrame:
    """Parse exports into a prepared table with line ids as ``row_id``; invalid numbers are null."""
    schema = schemas.PREPARED_COLUMNS
    typed_cols = [
        parse_as(field.name, field.dataType).alias(field.name) for field in schema
    ]
    return parse_raw_columns(lines, schema.names).select(
        col("line_id").alias("row_id"), *typed_cols
    )


def parse_with_inferred_schema(lines: DataFrame) -> DataFrame:
    """Parse all exports into one table with an inferred schema.

    The salary and level types are fixed, so that a single ``n/a`` cannot make salary a string
    column and misaligned flags cannot make level numeric.
    """
    type_overrides = {LEVEL: StringType(), SALARY: DoubleType()}
    return read_with_inferred_schema(lines, type_overrides)
