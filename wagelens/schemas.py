"""Explicit schemas for the five input tables, avoiding an extra scan for schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_ID = LongType()
_INSTANT = TimestampType()


def _fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


# Raw postings. Rows with the same job_id are exact duplicates; times are epoch milliseconds.
POSTINGS = StructType(
    _fields(
        job_id=_ID,
        company_name=_TEXT,
        title=_TEXT,
        description=_TEXT,
        max_salary=_NUMBER,
        pay_period=_TEXT,
        location=_TEXT,
        company_id=_NUMBER,
        views=_NUMBER,
        med_salary=_NUMBER,
        min_salary=_NUMBER,
        formatted_work_type=_TEXT,
        applies=_NUMBER,
        original_listed_time=_NUMBER,
        remote_allowed=_NUMBER,
        job_posting_url=_TEXT,
        application_url=_TEXT,
        application_type=_TEXT,
        expiry=_NUMBER,
        closed_time=_NUMBER,
        formatted_experience_level=_TEXT,
        skills_desc=_TEXT,
        listed_time=_NUMBER,
        posting_domain=_TEXT,
        sponsored=IntegerType(),
        work_type=_TEXT,
        currency=_TEXT,
        compensation_type=_TEXT,
        normalized_salary=_NUMBER,
        zip_code=_NUMBER,
        fips=_NUMBER,
    )
)

# Later snapshots of postings. Rows with the same capture_id are exact duplicates; job_id may be null.
POSTING_FEED = StructType(
    _fields(capture_id=_ID, captured_at=_INSTANT, received_at=_INSTANT)
    + POSTINGS.fields
)

# The twelve columns that preparation produces. Each *_idx_num is a label's frequency rank.
PREPARED_COLUMNS = StructType(
    _fields(
        title=_TEXT,
        formatted_work_type=_TEXT,
        remote_allowed=_NUMBER,
        formatted_experience_level=_TEXT,
        normalized_salary=_NUMBER,
        salary_source=_TEXT,
        state=_TEXT,
        title_idx_num=_NUMBER,
        state_idx_num=_NUMBER,
        formatted_work_type_idx_num=_NUMBER,
        formatted_experience_level_idx_num=_NUMBER,
        salary_source_idx_num=_NUMBER,
    )
)

PREPARED_JOBS = StructType(_fields(row_id=_ID) + PREPARED_COLUMNS.fields)

# CSV files stored as tables. IDs increase in file order, so each file's header has its lowest ID.
POSTING_RECORDS = StructType(_fields(record_id=_ID, file_name=_TEXT, csv_text=_TEXT))
JOB_LINES = StructType(_fields(line_id=_ID, file_name=_TEXT, line=_TEXT))

TABLES = {
    "postings": POSTINGS,
    "posting_feed": POSTING_FEED,
    "posting_records": POSTING_RECORDS,
    "prepared_jobs": PREPARED_JOBS,
    "job_lines": JOB_LINES,
}
