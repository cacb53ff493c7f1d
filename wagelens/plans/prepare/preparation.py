"""Clean, deduplicate, impute and encode raw postings to produce prepared jobs."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from wagelens import schemas
from wagelens.functions.columns import ColumnOrName
from wagelens.functions.postings import (
    JOB_LABELS,
    LEVEL,
    VALID_SALARY_RANGE,
    SALARY,
    WORK_TYPE,
    salary_source,
    salary_range_status,
    state_of,
)
from wagelens.functions.text import UNKNOWN
from wagelens.operators.checkpoints import releasing_checkpoints
from wagelens.operators.cleaning import filter_in_range
from wagelens.operators.coding import (
    CodeBook,
    code_column,
    extract_label_code_pairs,
    build_code_book,
    pool_rare_labels,
)
from wagelens.operators.concurrency import run_concurrently
from wagelens.operators.imputation import fill_with_group_medians, fill_with_median
from wagelens.operators.quantiles import compute_median
from wagelens.operators.repeats import reduce_duplicates
from wagelens.plans.export import files
from wagelens.sources.tables import write_routed_tables, save_table, staged

PREPARED_TABLE = "prepared"

# Categorical columns that are encoded in the prepared table.
CODED_LABELS = (*JOB_LABELS, "salary_source")


@dataclass(frozen=True)
class PreparationRules:
    """Thresholds for outlier filtering, rare title pooling and salary imputation."""

    salary_bounds: tuple[float, float] = VALID_SALARY_RANGE
    min_title_jobs: int = 5
    min_salaries_for_median: int = 10


DEFAULT_RULES = PreparationRules()


def deduplicate_jobs(postings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per job, with ``job_id`` and ``columns``.

    Rows with the same job id are exact duplicates, so only the selected columns are shuffled, and
    duplicates within a partition are removed before the shuffle.
    """
    return postings.select("job_id", *columns).distinct()


def with_job_labels(postings: DataFrame) -> DataFrame:
    """Add ``state``, and fill null labels and remote flags with their defaults."""
    defaults = {
        "title": UNKNOWN,
        WORK_TYPE: UNKNOWN,
        LEVEL: UNKNOWN,
        "remote_allowed": 0.0,
    }
    return postings.withColumn("state", state_of()).fillna(defaults)


def _select_plausible_jobs(
    postings: DataFrame, rules: PreparationRules, *columns: ColumnOrName
) -> DataFrame:
    valid_postings = filter_in_range(postings, SALARY, *rules.salary_bounds)
    return deduplicate_jobs(with_job_labels(valid_postings), *columns)


class PreparationResult(NamedTuple):
    """A prepared table, with the code book and salary fill value fitted on the postings."""

    jobs: DataFrame
    book: CodeBook
    fill_salary: float | None


def write_prepared_table(
    postings: DataFrame, output: str, rules: PreparationRules
) -> PreparationResult:
    """Build the prepared table and overwrite ``output/prepared``, without the CSV exports."""
    valid_jobs = _select_plausible_jobs(
        postings, rules, *JOB_LABELS, "remote_allowed", SALARY
    )
    with staged(valid_jobs.withColumn("salary_source", salary_source())) as jobs:
        fill_salary, code_book = run_concurrently(
            postings.sparkSession,
            lambda: compute_median(jobs, SALARY),
            lambda: CodeBook.of(
                build_code_book(jobs, CODED_LABELS, {"title": rules.min_title_jobs})
            ),
        )
        prepared = save_table(
            fill_and_encode(jobs, code_book, fill_salary), output, PREPARED_TABLE
        )
    return PreparationResult(prepared, code_book, fill_salary)


def fill_and_encode(
    jobs: DataFrame, code_book: CodeBook, fill_salary: float | None
) -> DataFrame:
    """Impute salaries and encode labels; ``jobs`` must have its labels and ``salary_source``."""
    imputed = jobs.withColumn(SALARY, coalesce(SALARY, lit(fill_salary)))
    encoded = code_book.encode(imputed, CODED_LABELS, pooled=["title"])
    return encoded.select("job_id", *schemas.PREPARED_COLUMNS.names)


def prepare(
    postings: DataFrame, output: str, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Build the prepared table, one row per job, and return it.

    Salary outliers are dropped, missing salaries are imputed with the median of the rest, and
    labels are encoded by frequency rank, with one shared code for rare titles. The table is written
    to ``output`` as Parquet (``prepared``) and CSV (``prepared_csv``), along with its first rows
    (``snapshot_csv``). A rerun overwrites all three.
    """
    spark = postings.sparkSession
    with releasing_checkpoints(spark):
        prepared = write_prepared_table(postings, output, rules).jobs
    run_concurrently(
        spark,
        lambda: files.write_prepared(prepared, output),
        lambda: files.write_snapshot(prepared, output, key="job_id"),
    )
    return prepared


def separate_outliers(
    postings: DataFrame, output: str, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Write deduplicated jobs to ``output/screened``, under ``table=kept`` or ``table=dropped``.

    Jobs without a salary are kept. Returns both partitions, with ``verdict`` and ``is_kept``.
    """
    salary_status = salary_range_status(SALARY, rules.salary_bounds)
    is_valid = salary_status.isin("no_salary", "in_range")
    route = when(is_valid, "kept").otherwise("dropped")
    with releasing_checkpoints(postings.sparkSession):
        jobs = reduce_duplicates(postings, "job_id")
        screened = jobs.withColumns({"verdict": salary_status, "is_kept": is_valid})
        return write_routed_tables(screened, route, output, "screened")


def pool_rare_titles(
    postings: DataFrame, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Return each job's title and the group it is encoded as, with job counts for both."""
    jobs = deduplicate_jobs(with_job_labels(postings), "title")
    renames = {
        "label_rows": "title_jobs",
        "label_group": "title_group",
        "group_rows": "group_jobs",
    }
    return pool_rare_labels(jobs, "title", rules.min_title_jobs).withColumnsRenamed(
        renames
    )


def write_code_book(
    postings: DataFrame, output: str, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite ``output/code_book`` with the label codes ``prepare`` assigns to these postings."""
    jobs = _select_plausible_jobs(postings, rules, *JOB_LABELS)
    entries = build_code_book(jobs, JOB_LABELS, {"title": rules.min_title_jobs})
    return save_table(entries, output, "code_book")


def encode_with_existing_codes(postings: DataFrame, prepared: DataFrame) -> DataFrame:
    """Encode new jobs with the label codes of an existing prepared table.

    An unseen title gets code 0, shared by all rare titles. Any other unseen label gets a null code
    and sets ``has_unseen``. If corrupt rows map a label to several codes, the smallest is used.
    """
    title_code, *other_codes = map(code_column, JOB_LABELS)
    labels = extract_label_code_pairs(prepared, JOB_LABELS).groupBy(
        "column_name", "label"
    )
    # The long tail of rare titles uses the fallback code, so omit it from the code book.
    is_pooled_title = (col("column_name") == "title") & (col("code") == 0)
    code_book = CodeBook.of(
        labels.agg(F.min("code").alias("code")).filter(~is_pooled_title)
    )

    jobs = deduplicate_jobs(with_job_labels(postings), *JOB_LABELS)
    encoded = code_book.encode(jobs, JOB_LABELS).fillna({title_code: 0.0})
    has_unseen = greatest(*map(isnull, other_codes)).alias("has_unseen")
    return encoded.select("job_id", "state", title_code, *other_codes, has_unseen)


def impute_overall(
    postings: DataFrame, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Drop outliers and impute missing ``salary`` values with the approximate global median."""
    jobs = _select_plausible_jobs(postings, rules, SALARY).select(
        "job_id",
        col(SALARY).alias("stated_salary"),
        salary_source().alias("salary_source"),
        col(SALARY).alias("salary"),
    )
    return fill_with_median(jobs, "salary", exact=False)


def impute_by_group(
    postings: DataFrame, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Drop outliers and impute missing ``salary`` values with the exact group median.

    Jobs are grouped by state and experience level, falling back to level alone, then to all jobs.
    """
    level = col(LEVEL).alias("experience_level")
    salary = col(SALARY).alias("salary")
    jobs = _select_plausible_jobs(postings, rules, "state", level, salary)
    groupings = {
        "state_level": ["state", "experience_level"],
        "level": ["experience_level"],
    }
    return fill_with_group_medians(
        jobs, "salary", groupings, rules.min_salaries_for_median
    )
