"""Data quality checks for preparation: row count reconciliation, consistency and label drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

from wagelens.functions.numbers import safe_ratio
from wagelens.functions.postings import (
    JOB_LABELS,
    SALARY,
    WORK_TYPE,
    annual_pay,
    has_reversed_range,
    salary_range_status,
    state_of,
)
from wagelens.operators.checkpoints import checkpoint, measure
from wagelens.operators.cleaning import fill_blanks
from wagelens.operators.frequencies import find_duplicate_keys
from wagelens.operators.outliers import sigma_clip
from wagelens.plans.prepare.preparation import (
    DEFAULT_RULES,
    PreparationRules,
    deduplicate_jobs,
)


def reconcile_row_counts(
    postings: DataFrame, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Break down ``raw_rows`` per state into duplicates and outlier, original and imputed jobs."""
    salary_status = salary_range_status(SALARY, rules.salary_bounds).alias("verdict")
    jobs = postings.groupBy("job_id", state_of().alias("state"), salary_status).count()
    return jobs.groupBy("state").agg(
        F.sum("count").alias("raw_rows"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        count_if(col("verdict").isin("too_low", "too_high")).alias("outlier_jobs"),
        count_if(col("verdict") == "in_range").alias("original_jobs"),
        count_if(col("verdict") == "no_salary").alias("imputed_jobs"),
    )


def find_pay_inconsistencies(postings: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Return one row per job and failed pay check (``problem``), with the expected annual pay."""
    actual = col(SALARY)
    expected = col("expected_salary")
    conditions = {
        "min_above_max": has_reversed_range(),
        "annual_mismatch": F.abs(actual - expected) > tolerance,
        "annual_missing": actual.isNull() & expected.isNotNull(),
        "annual_unfounded": actual.isNotNull() & expected.isNull(),
    }
    with_expected_salary = postings.withColumn("expected_salary", annual_pay())
    return _list_violations(with_expected_salary, conditions, actual, expected)


def find_time_inconsistencies(postings: DataFrame) -> DataFrame:
    """Return one row per job and failed timestamp check (``problem``).

    From 2001 to 2286, epoch seconds have 10 digits, milliseconds 13 and microseconds 16, so the
    unit of a listing time can be inferred from its magnitude. The other timestamps are compared
    with ``likely_listed_time``, the listing time normalized to milliseconds.
    """
    listed = col("listed_time")
    normalized = col("likely_listed_time")
    in_seconds, in_millis, in_micros = (
        (listed >= 10.0 ** (digits - 1)) & (listed < 10.0**digits)
        for digits in (10, 13, 16)
    )
    millis = (
        when(in_seconds, listed * 1e3)
        .when(in_millis, listed)
        .when(in_micros, listed / 1e3)
    )
    conditions = {
        "listed_in_seconds": in_seconds,
        "listed_in_microseconds": in_micros,
        "listed_unusable": listed.isNotNull() & normalized.isNull(),
        "expires_before_listing": col("expiry") < normalized,
        "closed_before_listing": col("closed_time") < normalized,
        "first_listed_later": col("original_listed_time") > normalized,
    }
    with_normalized_time = postings.withColumn("likely_listed_time", millis)
    return _list_violations(with_normalized_time, conditions, listed, normalized)


def _list_violations(
    postings: DataFrame, conditions: dict[str, Column], *columns: Column
) -> DataFrame:
    violation = explode(
        array(*[when(failed, name) for name, failed in conditions.items()])
    )
    exploded = postings.select("job_id", violation.alias("problem"), *columns)
    # Deduplicate after filtering so that only the few failing rows are shuffled.
    return exploded.filter(isnotnull("problem")).distinct()


def compute_salary_bounds_by_work_type(
    postings: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute the salary range per work type after sigma clipping, for setting outlier bounds."""
    jobs = deduplicate_jobs(postings, WORK_TYPE, SALARY)
    clipped = sigma_clip(jobs, [WORK_TYPE], SALARY, sigmas)
    return clipped.withColumnRenamed("value_count", "job_count")


def _deduplicate_job_labels(postings: DataFrame) -> DataFrame:
    """Return one row per job with its labels, shuffling only the ids of non-duplicated jobs.

    If the duplicate ids are too large to broadcast, fall back to ``deduplicate_jobs``, since the
    join would shuffle all labels anyway.
    """
    # Ids are small in a shuffle but large in a hash table, so prevent partition coalescing.
    partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = (
        find_duplicate_keys(postings, "job_id")
        .select("job_id")
        .repartition(partitions, "job_id")
    )
    duplicate_ids = measure(ids)
    if not duplicate_ids.fits_broadcast:
        return deduplicate_jobs(postings, *JOB_LABELS)

    # Hashing makes the join null-safe. A collision only deduplicates an extra job unnecessarily.
    id_hash = xxhash64("job_id")
    hashes = broadcast(duplicate_ids.rows.select(id_hash.alias("id_hash")))
    unique = postings.join(hashes, id_hash == col("id_hash"), "left_anti")
    duplicates = postings.join(hashes, id_hash == col("id_hash"), "left_semi")
    return unique.select("job_id", *JOB_LABELS).unionByName(
        deduplicate_jobs(duplicates, *JOB_LABELS)
    )


def compute_label_drift(postings: DataFrame, prepared: DataFrame) -> DataFrame:
    """Compare each label's count and share between prepared (old) and posted (new) jobs."""
    new_jobs = _deduplicate_job_labels(postings.withColumn("state", state_of()))
    combined = prepared.select(lit(False).alias("is_new"), *JOB_LABELS).unionByName(
        new_jobs.select(lit(True).alias("is_new"), *JOB_LABELS)
    )
    is_new = col("is_new")
    counts = checkpoint(
        combined.unpivot("is_new", list(JOB_LABELS), "column_name", "label")
        .transform(fill_blanks, ["label"])
        .groupBy("column_name", "label")
        .agg(count_if(~is_new).alias("old_count"), count_if(is_new).alias("new_count"))
    )
    # Every job has exactly one state, so the state counts sum to each side's total job count.
    states = counts.filter(col("column_name") == "state")
    shares = {
        f"{side}_share": safe_ratio(
            f"{side}_count", states.agg(F.sum(f"{side}_count")).scalar()
        )
        for side in ("old", "new")
    }
    ratio = try_divide("new_share", "old_share")
    return counts.withColumns(shares).withColumn("share_ratio", ratio)
