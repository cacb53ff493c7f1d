"""Repair rows that the data quality checks would otherwise flag or drop."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    initcap,
    isnotnull,
    least,
    lit,
    log,
    try_divide,
    when,
)

from wagelens.functions.columns import record
from wagelens.functions.numbers import parse_double
from wagelens.functions.postings import (
    IMPUTED,
    LEVEL,
    ORIGINAL,
    PERIODS_PER_YEAR,
    SALARY,
    MISALIGNED_LEVEL_VALUES,
    WORK_TYPE,
    nullify_salary_outliers,
    pay_per_period,
)
from wagelens.functions.text import strip
from wagelens.operators.checkpoints import measure
from wagelens.operators.coding import code_column, extract_label_code_pairs
from wagelens.operators.frequencies import compute_group_mode
from wagelens.operators.joins import lookup
from wagelens.operators.quantiles import summarize
from wagelens.plans.prepare.preparation import (
    DEFAULT_RULES,
    PreparationRules,
    deduplicate_jobs,
)

_SOURCE = "salary_source"


def realign_shifted_rows(prepared: DataFrame) -> DataFrame:
    """Return the prepared table with shifted rows realigned and flagged as ``was_shifted``.

    A title that was split at a comma shifts all later values one column to the right: the level
    column holds the remote flag, the salary source holds the salary, and the state holds the salary
    source. Any of these may be missing or padded, so two of the three indicators are sufficient.
    Labels shifted into numeric columns are lost, but are recovered from their codes using the
    code-to-label mapping of the valid rows.
    """
    shifted_source = initcap(strip("state"))
    shifted_source = when(shifted_source.isin(ORIGINAL, IMPUTED), shifted_source)
    shifted_flag = when(
        strip(LEVEL).isin(*MISALIGNED_LEVEL_VALUES), parse_double(LEVEL)
    )
    indicators = [
        isnotnull(col) for col in (shifted_flag, parse_double(_SOURCE), shifted_source)
    ]
    flagged = prepared.withColumn(
        "was_shifted", sum(col.cast("int") for col in indicators) >= 2
    )
    valid_rows = flagged.filter("NOT was_shifted")

    missing_labels = ["state", WORK_TYPE, LEVEL]
    pairs = extract_label_code_pairs(valid_rows, [*missing_labels, _SOURCE])
    code_book = measure(compute_group_mode(pairs, ["column_name", "code"], "label"))

    codes = [code_column(name) for name in ("title", *missing_labels, _SOURCE)]
    realigned = {
        "title": concat_ws(", ", "title", WORK_TYPE),
        "remote_allowed": shifted_flag,
        SALARY: parse_double(_SOURCE),
        _SOURCE: shifted_source,
        **{code: F.col(next_code) for code, next_code in pairwise(codes)},
    }
    repaired = (
        flagged.filter("was_shifted")
        .withColumns(realigned)
        .drop(*missing_labels, codes[-1])
    )

    def get_label_codes(name: str) -> DataFrame:
        entries = code_book.rows.filter(F.col("column_name") == name)
        return entries.select("label", "code").toDF(name, code_column(name))

    for name in missing_labels:
        repaired = lookup(
            repaired, code_book.part(get_label_codes(name)), [code_column(name)]
        )
    source_codes = (
        get_label_codes(_SOURCE).groupBy(_SOURCE).agg(F.min(codes[-1]).alias(codes[-1]))
    )
    repaired = lookup(repaired, code_book.part(source_codes), [_SOURCE])
    return valid_rows.unionByName(repaired)


def suggest_pay_periods(
    postings: DataFrame, rules: PreparationRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest the most likely pay period for each job with an out-of-range annual salary.

    Selects the period whose annualized salary is in range and closest, by ratio, to the median for
    the job's work type. The suggestion is null if no period gives an in-range salary.
    """
    is_in_range = F.col(SALARY).between(*rules.salary_bounds)
    valid_jobs = deduplicate_jobs(postings.filter(is_in_range), WORK_TYPE, SALARY)
    salary_stats = summarize(valid_jobs, [WORK_TYPE], SALARY)
    amount = pay_per_period().alias("amount")
    outliers = deduplicate_jobs(
        postings.filter(~is_in_range), WORK_TYPE, "pay_period", amount, SALARY
    )

    candidates = []
    for period, per_year in PERIODS_PER_YEAR.items():
        salary = nullify_salary_outliers(
            F.col("amount") * per_year, rules.salary_bounds
        )
        distance = F.abs(log(try_divide(salary, "median")))
        candidate = record(distance=distance, period=lit(period), salary=salary)
        candidates.append(when(distance.isNotNull(), candidate))
    with_median = lookup(
        outliers, salary_stats.select(WORK_TYPE, "median"), [WORK_TYPE]
    )
    return with_median.withColumn("best", least(*candidates)).select(
        "job_id",
        "pay_period",
        "amount",
        SALARY,
        F.col("best.period").alias("suggested_period"),
        F.col("best.salary").alias("suggested_salary"),
    )
