"""Salary comparisons of prepared jobs across states, experience levels, work types and titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, try_divide, when

from wagelens.functions.numbers import money_mean
from wagelens.functions.postings import TIERS, has_observed_salary, salary_tier
from wagelens.operators.quantiles import summarize, with_rank_statistics
from wagelens.operators.ranking import top_n_per_group, rank_descending
from wagelens.plans.salaries.analysis import to_job_records


def _get_observed_records(prepared: DataFrame) -> DataFrame:
    return to_job_records(prepared.filter(has_observed_salary()))


def compute_tier_distribution(prepared: DataFrame) -> DataFrame:
    """Compute job counts per salary tier and the High tier's share, by state and work type."""
    tier = salary_tier("salary")
    count_exprs = [
        count_if(tier == name).alias(f"{name.lower()}_count") for name in TIERS
    ]
    grouped = to_job_records(prepared).groupBy("state", "work_type")
    tier_counts = grouped.agg(F.count("*").alias("job_count"), *count_exprs)
    return tier_counts.withColumn("high_share", col("high_count") / col("job_count"))


def compute_remote_pay_gap(prepared: DataFrame) -> DataFrame:
    """Compute mean observed remote and on-site salaries and their ratio, by level and work type."""
    is_remote = col("is_remote")
    salary = col("salary")
    grouped = _get_observed_records(prepared).groupBy("experience_level", "work_type")
    salary_stats = grouped.agg(
        count_if(is_remote).alias("remote_count"),
        count_if(~is_remote).alias("onsite_count"),
        avg(when(is_remote, salary)).alias("remote_avg"),
        avg(when(~is_remote, salary)).alias("onsite_avg"),
    )
    return salary_stats.withColumn("pay_ratio", try_divide("remote_avg", "onsite_avg"))


def compute_imputation_effect(prepared: DataFrame) -> DataFrame:
    """Compute each state's mean salary and rank, with and without imputed salaries."""
    grouped = to_job_records(prepared).groupBy("state")
    state_stats = grouped.agg(
        F.count("*").alias("job_count"),
        F.count("observed_salary").alias("observed_count"),
        money_mean("salary").alias("avg_all"),
        money_mean("observed_salary").alias("avg_observed"),
    )
    ranked = rank_descending(state_stats, "avg_all", "state", "rank_all")
    return rank_descending(ranked, "avg_observed", "state", "rank_observed")


def get_top_paid_roles(prepared: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` titles per state by median observed salary."""
    title_stats = summarize(
        _get_observed_records(prepared), ["state", "title"], "salary"
    )
    order_by = [desc("median"), desc("row_count"), "title"]
    return top_n_per_group(title_stats, ["state"], order_by, count).select(
        "state",
        "position",
        "title",
        col("row_count").alias("job_count"),
        col("median").alias("median_salary"),
    )


def build_salary_cube(prepared: DataFrame) -> DataFrame:
    """Build a cube of job counts and mean salaries by state, experience level and work type.

    A null dimension marks a subtotal over all values of that dimension.
    """
    dimensions = ["state", "experience_level", "work_type"]
    # Pre-aggregate to the finest grain because the cube expands each input row into eight.
    grouped = to_job_records(prepared).groupBy(*dimensions)
    pre_aggregated = grouped.agg(
        F.count("*").alias("jobs"),
        F.count("recorded_salary").alias("recorded"),
        F.sum("recorded_salary").alias("recorded_total"),
        F.count("observed_salary").alias("observed"),
        F.sum("observed_salary").alias("observed_total"),
    )
    return pre_aggregated.cube(*dimensions).agg(
        F.sum("jobs").alias("job_count"),
        try_divide(F.sum("recorded_total"), F.sum("recorded")).alias("avg_salary"),
        F.sum("observed").alias("observed_count"),
        try_divide(F.sum("observed_total"), F.sum("observed")).alias("avg_observed"),
    )


def rank_salaries_within_state(prepared: DataFrame) -> DataFrame:
    """Return each observed salary's rank and cumulative share by state, with the state median."""
    salaries = _get_observed_records(prepared).select("row_id", "state", "salary")
    ranked = with_rank_statistics(salaries, ["state"], "salary")
    return ranked.withColumnsRenamed({"rank": "salary_rank", "median": "state_median"})
