"""Demand and pay by skill, company and month, on deduplicated jobs with salary outliers nulled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from wagelens.functions.postings import LEVEL, is_remote, nullify_salary_outliers
from wagelens.functions.text import UNKNOWN
from wagelens.functions.times import from_epoch_millis, month_label, utc_month
from wagelens.operators.checkpoints import checkpoint
from wagelens.operators.frequencies import explode_phrases, compute_group_mode
from wagelens.operators.quantiles import summarize
from wagelens.plans.prepare.preparation import deduplicate_jobs
from wagelens.sources.tables import staged


def _aggregate_demand_and_pay(jobs: DataFrame, *keys: str) -> DataFrame:
    return summarize(jobs, keys, "salary").select(
        *keys,
        col("row_count").alias("job_count"),
        col("value_count").alias("salaried_count"),
        col("mean").alias("avg_salary"),
        col("median").alias("median_salary"),
    )


def summarize_pay_by_skill(postings: DataFrame) -> DataFrame:
    """Return the job count and the mean and median salary for each skill phrase."""
    skill_mentions = explode_phrases(postings, "skills_desc", "skill_token")
    jobs = deduplicate_jobs(
        skill_mentions, "skill_token", nullify_salary_outliers().alias("salary")
    )
    return _aggregate_demand_and_pay(jobs, "skill_token")


def build_company_profiles(postings: DataFrame) -> DataFrame:
    """Return each company id's most frequent name and its job, salary and engagement metrics."""
    source_cols = [
        "company_id",
        "company_name",
        "title",
        "location",
        "views",
        "applies",
    ]
    derived_cols = [
        is_remote().alias("is_remote"),
        nullify_salary_outliers().alias("salary"),
    ]
    company_postings = postings.filter(isnotnull("company_id"))
    with staged(
        deduplicate_jobs(company_postings, *source_cols, *derived_cols)
    ) as jobs:
        return checkpoint(_aggregate_by_company(jobs))


def _aggregate_by_company(jobs: DataFrame) -> DataFrame:
    # Distinct counts shuffle by company and value first, which mitigates skew from a large company.
    activity = jobs.groupBy("company_id").agg(
        count("*").alias("job_count"),
        count_distinct("title").alias("title_count"),
        count_distinct("location").alias("location_count"),
        count_if("is_remote").alias("remote_count"),
        count("salary").alias("salaried_count"),
        zeroifnull(F.sum("views")).alias("total_views"),
        zeroifnull(F.sum("applies")).alias("total_applies"),
    )
    company_names = compute_group_mode(jobs, ["company_id"], "company_name")
    salary_stats = _aggregate_demand_and_pay(
        jobs.filter(isnotnull("salary")), "company_id"
    )

    count_cols = [
        "job_count",
        "title_count",
        "location_count",
        "remote_count",
        "salaried_count",
    ]
    total_cols = ["total_views", "total_applies"]
    return (
        activity.join(company_names, "company_id", "left")
        .join(salary_stats.select("company_id", "median_salary"), "company_id", "left")
        .select("company_id", "company_name", *count_cols, "median_salary", *total_cols)
    )


def compute_monthly_trend(postings: DataFrame) -> DataFrame:
    """Return job count, median pay and its month-over-month ratio by UTC listing month and level."""
    jobs = deduplicate_jobs(
        postings,
        utc_month(from_epoch_millis("listed_time")).alias("month"),
        coalesce(LEVEL, lit(UNKNOWN)).alias("experience_level"),
        nullify_salary_outliers().alias("salary"),
    )
    monthly_stats = _aggregate_demand_and_pay(
        jobs.filter(isnotnull("month")), "month", "experience_level"
    )

    level_window = Window.partitionBy("experience_level").orderBy("month")
    is_consecutive_month = lag("month").over(level_window) == add_months("month", -1)
    previous_median = when(
        is_consecutive_month, lag("median_salary").over(level_window)
    )
    return monthly_stats.select(
        month_label("month").alias("listed_month"),
        "experience_level",
        "job_count",
        "salaried_count",
        "median_salary",
        (col("median_salary") / previous_median).alias("median_ratio"),
    )
