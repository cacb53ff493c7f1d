"""Named queries about skills, employers and trends."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.plans.market import segments
from wagelens.sources.tables import load_table


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate job counts and salaries for each skill listed in the postings."""
    return segments.summarize_pay_by_skill(load_table(spark, data_dir, "postings"))


def company_posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each company: postings, titles, locations, remote jobs, salary and engagement."""
    return segments.build_company_profiles(load_table(spark, data_dir, "postings"))


def monthly_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly posting volume and median salary per experience level."""
    return segments.compute_monthly_trend(load_table(spark, data_dir, "postings"))
