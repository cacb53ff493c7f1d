"""Data profiling report for the raw postings."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, isnotnull, lit, when

from wagelens.functions.postings import SALARY, WORK_TYPE
from wagelens.functions.times import month_label
from wagelens.operators import column_statistics, frequencies
from wagelens.operators.checkpoints import checkpoint
from wagelens.operators.cleaning import with_timestamps
from wagelens.operators.concurrency import run_concurrently
from wagelens.operators.ranking import top_n
from wagelens.plans.profile import sections
from wagelens.sources.reports import Listing, write_report
from wagelens.sources.tables import create_small_dataframe

_FREE_TEXT_COLUMNS = ("location", "company_name", "title")
_SUMMARY_SCHEMA = "section string, item string, value double"


def write_profile(postings: DataFrame, output: str) -> DataFrame:
    """Write the profile to ``output/profile.md`` and return its summary metrics.

    The metrics are ``(section, item, value)`` rows covering the table overview, row counts by pay
    period, remote flag and month, and skills description lengths. Sections of the same kind share
    a scan, and only the column statistics scan reads every column.
    """
    spark = postings.sparkSession
    (
        column_stats,
        value_counts,
        salary_stats,
        duplicate_stats,
        percentiles,
        sample,
        top_tokens,
    ) = run_concurrently(
        spark,
        lambda: _compute_column_statistics(postings),
        lambda: _count_values(postings),
        lambda: sections.compute_salary_statistics(postings, WORK_TYPE, "location"),
        lambda: frequencies.summarize_duplicates(postings, "job_id").first(),
        lambda: sections.engagement_percentiles(postings).collect(),
        lambda: checkpoint(sections.preview(postings)),
        lambda: checkpoint(sections.top_skill_tokens(postings)),
    )
    size_metrics = {"rows": duplicate_stats.row_count, "columns": len(postings.columns)}
    duplicate_metrics = {
        "distinct_job_ids": duplicate_stats.distinct_keys,
        "duplicate_rows": duplicate_stats.duplicate_rows,
    }
    range_violations = {"min_above_max": column_stats.ranges[0].min_above_max}
    skills_metrics = column_stats.skills[0].asDict()
    period_counts, remote_counts, monthly_counts = _get_distributions(value_counts)

    report = {
        "Overview": {
            **size_metrics,
            "column_names": ", ".join(sorted(postings.columns)),
        },
        "Schema": column_statistics.describe_schema(postings.schema),
        "Sample rows": sample,
        "Missing values": column_stats.missing,
        "Duplicates": duplicate_metrics,
        "Category values": partial(_get_top_categories, value_counts),
        "Top locations": partial(_get_top_values, value_counts, "location"),
        "Top companies": partial(_get_top_values, value_counts, "company_name"),
        "Top titles": partial(_get_top_values, value_counts, "title"),
        "Numeric summary": column_stats.numbers,
        "Salary range check": range_violations,
        "Pay periods of salaried postings": Listing(
            period_counts.orderBy(desc("row_count"), "item")
        ),
        "Salary by work type": partial(_build_work_type_listing, salary_stats),
        "Top-paying locations": partial(sections.top_paying_locations, salary_stats),
        "Percentiles of views and applies": percentiles,
        "Posts by month": Listing(monthly_counts.orderBy("item")),
        "Remote distribution": Listing(
            remote_counts.orderBy(desc("row_count"), "item")
        ),
        "Skills text": skills_metrics,
        "Top skill tokens": top_tokens,
    }
    write_report(spark, output, "profile", "Profile of the raw postings", report)

    metrics = {
        "overview": size_metrics | duplicate_metrics | range_violations,
        "skills": skills_metrics,
    }
    return _build_summary(
        metrics,
        {"pay_period": period_counts, "remote": remote_counts, "month": monthly_counts},
    )


def _compute_column_statistics(postings: DataFrame) -> Row:
    # Percentiles run separately because a sketch would disable codegen for this aggregation.
    timestamped_postings = with_timestamps(postings, sections.TIME_COLUMNS)
    return timestamped_postings.agg(
        column_statistics.missing_values(timestamped_postings.schema).alias("missing"),
        column_statistics.numeric_summary(sections.NUMERIC_COLUMNS).alias("numbers"),
        column_statistics.text_lengths("skills_desc").alias("skills"),
        sections.range_check().alias("ranges"),
    ).first()


def _count_values(postings: DataFrame) -> DataFrame:
    columns = [
        *sections.CATEGORY_COLUMNS,
        *_FREE_TEXT_COLUMNS,
        "remote_allowed",
        "listed_month",
    ]
    postings_with_month = postings.select("*", sections.listed_month())
    return checkpoint(
        frequencies.count_column_values(
            postings_with_month, columns, salaried=isnotnull(SALARY)
        )
    )


def _build_work_type_listing(salaries: DataFrame) -> Listing:
    return Listing(sections.salary_by_work_type(salaries).orderBy("position"))


def _get_top_categories(tallies: DataFrame) -> DataFrame:
    category_counts = tallies.filter(
        col("column_name").isin(*sections.CATEGORY_COLUMNS)
    )
    top_values = frequencies.get_top_values_from_counts(
        category_counts, sections.CATEGORY_COLUMNS
    )
    return top_values.orderBy("column_name", "position")


def _get_top_values(tallies: DataFrame, column: str) -> DataFrame:
    counts = tallies.filter(col("column_name") == column).select("value", "row_count")
    top_values = top_n(counts, [desc("row_count"), "value"], sections.TOP_VALUES_LIMIT)
    return top_values.withColumnRenamed("value", column)


def _get_distributions(tallies: DataFrame) -> list[DataFrame]:
    """Return the ``(item, row_count)`` distributions of pay period, remote flag and month.

    The pay period distribution only counts rows with a non-null salary.
    """

    def compute_distribution(
        column: str, item: Column, count_column: str = "row_count"
    ) -> DataFrame:
        nonzero_counts = tallies.filter(
            (col("column_name") == column) & (col(count_column) > 0)
        )
        return nonzero_counts.groupBy(item.alias("item")).agg(
            F.sum(count_column).alias("row_count")
        )

    value = col("value")
    remote_flag = when(
        value.isNotNull(), format_string("%.1f", value.try_cast("double"))
    )
    return [
        compute_distribution("pay_period", value, "salaried"),
        compute_distribution("remote_allowed", remote_flag),
        compute_distribution("listed_month", month_label(value)),
    ]


def _build_summary(
    metrics: dict[str, dict], distributions: dict[str, DataFrame]
) -> DataFrame:
    value = col("row_count").cast("double").alias("value")
    distribution_dfs = [
        counts.select(lit(section).alias("section"), "item", value)
        for section, counts in distributions.items()
    ]
    metric_rows = [
        (section, metric_name, None if metric_value is None else float(metric_value))
        for section, section_metrics in metrics.items()
        for metric_name, metric_value in section_metrics.items()
    ]
    metrics_df = create_small_dataframe(
        distribution_dfs[0].sparkSession, metric_rows, _SUMMARY_SCHEMA
    )
    return reduce(DataFrame.unionByName, distribution_dfs, metrics_df)
