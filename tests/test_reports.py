"""Test every section of the profile and salary analysis reports against DuckDB."""

import re

import pytest

from tests.support import connect_duckdb
from wagelens.plans.catalog import get_equivalent_sql, named_queries
from wagelens.plans.profile.report import write_profile
from wagelens.plans.salaries import reports
from wagelens.plans.salaries.queries import avg_salary_by_experience
from wagelens.sources.tables import load_table

SQL = {
    name: f"({get_equivalent_sql(query)})" for name, query in named_queries().items()
}

PROFILE_SQL = {
    "Overview": "VALUES ('rows', (SELECT count(*) FROM postings)::TEXT), ('columns', '31'),"
    " ('column_names', (SELECT string_agg(column_name, ', ' ORDER BY column_name)"
    " FROM (DESCRIBE postings)))",
    "Schema": "SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER'"
    " THEN 'int' ELSE lower(column_type) END || ', nullable' FROM (DESCRIBE postings)",
    "Sample rows": SQL["preview_postings"],
    "Missing values": SQL["missing_values"],
    "Duplicates": "UNPIVOT (SELECT count(DISTINCT job_id) AS distinct_job_ids,"
    " count(*) - distinct_job_ids AS duplicate_rows FROM postings) ON COLUMNS(*)",
    "Category values": SQL["category_counts"],
    "Top locations": SQL["top_locations"],
    "Top companies": SQL["top_companies"],
    "Top titles": SQL["top_titles"],
    "Numeric summary": SQL["numeric_summary"],
    "Salary range check": f"SELECT 'min_above_max', min_above_max FROM {SQL['salary_range_check']}",
    "Pay periods of salaried postings": SQL["pay_period_counts"],
    "Salary by work type": SQL["salary_by_work_type"],
    "Top-paying locations": SQL["top_paying_locations"],
    "Posts by month": SQL["posts_by_month"],
    "Remote distribution": SQL["remote_distribution"],
    "Skills text": f"UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM {SQL['skills_text_stats']})"
    " ON COLUMNS(*)",
    "Top skill tokens": SQL["top_skill_tokens"],
}

RECORDS_SQL = SQL["clean_job_records"]
ANALYSIS_SQL = {
    "Remote jobs": "SELECT count(*) AS jobs, count_if(is_remote) AS remote, 100 * remote / jobs"
    f" FROM {RECORDS_SQL}",
    "First remote record": SQL["first_remote_record"],
    "First ten jobs and their tiers": "SELECT line_id, state, CASE WHEN salary < 60000 THEN 'Low'"
    " WHEN salary < 100000 THEN 'Mid' ELSE 'High' END, work_type, salary"
    f" FROM {RECORDS_SQL} ORDER BY line_id LIMIT 10",
    "Titles by experience level": "SELECT experience_level, count(DISTINCT title),"
    " array_to_string([t[:25] FOR t IN list_sort(list(DISTINCT title))[:3]], ' | ')"
    f" FROM {RECORDS_SQL} GROUP BY 1",
    "Highest-paid job": "SELECT line_id, salary, title, state, experience_level, work_type"
    f" FROM {RECORDS_SQL} ORDER BY salary DESC, line_id LIMIT 1",
    "Best-paying states": "SELECT state, row_number() OVER (ORDER BY avg_salary DESC, state) AS n,"
    f" avg_salary, job_count FROM {SQL['salary_analysis_report']} QUALIFY n <= 10",
}


def parse_sections(report_path):
    """Parse a Markdown report into a mapping of section heading to table rows."""

    def parse_cells(line):
        escapes = {"n": "\n", "r": "\r", "t": "\t"}
        raw_cells = re.findall(r" ((?:\\.|[^\\|])*) \|", line)
        return [
            re.sub(r"\\(.)", lambda m: escapes.get(m[1], m[1]), cell)
            for cell in raw_cells
        ]

    sections = [
        section.split("\n")
        for section in report_path.read_text(encoding="utf-8").split("\n## ")[1:]
    ]
    return {
        lines[0]: [parse_cells(line) for line in lines[4:] if line[:1] == "|"]
        for lines in sections
    }


def normalize_rows(rows):
    def normalize_cell(cell):
        try:
            return f"{round(float(cell), 4):.10g}"
        except (TypeError, ValueError):
            return "NULL" if cell is None else cell

    return sorted(list(map(normalize_cell, row)) for row in rows)


def assert_sections(sections, sql_by_heading, data_dir):
    assert list(sections) == list(sql_by_heading)
    for heading, statement in sql_by_heading.items():
        expected = connect_duckdb(data_dir).sql(statement).fetchall()
        assert (
            normalize_rows(sections[heading]) == normalize_rows(expected) != []
        ), heading


def test_profile(spark, sample_dir, tmp_path):
    write_profile(load_table(spark, sample_dir, "postings"), str(tmp_path))
    sections = parse_sections(tmp_path / "profile.md")
    percentiles = sections.pop("Percentiles of views and applies")
    assert_sections(sections, PROFILE_SQL, sample_dir)
    assert len(percentiles) == 6
    for name, percentile, _, value in percentiles:
        rank_sql = f"SELECT avg(({name} < {value})::INT), avg(({name} <= {value})::INT) FROM postings"
        [(lower_rank, upper_rank)] = connect_duckdb(sample_dir).sql(rank_sql).fetchall()
        assert lower_rank - 0.001 <= int(percentile) / 100 <= upper_rank + 0.001


def test_salary_analysis(spark, sample_dir, tmp_path):
    reports.analyse_lines(load_table(spark, sample_dir, "job_lines"), str(tmp_path))
    assert_sections(
        parse_sections(tmp_path / "salary_analysis.md"), ANALYSIS_SQL, sample_dir
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_level_report_sql_matches_dataframe_api(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql_df = reports.query_reportable_levels(
        load_table(spark, data_dir, "prepared_jobs")
    )
    assert sql_df.collect() == avg_salary_by_experience(spark, data_dir).collect() != []
