"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from tests.support import assert_same_table
from wagelens.cli import main
from wagelens.plans.catalog import named_queries
from wagelens.plans.ingest import loading
from wagelens.sources.tables import load_table

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main([str(arg) for arg in args])


def test_list_describes_every_query_in_one_line(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_prints_and_saves_its_result(spark, small_dir, tmp_path, capsys):
    run("query", "top_states", "--data", small_dir, "--output", tmp_path, "--rows", 2)
    assert "avg_salary" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_sql_registers_tables_as_views(small_dir, capsys):
    statement = (
        "SELECT count(*) = (SELECT count(*) FROM prepared_jobs) AS same FROM jobs"
    )
    run("sql", statement, "--data", small_dir)
    assert "true" in capsys.readouterr().out


def test_downstream_commands_accept_prepare_output(small_dir, tmp_path):
    run("prepare", "--postings", f"{small_dir}/postings.parquet", "--output", tmp_path)
    run("analyse", "--lines", tmp_path / "prepared_csv", "--csv", "--output", tmp_path)
    assert "Best-paying states" in (tmp_path / "salary_analysis.md").read_text(
        encoding="utf-8"
    )

    row_counts = []
    for source_args in ([tmp_path / "prepared"], [tmp_path / "prepared_csv", "--csv"]):
        run("train", "--prepared", *source_args, "--output", tmp_path)
        report = (tmp_path / "model.md").read_text().splitlines()
        row_counts.append([line for line in report if line.startswith("| rows_")])
    assert row_counts[0] == row_counts[1] != []


def test_commands_load_same_valid_records_from_malformed_csv(
    spark, sample_dir, tmp_path
):
    records_df = load_table(spark, sample_dir, "posting_records")
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    for name, file_records in (
        records_df.toPandas().sort_values("record_id").groupby("file_name")
    ):
        (source_dir / name).write_bytes("".join(file_records.csv_text + "\n").encode())
    loading.load_postings(records_df, str(tmp_path / "table"))
    expected = loading.read_loaded_postings(spark, str(tmp_path / "table")).toArrow()

    run(
        "load-postings", "--records", source_dir, "--csv", "--output", tmp_path / "load"
    )
    run("prepare", "--postings", source_dir, "--csv", "--output", tmp_path / "prepare")
    run("workflow", "--postings", source_dir, "--csv", "--output", tmp_path / "all")
    for output_dir in ("load", "prepare", "all/loading"):
        loaded_df = loading.read_loaded_postings(spark, str(tmp_path / output_dir))
        assert_same_table(loaded_df.toArrow(), expected)
    job_ids = (
        spark.read.parquet(str(tmp_path / "prepare" / "prepared")).toPandas().job_id
    )
    assert job_ids.is_unique and job_ids.notna().all()
    profile = (tmp_path / "all" / "profile" / "profile.md").read_text(encoding="utf-8")
    assert f"| rows | {len(expected)} |" in profile
    assert (tmp_path / "all" / "training" / "model.md").exists()


def test_stream_command_processes_available_data_and_stops(small_dir, tmp_path):
    feed_path = f"{small_dir}/posting_feed.parquet"
    postings_path = f"{small_dir}/postings.parquet"
    run(
        "stream-states",
        "--feed",
        feed_path,
        "--postings",
        postings_path,
        "--output",
        tmp_path,
    )
    assert len(list(tmp_path.glob("state_salaries/*/_SUCCESS"))) == 2


def test_missing_input_raises_usage_error(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("score", "--postings", tmp_path, "--output", tmp_path)
