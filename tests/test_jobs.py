"""Tests for batch job outputs, including reruns and recovery from failures."""

import csv
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count_distinct,
    lit,
    monotonically_increasing_id,
    struct,
    to_csv,
)

from tests.support import (
    assert_same_table,
    make_df,
    get_physical_plan,
    to_sorted_tuples,
)
from wagelens import schemas
from wagelens.operators.repeats import reduce_duplicates
from wagelens.plans import workflow
from wagelens.plans.ingest import loading
from wagelens.plans.models.queries import postings_to_salary_model
from wagelens.plans.prepare import (
    checks,
    merging,
    preparation,
    refreshing,
    regions,
    repairs,
    titles,
)
from wagelens.plans.profile.report import write_profile
from wagelens.plans.salaries import reports
from wagelens.sources.csv_files import read_export
from wagelens.sources.tables import load_table, create_small_dataframe


def read_headings(report_path):
    return re.findall(
        r"^## (.*)", report_path.read_text(encoding="utf-8"), re.MULTILINE
    )


def make_job_lines_df(spark, lines):
    rows = [(line_id, "a.csv", line) for line_id, line in enumerate(lines)]
    return create_small_dataframe(spark, rows, schemas.JOB_LINES)


def read_single_csv(directory):
    [csv_path] = directory.glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_load_postings_preserves_columns_and_quarantines_bad_records(
    spark, small_dir, tmp_path
):
    postings = load_table(spark, small_dir, "postings").where(
        "NOT isnan(zip_code + fips)"
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    csv_record = to_csv(struct("*"), {"escape": '"', **no_trim_options})
    valid_df = postings.select(monotonically_increasing_id(), lit("a.csv"), csv_record)
    # Synthetic invalid input: a header row and a truncated record.
    invalid_rows = [(-2, "a.csv", "job_id,title"), (-1, "a.csv", '1,"cut')]
    records = create_small_dataframe(
        spark, invalid_rows, schemas.POSTING_RECORDS
    ).union(valid_df)

    loading.load_postings(records, str(tmp_path))
    loaded = loading.read_loaded_postings(spark, str(tmp_path))
    assert_same_table(loaded.toArrow(), postings.replace("", None).toArrow())
    quarantined = set(loading.read_quarantined_records(spark, str(tmp_path)).collect())
    assert quarantined == {
        (*invalid_rows[0], "header"),
        (*invalid_rows[1], "malformed"),
    }


def test_load_prepared_overwrites_table_and_quarantine(spark, tmp_path):
    # Synthetic CSV lines; the last has an unparseable salary.
    lines = ["state,normalized_salary,title_idx_num", "AAA,5e4,3", "BBB,n/a,4"]
    lines_df = make_job_lines_df(spark, lines)
    output_dir = str(tmp_path)

    loading.load_prepared(lines_df, output_dir)
    quarantined = loading.read_quarantined_lines(spark, output_dir)
    assert quarantined.collect() == [(2, "a.csv", lines[2], "bad_number")]

    loading.load_prepared(lines_df.where("line_id < 2"), output_dir)
    [job] = loading.read_loaded_prepared(spark, output_dir).collect()
    expected = {
        "row_id": 1,
        "state": "AAA",
        "normalized_salary": 5e4,
        "title_idx_num": 3.0,
    }
    assert job.asDict() == dict.fromkeys(schemas.PREPARED_JOBS.names) | expected
    assert loading.read_quarantined_lines(spark, output_dir).isEmpty()


def test_profile_has_all_sections_and_overwrites_existing_report(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "profile.md").write_text("## Stale\n" * 10_000)
    postings = load_table(spark, awkward_dir, "postings")
    write_profile(postings, str(tmp_path))

    report = (tmp_path / "profile.md").read_text(encoding="utf-8")
    assert len(set(read_headings(tmp_path / "profile.md"))) == 19
    assert all(section.count("\n| ") > 2 for section in report.split("\n## ")[1:])
    assert f"| rows | {postings.count()} |" in report
    assert "| expiry_ts | 34 | timestamp |" in report


def test_preparation_writes_table_export_and_snapshot(spark, small_dir, tmp_path):
    postings = load_table(spark, small_dir, "postings")
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    preparation.prepare(postings, str(tmp_path))
    rules = preparation.PreparationRules(
        salary_bounds=(50_000, 90_000), min_title_jobs=1
    )
    prepared = preparation.prepare(postings, str(tmp_path), rules)

    assert prepared.where("normalized_salary NOT BETWEEN 50000 AND 90000").isEmpty()
    title_count, max_index = prepared.agg(
        count_distinct("title"), F.max("title_idx_num")
    ).first()
    assert title_count == max_index + 1
    exported = read_export(spark, str(tmp_path / "prepared_csv"), prepared.schema)
    assert_same_table(exported.toArrow(), prepared.replace("", None).toArrow())
    header, *rows = read_single_csv(tmp_path / "snapshot_csv")
    assert header == schemas.PREPARED_COLUMNS.names
    assert [row[0] for row in rows] == [
        row.title for row in prepared.orderBy("job_id").take(20)
    ]
    assert unrelated_file.exists()


def test_separate_outliers_preserves_all_jobs_and_columns(spark, awkward_dir, tmp_path):
    postings = load_table(spark, awkward_dir, "postings")
    preparation.separate_outliers(postings, str(tmp_path))
    valid_df, outliers_df = (
        spark.read.parquet(str(tmp_path / "screened" / f"table={name}"))
        for name in ("kept", "dropped")
    )
    assert to_sorted_tuples(outliers_df.select("verdict").distinct()) == [
        ("too_high",),
        ("too_low",),
    ]
    combined_df = valid_df.union(outliers_df).select(*postings.columns)
    assert_same_table(combined_df.toArrow(), postings.distinct().toArrow())


def test_salary_analysis_writes_report_and_csv_exports(spark, small_dir, tmp_path):
    lines_df = load_table(spark, small_dir, "job_lines")
    reports.analyse_lines(lines_df.limit(50), str(tmp_path))
    states = (
        reports.analyse_lines(lines_df, str(tmp_path))
        .orderBy("salary_rank", "state")
        .collect()
    )

    ranked = read_single_csv(tmp_path / "states_ranked_by_salary")
    assert [state for state, _ in ranked] == [row.state for row in states]
    assert all(re.fullmatch(r"-?\d+\.\d\d", mean) for _, mean in ranked)
    assert read_single_csv(tmp_path / "salary_by_state") == sorted(ranked)
    assert read_headings(tmp_path / "salary_analysis.md") == [
        "Remote jobs",
        "First remote record",
        "First ten jobs and their tiers",
        "Titles by experience level",
        "Highest-paid job",
        "Best-paying states",
    ]


def test_level_report_requires_over_100_jobs_and_registers_typed_view(spark, tmp_path):
    data_lines = (
        ["Low,1.005,7"] * 101
        + ["High,9,8"] * 100
        + ["High,n/a,8"]
        + ["Rare,99,9"] * 100
    )
    lines = ["formatted_experience_level,normalized_salary,title_idx_num", *data_lines]
    lines_df = make_job_lines_df(spark, lines)

    levels = reports.report_levels_of_lines(lines_df, str(tmp_path))
    assert levels.collect() == [("High", 9.0, 101), ("Low", 1.01, 101)]
    report = (tmp_path / "experience_salaries.md").read_text()
    assert "| 302 | 3 |" in report
    assert "| High | 9 | 101 |\n| Low | 1.01 | 101 |" in report
    assert spark.sql("SELECT title_idx_num FROM jobs").dtypes == [
        ("title_idx_num", "int")
    ]


def test_merge_feed_is_consistent_across_batches_reruns_and_failures(
    spark, awkward_dir, tmp_path, any_size
):
    postings = load_table(spark, awkward_dir, "postings")
    feed = load_table(spark, awkward_dir, "posting_feed")
    expected = merging.merge_feed(feed, str(tmp_path / "at_once"), postings).toArrow()

    output_dir = str(tmp_path / "in_steps")
    first_result = merging.merge_feed(
        feed.where("capture_id >= 150"), output_dir, postings
    ).toArrow()
    failing_feed = feed.where(
        assert_true(col("capture_id") < 0, "lost the feed").isNull()
    )
    with pytest.raises(Exception, match="lost the feed"):
        merging.merge_feed(failing_feed, output_dir)
    assert (
        merging.get_merged_postings_table(spark, output_dir).read().count()
        == first_result.num_rows
    )

    merging.merge_feed(feed.where("capture_id < 150"), output_dir)
    assert_same_table(
        merging.merge_feed(feed, output_dir, postings).toArrow(), expected
    )
    quarantined = merging.get_quarantine_table(spark, output_dir).read()
    assert_same_table(
        quarantined.toArrow(), feed.where("job_id IS NULL").distinct().toArrow()
    )


def test_workflow_resumes_from_first_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source_path = tmp_path / "postings.parquet"
    output_dir = tmp_path / "output"
    postings = pq.read_table(f"{awkward_dir}/postings.parquet")
    pq.write_table(postings, source_path)

    def fail_stage(*_):
        raise RuntimeError("stopped")

    def run_with_injected_failure(module, function_name):
        with monkeypatch.context() as patch:
            patch.setattr(module, function_name, fail_stage)
            return workflow.run_workflow(spark, str(source_path), str(output_dir))

    with pytest.raises(RuntimeError, match="stopped"):
        run_with_injected_failure(workflow.training, "train")
    resumed = run_with_injected_failure(workflow.preparation, "prepare")
    assert_same_table(
        resumed.toArrow(), postings_to_salary_model(spark, awkward_dir).toArrow()
    )
    report_paths = {
        str(path.relative_to(output_dir)) for path in output_dir.rglob("*.md")
    }
    assert report_paths == {
        "profile/profile.md",
        "salaries/salary_analysis.md",
        "salaries/experience_salaries.md",
        "training/model.md",
    }

    pq.write_table(postings.slice(1), source_path)
    with pytest.raises(RuntimeError, match="stopped"):
        run_with_injected_failure(workflow, "write_profile")


def test_workflow_model_beats_mean_baseline_on_test_set(spark, sample_dir):
    result = postings_to_salary_model(spark, sample_dir).toPandas()
    postings = load_table(spark, sample_dir, "postings")
    in_range_ids = (
        postings.where("normalized_salary BETWEEN 1e4 AND 1e6")
        .select("job_id")
        .distinct()
    )
    assert sorted(result.job_id) == sorted(row.job_id for row in in_range_ids.collect())

    test_df = result[result.split == "test"]
    train_mean = result.label[result.split == "train"].mean()
    assert (test_df.label - test_df.prediction).abs().mean() < 0.75 * (
        test_df.label - train_mean
    ).abs().mean()


def test_normalize_state_names_merges_variants_without_false_matches(spark, any_size):
    expected = {
        "Aston, AAA": ("AAA", "code"),
        " ASTON,aaa\xa0": ("AAA", "code"),
        "Port Aston, BB": ("BB", "code"),
        "Lima, LA Area": ("LA AREA", "none"),
        "Bexley, BB Area": ("BB", "code"),
        "Aston, Ayland, Union": ("AAA", "region"),
        "Newtown, Ayland, Union": ("AAA", "region"),
        "Ayland, Union": ("AAA", "region"),
        "Ayland Metropolitan Area": ("AAA", "region"),
        "Greater Aston Area": ("AAA", "town"),
        "Greater Port Aston Area": ("BB", "town"),
        "Aston-Port Aston Basin": ("AAA", "town"),
        "Twin, AAA": ("AAA", "code"),
        "Twin, BB": ("BB", "code"),
        "Greater Twin Area": ("GREATER TWIN AREA", "none"),
        "Aston, Far Republic": ("FAR REPUBLIC", "none"),
        "Bb Valley": ("BB VALLEY", "none"),
        "Union": ("UNION", "none"),
        ",": ("UNKNOWN", "none"),
        None: ("UNKNOWN", "none"),
    }
    records = [
        {
            "job_id": job_id,
            "location": location,
            "normalized_salary": 5e4 + 1e4 * (state == "AAA"),
        }
        for job_id, (location, (state, _)) in enumerate(expected.items())
    ]
    result = regions.normalize_state_names(
        make_df(spark, records * 2, schemas.POSTINGS)
    ).collect()
    assert {
        row.location: (row.merged_state, row.matched_by) for row in result
    } == expected
    aaa_stats = {tuple(row)[-3:] for row in result if row.merged_state == "AAA"}
    assert aaa_stats == {(9, 6e4, 1)}


def test_merged_states_cover_all_jobs_and_reduce_cardinality(spark, sample_dir):
    postings = load_table(spark, sample_dir, "postings")
    states = regions.rank_merged_states(regions.map_locations(postings)).toPandas()
    assert states.job_count.sum() == postings.select("job_id").distinct().count()
    assert len(states) < states.spelling_count.sum() / 3
    assert "UNKNOWN" in set(states.merged_state[~states.is_region])
    expected_ranks = states.avg_salary.where(states.is_region).rank(
        method="min", ascending=False
    )
    assert states.salary_rank.equals(expected_ranks)


def test_realign_shifted_rows_restores_original_values(spark):
    indices = (9.0, 5.0, 1.0, 4.0)
    valid_row = (
        1,
        "Cook, Nights",
        "Contract",
        1.0,
        "Director",
        7e4,
        "Original",
        "AAA",
        *indices,
        1.0,
    )
    # Synthetic copy of the same job, with its columns shifted by splitting the title at the comma.
    shifted_row = (
        2,
        "Cook",
        "Nights",
        None,
        "1.0",
        None,
        "70000.0",
        "Original",
        None,
        *indices,
    )
    repaired = repairs.realign_shifted_rows(
        create_small_dataframe(spark, [valid_row, shifted_row], schemas.PREPARED_JOBS)
    )
    assert sorted(repaired.collect()) == [
        (*valid_row, False),
        (2, *valid_row[1:], True),
    ]


def test_shifted_row_detection_requires_two_of_three_indicators(spark):
    # Synthetic (experience level, salary source, state) values and the expected repaired source.
    cases = [
        ((None, "70000.0", "Imputed"), "Imputed"),
        ((" 1.0", None, " Imputed\t"), "Imputed"),
        (("0.0", "7e4", None), None),
    ]
    indicator_cols = ("formatted_experience_level", "salary_source", "state")
    rows = [
        {"row_id": row_id, **dict(zip(indicator_cols, case[0]))}
        for row_id, case in enumerate(cases)
    ]
    ambiguous_row = {
        "row_id": 9,
        **dict(zip(indicator_cols, ("1.0", "Original", "AAA"))),
    }
    repaired = repairs.realign_shifted_rows(
        make_df(spark, [*rows, ambiguous_row], schemas.PREPARED_JOBS)
    )
    expected = [
        (row_id, True, source, None) for row_id, (_, source) in enumerate(cases)
    ]
    actual = repaired.select("row_id", "was_shifted", "salary_source", "state")
    assert sorted(actual.collect()) == [*expected, (9, False, "Original", "AAA")]


def test_flags_timestamps_with_wrong_unit_or_order(spark):
    now_ms = 1.74e12
    cases = [
        ({"listed_time": now_ms, "expiry": now_ms, "original_listed_time": now_ms}, []),
        (
            {"listed_time": now_ms / 1e3, "expiry": now_ms - 1},
            ["in_seconds", "expires"],
        ),
        ({"listed_time": now_ms * 1e3, "expiry": now_ms + 1}, ["in_microseconds"]),
        ({"listed_time": 0.0, "expiry": -1.0}, ["unusable"]),
        ({"listed_time": now_ms, "closed_time": now_ms - 1}, ["closed"]),
        ({"listed_time": now_ms, "original_listed_time": now_ms + 1}, ["first_listed"]),
        ({"expiry": now_ms}, []),
    ]
    postings = [
        {"job_id": job_id, **timestamps} for job_id, (timestamps, _) in enumerate(cases)
    ]
    result = checks.find_time_inconsistencies(
        make_df(spark, postings * 2, schemas.POSTINGS)
    ).collect()
    for job_id, (_, keywords) in enumerate(cases):
        problems = [row.problem for row in result if row.job_id == job_id]
        assert len(problems) == len(keywords) and all(
            keyword in str(problems) for keyword in keywords
        )
    assert {row.likely_listed_time for row in result} == {now_ms, None}


def test_suggests_pay_period_closest_to_typical_salary(spark):
    def make_posting(job_id, amount, period, salary):
        pay_fields = {
            "med_salary": amount,
            "pay_period": period,
            "normalized_salary": salary,
        }
        return {"job_id": job_id, "formatted_work_type": "Full-time", **pay_fields}

    postings = [
        make_posting(1, 60_000.0, "YEARLY", 60_000.0),
        make_posting(2, 30.0, "YEARLY", 30.0),
        make_posting(3, 5_000.0, "YEARLY", 5_000.0),
        make_posting(4, 70_000.0, "HOURLY", 145_600_000.0),
        make_posting(5, 1.0, "YEARLY", 1.0),
    ]
    result = repairs.suggest_pay_periods(make_df(spark, postings, schemas.POSTINGS))
    assert sorted(
        result.select("job_id", "suggested_period", "suggested_salary").collect()
    ) == [
        (2, "HOURLY", 62_400.0),
        (3, "MONTHLY", 60_000.0),
        (4, "YEARLY", 70_000.0),
        (5, None, None),
    ]


def test_standardize_titles_prefers_longest_then_most_frequent_match(spark):
    common_titles = (
        ["Cook"] * 5 + ["Line Cook"] * 3 + ["LINE-COOK!"] * 2 + ["Baker"] * 9
    )
    expected = {
        "Sr. line  cook (Baker)": "line cook",
        "Cook / Baker": "baker",
        "Cookie Line": None,
        "--": None,
        None: None,
    }
    postings = [
        {"job_id": job_id, "title": title}
        for job_id, title in enumerate([*common_titles, *expected])
    ]
    result = titles.standardize_titles(
        make_df(spark, postings, schemas.POSTINGS)
    ).collect()
    assert {row.title: row.standard_title for row in result}.items() >= expected.items()
    job_counts = {(row.standard_title, row.standard_jobs) for row in result}
    assert job_counts == {("cook", 5), ("line cook", 6), ("baker", 10), (None, 3)}


def test_refresh_is_idempotent_and_preserves_category_codes(
    spark, awkward_dir, tmp_path
):
    feed = load_table(spark, awkward_dir, "posting_feed")
    output_dir = str(tmp_path)
    refreshing.store_base(
        load_table(spark, awkward_dir, "postings").where("job_id < 9"), output_dir
    )
    code_book = refreshing.get_code_book_table(spark, output_dir)
    base_codes = set(code_book.read().collect())

    first_result = refreshing.refresh(feed, output_dir).toArrow()
    codes = set(code_book.read().collect())
    assert codes > base_codes
    assert len({(entry.column_name, entry.code) for entry in codes}) == len(codes)
    assert_same_table(
        refreshing.refresh(feed.where("capture_id < 99"), output_dir).toArrow(),
        first_result,
    )
    assert set(code_book.read().collect()) == codes
    quarantined = merging.get_quarantine_table(spark, output_dir).read()
    assert quarantined.count() == feed.where("job_id IS NULL").distinct().count()


def test_deduplication_shuffles_full_rows_only_for_duplicate_keys(spark, small_dir):
    postings = load_table(spark, small_dir, "postings")
    unique_plan, duplicates_plan = get_physical_plan(
        reduce_duplicates(postings, "job_id")
    ).split("HashAggregate", 1)
    assert "isnull(_copies" in unique_plan and not re.search(r"\bExchange", unique_plan)
    assert re.search("BroadcastHashJoin .* Inner", duplicates_plan)
