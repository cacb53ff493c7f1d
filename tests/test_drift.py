"""Tests for label distribution drift between new postings and the prepared table."""

import re

from tests.support import make_df, get_physical_plan, to_sorted_tuples
from wagelens import schemas
from wagelens.operators.checkpoints import checkpoint, measure
from wagelens.plans.prepare import checks
from wagelens.sources.tables import load_table


def run_label_drift(spark, data_dir):
    tables = [
        load_table(spark, data_dir, name) for name in ("postings", "prepared_jobs")
    ]
    return checks.compute_label_drift(*tables)


def capture_count_plan(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        checks,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    run_label_drift(spark, data_dir)
    return plans[0]


def test_counts_each_job_once_with_duplicates_and_nulls(spark, any_size):
    ids_and_titles = [
        *[(job_id, "Cook") for job_id in range(40)] * 2,
        *[(50, " Cook\t")] * 200,
        *[(None, "Baker")] * 2,
        *[(None, "Cook"), (51, None), (52, ""), (53, "Baker"), (53, "Baker ")],
    ]
    records = [{"job_id": job_id, "title": title} for job_id, title in ids_and_titles]
    postings_df = make_df(spark, records, schemas.POSTINGS)
    prepared_df = make_df(
        spark, [{"row_id": 1, "title": "Cook"}], schemas.PREPARED_JOBS
    )

    def get_title_drift(new_df, old_df):
        drift_df = checks.compute_label_drift(new_df, old_df).filter(
            "column_name = 'title'"
        )
        return to_sorted_tuples(
            drift_df.select("label", "old_count", "new_count", "new_share")
        )

    assert get_title_drift(postings_df, prepared_df) == [
        ("Baker", 0, 3, 3 / 47),
        ("Cook", 1, 42, 42 / 47),
        ("Unknown", 0, 2, 2 / 47),
    ]
    assert get_title_drift(postings_df.limit(0), prepared_df) == [("Cook", 1, 0, 0.0)]
    assert get_title_drift(postings_df.filter("job_id = 51"), prepared_df.limit(0)) == [
        ("Unknown", 0, 1, 1.0)
    ]


def test_non_duplicated_jobs_are_not_shuffled_before_counting(
    spark, sample_dir, monkeypatch
):
    union_subplan = capture_count_plan(spark, sample_dir, monkeypatch).partition(
        "Union"
    )[2]
    unique_jobs_plan, anti_join, _ = union_subplan.partition("LeftAnti")
    assert anti_join and not re.search(r"\bExchange", unique_jobs_plan)


def test_duplicate_ids_over_size_limit_are_not_broadcast(
    spark, sample_dir, monkeypatch, as_if_huge
):
    assert not re.search(
        "Broadcast|Join", capture_count_plan(spark, sample_dir, monkeypatch)
    )


def test_id_counts_use_all_shuffle_partitions(spark, sample_dir, monkeypatch):
    measurements = []
    monkeypatch.setattr(
        checks,
        "measure",
        lambda df: measurements.append(measure(df)) or measurements[0],
    )
    run_label_drift(spark, sample_dir)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert measurements[0].rows.rdd.getNumPartitions() == num_partitions
