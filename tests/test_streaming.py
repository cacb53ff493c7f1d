"""Test that streaming matches batch results regardless of batching, restarts and replays."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import greatest, lit

from tests.support import assert_same_table, connect_duckdb, to_sorted_tuples
from wagelens import schemas
from wagelens.modeling.estimator import SalaryEstimator, extract_model_inputs
from wagelens.plans.catalog import get_equivalent_sql
from wagelens.sources.tables import load_table
from wagelens.streaming import captures, queries, state_salaries, summaries
from wagelens.streaming.deduplication import deduplicate_stream
from wagelens.streaming.runner import read_stream


def run_with_crash_recovery(spark, data_dir, table_name, work_dir, job):
    """Stream a table as three files, one per micro-batch, simulating a crash after the second.

    The crash occurs after the batch is written but before it is committed, so the next run
    replays it. Each file's modification time is a month earlier than the previous file's.
    """
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir = work_dir / "inbox"
    output_dir = work_dir / "output"
    input_dir.mkdir()

    def write_and_process(*parts):
        for part in parts:
            file = input_dir / f"{part}.parquet"
            pq.write_table(table.take(np.arange(part, len(table), 3)), file)
            mtime = time.time() - part * 30 * 86_400
            os.utime(file, (mtime, mtime))
        return job(
            read_stream(
                spark, input_dir, schemas.TABLES[table_name], files_per_batch=1
            ),
            str(output_dir),
        )

    write_and_process(0, 1)
    [commits_dir] = output_dir.glob("checkpoints/*/commits")
    for commit_file in (commits_dir / "1", commits_dir / ".1.crc"):
        commit_file.unlink()
    return write_and_process(2)


def assert_matches_sql(result, data_dir, query):
    expected = connect_duckdb(data_dir).sql(get_equivalent_sql(query)).to_arrow_table()
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)


def test_latest_postings(spark, awkward_dir, tmp_path, any_size):
    latest_df = run_with_crash_recovery(
        spark, awkward_dir, "posting_feed", tmp_path, captures.track_latest
    )
    assert set(schemas.POSTINGS.names) < set(latest_df.columns)
    result = latest_df.withColumn("is_closed", latest_df.closed_time.isNotNull())
    assert_matches_sql(result, awkward_dir, queries.stream_latest_postings)


def test_state_salaries_retract_superseded_versions(
    spark, awkward_dir, tmp_path, any_size
):
    postings_df = load_table(spark, awkward_dir, "postings")

    def run_job(feed_df, output_dir):
        return state_salaries.track_state_salaries(feed_df, postings_df, output_dir)

    result = run_with_crash_recovery(
        spark, awkward_dir, "posting_feed", tmp_path, run_job
    )
    assert_matches_sql(result, awkward_dir, queries.stream_state_salaries)


def test_each_capture_is_scored_once_by_initial_model(
    spark, awkward_dir, tmp_path, any_size
):
    prepared_df = load_table(spark, awkward_dir, "prepared_jobs")
    training_sets = iter([prepared_df, prepared_df.limit(0)])

    def run_job(feed_df, output_dir):
        return captures.score_captures(feed_df, next(training_sets), output_dir)

    result = run_with_crash_recovery(
        spark, awkward_dir, "posting_feed", tmp_path, run_job
    )
    feed_df = load_table(spark, awkward_dir, "posting_feed").where("job_id IS NOT NULL")
    inputs_df = extract_model_inputs(feed_df, "capture_id", "job_id").distinct()
    expected = (
        SalaryEstimator.fit(prepared_df).predict(inputs_df).select(*result.columns)
    )
    assert_same_table(result.toArrow(), expected.toArrow())


def test_rows_are_deduplicated_before_shuffle(spark, tmp_path):
    duplicates_df = spark.range(30_000).select(greatest("id", lit(29_000)).alias("id"))
    duplicates_df.write.parquet(str(tmp_path / "inbox"))
    stream = deduplicate_stream(
        read_stream(spark, tmp_path / "inbox", duplicates_df.schema), "id"
    )
    writer = stream.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "state")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

    [state] = query.lastProgress.stateOperators
    assert state.numRowsTotal == 1_000
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_streaming_predictions_outperform_mean_baseline(spark, sample_dir):
    result = queries.stream_score_postings(spark, sample_dir).toPandas()
    stated_salaries = result.stated_salary[
        result.stated_salary.between(10_000, 1_000_000)
    ]
    baseline_mae = (stated_salaries - stated_salaries.mean()).abs().mean()
    assert (stated_salaries - result.prediction).abs().mean() < 0.75 * baseline_mae


@pytest.mark.parametrize(
    "job",
    [captures.land_captures, captures.track_latest, summaries.track_missing_values],
)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    feed_df = read_stream(spark, tmp_path / "inbox", schemas.POSTING_FEED)
    assert to_sorted_tuples(job(feed_df, str(tmp_path / "output"))) == []
