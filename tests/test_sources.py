"""Test CSV I/O, reports, temporary storage and versioned tables. All test data is synthetic."""

import csv
import itertools
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, desc, lit, when
from pyspark.sql.types import StructType

from tests.support import configured, get_physical_plan, to_sorted_tuples
from wagelens import schemas, settings
from wagelens.operators.checkpoints import checkpoint, measure, releasing_checkpoints
from wagelens.operators.concurrency import run_concurrently
from wagelens.sources import csv_files, csv_lines, reports, storage
from wagelens.sources.csv_inference import read_with_inferred_schema
from wagelens.sources.keyed import KeyedTable
from wagelens.sources.tables import (
    read_routed_table,
    write_routed_tables,
    create_small_dataframe,
    staged,
)
from wagelens.sources.versioned import VersionedTable

SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "#", "é"]
EDGE_CASE_TEXTS = [
    "".join(chars)
    for n in (1, 2, 3)
    for chars in itertools.product(SPECIAL_CHARS, repeat=n)
]
PAIR_SCHEMA = "text string, number double"


def test_export_round_trips_with_spark_and_python_csv(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "text", "null", "NaN", "\ufeffa", "a\0b", "x" * 100_000]
    records = [(text, i / 7 * 10.0 ** (i % 40 - 20)) for i, text in enumerate(texts)]
    path = csv_files.write_csv(
        create_small_dataframe(spark, records, PAIR_SCHEMA), str(tmp_path), "export"
    )

    assert sorted(csv_files.read_export(spark, path, PAIR_SCHEMA).collect()) == sorted(
        records
    )
    actual = []
    for file in Path(path).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as handle:
            actual += [
                (row["text"], float(row["number"])) for row in csv.DictReader(handle)
            ]
    assert sorted(actual) == sorted(records)


def test_single_csv_preserves_order_and_uses_minimal_quoting(spark, tmp_path):
    records = [
        (text, float(-i)) for i, text in enumerate(["#1", " a ", *EDGE_CASE_TEXTS])
    ]
    df = create_small_dataframe(spark, records, PAIR_SCHEMA).repartition(5)
    for _ in range(2):
        path = csv_files.write_single_csv(
            df, str(tmp_path), "one", [desc("number")], ["*"]
        )

    [file] = Path(path).glob("*.csv")
    assert file.read_bytes().startswith(
        b'#1,0.0\n a ,-1.0\n"""",-2.0\n",",-3.0\n\\,-4.0\n'
    )
    actual = csv_files.read_single_csv(spark, path, PAIR_SCHEMA).collect()
    assert actual == [(i, *record) for i, record in enumerate(records, start=1)]


def test_read_csv_infers_types(spark, tmp_path):
    file = tmp_path / "jobs.csv"
    file.write_text('title,pay\n"Fitter ""A"", nights",10.5\n Cook \nx,1,extra\n')
    df = csv_files.read_csv(spark, file)
    assert df.dtypes == [("title", "string"), ("pay", "double")]
    assert df.collect() == [('Fitter "A", nights', 10.5), (" Cook ", None), ("x", 1.0)]


@pytest.mark.parametrize("content", ["number,text\n1,a\n", "text,number\na,n/a\n"])
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "jobs.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, tmp_path, StructType.fromDDL(PAIR_SCHEMA)).collect()


def test_line_ids_increase_in_file_order_across_splits(spark, tmp_path):
    line_counts = {"a.csv": 3_000, "b.csv": 40, "c.csv": 1_111}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(count)))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with configured(spark, small_split_conf):
        lines = sorted(csv_files.read_lines(spark, tmp_path).collect())
    for name, count in line_counts.items():
        assert [int(row.line) for row in lines if row.file_name.endswith(name)] == list(
            range(count)
        )


def test_schema_inference_merges_columns_and_widens_types_across_files(spark, any_size):
    records = [
        ("a", "id,pay.eur,note"),
        ("a", "1,2,x"),
        ("b", "bonus,pay.eur"),
        ("b", "7,2.5"),
    ]
    lines_df = create_small_dataframe(
        spark, [(i, *record) for i, record in enumerate(records)], schemas.JOB_LINES
    )
    inferred_df = read_with_inferred_schema(lines_df)
    assert (
        inferred_df.schema.simpleString()
        == "struct<id:int,pay.eur:double,note:string,bonus:int>"
    )
    assert set(inferred_df.collect()) == {(1, 2.0, "x", None), (None, 2.5, None, 7)}


def test_header_lookup_across_many_files_does_not_sort_or_shuffle_lines(
    spark, monkeypatch
):
    headers = ["a,b," + "padding" * 200, "b,a," + "padding" * 200]
    records = [
        (f"file {n}", text) for n in range(100) for text in (headers[n < 5], "1,2")
    ]
    lines_df = create_small_dataframe(
        spark, [(i, *record) for i, record in enumerate(records)], schemas.JOB_LINES
    )
    plans = []
    original_checkpoint = type(lines_df).checkpoint
    monkeypatch.setattr(
        type(lines_df),
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    with configured(spark, {settings.BROADCAST_BYTES.key: "20000"}):
        assert not measure(csv_lines.get_file_headers(lines_df)).fits_broadcast
        assert not re.search("Sort", "".join(plans))
        parsed_df = csv_lines.parse_stripped_columns(lines_df, ["a"])
    assert not re.search(r"\bExchange|Sort", get_physical_plan(parsed_df))
    assert to_sorted_tuples(parsed_df.groupBy("a").count()) == [("1", 95), ("2", 5)]


def test_listing_is_exported_in_full_and_overwritten_on_rerun(spark, tmp_path):
    for num_rows in (reports.MAX_PREVIEW_ROWS + 1, 3):
        listing = reports.Listing(spark.range(num_rows).orderBy(desc("id")))
        sections = {"Facts": {"a|b": None, "mean": 2.50}, "Numbers": listing}
        path = reports.write_report(spark, str(tmp_path), "report", "Title", sections)
        text = Path(path).read_text()
        assert "| a\\|b | NULL |\n| mean | 2.5 |" in text
        assert "(report_section_2/)" in text
        preview_ids = list(map(int, re.findall(r"^\| (\d+) \|$", text, re.MULTILINE)))
        assert (
            preview_ids == list(reversed(range(num_rows)))[: reports.MAX_PREVIEW_ROWS]
        )
        assert (
            csv_files.read_csv(spark, tmp_path / "report_section_2").count() == num_rows
        )


def test_routed_write_overwrites_table_with_no_incoming_rows(spark, tmp_path):
    route = when(col("id") < 2, "low").otherwise("high")
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for num_rows in (5, 2):
            write_routed_tables(spark.range(num_rows), route, str(tmp_path), "numbers")
    schema = spark.range(0).schema
    assert to_sorted_tuples(
        read_routed_table(spark, tmp_path / "numbers", "low", schema)
    ) == [(0,), (1,)]
    assert read_routed_table(spark, tmp_path / "numbers", "high", schema).isEmpty()


def test_staged_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    shared_dir = Path(urlparse(storage.get_shared_folder(spark)).path)
    with staged(spark.range(3)) as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 3
    assert files
    assert all(shared_dir in file.parents and not file.exists() for file in files)


def test_checkpoints_from_other_threads_are_released_on_context_exit(spark):
    def list_checkpoints():
        return set(
            Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")
        )

    outer_df = checkpoint(spark.range(3))
    initial_checkpoints = list_checkpoints()
    with releasing_checkpoints(spark):
        results = run_concurrently(
            spark, lambda: checkpoint(outer_df), lambda: measure(outer_df)
        )
        assert len(list_checkpoints() - initial_checkpoints) == len(results)
    assert list_checkpoints() <= initial_checkpoints
    assert outer_df.count() == 3


def test_discard_preserves_preexisting_folders(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    tracker = storage.CreatedFolderTracker(spark)
    for name in ("theirs", "mine"):
        tracker.create(str(tmp_path / name))
    tracker.discard()
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def list_versions(table_dir):
    return sorted(path.name.lstrip("0") for path in table_dir.iterdir())


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert not table.exists()
    table.replace(spark.range(3))

    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_table_instance_prunes_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1), version=1)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for num_rows in range(2, 6):
        table.replace(spark.range(num_rows))
    assert list_versions(tmp_path) == ["1-snapshot", "4-snapshot", "5-snapshot"]
    assert table.read(before=5).count() == 4
    assert VersionedTable(spark, str(tmp_path)).read().count() == 5


def make_best_scores_table(spark, table_dir):
    def get_max_scores(df):
        return df.groupBy("id").agg(F.max("score").alias("score"))

    return KeyedTable(
        spark, str(table_dir), "id bigint, score int", "id", get_max_scores
    )


def make_scores_df(spark, start, end, score):
    return spark.range(start, end).withColumn("score", lit(score))


def test_upsert_rewrites_only_affected_buckets_and_deduplicates_by_key(spark, tmp_path):
    table = make_best_scores_table(spark, tmp_path)
    table.upsert(
        make_scores_df(spark, 0, 5000, 5).union(make_scores_df(spark, 0, 10, 1)),
        version=1,
    )
    initial_paths = set(table.paths())
    table.upsert(make_scores_df(spark, 4999, 5001, 7))
    assert len(initial_paths) == 8 and len(initial_paths - set(table.paths())) in (1, 2)
    table.upsert(make_scores_df(spark, 4998, 5000, 1))
    table.upsert(make_scores_df(spark, 0, 5000, 9), version=3)
    with pytest.raises(ValueError, match="already at version 3"):
        table.upsert(make_scores_df(spark, 0, 1, 9), version=2)

    stored_df = spark.read.parquet(*table.paths())
    assert to_sorted_tuples(stored_df.groupBy("score").count()) == [(5, 4999), (7, 2)]
    lookup_keys = measure(make_scores_df(spark, 4998, 5000, 0))
    assert to_sorted_tuples(table.rows_for(lookup_keys)) == [(4998, 5), (4999, 7)]
    assert (
        len(
            {uri.rpartition("/")[0] for uri in table.rows_for(lookup_keys).inputFiles()}
        )
        <= 2
    )
    assert len(list(tmp_path.glob("*1-snapshot/rows/bucket=*"))) < 8


def test_small_upsert_does_not_shuffle_existing_rows(spark, tmp_path, monkeypatch):
    table = make_best_scores_table(spark, tmp_path)
    plans = []
    table.upsert(make_scores_df(spark, 0, 5000, 5))
    monkeypatch.setattr(
        table, "_commit", lambda df, *_: plans.append(get_physical_plan(df))
    )
    table.upsert(make_scores_df(spark, 0, 100, 7))
    unchanged_rows_plan = plans[0].partition("FileScan")[0]
    assert "LeftAnti" in unchanged_rows_plan and not re.search(
        r"\bExchange", unchanged_rows_plan
    )
    assert "SortMergeJoin" not in plans[0]


def test_table_is_rebucketed_as_it_grows(spark, tmp_path, as_if_huge):
    table = make_best_scores_table(spark, tmp_path)
    for end, score in [(0, 0), (100, 3), (4000, 2), (1, 9), (2, 4)]:
        table.upsert(make_scores_df(spark, 0, end, score))
    assert len(table.paths()) == 40
    assert to_sorted_tuples(table.read().groupBy("score").count()) == [
        (2, 3900),
        (3, 98),
        (4, 1),
        (9, 1),
    ]
    assert list_versions(tmp_path) == ["3-snapshot", "4-snapshot"]
