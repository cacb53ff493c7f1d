"""Command-line interface for running jobs, named queries and SQL statements."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagelens import schemas
from wagelens.operators.checkpoints import releasing_checkpoints
from wagelens.plans import catalog, workflow
from wagelens.plans.export import files
from wagelens.plans.features import building
from wagelens.plans.ingest import lenient, loading
from wagelens.plans.models import ranges, scoring, training
from wagelens.plans.prepare import merging, preparation, refreshing
from wagelens.plans.profile.report import write_profile
from wagelens.plans.salaries import reports
from wagelens.session import build_session
from wagelens.sources.csv_files import read_csv, read_lines
from wagelens.sources.storage import glob_paths
from wagelens.sources.tables import (
    load_table,
    read_parquet,
    run_sql,
    save_table,
    staged,
    table_path,
)
from wagelens.streaming import captures, state_salaries, summaries
from wagelens.streaming.runner import read_stream

# Each job takes an output folder, plus input tables as parameters named after _INPUT_SCHEMAS keys.
_JOBS = {
    "load-postings": (
        loading.load_postings,
        "Load raw CSV records, quarantining bad ones.",
    ),
    "load-prepared": (
        loading.load_prepared,
        "Load prepared CSV lines, quarantining bad ones.",
    ),
    "merge": (merging.merge_feed, "Upsert captures into the postings."),
    "profile": (write_profile, "Write the data profile of the postings."),
    "outliers": (
        preparation.separate_outliers,
        "Set aside postings with implausible pay.",
    ),
    "prepare": (preparation.prepare, "Turn postings into the prepared table."),
    "prepare-base": (
        refreshing.store_base,
        "Prepare postings so that they can be refreshed.",
    ),
    "refresh": (
        refreshing.refresh,
        "Apply captures to that base, keeping its codes and fill.",
    ),
    "code-book": (
        preparation.write_code_book,
        "Store the label codes of the postings.",
    ),
    "export": (files.write_prepared, "Export the prepared table as CSV."),
    "analyse": (
        reports.analyse_lines,
        "Write the salary analysis and the files of state means.",
    ),
    "levels": (
        reports.report_levels_of_lines,
        "Report mean salary per experience level.",
    ),
    "features": (
        building.write_training_features,
        "Write standardized feature vectors.",
    ),
    "fit-features": (
        building.fit_features,
        "Fit and save the model that builds the vectors.",
    ),
    "apply-features": (
        building.apply_features,
        "Write vectors with the saved feature model.",
    ),
    "train": (training.train, "Train, score and save the linear salary model."),
    "compare": (training.compare, "Save the better of a linear and a tree model."),
    "tune": (training.tune, "Choose the linear model's penalty by cross-validation."),
    "estimate": (scoring.estimate_imputed, "Estimate the salaries that were imputed."),
    "ranges": (
        ranges.estimate_ranges,
        "Give each job a range that likely holds its pay.",
    ),
    "score": (
        scoring.train_and_score,
        "Train on the prepared table and score raw postings.",
    ),
    "stream-land": (captures.land_captures, "Land each capture exactly once."),
    "stream-latest": (
        captures.track_latest,
        "Keep the latest version of every posting.",
    ),
    "stream-score": (captures.score_captures, "Estimate a salary for each capture."),
    "stream-states": (
        state_salaries.track_state_salaries,
        "Keep mean salary per state current.",
    ),
    "stream-levels": (
        summaries.track_level_salaries,
        "Keep mean salary per level current.",
    ),
    "stream-days": (
        summaries.track_daily_postings,
        "Keep the postings per day current.",
    ),
    "stream-gaps": (
        summaries.track_missing_values,
        "Watch missing values per column and month.",
    ),
}

_INPUT_SCHEMAS = {
    "postings": schemas.POSTINGS,
    "feed": schemas.POSTING_FEED,
    "records": schemas.POSTING_RECORDS,
    "prepared": schemas.PREPARED_JOBS,
    "lines": schemas.JOB_LINES,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active SparkSession, creating one if needed."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, query in catalog.named_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wagelens").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wagelens", description="Salary analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, handler: Callable | None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", "List the named queries.", None)
    query_parser = add_command(
        "query", "Run a named query over a data folder.", _run_query
    )
    query_parser.add_argument("name", choices=catalog.named_queries(), metavar="name")
    sql_parser = add_command(
        "sql", "Run Spark SQL over the tables of a data folder.", _run_sql
    )
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet inputs"
        )
        subparser.add_argument("--output", help="also save all rows as OUTPUT/result")
        subparser.add_argument("--rows", type=int, default=20, help="rows to print")

    workflow_parser = add_command(
        "workflow", "Profile, prepare, report and train, resumably.", _run_workflow
    )
    workflow_parser.add_argument("--postings", required=True, metavar="PATH")
    _add_file_arguments(workflow_parser)

    for name, (job, summary) in _JOBS.items():
        _add_job_arguments(add_command(name, summary, partial(_run_job, job)), job)
    return parser


def _is_streaming_job(job: Callable) -> bool:
    return "every" in inspect.signature(job).parameters


def _get_input_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.name in _INPUT_SCHEMAS
    ]


def _add_file_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, metavar="FOLDER")
    parser.add_argument(
        "--csv", action="store_true", help="batch inputs are CSV, not Parquet"
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for param in _get_input_parameters(job):
        is_required = param.default is inspect.Parameter.empty
        parser.add_argument(f"--{param.name}", required=is_required, metavar="PATH")
    _add_file_arguments(parser)
    if _is_streaming_job(job):
        parser.add_argument(
            "--every", help='keep running, with a batch every e.g. "1 minute"'
        )
        parser.add_argument("--files-per-batch", type=int, metavar="N")


def _read(spark: SparkSession, input_name: str, path: str, is_csv: bool) -> DataFrame:
    if is_csv and input_name == "lines":
        return read_lines(spark, path)
    if is_csv and input_name == "prepared":
        return lenient.parse_prepared_table(read_lines(spark, path))
    if is_csv:
        return read_csv(spark, path, _INPUT_SCHEMAS[input_name], multi_line=True)
    if input_name == "prepared":
        # The output of the prepare command is keyed by job_id.
        return spark.read.parquet(path).withColumnRenamed("job_id", "row_id")
    return read_parquet(spark, path, _INPUT_SCHEMAS[input_name])


def _run_job(job: Callable, spark: SparkSession, options: argparse.Namespace) -> None:
    if job is loading.load_postings and options.csv:
        loading.load_posting_files(spark, options.records, options.output)
        return
    paths = {
        param.name: getattr(options, param.name) for param in _get_input_parameters(job)
    }
    kwargs = {"output": options.output}
    if _is_streaming_job(job):
        source = next(iter(paths))
        stream = read_stream(
            spark, paths.pop(source), _INPUT_SCHEMAS[source], options.files_per_batch
        )
        kwargs |= {source: stream, "every": options.every}
    with releasing_checkpoints(spark), ExitStack() as stack:
        for input_name, path in paths.items():
            if not path:
                continue
            if options.csv and input_name == "postings":
                kwargs[input_name] = _load_postings(
                    spark, path, options.output, job is write_profile
                )
            elif options.csv:
                # Stage the input: most jobs scan it several times, which is expensive for CSV.
                kwargs[input_name] = stack.enter_context(
                    staged(_read(spark, input_name, path, True))
                )
            else:
                kwargs[input_name] = _read(spark, input_name, path, False)
        job(**kwargs)


def _load_postings(
    spark: SparkSession, path: str, output: str, keep_duplicates: bool
) -> DataFrame:
    """Load valid postings from raw CSV files, quarantining the other records under ``output``."""
    loading.load_posting_files(spark, path, output)
    reader = (
        loading.read_loaded_postings if keep_duplicates else loading.read_first_postings
    )
    return reader(spark, output)


def _run_workflow(spark: SparkSession, options: argparse.Namespace) -> None:
    workflow.run_workflow(spark, options.postings, options.output, options.csv)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(catalog.named_queries()[options.name](spark, options.data), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    views = {
        name: load_table(spark, options.data, name)
        for name in schemas.TABLES
        if glob_paths(spark, table_path(options.data, name))
    }
    if "prepared_jobs" in views:
        views[reports.JOBS_VIEW] = views["prepared_jobs"]
    _output_result(run_sql(spark, options.statement, **views), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result = save_table(result, options.output, "result")
    result.show(options.rows, truncate=60)
