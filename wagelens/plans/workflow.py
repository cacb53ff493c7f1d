"""End-to-end pipeline from raw postings to model predictions, resumable between stages."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from wagelens import schemas
from wagelens.functions.postings import SALARY
from wagelens.modeling.design import Design
from wagelens.modeling.metrics import PREDICTION
from wagelens.operators.checkpoints import releasing_checkpoints
from wagelens.operators.concurrency import run_concurrently
from wagelens.plans.features.inputs import FACTORS, SALARY_DESIGN
from wagelens.plans.ingest import loading
from wagelens.plans.models import training
from wagelens.plans.prepare import preparation
from wagelens.plans.profile.report import write_profile
from wagelens.plans.salaries import analysis, reports
from wagelens.sources.storage import join_path, is_file, read_text, write_text
from wagelens.sources.tables import read_parquet, save_table

PROGRESS_FILE = "progress.json"

_log = logging.getLogger(__name__)

_PREPARED_SCHEMA = StructType([schemas.POSTINGS["job_id"], *schemas.PREPARED_COLUMNS])
_PREDICTIONS = "predictions"

# Experience level is indexed by frequency, not seniority, so it works better as a categorical feature.
_DESIGN = Design(
    SALARY, (*SALARY_DESIGN.categories, FACTORS["level"]), (FACTORS["remote"],)
)


def run_workflow(
    spark: SparkSession, postings_path: str, output: str, is_csv: bool = False
) -> DataFrame:
    """Run profiling, preparation, reporting and training, and return the model's predictions.

    Each stage writes to ``output/<stage name>`` and depends on earlier stages only through their
    persisted output. A rerun skips completed stages unless the input has changed.
    CSV input is first loaded into Parquet, and invalid records are quarantined.
    """

    def load_csv(output_dir: str) -> None:
        loading.load_posting_files(spark, postings_path, output_dir)

    def read_postings(deduplicate: bool = False) -> DataFrame:
        if not is_csv:
            return read_parquet(spark, postings_path, schemas.POSTINGS)
        reader = (
            loading.read_first_postings if deduplicate else loading.read_loaded_postings
        )
        return reader(spark, join_path(output, "loading"))

    def read_prepared() -> DataFrame:
        path = join_path(output, f"preparation/{preparation.PREPARED_TABLE}")
        return read_parquet(spark, path, _PREPARED_SCHEMA)

    stages: dict[str, Callable[[str], object]] = {
        **({"loading": load_csv} if is_csv else {}),
        "profile": lambda output_dir: write_profile(read_postings(), output_dir),
        "preparation": lambda output_dir: preparation.prepare(
            read_postings(deduplicate=True), output_dir
        ),
        "salaries": lambda output_dir: _report_salaries(read_prepared(), output_dir),
        "training": lambda output_dir: _train_and_score(read_prepared(), output_dir),
    }
    progress = _ProgressTracker(
        spark, join_path(output, PROGRESS_FILE), _fingerprint(spark, postings_path)
    )
    for stage_name, run_stage in stages.items():
        if stage_name in progress.finished:
            _log.info("Stage %s has finished before; skipping it.", stage_name)
            continue
        _log.info("Running stage %s.", stage_name)
        with releasing_checkpoints(spark):
            run_stage(join_path(output, stage_name))
        progress.record(stage_name)
    return spark.read.parquet(join_path(output, f"training/{_PREDICTIONS}"))


def _report_salaries(prepared: DataFrame, output_dir: str) -> None:
    records = analysis.to_job_records(prepared, "job_id")
    run_concurrently(
        prepared.sparkSession,
        lambda: reports.write_state_report(records, "job_id", output_dir),
        lambda: reports.write_level_report(prepared, output_dir),
    )


def _train_and_score(prepared: DataFrame, output_dir: str) -> None:
    predictions = training.train(prepared, output_dir, "job_id", _DESIGN)
    columns = ["job_id", "state", "label", "split", PREDICTION, "test_rmse"]
    save_table(predictions.select(*columns), output_dir, _PREDICTIONS)


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    files = spark.read.format("binaryFile").load(str(path))
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files.agg(count("*"), digest).first())


class _ProgressTracker:
    """Track the completed stages for an input fingerprint in a small JSON file."""

    def __init__(self, spark: SparkSession, path: str, fingerprint: str) -> None:
        self._spark = spark
        self._path = path
        self._fingerprint = fingerprint
        saved_state = self._read()
        self.finished: list[str] = (
            saved_state["finished"] if saved_state.get("input") == fingerprint else []
        )
        if not self.finished:
            # Clear any progress from a previous input before its outputs are overwritten.
            self._write()

    def record(self, stage: str) -> None:
        """Mark ``stage`` as completed and save the progress."""
        self.finished.append(stage)
        self._write()

    def _read(self) -> dict:
        if not is_file(self._spark, self._path):
            return {}
        try:
            return json.loads(read_text(self._spark, self._path))
        except json.JSONDecodeError:
            _log.warning(
                "%s was cut off while being written; starting over.", self._path
            )
            return {}

    def _write(self) -> None:
        state = {"input": self._fingerprint, "finished": self.finished}
        write_text(self._spark, self._path, json.dumps(state))
