"""A salary model bundled with its category encodings, so it can score raw postings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wagelens.functions.postings import (
    LEVEL,
    SALARY,
    WORK_TYPE,
    clean_level,
    has_observed_salary,
    is_remote,
    state_of,
)
from wagelens.functions.text import clean_label
from wagelens.modeling.design import Design
from wagelens.modeling.linear import LinearModel
from wagelens.modeling.metrics import PREDICTION
from wagelens.modeling.regression import DEFAULT_PENALTY, fit_ridge
from wagelens.operators.coding import (
    CODE_BOOK_SCHEMA,
    CodeBook,
    code_column,
    build_code_book,
)
from wagelens.operators.concurrency import run_concurrently
from wagelens.sources.storage import join_path
from wagelens.sources.tables import read_parquet, save_table

_LABELS = ("state_label", "work_type_label", "level_label", "title_label")
_DESIGN = Design(SALARY, tuple(map(code_column, _LABELS)), ("remote_flag",))
_CODES_TABLE = "category_codes"


def _inputs() -> dict[str, Column]:
    """Return the cleaned feature expressions shared by training and scoring."""
    return {
        "state_label": clean_label("state"),
        "work_type_label": clean_label(WORK_TYPE),
        "level_label": clean_level(),
        "title_label": clean_label("title"),
        "remote_flag": is_remote().cast("double"),
    }


def extract_model_inputs(postings: DataFrame, *keys: str) -> DataFrame:
    """Select ``keys``, the inputs to ``predict`` and ``stated_salary`` from raw postings."""
    state = state_of().alias("state")
    salary = col(SALARY).alias("stated_salary")
    return postings.select(
        *keys, state, salary, "title", WORK_TYPE, LEVEL, "remote_allowed"
    )


@dataclass(frozen=True)
class SalaryEstimator:
    """Predicts salary from a job's state, work type, title, experience level and remote flag."""

    codes: CodeBook
    model: LinearModel

    @classmethod
    def fit(
        cls,
        prepared_df: DataFrame,
        min_title_jobs: int = 5,
        penalty: float = DEFAULT_PENALTY,
    ) -> "SalaryEstimator":
        """Fit on observed salaries, pooling titles with fewer than ``min_title_jobs`` rows."""
        train_df = prepared_df.filter(has_observed_salary()).withColumns(_inputs())
        codes = CodeBook.of(
            build_code_book(train_df, _LABELS, {"title_label": min_title_jobs})
        )
        return cls(codes, fit_ridge(_encode(train_df, codes), _DESIGN, penalty))

    @property
    def fits_broadcast(self) -> bool:
        """Whether all lookups can be broadcast, so ``predict`` takes one pass and no shuffle."""
        return self.codes.entries.fits_broadcast and self.model.effects.fits_broadcast

    def predict(self, jobs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is finite even for missing or unseen labels."""
        encoded_df = _encode(jobs.withColumns(_inputs()), self.codes)
        return self.model.predict(encoded_df).select(*jobs.columns, PREDICTION)

    def save(self, folder: str) -> None:
        """Save the code book and model weights to ``folder``, overwriting existing ones."""
        codes_df = self.codes.entries.rows
        run_concurrently(
            codes_df.sparkSession,
            lambda: save_table(codes_df, folder, _CODES_TABLE),
            lambda: self.model.save(folder),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SalaryEstimator":
        """Load an estimator written by ``save``."""
        codes_df = read_parquet(
            spark, join_path(folder, _CODES_TABLE), CODE_BOOK_SCHEMA
        )
        components = run_concurrently(
            spark,
            lambda: CodeBook.of(codes_df),
            lambda: LinearModel.load(spark, folder),
        )
        return cls(*components)


def _encode(jobs: DataFrame, codes: CodeBook) -> DataFrame:
    return codes.encode(jobs, _LABELS, pooled=["title_label"])
