"""Checkpoint intermediate results to shared storage and estimate their size in the same pass."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from wagelens import settings
from wagelens.functions.columns import quoted
from wagelens.sources.storage import CreatedFolderTracker, get_shared_folder
from wagelens.sources.tables import create_small_dataframe

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)

# Per-row and per-field overhead in a join's hash table, excluding string data.
_ROW_BYTES, _FIELD_BYTES = 48, 16

_checkpoint_folders: ContextVar[CreatedFolderTracker | None] = ContextVar(
    "checkpoints", default=None
)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    checkpointed_df = df.checkpoint()
    if tracker := _checkpoint_folders.get():
        tracker.claim(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def releasing_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints created in the block, regardless of session settings.

    Intended for jobs that write their results to files. DataFrames that depend on a checkpoint
    created in the block cannot be read afterwards.
    """
    tracker = CreatedFolderTracker(spark)
    token = _checkpoint_folders.set(tracker)
    try:
        yield
    finally:
        _checkpoint_folders.reset(token)
        tracker.discard()


@dataclass(frozen=True)
class Measured:
    """A DataFrame that is cheap to re-read, with upper bounds on its total and maximum row size."""

    rows: DataFrame
    total_bytes: int
    widest_row_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.total_bytes <= settings.BROADCAST_BYTES.of(self.rows.sparkSession)

    def part(self, subset_df: DataFrame) -> "Measured":
        """Attach size bounds to ``subset_df``, a subset of this table's rows and columns.

        Reuses this table's bounds if it can be broadcast. Otherwise the subset is measured, as it
        may be small enough to broadcast on its own.
        """
        if self.fits_broadcast:
            return Measured(subset_df, self.total_bytes, self.widest_row_bytes)
        return measure(subset_df)


def measure(df: DataFrame) -> Measured:
    """Checkpoint ``df`` and estimate its size in the same pass."""
    row_size = _row_bytes(df)
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, F.sum(row_size).alias("total"), F.max(row_size).alias("widest")
        )
    )
    metrics = observation.get
    return Measured(
        checkpointed_df, metrics.get("total") or 0, metrics.get("widest") or 0
    )


def create_measured_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> Measured:
    """Create a table from local rows, estimating its size without running a Spark job."""
    row_sizes = [
        _ROW_BYTES + sum(_FIELD_BYTES + len(str(value).encode()) for value in row)
        for row in rows
    ]
    return Measured(
        create_small_dataframe(spark, rows, schema),
        sum(row_sizes),
        max(row_sizes, default=0),
    )


def _row_bytes(df: DataFrame) -> Column:
    length_exprs = [
        f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    return expr(
        " + ".join([f"{_ROW_BYTES + _FIELD_BYTES * len(df.schema)}L", *length_exprs])
    )
