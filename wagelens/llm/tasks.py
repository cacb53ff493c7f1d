"""Helpers for running NumPy code on size-limited batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, NamedTuple, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wagelens
from wagelens.llm.expressions import unique_column_name
from wagelens.llm.ragged import Ragged, iter_batch_slices, lengths_to_offsets

# Pickle the library by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(wagelens)

# Intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 1024 * 1024

_SMALL_INPUT_BYTES = 64 * 1024 * 1024

Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """An object that is lazily built once per Python worker and reused across its tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], Built]) -> None:
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Built:
        """Return this process's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]


class Annotation(NamedTuple):
    """The output schema and compute function to pass to ``annotate``."""

    schema: str
    compute: Callable[..., Sequence]


def combine_annotations(annotations: Sequence[Annotation]) -> Annotation:
    """Combine annotations that share the same inputs into one.

    If they were chained instead, each would need its own Python process per task.
    """
    return Annotation(
        ", ".join(schema for schema, _ in annotations),
        lambda *inputs: [
            column for _, compute in annotations for column in compute(*inputs)
        ],
    )


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it is small and has fewer partitions.

    Pass its source as ``like`` to check that DataFrame instead, as its size is cheaper to estimate.
    """
    source_df = df if like is None else like
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = (
        source_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if (
        estimated_bytes <= _SMALL_INPUT_BYTES
        and source_df.rdd.getNumPartitions() < parallelism
    ):
        return df.repartition(parallelism)
    return df


def annotate(
    df: DataFrame,
    input_cols: Sequence[Column],
    schema: str,
    compute: Callable[..., Sequence],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of ``input_cols``.

    Only the input columns are serialized to Python. The first must be a binary or array column,
    and determines the batch size.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _split_batch_by_size(batch.flatten()):
                yield _to_record_batch(
                    compute(*columns), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on the result does not evaluate it twice.
    compute_udf = arrow_udf(run, result_type).asNondeterministic()
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(result_col, compute_udf(struct(*input_cols)))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[list[pa.Array]]], Iterable[Sequence]],
) -> DataFrame:
    """Map each partition's column batches to any number of output batches matching ``schema``.

    The first column of ``df`` must be a binary or array column, and determines the batch size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(
            chunk for batch in batches for chunk in _split_batch_by_size(batch.columns)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def to_ragged(list_array: pa.Array, null_as: int = 0) -> Ragged:
    """Convert a numeric Arrow list array to a ragged array, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return Ragged(
        list_array.flatten().fill_null(null_as).to_numpy(), lengths_to_offsets(lengths)
    )


def _split_batch_by_size(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    length_fn = (
        pc.list_value_length
        if pa.types.is_nested(columns[0].type)
        else pc.binary_length
    )
    for batch_slice in iter_batch_slices(
        length_fn(columns[0]).fill_null(0).to_numpy(), BATCH_BYTES
    ):
        yield [column[batch_slice] for column in columns]
    # Arrow's pool would otherwise retain its peak allocation while the worker runs other operators.
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
