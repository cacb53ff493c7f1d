"""Helpers for reading file streams and running checkpointed, resumable streaming queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wagelens.sources.storage import join_path, is_file
from wagelens.sources.versioned import VersionedTable

# The state store holds a key for every row ever seen. RocksDB keeps it off-heap, and changelog
# checkpointing makes commit cost scale with the batch's changes rather than total state size.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for progress metrics and costs an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MIN_CLUSTER_PARTITIONS = 200


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    path = str(path)
    if is_file(spark, path):
        # The file source requires a directory or glob, so build a glob matching only this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    name: str,
    every: str | None = None,
) -> None:
    """Run a streaming query, resuming from the checkpoint at ``output/checkpoints/name``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"1 minute"`` at which to keep polling for new files.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", join_path(output, f"checkpoints/{name}")
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark))
    }
    with _temporary_conf_defaults(spark, _STATE_STORE_DEFAULTS | shuffle_conf):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_summary_stream(
    summary: DataFrame, output: str, name: str, every: str | None = None
) -> DataFrame:
    """Overwrite ``output/name`` with a streaming aggregate on each batch and return the table."""
    spark = summary.sparkSession
    table = VersionedTable(spark, join_path(output, name), summary.schema)
    writer = summary.writeStream.outputMode("complete").foreachBatch(table.replace)
    run_stream(spark, writer, output, name, every)
    return table.read()


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions: one per core, with a minimum on clusters.

    A cluster may still be scaling up, and the count cannot change once state is checkpointed.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
    return max(sc.defaultParallelism, min_partitions)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream copies configs at startup."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
