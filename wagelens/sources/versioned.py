"""Versioned Parquet tables that stay readable while they are being overwritten.

Overwriting a folder in place loses the table if the job fails midway. Instead, each write goes to
a new numbered subfolder and is committed by a ``_SUCCESS`` marker. A table supports one writer at
a time. The writer deletes its own versions once they have been superseded twice; cleaning up
versions from earlier runs is left to the owner of the folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagelens.sources.storage import CreatedFolderTracker, join_path, glob_paths
from wagelens.sources.tables import create_small_dataframe

SUCCESS_MARKER = "_SUCCESS"


def version_folder(folder: str, version: int) -> str:
    """Return the snapshot path for a version of the table in ``folder``."""
    return join_path(folder, f"{version:012d}-snapshot")


def get_latest_version(
    spark: SparkSession, folder: str, before: int | None = None
) -> int | None:
    """Return the latest committed version, optionally limited to versions below ``before``."""
    markers = glob_paths(spark, join_path(folder, f"[0-9]*-snapshot/{SUCCESS_MARKER}"))
    versions = [int(marker.split("/")[-2].partition("-")[0]) for marker in markers]
    return max(
        (version for version in versions if before is None or version < before),
        default=None,
    )


class VersionedTable:
    """A table in which every write creates a full snapshot.

    Writers that may be replayed, such as streaming micro-batches, pass their own increasing
    ``version`` and read the table as it was ``before`` that version, which makes replays
    idempotent. ``schema`` is optional when reading an existing table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._written = CreatedFolderTracker(spark)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return get_latest_version(self._spark, self._folder) is not None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. If no version exists, return an empty DataFrame (requires a schema)."""
        version = get_latest_version(self._spark, self._folder, before)
        if version is not None:
            reader = (
                self._spark.read.schema(self._schema)
                if self._schema
                else self._spark.read
            )
            return reader.parquet(version_folder(self._folder, version))
        if not self._schema:
            raise FileNotFoundError(f"{self._folder} holds no complete version.")
        return create_small_dataframe(self._spark, [], self._schema)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        previous_version = get_latest_version(self._spark, self._folder, version)
        if version is None:
            version = 0 if previous_version is None else previous_version + 1
        if previous_version is not None:
            self._written.discard(
                keep=frozenset({version_folder(self._folder, previous_version)})
            )
        path = version_folder(self._folder, version)
        self._written.create(path)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(path)
