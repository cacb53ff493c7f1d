"""Shared scratch space and small-file I/O on any Hadoop-compatible file system."""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which must survive executor loss.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local sessions fall
    back to a temporary folder when it is unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wagelens-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for this run inside the shared folder."""
    return join_path(get_shared_folder(spark), f"wagelens/{name}-{uuid.uuid4().hex}")


def join_path(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``, which may be a URI."""
    return f"{str(folder).rstrip('/')}/{name}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class CreatedFolderTracker:
    """Tracks the folders created by this run so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def create(self, folder: str) -> None:
        """Create and track ``folder``. A pre-existing folder is not tracked."""
        file_system, hadoop_path = _get_fs_and_path(self._spark, folder)
        if not file_system.exists(hadoop_path):
            file_system.mkdirs(hadoop_path)
            self._created.add(folder)

    def claim(self, folder: str) -> None:
        """Track a folder that Spark has just created for this run at a previously unused path."""
        self._created.add(folder)

    def discard_part(self, folder: str, name: str) -> None:
        """Delete ``folder/name`` if ``folder`` is tracked."""
        if folder in self._created:
            file_system, hadoop_path = _get_fs_and_path(
                self._spark, join_path(folder, name)
            )
            file_system.delete(hadoop_path, True)

    def discard(self, keep: frozenset[str] = frozenset()) -> None:
        """Delete all tracked folders except those in ``keep``."""
        for folder in self._created - keep:
            file_system, hadoop_path = _get_fs_and_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
        self._created &= keep
