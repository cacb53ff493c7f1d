"""SparkSession setup for the CLI. Library functions use the session of their input DataFrame."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up unreferenced checkpoints; long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying this library's defaults to unset config keys."""
    # Settings from spark-submit and spark-defaults.conf are only visible once the JVM is running.
    launch_conf = SparkConf(loadDefaults=False).setAll(list((overrides or {}).items()))
    SparkContext._ensure_initialized(conf=launch_conf)

    conf = SparkConf().setAppName("wagelens").setAll(launch_conf.getAll())
    for key, value in _DEFAULTS.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
