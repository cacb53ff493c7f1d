"""Size thresholds at which jobs switch execution strategy, each set through Spark config."""

from typing import NamedTuple

from pyspark.sql import SparkSession

_MIB = 1024 * 1024


class Limit(NamedTuple):
    """An integer Spark config setting and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table.
BROADCAST_BYTES = Limit("spark.wagelens.maxBroadcastBytes", 64 * _MIB)

# Maximum size of a group sorted in a single task for ranks, running totals and exact medians.
SORT_BYTES = Limit("spark.wagelens.maxSingleSortBytes", 8 * _MIB)

# Maximum in-memory size of the normal equations, including the highest-cardinality categorical feature.
SOLVER_BYTES = Limit("spark.wagelens.maxSolverBytes", 128 * _MIB)

# Maximum in-memory size of the reduced system after that feature has been eliminated in Spark.
DENSE_SOLVER_BYTES = Limit("spark.wagelens.maxDenseSolverBytes", 512 * _MIB)

# Rows per hash bucket of a keyed table. An upsert rewrites the buckets that its keys hash to.
ROWS_PER_BUCKET = Limit("spark.wagelens.bucketRows", 250_000)
