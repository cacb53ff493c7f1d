"""A Parquet table that stores one row per key and supports upserts.

Rows are hash-bucketed and sorted by key. An upsert writes a new version (see ``versioned``) that
contains only the affected buckets, plus a manifest mapping each bucket to its current version.
Other buckets are neither read nor written. The buckets in the manifest hold one row per key,
regardless of table size.
"""

import json
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wagelens import settings
from wagelens.operators.checkpoints import Measured, measure, releasing_checkpoints
from wagelens.operators.repeats import reduce_duplicates
from wagelens.sources.storage import (
    CreatedFolderTracker,
    join_path,
    glob_paths,
    read_text,
    write_text,
)
from wagelens.sources.tables import create_small_dataframe
from wagelens.sources.versioned import (
    SUCCESS_MARKER,
    get_latest_version,
    version_folder,
)

_BUCKET = "bucket"
_ROWS = "rows"
_LAYOUT_FILE = "buckets.json"
_MIN_BUCKETS = 8

# Rebucket the table once its buckets may have grown to this multiple of their target size.
_MAX_GROWTH = 4

# Compaction interval, in versions. Each upsert adds a file to every bucket it affects.
_MERGE_EVERY = 16


class _BucketManifest(NamedTuple):
    """An upper bound on the row count, and the version storing each bucket (``None`` if empty)."""

    max_rows: int
    homes: list[int | None]


class KeyedTable:
    """A hash-bucketed table stored in ``folder``.

    ``combine`` reduces its input to one row per key. Its result must not depend on row order,
    duplicates or whether it is applied incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key, self._combine = key, combine
        self._written = CreatedFolderTracker(spark)
        self._superseded: list[tuple[str, str]] = []

    def paths(self) -> list[str]:
        """Return the folders that make up the table, for use with any Parquet reader."""
        manifest = self._layout()
        return [
            join_path(*location)
            for location in self._places(manifest, range(len(manifest.homes)))
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one preceding version ``before``."""
        manifest = self._layout(before)
        return self._scan(manifest, range(len(manifest.homes)))

    def rows_for(self, requested: Measured, before: int | None = None) -> DataFrame:
        """Return the rows matching the keys in ``requested``, scanning only their buckets."""
        manifest = self._layout(before)
        keys = requested.part(requested.rows.select(self._key))
        existing_df = self._scan(manifest, self._keys_per_bucket(keys, manifest))
        return existing_df.join(_broadcast_if_small(keys), self._key, "left_semi")

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Merge ``updates_df`` with the existing rows by key, inserting any new keys.

        Writers that may be replayed should pass their own increasing ``version``. If it matches
        the latest committed version, the call is a no-op.
        """
        latest_version = get_latest_version(self._spark, self._folder)
        next_version = 0 if latest_version is None else latest_version + 1
        version = next_version if version is None else version
        if version == latest_version:
            return
        if version < next_version:
            raise ValueError(f"{self._folder} is already at version {latest_version}.")

        manifest = self._layout()
        self._prune(manifest)
        capacity = (
            len(manifest.homes) * settings.ROWS_PER_BUCKET.of(self._spark) * _MAX_GROWTH
        )
        with releasing_checkpoints(self._spark):
            if manifest.max_rows >= capacity:
                self._deal(self.read().unionByName(updates_df), manifest, version)
            else:
                self._patch(updates_df, manifest, version)

    def _deal(self, df: DataFrame, old_manifest: _BucketManifest, version: int) -> None:
        """Rebucket and write all of ``df``, deriving the bucket count from its row count."""
        row_count = df.count()
        num_buckets = max(
            _MIN_BUCKETS, row_count // settings.ROWS_PER_BUCKET.of(self._spark)
        )
        deduplicated_df = reduce_duplicates(df, self._key, self._combine)
        bucketed_df = deduplicated_df.repartitionById(
            num_buckets, self._bucket(num_buckets)
        )
        self._commit(
            bucketed_df, _BucketManifest(row_count, [None] * num_buckets), version
        )
        self._superseded = self._places(old_manifest, range(len(old_manifest.homes)))

    def _patch(
        self, updates_df: DataFrame, old_manifest: _BucketManifest, version: int
    ) -> None:
        """Rewrite the buckets affected by ``updates_df``. Their unchanged rows need no shuffle."""
        keys = measure(updates_df.select(self._key).distinct())
        keys_per_bucket = self._keys_per_bucket(keys, old_manifest)
        existing_df = self._scan(old_manifest, keys_per_bucket)
        bucket = self._bucket(len(old_manifest.homes))
        unchanged_df = existing_df.join(
            _broadcast_if_small(keys), self._key, "left_anti"
        )
        merged_df = self._combine(
            existing_df.join(
                _broadcast_if_small(keys), self._key, "left_semi"
            ).unionByName(updates_df)
        )
        if version % _MERGE_EVERY and keys.fits_broadcast:
            output_df = unchanged_df.unionByName(merged_df.repartition(bucket))
        else:
            output_df = unchanged_df.unionByName(merged_df).repartition(
                max(len(keys_per_bucket), 1), bucket
            )
        self._commit(
            output_df,
            _BucketManifest(
                old_manifest.max_rows + sum(keys_per_bucket.values()),
                old_manifest.homes,
            ),
            version,
        )
        self._superseded = self._places(old_manifest, keys_per_bucket)

    def _commit(self, df: DataFrame, manifest: _BucketManifest, version: int) -> None:
        folder = version_folder(self._folder, version)
        bucket_versions = list(manifest.homes)
        self._written.create(folder)
        bucketed_df = df.withColumn(_BUCKET, self._bucket(len(bucket_versions)))
        writer = bucketed_df.sortWithinPartitions(_BUCKET, self._key).write.partitionBy(
            _BUCKET
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            join_path(folder, _ROWS), "overwrite"
        )
        for path in glob_paths(self._spark, join_path(folder, f"{_ROWS}/{_BUCKET}=*")):
            bucket_versions[int(path.rpartition("=")[2])] = version
        manifest_json = json.dumps(manifest._replace(homes=bucket_versions)._asdict())
        write_text(self._spark, join_path(folder, _LAYOUT_FILE), manifest_json)
        write_text(self._spark, join_path(folder, SUCCESS_MARKER), "")

    def _prune(self, manifest: _BucketManifest) -> None:
        """Delete data written by this run and superseded by its last upsert."""
        for location in self._superseded:
            self._written.discard_part(*location)
        live_versions = {
            get_latest_version(self._spark, self._folder),
            *manifest.homes,
        } - {None}
        self._written.discard(
            keep=frozenset(
                version_folder(self._folder, version) for version in live_versions
            )
        )

    def _layout(self, before: int | None = None) -> _BucketManifest:
        version = get_latest_version(self._spark, self._folder, before)
        if version is None:
            return _BucketManifest(0, [])
        path = join_path(version_folder(self._folder, version), _LAYOUT_FILE)
        return _BucketManifest(**json.loads(read_text(self._spark, path)))

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self._key), lit(num_buckets)).cast("int")

    def _keys_per_bucket(
        self, keys: Measured, manifest: _BucketManifest
    ) -> dict[int, int]:
        if not manifest.homes:
            return {}
        return dict(
            keys.rows.groupBy(self._bucket(len(manifest.homes))).count().collect()
        )

    def _places(
        self, manifest: _BucketManifest, buckets: Iterable[int]
    ) -> list[tuple[str, str]]:
        """Return the version folder and subfolder of each non-empty bucket in ``buckets``."""
        return [
            (
                version_folder(self._folder, manifest.homes[bucket]),
                f"{_ROWS}/{_BUCKET}={bucket}",
            )
            for bucket in buckets
            if manifest.homes[bucket] is not None
        ]

    def _scan(self, manifest: _BucketManifest, buckets: Iterable[int]) -> DataFrame:
        paths = [join_path(*location) for location in self._places(manifest, buckets)]
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


def _broadcast_if_small(keys: Measured) -> DataFrame:
    return broadcast(keys.rows) if keys.fits_broadcast else keys.rows
