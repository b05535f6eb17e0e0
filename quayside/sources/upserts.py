"""A keyed Parquet table that supports upserts, for clusters without a transactional format."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from quayside.operators.joins import sparse_anti_join
from quayside.operators.rows import dedup_first
from quayside.storage import list_paths, create_empty_df, read_table

BUCKETS_SETTING = "spark.quayside.buckets"
DEFAULT_BUCKETS = 16

_SNAPSHOT = "snapshot"
_COMPACTED = "folded"
_CHANGES = "changes"
_VERSION_COL = "_version"
# Each bucket is named after the hash range it covers, so the bucket count can change over time.
_HASH_SPACE_SIZE = 1 << 16
_BUCKET_COL = "hashes"

# Rewrite the snapshot once the changed rows reach this fraction of its row count.
_REWRITE_THRESHOLD = 0.5


@dataclass(frozen=True)
class UpsertTable:
    """A table stored as a snapshot plus change sets, each in a versioned folder under ``path``.

    An upsert writes only the incoming rows. Beyond ``max_change_sets``, change sets are compacted
    into one, or into a new snapshot if they have grown large, so write volume stays proportional
    to the changes. If ``bucket_by`` is set, every version is hash-bucketed on those columns so
    that a batch can read only the buckets it touches. The key must determine the bucket columns.

    A version is committed once Spark writes ``_SUCCESS`` to its folder, so a partial write leaves
    the previous version readable. Writing an already committed version is a no-op, so a streaming
    batch can be replayed safely. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    bucket_by: tuple[str, ...] = ()
    max_change_sets: int = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = (
            folder.rpartition("/")[2]
            for folder in _list_active_folders(self.spark, self.path)
        )
        return max((int(name.partition(".")[0]) for name in names), default=-1)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets that rows in ``near`` hash to.

        The result is empty before the first write.
        """
        active_folders = _list_active_folders(self.spark, self.path)
        snapshot_paths, change_paths = (
            self._buckets(folders)
            for folders in (active_folders[:1], active_folders[1:])
        )
        if active_folders and self.bucket_by and near is not None:
            hashes = sorted(
                row[0] for row in near.select(self._hash()).distinct().collect()
            )
            snapshot_paths, change_paths = (
                _find_matching_buckets(hashes, buckets)
                for buckets in (snapshot_paths, change_paths)
            )
        snapshot_df = self._rows(snapshot_paths)
        return (
            self._overlay(
                snapshot_df, self._rows(change_paths, len(active_folders) > 2)
            )
            if change_paths
            else snapshot_df
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table contents with ``df`` by writing a new snapshot."""
        self._write(df, version, _SNAPSHOT)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or update rows by key. ``df`` must have one row per key."""
        active_folders = _list_active_folders(self.spark, self.path)
        if len(active_folders) <= self.max_change_sets:
            self._write(df, version, _CHANGES if active_folders else _SNAPSHOT)
            return
        snapshot_df = self._rows(self._buckets(active_folders[:1]))
        prior_changes_df = self._rows(
            self._buckets(active_folders[1:]), has_repeats=True
        )
        compacted_df = self._overlay(prior_changes_df, df)
        if prior_changes_df.count() < _REWRITE_THRESHOLD * snapshot_df.count():
            self._write(compacted_df, version, _COMPACTED)
        else:
            self.replace(self._overlay(snapshot_df, compacted_df), version)

    def _buckets(self, folders: list[str]) -> list[str]:
        if not self.bucket_by:
            return folders
        return [
            path
            for folder in folders
            for path in list_paths(self.spark, folder, f"{_BUCKET_COL}=*")
        ]

    def _hash(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(_HASH_SPACE_SIZE))

    def _rows(self, folders: list[str], has_repeats: bool = False) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        versioned_schema = StructType(list(self.schema)).add(_VERSION_COL, "long")
        df = read_table(self.spark, *folders, schema=versioned_schema)
        latest_df = dedup_first(df, self.key, desc(_VERSION_COL)) if has_repeats else df
        return latest_df.drop(_VERSION_COL)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = sparse_anti_join(base_df, updates_df, self.key)
        return unchanged_df.unionByName(updates_df.select(*self.schema.names))

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        if version <= self.version():
            return
        versioned_df = df.select(
            *self.schema.names, lit(version).cast("long").alias(_VERSION_COL)
        )
        writer = versioned_df.write
        if self.bucket_by:
            bucket_width = -(
                -_HASH_SPACE_SIZE
                // int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            )
            bucket_start = self._hash() - self._hash() % bucket_width
            bucketed_df = versioned_df.withColumn(
                _BUCKET_COL, concat_ws("-", bucket_start, bucket_start + bucket_width)
            )
            writer = bucketed_df.hint("rebalance", _BUCKET_COL).write.partitionBy(
                _BUCKET_COL
            )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.mode("overwrite").parquet(f"{self.path}/{version:012d}.{kind}")


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the version folders that new reads no longer use. The owner may expire them any time."""
    active_folders = _list_active_folders(spark, path)
    return [
        folder
        for folder in list_paths(spark, path, "*")
        if folder not in active_folders and [folder] < active_folders[-1:]
    ]


def _list_active_folders(spark: SparkSession, path: str) -> list[str]:
    """List the latest committed snapshot, followed by the committed change sets to apply to it."""
    active_folders: list[str] = []
    for folder in reversed(list_paths(spark, path, "*")):
        already_compacted = (
            active_folders
            and active_folders[-1].endswith(_COMPACTED)
            and not folder.endswith(_SNAPSHOT)
        )
        if not already_compacted and list_paths(spark, folder, "_SUCCESS"):
            active_folders.append(folder)
            if folder.endswith(_SNAPSHOT):
                break
    return active_folders[::-1]


def _find_matching_buckets(sorted_hashes: list[int], buckets: list[str]) -> list[str]:
    """Return the buckets whose hash range contains any of ``sorted_hashes``."""
    ranges = (map(int, bucket.rpartition("=")[2].split("-")) for bucket in buckets)
    return [
        bucket
        for bucket, (start, end) in zip(buckets, ranges)
        if bisect_left(sorted_hashes, start) < bisect_left(sorted_hashes, end)
    ]
