"""Parquet I/O on the cluster file system, and staging of intermediate tables in a shared folder."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Codec for persistent tables: it compresses names and codes much better than the default.
COMPACT_CODEC = "zstd"
_EAGER_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_stages: ContextVar[list[str] | None] = ContextVar(
    "temporary_stages", default=None
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob pattern. The folder may not exist."""
    fs, glob = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Map every file at or below ``path``, including hidden files, to its size, sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    sizes, pending = {}, [hadoop_path]
    while pending:
        for status in fs.listStatus(pending.pop()):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                sizes[status.getPath().toString()] = status.getLen()
    return dict(sorted(sizes.items()))


def ensure_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the path of a staged copy if Spark's readers would skip its file name."""
    name = path.rpartition("/")[2]
    if not (name.startswith(("_", ".")) or name.endswith("._COPYING_")):
        return path
    source_fs, source = _resolve_hadoop_path(spark, path)
    target_fs, target = _resolve_hadoop_path(
        spark, f"{_new_staging_folder(spark)}/copy{name}".rstrip("_")
    )
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(source_fs, source, target_fs, target, False, source_fs.getConf())
    return target_fs.makeQualified(target).toString()


def path_to_uri(spark: SparkSession, path: str) -> str:
    """Convert a listed path to the escaped URI that a file scan reports as a row's source file."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()


def change_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of the newly written part files in ``folder``."""
    fs, _ = _resolve_hadoop_path(spark, folder)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for path in list_paths(spark, folder, f"part-*{old_suffix}"):
        if not fs.rename(
            path_cls(path), path_cls(path.removesuffix(old_suffix) + new_suffix)
        ):
            raise OSError(f"Could not rename {path}.")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet paths as one DataFrame. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(escape_glob, paths))


def write_table(
    df: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing output, and read it back."""
    df.write.parquet(path, "overwrite", list(partition_by) or None, compression)
    return read_table(df.sparkSession, path, schema=df.schema)


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="quayside-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_folder()


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _new_staging_folder(spark: SparkSession) -> str:
    folder = new_unique_path(spark, "stage")
    if (staging_folders := _temporary_stages.get()) is not None:
        staging_folders.append(folder)
    return folder


def _remove_staging_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder returned by ``_new_staging_folder``. No other path is ever deleted."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``df`` once and write it to the shared folder, so it survives executor loss."""
    return write_table(df, _new_staging_folder(df.sparkSession), *partition_by)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Write results before leaving it."""
    staging_folders: list[str] = []
    token = _temporary_stages.set(staging_folders)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for folder in staging_folders:
            _remove_staging_folder(spark, folder)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate data.

    Staging tables are deleted at the end. The shuffle files for each one are deleted as soon as
    it is written; Spark would otherwise keep them until garbage collection.
    """
    folder = _new_staging_folder(spark)
    previous_cleanup_setting = spark.conf.get(_EAGER_SHUFFLE_CLEANUP)
    spark.conf.set(_EAGER_SHUFFLE_CLEANUP, "true")
    try:
        with temporary_stages(spark):
            return write_table(build_df(), folder)
    finally:
        spark.conf.set(_EAGER_SHUFFLE_CLEANUP, previous_cleanup_setting)


class IterationCheckpoint:
    """Checkpoints an iterative algorithm to the shared folder, retaining only the latest state."""

    def __init__(self) -> None:
        self._stage: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint."""
        previous_folder, self._stage = self._stage, _new_staging_folder(df.sparkSession)
        checkpointed_df = write_table(df, self._stage)
        if previous_folder:
            _remove_staging_folder(df.sparkSession, previous_folder)
        return checkpointed_df
