"""Intermediate tables kept in the cluster's shared storage so that they survive executor loss."""

import logging
import math
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creditloom.storage.folders import resolve_hadoop_path

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch data is mostly keys and measurements, which do not benefit from dictionary encoding. Small
# row groups limit task memory when individual rows are large, as with training blocks.
_WRITE_OPTIONS = {"parquet.enable.dictionary": False, "parquet.block.size": 32 * 2**20}

# Target on-disk size per partition of a cached table, once there is one partition per core.
_CACHED_PARTITION_BYTES = 64 * 2**20

_SCOPE: ContextVar[ExitStack] = ContextVar("scratch_scope")

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RELEASE_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured in the session."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return folder


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared folder so MLlib can truncate long lineages."""
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Generate and log a unique path in the shared folder, for when no output path is given."""
    path = _make_unique_path(spark, purpose)
    log.info("saving %s under %s", purpose, path)
    return path


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder.

    It is deleted when the enclosing :func:`scratch_scope` exits or, without one, on application exit.
    """
    path = _make_unique_path(spark, "scratch")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    scope = _SCOPE.get(None)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    Intended for jobs that save their results. DataFrames backed by scratch data must not be used
    outside the scope.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each action in the block completes.

    Spark otherwise keeps the files until garbage collection. The setting is restored on exit.
    """
    with _RELEASE_LOCK:
        was_disabled = spark.conf.get(_RELEASE_SHUFFLES) == "false"
        spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _RELEASE_LOCK:
                spark.conf.set(_RELEASE_SHUFFLES, "false")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage so that multiple jobs can read the same rows."""
    return _materialize_to_parquet(df, create_scratch_folder(df.sparkSession))


class CachedTable:
    """A DataFrame cached for iterative jobs and backed by Parquet in case an executor is lost.

    Each partition costs a task, its metrics and a partial result in each of hundreds of iterations,
    so small partitions are coalesced before caching.
    """

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark)
        materialized_df = _materialize_to_parquet(rows, self._folder)
        fs, hadoop_path = resolve_hadoop_path(spark, self._folder)
        size_bytes = fs.getContentSummary(hadoop_path).getLength()
        min_partitions = math.ceil(size_bytes / _CACHED_PARTITION_BYTES)
        self.rows = materialized_df.coalesce(
            max(min_partitions, spark.sparkContext.defaultParallelism)
        ).persist()

    @cached_property
    def partitions(self) -> int:
        """The number of partitions, and therefore of tasks per pass over the data."""
        return self.rows.rdd.getNumPartitions()

    def discard(self) -> None:
        """Unpersist the data and delete its files. ``rows`` must not be used afterwards."""
        self.rows.unpersist()
        fs, hadoop_path = resolve_hadoop_path(self.rows.sparkSession, self._folder)
        fs.delete(hadoop_path, True)


def _make_unique_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_folder(spark).rstrip('/')}/creditloom/{purpose}-{uuid.uuid4().hex}"


def _materialize_to_parquet(df: DataFrame, empty_folder: str) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).mode("append").parquet(empty_folder)
    return df.sparkSession.read.schema(df.schema).parquet(empty_folder)
