"""File and folder operations on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers ignore names that start with an underscore.
BACKUP_FOLDER = "_replaced"
STAGE_MANIFEST_FILE = "_stage.json"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files that match a glob pattern, excluding folders."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return sorted(status.getPath().getName() for status in statuses if status.isFile())


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, such as a model's settings."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document atomically. Fails if ``path`` already exists."""
    staging_path = _make_staging_path(path)
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    _rename_path(spark, staging_path, path)


@contextmanager
def publish(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds.

    If the block fails, ``path`` is unchanged. Existing output is never deleted: it is moved to a
    ``_replaced`` folder next to ``path``.
    """
    staging_path = _make_staging_path(path)
    try:
        yield staging_path
    except Exception:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise
    if exists(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        backup_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        _rename_path(spark, path, posixpath.join(parent, BACKUP_FOLDER, backup_name))
    _rename_path(spark, staging_path, path)


def run_stage(
    spark: SparkSession,
    path: str,
    inputs: dict[str, Any],
    build: Callable[[str], object],
) -> None:
    """Run ``build`` and publish its output to ``path``, unless already done for these ``inputs``.

    ``inputs`` is a JSON-serializable description of everything the stage's output depends on.
    """
    manifest_path = f"{path}/{STAGE_MANIFEST_FILE}"
    if exists(spark, manifest_path) and read_json(spark, manifest_path) == inputs:
        return
    with publish(spark, path) as staging_path:
        build(staging_path)
        write_json(spark, f"{staging_path}/{STAGE_MANIFEST_FILE}", inputs)


def _make_staging_path(path: str) -> str:
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )


def _rename_path(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
