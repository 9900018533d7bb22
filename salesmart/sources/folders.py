"""Find and replace directories on any Hadoop-compatible file system. Nothing is deleted."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern."""
    fs, glob_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or []]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def replace_folder(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> str:
    """Create or replace the directory `parent/name` by calling `write`, and return its path.

    An existing version stays readable until its replacement is fully staged. It is then archived
    under `parent/_replaced`; rollback and retention are left to the owner.
    """
    path = recover_path(spark, parent, name)
    if not exists(spark, path):
        write(path)
        return path
    version = _new_version_name(name)
    write(f"{parent}/_incoming/{version}")
    _move(spark, path, f"{parent}/_replaced/{version}")
    _move(spark, f"{parent}/_incoming/{version}", path)
    return path


def recover_path(spark: SparkSession, parent: str, name: str) -> str:
    """Complete any replacement interrupted between its two renames, and return `parent/name`."""
    path = f"{parent}/{name}"
    if not exists(spark, path):
        for staged_path in find_paths(
            spark, parent, f"_incoming/{name}-????????T??????Z-*"
        ):
            version = posixpath.join(
                posixpath.dirname(name), posixpath.basename(staged_path)
            )
            if exists(spark, f"{parent}/_replaced/{version}"):
                _move(spark, staged_path, path)
    return path


def archive_folder(spark: SparkSession, parent: str, name: str) -> None:
    """Move an obsolete directory to `parent/_replaced`."""
    _move(spark, f"{parent}/{name}", f"{parent}/_replaced/{_new_version_name(name)}")


def _new_version_name(name: str) -> str:
    return f"{name}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def _move(spark: SparkSession, old: str, new: str) -> None:
    (fs, source), (_, destination) = resolve_hadoop_path(
        spark, old
    ), resolve_hadoop_path(spark, new)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"Could not move {old} to {new}.")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
