"""Helpers for small metadata files on any file system that Spark is configured for."""

import json
import uuid
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_local_path(spark: SparkSession, path: str) -> Path | None:
    """Return ``path`` as a local path, or None if it is not on the local file system."""
    fs, target = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(target).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = resolve_hadoop_path(spark, path)
    return fs.exists(target)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, target = resolve_hadoop_path(spark, path)
    fs.mkdirs(target)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target):
        raise FileExistsError(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}.")


def delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory. Use only on directories created and populated by this run."""
    fs, target = resolve_hadoop_path(spark, scratch_dir)
    fs.cancelDeleteOnExit(target)
    fs.delete(target, True)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, target = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(target) or ()]


def read_json(spark: SparkSession, path: str) -> dict:
    fs, target = resolve_hadoop_path(spark, path)
    if not fs.exists(target):
        raise FileNotFoundError(path)
    stream = fs.open(target)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new JSON file atomically, via a temporary file and rename, so readers never see a partial write."""
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(json.dumps(content, indent=2).encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, target):
        raise OSError(f"Could not publish {path}.")
