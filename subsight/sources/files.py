"""Utilities for folders and table metadata files on any Hadoop-compatible file system.

A replaced folder is archived under ``_replaced`` rather than deleted, so its owner can restore it
or let it expire.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

REPLACED = "_replaced"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a text file, or an empty string if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a text file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if ``location`` does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def swap_in(spark: SparkSession, finished: str, location: str, archive: str) -> None:
    """Move ``finished`` to ``location``, first moving any existing folder into ``archive``."""
    if exists(spark, location):
        _move(spark, location, f"{archive}/{uuid4().hex}")
    _move(spark, finished, location)


@contextmanager
def new_draft(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the path of a new hidden staging folder, which is deleted if the block raises."""
    staging_dir = f"{parent}/_draft-{uuid4().hex}"
    try:
        yield staging_dir
    except BaseException:
        remove_owned_folder(spark, staging_dir)
        raise


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the path of a staging folder that replaces ``location`` if the block succeeds."""
    file_system, path = resolve_hadoop_path(spark, location)
    parent = file_system.makeQualified(path).getParent().toString()
    with new_draft(spark, parent) as staging_dir:
        yield staging_dir
    swap_in(spark, staging_dir, location, f"{parent}/{REPLACED}/{path.getName()}")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. The caller must have created it during this run."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _move(spark: SparkSession, origin: str, destination: str) -> None:
    file_system, target = resolve_hadoop_path(spark, destination)
    file_system.mkdirs(file_system.makeQualified(target).getParent())
    if not file_system.rename(resolve_hadoop_path(spark, origin)[1], target):
        raise OSError(f"{origin} could not be moved to {destination}")
