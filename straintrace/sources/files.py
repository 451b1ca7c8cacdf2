"""Small-file I/O and listing helpers for Hadoop-compatible file systems. None of them delete."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from straintrace.errors import InputError


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def require_path(spark: SparkSession, location: str) -> str:
    """Return `location` (a path or glob), raising `InputError` if it matches nothing."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.globStatus(path):
        raise InputError(f"input location does not exist: {location}")
    return location


def get_root_depth(spark: SparkSession, location: str) -> int:
    """Return the depth of the deepest existing, glob-free directory at or above `location`."""
    file_system, path = _resolve_path(spark, location)
    path = file_system.makeQualified(path)
    while re.search(r"[*?\[{]", path.toUri().getPath()) or not file_system.isDirectory(
        path
    ):
        path = path.getParent()
    return path.depth()


def is_parquet(location: str) -> bool:
    """Return whether `location` has a `.parquet` suffix, marking it as Parquet rather than text."""
    return location.rstrip("/").endswith(".parquet")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, locations: Sequence[str]) -> list[str]:
    """Hash each location's file paths, sizes and modification times without reading contents."""
    metadata_hash = xxhash64("path", "length", "modificationTime")
    return [
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(require_path(spark, location))
        .agg(concat_ws(":", count("*"), bit_xor(metadata_hash)))
        .first()[0]
        for location in locations
    ]
