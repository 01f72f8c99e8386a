"""File operations on any Hadoop file system that Spark is configured for."""

import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from lokerlens.errors import ConcurrentWrite


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any match for a glob pattern, exists."""
    return find_last_match(spark, pattern) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the basenames of all paths that match a glob pattern, sorted by path."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [match.getPath().getName() for match in fs.globStatus(hadoop_path) or ()]


def iter_file_sizes(spark: SparkSession, pattern: str) -> Iterator[int]:
    """Lazily yield the size in bytes of each file at or below the matching paths."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or ():
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            yield files.next().getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_byte(spark: SparkSession, path: str, skipping: bytes) -> bytes:
    """Return a file's first byte that is not in ``skipping``, or empty bytes if there is none."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        while chunk := bytes(stream.readNBytes(1024)):
            if stripped := chunk.lstrip(skipping):
                return stripped[:1]
        return b""
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, content: str) -> None:
    """Create a small text file atomically, without overwriting an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise ConcurrentWrite(f"another job wrote {path} first")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves identically in every process."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
