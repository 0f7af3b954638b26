"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file names that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last file name that matches a glob pattern, or None if nothing matches."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a short string to a new path. Raises FileExistsError if the path already exists.

    The file is staged in a directory, because a rename may overwrite a file but never a non-empty directory.
    """
    parent = path.rpartition("/")[0]
    write_id = uuid4().hex
    file_system, staging_path = resolve_hadoop_path(
        spark, f"{parent}/_{write_id}/{write_id}.txt"
    )
    stream = file_system.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not exists(spark, path):
        file_system.rename(
            staging_path.getParent(), resolve_hadoop_path(spark, path)[1]
        )
    if not exists(spark, f"{path}/{write_id}.txt"):
        raise FileExistsError(f"Another writer has published {path}.")


def read_published_text(spark: SparkSession, path: str) -> str:
    return read_text(spark, f"{path}/{find_last_glob_match(spark, f'{path}/*.txt')}")
