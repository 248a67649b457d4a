"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import hashlib
import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from reelmart.errors import MissingInputError

# Always write the _SUCCESS marker that :func:`is_complete` checks, regardless of cluster config.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Writer options for large Parquet files, where compression ratio matters more than speed.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise :class:`MissingInputError` with ``description`` if a path or glob matches nothing."""
    if not path_exists(spark, path):
        raise MissingInputError(f"no {description} at {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Hash the names, sizes and modification times of a directory's entries to detect changes."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    file_metadata = (
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
    )
    return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_json_document(
    spark: SparkSession, path: str, document: dict[str, Any]
) -> None:
    """Write a small summary or manifest as a single UTF-8 JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(document, ensure_ascii=False, indent=2).encode() + b"\n"
        )
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file written by :func:`write_json_document`; return None if missing or incomplete."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()
