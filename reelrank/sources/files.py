"""Helpers for listing folders and publishing outputs on any file system that Spark supports.

Outputs are written to a hidden staging folder and renamed into place, so an interrupted job never
leaves a partial write at the target path. A replaced output is backed up in a hidden sibling folder
named `_replaced`, and files that this library did not write are never modified.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# The ownership marker identifies an output written by this library. The completion marker is
# written only after the rename, because object stores rename file by file rather than atomically.
OWNERSHIP_MARKER = "_REELRANK"
COMPLETE_MARKER = "_COMPLETE"


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `path`. PySpark has no wrapper for either."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_url(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def url_depth(spark: SparkSession, folder: str) -> int:
    """Return the number of slash-separated components in the fully qualified URL of `folder`."""
    return len(qualify_url(spark, folder).split("/"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_published(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def _hidden_sibling_path(target: str, folder: str) -> str:
    parent, slash, name = target.rstrip("/").rpartition("/")
    return f"{parent}{slash}{folder}/{name}"


def find_last_complete(spark: SparkSession, target: str) -> str | None:
    """Return `target` if complete, its backup if an overwrite was interrupted, or else None."""
    candidates = (target, _hidden_sibling_path(target, "_replaced"))
    return next((folder for folder in candidates if is_published(spark, folder)), None)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def validate_path_component(name: str, label: str) -> None:
    """Raise `ValueError` unless `name` is a valid, non-hidden path component."""
    if (
        not name
        or not name.strip()
        or name[0] in "._"
        or any(char in name for char in "/\\:*?[{")
    ):
        raise ValueError(f"{label} must be a plain, non-empty name, not {name!r}")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve(spark, target)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def _touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


class ManagedWorkDirs:
    """Tracks the working folders this run created, so it can delete those it no longer needs."""

    def __init__(self, spark: SparkSession):
        self.spark, self.made = spark, []

    def add(self, folder: str) -> None:
        self.made.append(folder)

    def keep_only(self, *retained_folders: str) -> None:
        """Delete the other folders, tombstoning each first so partial deletes are detectable."""
        for folder in [
            folder for folder in self.made if folder not in retained_folders
        ]:
            _touch(self.spark, _hidden_sibling_path(folder, "_removed"))
            file_system, hadoop_path = _resolve(self.spark, folder)
            file_system.delete(hadoop_path, True)
            self.made.remove(folder)


def was_removed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, _hidden_sibling_path(folder, "_removed"))


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging folder that replaces `target` if the block succeeds.

    `target` must be new, empty or a previous output. Assumes one writer per target at a time.
    """
    if (
        existing_names := list_names(spark, target)
    ) and OWNERSHIP_MARKER not in existing_names:
        raise FileExistsError(f"{target} holds files that are not an earlier output")
    attempt_id = uuid.uuid4().hex
    staging = f"{_hidden_sibling_path(target, '_staging')}-{attempt_id}"
    yield staging
    _touch(spark, f"{staging}/{OWNERSHIP_MARKER}")
    backup_path = _hidden_sibling_path(target, "_replaced")
    if is_published(spark, target):
        if exists(spark, backup_path):
            _rename(spark, backup_path, f"{backup_path}-{attempt_id}")
        _rename(spark, target, backup_path)
    elif exists(spark, target):
        _rename(spark, target, f"{backup_path}-{attempt_id}")
    _rename(spark, staging, target)
    _touch(spark, f"{target}/{COMPLETE_MARKER}")
